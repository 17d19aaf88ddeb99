"""Parse the target brand list and match stored listings against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower

from shelfwatch.functions.documents import with_document
from shelfwatch.functions.text import trimmed
from shelfwatch.functions.urls import absolute_url, brand_slug
from shelfwatch.ingest.listings import first_listings
from shelfwatch.operators.containment import containment_filter, containment_join
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import with_row_number
from shelfwatch.shops import BRANDS_PER_BATCH, SHOP_NAMES


def parse_brand_names(lines: DataFrame) -> DataFrame:
    """Return the distinct names in the brand file with the line number of their first occurrence."""
    return (
        lines.select("line_no", trimmed("line_text").alias("brand"))
        .filter((col("brand") != "") & ~col("brand").startswith("#"))
        .groupBy("brand")
        .agg(F.min("line_no").alias("line_no"))
    )


def build_target_brands(
    lines: DataFrame, batch_size: int = BRANDS_PER_BATCH
) -> DataFrame:
    """Return the target brands, numbered in file order, with their batch number and slug."""
    numbered = with_row_number(parse_brand_names(lines), [], ["line_no"], "brand_no")
    return numbered.select(
        "brand",
        col("brand_no").cast("int"),
        expr(f"int((brand_no - 1) div {batch_size} + 1)").alias("batch_no"),
        brand_slug("brand").alias("slug"),
    )


def match_listings(
    listings: DataFrame, brands: DataFrame, exact: bool = False
) -> DataFrame:
    """Return one row per brand and listing whose brand names match case-insensitively.

    Shops abbreviate and extend brand names, so by default either name may be a substring of the
    other, and a listing without a brand matches every brand. With ``exact``, names must be equal.
    """
    search_terms = brands.select("brand", lower("brand").alias("wanted_name"))
    listings_with_urls = _first_listings_with_urls(listings)
    is_exact_match = col("listed_name") == col("wanted_name")
    if exact:
        matches = listings_with_urls.join(search_terms, is_exact_match)
    else:
        matches = containment_join(
            listings_with_urls, "listed_name", search_terms, "wanted_name"
        )
    return matches.select(
        "brand",
        "listing_id",
        "product_id",
        "source_name",
        is_exact_match.alias("exact_match"),
        "product_url",
        "full_url",
    )


def filter_target_listings(
    listings: DataFrame, brands: DataFrame, exact: bool = False
) -> DataFrame:
    """Return one row per listing that matches any brand, with the lowest matching ``batch_no``."""
    search_terms = brands.select(lower("brand").alias("wanted_name"), "batch_no")
    listings_with_urls = _first_listings_with_urls(listings)
    if exact:
        first_batches = (
            search_terms.groupBy("wanted_name")
            .min("batch_no")
            .toDF("listed_name", "batch_no")
        )
        matches = lookup_join(listings_with_urls, first_batches, ["listed_name"])
    else:
        matches = containment_filter(
            listings_with_urls, "listed_name", search_terms, "wanted_name", "batch_no"
        )
    return matches.drop("listed_name")


def assign_single_batch(brands: DataFrame) -> DataFrame:
    """Deduplicate brand names and assign them all to batch 1."""
    return brands.select("brand").distinct().withColumn("batch_no", lit(1))


def _first_listings_with_urls(listings: DataFrame) -> DataFrame:
    """Return the first listings from known shops with their lowercase brand and product URL."""
    parsed = with_document(
        listings, "url string, brand struct<name: string>"
    ).selectExpr(
        "listing_id",
        "product_id",
        "source_name",
        "lower(coalesce(doc.brand.name, '')) as listed_name",
        "coalesce(doc.url, '') as product_url",
    )
    return (
        first_listings(parsed)
        .filter(col("source_name").isin(SHOP_NAMES))
        .withColumn("full_url", absolute_url(col("product_url")))
    )
