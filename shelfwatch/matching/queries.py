"""Product and brand matching queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.extraction.brands import extract_directory_brands
from shelfwatch.matching.brands import group_aliases, check_wanted_brands
from shelfwatch.matching.products import group_by_shared_barcode, match_listings_by_name
from shelfwatch.plans.brands import parse_brand_names
from shelfwatch.sources.tables import read_for_parsing, read_table


def approx_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the two shops' listings by name, for products without a shared barcode."""
    return match_listings_by_name(read_table(spark, data_dir, "listing_api"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a group of products connected by shared barcodes."""
    return group_by_shared_barcode(read_for_parsing(spark, data_dir, "product_api"))


def brand_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand name in the shops' directories to its canonical spelling."""
    return group_aliases(
        extract_directory_brands(read_for_parsing(spark, data_dir, "brand_pages"))
    )


def brand_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which wanted brands each shop lists, spells differently or doesn't carry."""
    shop_brands = extract_directory_brands(
        read_for_parsing(spark, data_dir, "brand_pages")
    )
    return check_wanted_brands(
        parse_brand_names(read_table(spark, data_dir, "brand_lines")), shop_brands
    )
