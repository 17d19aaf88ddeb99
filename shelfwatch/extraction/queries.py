"""Extraction queries over the fetch logs in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.extraction import labels, products
from shelfwatch.extraction.reviews import (
    malformed_responses,
    with_envelopes,
    drop_parseable_bodies,
)
from shelfwatch.runtime import materialize, create_scratch_folder
from shelfwatch.shops import SITE_A, SITE_B, Shop
from shelfwatch.sources.quarantine import quarantine
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_for_parsing


def product_records_site_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract site_a product records and quarantine pages without a product object."""
    return _extract_shop_records(spark, data_dir, SITE_A)


def product_records_site_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract site_b product records and quarantine pages with an unparseable price."""
    return _extract_shop_records(spark, data_dir, SITE_B)


def _extract_shop_records(spark: SparkSession, data_dir: str, shop: Shop) -> DataFrame:
    parsed = products.parse_shop_pages(
        read_for_parsing(spark, data_dir, "product_pages"), shop
    )
    parsed = materialize(parsed.drop("options", "variants"))
    with create_dry_run_store(spark, data_dir).change() as txn:
        quarantine(
            txn,
            "rejected_pages",
            products.filter_unparseable_pages(parsed.select("fetch.*", "reason")),
        )
    return products.product_records(parsed)


def null_amount_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null amounts and quantities on site_a pages, which would be stored as 0."""
    pages = read_for_parsing(spark, data_dir, "product_pages")
    return products.split_by_null_amounts(
        pages, f"{create_scratch_folder(spark, 'strict')}/records"
    )


def product_variants_site_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the variants of site_a's multi-variant products."""
    parsed = products.parse_shop_pages(
        read_for_parsing(spark, data_dir, "product_pages"), SITE_A
    )
    return products.product_variants(parsed)


def product_variants_site_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the variants of site_b's multi-variant products."""
    parsed = products.parse_shop_pages(
        read_for_parsing(spark, data_dir, "product_pages"), SITE_B
    )
    return products.product_variants(parsed).drop("options")


def review_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review response's outcome and pagination, and quarantine malformed bodies."""
    envelopes = with_envelopes(read_for_parsing(spark, data_dir, "review_responses"))
    envelopes = materialize(drop_parseable_bodies(envelopes))
    with create_dry_run_store(spark, data_dir).change() as txn:
        quarantine(txn, "rejected_responses", malformed_responses(envelopes))
    return envelopes.select(
        "fetch_id",
        "product_id",
        "page_no",
        "outcome",
        "rating_count",
        "total",
        "total_pages",
        "is_last",
    ).distinct()


def price_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site_b price labels, including ranges, into numbers and a discount percentage."""
    return labels.extract_price_labels(
        read_for_parsing(spark, data_dir, "product_pages")
    )


def sold_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both shops' units-sold labels, such as ``3,4k``, into numbers."""
    return labels.extract_sold_labels(
        read_for_parsing(spark, data_dir, "product_pages")
    )


def page_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and unparseable product pages per day to detect blocking and layout changes."""
    return products.summarize_parse_outcomes(
        read_for_parsing(spark, data_dir, "product_pages")
    )
