"""Data quality queries over the exported store in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.quality import documents, links, rules
from shelfwatch.quality.coverage import coverage
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.tables import read_for_parsing, read_table


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review pages that reference a missing snapshot."""
    return links.find_orphaned_reviews(
        read_table(spark, data_dir, "review_api"),
        read_table(spark, data_dir, "product_api"),
    )


def review_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each review page's linked snapshot with the latest snapshot as of its creation."""
    return links.check_links_as_of(
        read_table(spark, data_dir, "review_api"),
        read_table(spark, data_dir, "product_api"),
    )


def snapshot_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose price or units-sold column differs from their JSON document."""
    return documents.find_column_drift(read_for_parsing(spark, data_dir, "product_api"))


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's top-level JSON keys and value types to detect schema drift."""
    tables = ("home_api", "listing_api", "product_api", "review_api")
    return documents.profile_json_keys(
        {table: read_for_parsing(spark, data_dir, table) for table in tables}
    )


def store_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that violate a status, length or foreign key rule, with the reason."""
    tables = {table: read_table(spark, data_dir, table) for table in PRIMARY_KEYS}
    return rules.get_violations(rules.validate_tables(tables)).drop("record")


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's crawl coverage across listings, snapshots and reviews."""
    return coverage(
        *[
            read_table(spark, data_dir, table)
            for table in ("listing_api", "product_api", "review_api")
        ]
    )
