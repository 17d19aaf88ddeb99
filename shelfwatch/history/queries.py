"""Reports on the exported history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.history import indexes, prices, sales, snapshots, variants
from shelfwatch.sources.tables import read_for_parsing, read_table


def price_history(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return snapshots with price and units-sold deltas, optionally for a single product."""
    return snapshots.price_changes(
        read_table(spark, data_dir, "product_api"), product_id
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each product."""
    return snapshots.latest_states(read_table(spark, data_dir, "product_api"))


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to name, brand, category and market price label between snapshots."""
    return snapshots.field_changes(read_for_parsing(spark, data_dir, "product_api"))


def brand_assortment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current assortment by shop and brand, with subtotals."""
    return snapshots.summarize_assortment(read_table(spark, data_dir, "product_api"))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's constant-price intervals."""
    return prices.periods(read_table(spark, data_dir, "product_api"))


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the change-only history to one price per product and day."""
    return prices.daily_panel(read_table(spark, data_dir, "product_api"))


def discount_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check advertised discounts against the product's prices over the previous 30 days."""
    return prices.discount_claims(read_for_parsing(spark, data_dir, "product_api"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose price is an outlier relative to the product's median."""
    return prices.outliers(read_table(spark, data_dir, "product_api"))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chained weekly price index for each shop."""
    return indexes.chained_index(read_table(spark, data_dir, "product_api"))


def panel_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's weekly price index, fitting all weeks jointly to avoid chain drift."""
    return indexes.panel_index(read_table(spark, data_dir, "product_api"))


def weekly_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units sold and revenue per shop, brand and week."""
    return sales.weekly_by_brand(read_for_parsing(spark, data_dir, "product_api"))


def monthly_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold for each shop and month."""
    return sales.top_sellers(read_table(spark, data_dir, "product_api"))


def current_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock and price of every variant."""
    return variants.current_offers(read_table(spark, data_dir, "product_api")).drop(
        "barcode"
    )


def cross_site_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two shops' current prices by barcode."""
    return variants.price_gaps(read_table(spark, data_dir, "product_api"))


def variant_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's out-of-stock intervals."""
    return variants.stockouts(read_for_parsing(spark, data_dir, "product_api"))
