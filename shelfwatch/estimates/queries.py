"""Approximate queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.estimates import seen, sketches
from shelfwatch.ingest.validation import accepted_states
from shelfwatch.runtime import create_scratch_folder
from shelfwatch.sources.tables import read_for_parsing, read_table


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products with a snapshot per shop, daily and over the trailing 28 days."""
    return sketches.active_products(read_table(spark, data_dir, "product_api"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per shop and category."""
    return sketches.price_quantiles(read_for_parsing(spark, data_dir, "product_api"))


def approx_busiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in the snapshot table, with estimated counts."""
    return sketches.frequent_products(read_table(spark, data_dir, "product_api"))


def approx_seen_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming product states that may already be stored, using only a Bloom filter."""
    filter_dir = create_scratch_folder(spark, "key-summary")
    seen.write_bloom_filter(read_table(spark, data_dir, "product_api"), filter_dir)
    calls = read_for_parsing(spark, data_dir, "store_calls")
    sessions = read_table(spark, data_dir, "crawl_sessions")
    return seen.probe_bloom_filter(accepted_states(calls, sessions), filter_dir)
