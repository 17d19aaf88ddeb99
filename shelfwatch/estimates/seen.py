"""Check incoming product states against a Bloom filter of stored snapshot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from shelfwatch.operators import bloom
from shelfwatch.sources.publish import get_current_version_path, publish
from shelfwatch.sources.schemas import SNAPSHOT_KEY


def write_bloom_filter(snapshots: DataFrame, filter_dir: str) -> None:
    """Publish a Bloom filter of the stored (product, price, bought) keys."""
    publish(
        bloom.build_filter(snapshots.dropna(subset=SNAPSHOT_KEY), SNAPSHOT_KEY),
        filter_dir,
        "parquet",
    )


def probe_bloom_filter(states: DataFrame, filter_dir: str) -> DataFrame:
    """Return distinct incoming keys with ``maybe_stored``. Keys flagged false need no lookup."""
    spark = states.sparkSession
    bloom_filter = spark.read.schema(bloom.SCHEMA).parquet(
        get_current_version_path(spark, filter_dir)
    )
    keys = (
        states.dropna(subset=SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count_distinct("call_id").alias("calls"))
    )
    return bloom.probe_filter(keys, SNAPSHOT_KEY, bloom_filter, "maybe_stored")
