"""Single-pass sketch aggregations of the snapshot table. Only sketches are shuffled, never rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    xxhash64,
)

from shelfwatch.functions.calendar import shop_day
from shelfwatch.history.snapshots import with_fields

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.07%.
_KLL_SIZE = 4096
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_products(snapshots: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct products with a snapshot per shop, daily and over the trailing ``days``."""
    trailing_window = (
        Window.partitionBy("source_name")
        .orderBy(unix_date("snapshot_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        snapshots.groupBy("source_name", shop_day("created_at").alias("snapshot_day"))
        .agg(
            count("*").alias("snapshots"),
            hll_sketch_agg(xxhash64("product_id"), _HLL_BITS).alias("sketch"),
        )
        .withColumn("products_day", hll_sketch_estimate("sketch"))
        .withColumn(
            f"products_{days}d",
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)),
        )
        .drop("sketch")
    )


def price_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate price quantiles per shop and category. Each quantile is an observed price."""
    priced_snapshots = with_fields(
        snapshots.filter("price > 0"), "category_name string"
    )
    cents = (col("price") * 100).cast("bigint")
    quantiles = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        ).cast("decimal(18,2)")
        for name, rank in _QUANTILES.items()
    }
    return (
        priced_snapshots.groupBy(
            "source_name", coalesce("doc.category_name", lit("")).alias("category")
        )
        .agg(
            count("*").alias("snapshots"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )


def frequent_products(snapshots: DataFrame, share: float = 0.001) -> DataFrame:
    """Return heavy hitters: all products above ``share`` of the snapshots, none below half that.

    A frequent-items sketch with 20 / share counters has an error below share / 6, so a threshold
    of 0.75 * share satisfies both guarantees.
    """
    top_k = expr(f"approx_top_k(product_id, {round(2 / share)}, {round(20 / share)})")
    return (
        snapshots.agg(top_k.alias("frequent"), count("*").alias("total_snapshots"))
        .select(inline("frequent").alias("product_id", "snapshots"), "total_snapshots")
        .filter(col("snapshots") >= 0.75 * share * col("total_snapshots"))
    )
