"""Price elasticity of daily sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_sxx, regr_sxy, try_divide, when

from shelfwatch.functions.calendar import seconds_between
from shelfwatch.history.snapshots import with_fields, with_previous_snapshot

_MIN_INTERVAL_DAYS = 0.5


def estimate_elasticities(snapshots: DataFrame) -> DataFrame:
    """Regress log daily sales on log price for each category, with product fixed effects.

    An observation is an interval between two snapshots in which the price was unchanged and the
    sales counter increased. Pooling each product's sums of squares gives the slope without a dummy
    variable per product.
    """
    parsed = with_fields(
        snapshots.filter("price > 0 and bought > 0"), "category_name string"
    )
    intervals = (
        with_previous_snapshot(parsed, "price", "bought", "created_at")
        .withColumn(
            "days",
            seconds_between(col("previous.created_at"), col("created_at")) / 86400,
        )
        .filter(col("days") >= _MIN_INTERVAL_DAYS)
        .filter(
            "price = previous.price and bought > previous.bought and doc.category_name != ''"
        )
        .selectExpr(
            "doc.category_name as category",
            "product_id",
            "price",
            "ln(price) as x",
            "ln((bought - previous.bought) / days) as y",
        )
    )
    price_varies = F.min("price") != F.max("price")
    return (
        intervals.groupBy("category", "product_id")
        .agg(
            count("*").alias("intervals"),
            when(price_varies, regr_sxx("y", "x")).alias("sxx"),
            when(price_varies, regr_sxy("y", "x")).alias("sxy"),
        )
        .groupBy("category")
        .agg(
            F.sum("intervals").alias("intervals"),
            count("*").alias("products"),
            try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
