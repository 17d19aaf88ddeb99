"""Sales estimates derived from increases in the shops' units-sold counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_distinct, expr, lag, when

from shelfwatch.functions.calendar import shop_month, shop_week
from shelfwatch.history.snapshots import (
    BRAND_SCHEMA,
    brand_key,
    with_fields,
    with_previous_snapshot,
)
from shelfwatch.operators.ordered import with_row_number
from shelfwatch.runtime import materialize


def sales(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a positive counter delta, ``units``. A counter of 0 means missing."""
    return (
        with_previous_snapshot(snapshots.filter("bought > 0"), "bought")
        .withColumn("units", expr("bigint(bought) - previous.bought"))
        .filter("units > 0")
    )


def weekly_by_brand(snapshots: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct products sold per shop, brand and week."""
    return (
        sales(with_fields(snapshots, BRAND_SCHEMA))
        .groupBy(
            "source_name",
            brand_key().alias("brand"),
            shop_week("created_at").alias("week_start"),
        )
        .agg(
            F.sum("units").alias("units"),
            expr("cast(sum(int(units) * coalesce(price, 0)) as decimal(38,2))").alias(
                "revenue"
            ),
            count_distinct("product_id").alias("products"),
        )
    )


def top_sellers(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each shop's monthly top sellers and their prior-month rank, even outside the top N."""
    monthly_sales = materialize(
        sales(snapshots)
        .groupBy(
            "source_name", shop_month("created_at").alias("month_start"), "product_id"
        )
        .agg(F.sum("units").alias("units"))
    )
    ranked = with_row_number(
        monthly_sales.withColumn("fewer_units", -col("units")),
        ["source_name", "month_start"],
        ["fewer_units", "product_id"],
        "sales_rank",
    )
    product_window = Window.partitionBy("source_name", "product_id").orderBy(
        "month_start"
    )
    is_consecutive = lag("month_start").over(product_window) == add_months(
        "month_start", -1
    )
    return (
        ranked.withColumn(
            "previous_rank",
            when(is_consecutive, lag("sales_rank").over(product_window)),
        )
        .filter(col("sales_rank") <= top_n)
        .select(
            "source_name",
            "month_start",
            col("sales_rank").cast("int"),
            "product_id",
            "units",
            col("previous_rank").cast("int"),
        )
    )
