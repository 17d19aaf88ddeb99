"""Price history analytics. Null and non-positive prices are treated as missing and excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, datediff, expr, lead, lit, when

from shelfwatch.functions.calendar import epoch_microseconds, shop_day
from shelfwatch.history.snapshots import with_fields
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import RunningAggregate, runs, with_running_aggregates
from shelfwatch.operators.picking import latest_per_key
from shelfwatch.operators.sliding import with_trailing_range
from shelfwatch.sources.schemas import TIME_ORDER

_HOUR_IN_MICROSECONDS = 3_600_000_000


def periods(snapshots: DataFrame) -> DataFrame:
    """Return each product's constant-price intervals. Each ends where the next begins."""
    return runs(
        snapshots.filter("price > 0"), ["product_id"], TIME_ORDER, "price"
    ).selectExpr(
        "first.id as first_snapshot_id",
        "product_id",
        "price",
        "length as snapshots",
        "first.created_at as valid_from",
        "following.created_at as valid_to",
    )


def daily_panel(snapshots: DataFrame) -> DataFrame:
    """Return forward-filled daily prices between each product's first and last snapshot.

    The history is first reduced to daily closing prices, so the window holds one row per day.
    """
    prices = snapshots.filter("price > 0").select(
        "product_id", shop_day("created_at").alias("day"), "price", *TIME_ORDER
    )
    next_observed_day = lead("day").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    return (
        latest_per_key(prices, ["product_id", "day"], TIME_ORDER)
        .withColumn("days_held", coalesce(datediff(next_observed_day, "day"), lit(1)))
        .withColumn("age_days", expr("explode(sequence(0, days_held - 1))"))
        .selectExpr(
            "product_id",
            "date_add(day, age_days) as price_day",
            "price",
            "id as snapshot_id",
            "age_days",
        )
    )


def discount_claims(snapshots: DataFrame, lookback_hours: int = 720) -> DataFrame:
    """Check each advertised discount against the product's price range in the lookback window."""
    prices = with_fields(
        snapshots.filter("price > 0"), "discount_market_percent int"
    ).select(
        "id",
        "product_id",
        "price",
        col("doc.discount_market_percent").alias("claimed_percent"),
        epoch_microseconds("created_at").alias("time"),
    )
    prices_with_range = with_trailing_range(
        prices,
        ["product_id"],
        "time",
        "id",
        "price",
        lookback_hours * _HOUR_IN_MICROSECONDS,
    )
    verdict = (
        when(col("prior_low").isNull(), "no_history")
        .when(col("price") < col("prior_low"), "new_low")
        .when(col("price") < col("prior_high"), "reduced")
        .otherwise("not_reduced")
    )
    return prices_with_range.filter("claimed_percent < 0").select(
        col("id").alias("snapshot_id"),
        "product_id",
        "price",
        "claimed_percent",
        "prior_low",
        "prior_high",
        verdict.alias("verdict"),
    )


def median_prices(snapshots: DataFrame) -> DataFrame:
    """Return each product's exact lower median price and its observation count, ``prices``."""
    price_counts = snapshots.filter("price > 0").groupBy("product_id", "price").count()
    return (
        with_running_aggregates(
            price_counts,
            ["product_id"],
            ["price"],
            up_to=RunningAggregate("sum", col("count")),
            from_on=RunningAggregate("sum", col("count"), backward=True),
        )
        .withColumn("prices", expr("up_to + from_on - count"))
        .filter("2 * up_to >= prices and 2 * (up_to - count) < prices")
        .select("product_id", col("price").alias("median_price"), "prices")
    )


def outliers(
    snapshots: DataFrame, factor: int = 5, min_observations: int = 3
) -> DataFrame:
    """Return snapshots priced above or below the product's median by at least the given factor."""
    medians = (
        median_prices(snapshots)
        .filter(col("prices") >= min_observations)
        .drop("prices")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(snapshots, medians, ["product_id"])
        .select(
            col("id").alias("snapshot_id"),
            "product_id",
            price,
            median,
            direction.alias("direction"),
        )
        .filter("direction is not null")
    )
