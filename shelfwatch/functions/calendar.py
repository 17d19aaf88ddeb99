"""Date and duration helpers for UTC ``timestamp_ntz`` columns, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, trunc

from shelfwatch.shops import UTC_OFFSET_HOURS


def hours(count: int) -> Column:
    return expr(f"INTERVAL {count} HOURS")


def shop_day(timestamp_col: str) -> Column:
    return (col(timestamp_col) + hours(UTC_OFFSET_HOURS)).cast("date")


def shop_day_start(timestamp_col: str) -> Column:
    """Return the start of the shop-local day as a UTC timestamp."""
    return shop_day(timestamp_col).cast("timestamp_ntz") - hours(UTC_OFFSET_HOURS)


def shop_week(timestamp_col: str) -> Column:
    """Return the Monday of the shop-local week."""
    return trunc(shop_day(timestamp_col), "week")


def shop_month(timestamp_col: str) -> Column:
    """Return the first day of the shop-local month."""
    return trunc(shop_day(timestamp_col), "month")


def utc_hour(timestamp_col: str) -> Column:
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp_col))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_microseconds(timestamp_col: str) -> Column:
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")
