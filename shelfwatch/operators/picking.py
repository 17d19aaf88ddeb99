"""Deduplicate to one row per key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with optional aggregates over all its rows."""
    return _pick_per_key(min_by, df, keys, order, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with optional aggregates over all its rows."""
    return _pick_per_key(max_by, df, keys, order, aggregates)


def _pick_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            select_fn(struct(*non_key_cols), struct(*order)).alias("_picked"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
        .select(*keys, "_picked.*", *aggregates)
    )
