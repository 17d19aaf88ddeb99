"""Skew-resistant window operations that avoid processing all rows of a hot key in one task.

A window partitioned by product would send a product with a third of all rows to one executor.
Instead, a few rows are sampled by hash as split points that divide each key's history into chunks.
The number of splits grows with the key's row count, regardless of its time distribution; a typical
key has none. Windows are evaluated per chunk and merged across chunk boundaries, so results are
exact and independent of which rows were sampled.

In all functions, ``order`` lists ascending sort columns that uniquely identify a row within a key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Session config for the minimum average number of rows per chunk.
CHUNK_ROWS_SETTING = "spark.shelfwatch.minChunkRows"
_DEFAULT_CHUNK_ROWS = 16384
_SPLITS_PER_SHUFFLE_PARTITION = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, min or max per key, computed in reverse order if ``backward`` is set.

    If ``exclusive`` is set, the current row is excluded.
    """

    kind: str
    value: Column
    backward: bool = False
    exclusive: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Maps each kind to its aggregate function and the function that merges two partial results.
_AGGREGATES: dict[str, tuple[Callable[..., Column], Callable[..., Column]]] = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` (null for a key's first row)."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return (
        _overlapping_chunks(rows, keys, order)
        .withColumn("previous", lag(struct(*columns)).over(chunk_window))
        .filter(~col("_repeated"))
        .select(*rows.columns, "previous")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates by merging per-chunk results with totals carried across chunks."""
    chunked = _assign_chunks(rows, keys, order)
    total_cols, carry_cols, output_cols = [], [], []
    for name, spec in aggregates.items():
        agg_fn, merge_fn = _AGGREGATES[spec.kind]
        carry_window = _cumulative_window(-1, keys, ["_chunk"], spec.backward)
        chunk_window = _cumulative_window(
            -1 if spec.exclusive else 0, [*keys, "_chunk"], order, spec.backward
        )
        total_cols.append(agg_fn(spec.value).alias(f"_{name}"))
        carry_cols.append(agg_fn(f"_{name}").over(carry_window).alias(f"_{name}"))
        output_cols.append(
            merge_fn(agg_fn(spec.value).over(chunk_window), col(f"_{name}")).alias(name)
        )

    # Only split keys need carry-over totals, so the broadcast has at most two rows per split point.
    carry_totals = (
        chunked.filter("_has_cuts")
        .groupBy(*keys, "_chunk")
        .agg(*total_cols)
        .select(*keys, "_chunk", *carry_cols)
    )
    return chunked.join(broadcast(carry_totals), [*keys, "_chunk"], "left").select(
        *rows.columns, *output_cols
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    at_most: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if ``keys`` is empty.

    ``at_most`` is a known upper bound on the row count. If it fits in a chunk, chunking is skipped.
    """
    if not keys:
        # A literal key would be constant-folded, leaving the joins without a condition.
        with_dummy_key = rows.withColumn("_all", pmod(xxhash64(*order), lit(1)))
        return with_row_number(
            with_dummy_key, ["_all"], order, output_col, at_most
        ).drop("_all")
    if at_most <= _get_chunk_size(rows):
        return rows.withColumn(
            output_col, F.sum(lit(1)).over(_cumulative_window(0, keys, order))
        )
    return with_running_aggregates(
        rows, keys, order, **{output_col: RunningAggregate("sum", lit(1))}
    )


def runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_col`` into one row (gaps and islands).

    Returns the keys, the value, the run's ``length``, and structs of the ``order`` columns for its
    ``first`` row and for the row ``following`` the run (null for a key's last run).
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    sort_key = struct(*order)
    value_changed = ~col(value_col).eqNullSafe(lag(value_col).over(chunk_window))
    segments = (
        _overlapping_chunks(rows, keys, order)
        .withColumns(
            {
                "_changed": value_changed.cast("int"),
                "_next": lead(sort_key).over(chunk_window),
            }
        )
        .withColumn(
            "_piece",
            F.sum("_changed").over(_cumulative_window(0, [*keys, "_chunk"], order)),
        )
        .groupBy(*keys, "_chunk", "_piece", value_col)
        .agg(
            F.min(sort_key).alias("first"),
            max_by("_next", sort_key).alias("following"),
            count_if(~col("_repeated")).alias("length"),
            F.max("_repeated").cast("int").alias("_continues"),
            F.max("_is_cut").alias("_at_cut"),
        )
    )
    # Segments at a chunk boundary (at most two per split point) are merged in the window partition
    # with _lane = -1. All other segments are already complete runs.
    merge_window = _cumulative_window(0, [*keys, "_lane"], ["_chunk", "_piece"])
    return (
        segments.withColumn("_lane", when(col("_at_cut"), -1).otherwise(col("_chunk")))
        .withColumn("_run", F.sum(1 - col("_continues")).over(merge_window))
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            max_by("following", "_chunk").alias("following"),
        )
        .drop("_lane", "_run")
    )


def _cumulative_window(
    frame_end: int, keys: Sequence[str], order: Sequence[str], backward: bool = False
) -> WindowSpec:
    direction = desc if backward else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _overlapping_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign chunks and copy each boundary row into the next chunk, flagged as ``_repeated``."""
    is_repeated = expr("explode(if(_is_cut, array(false, true), array(false)))")
    return (
        _assign_chunks(rows, keys, order)
        .withColumn("_repeated", is_repeated)
        .withColumn("_chunk", expr("_chunk + int(_repeated)"))
    )


def _get_chunk_size(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS)))


def _assign_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_chunk``, the number of split points preceding each row within its key.

    ``_is_cut`` flags the split points themselves, and ``_has_cuts`` flags keys that have any.
    """
    conf = rows.sparkSession.conf
    chunk_size = _get_chunk_size(rows)
    max_splits = _SPLITS_PER_SHUFFLE_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )

    # Keep the minimum hash per bucket to bound the broadcast size without sending all samples to
    # one task. Sampling only affects chunk boundaries, never which rows are included.
    row_hash = xxhash64(*keys, *order)
    split_points = (
        rows.filter(row_hash % chunk_size == 0)
        .groupBy(pmod(F.hash(row_hash), lit(max_splits)))
        .agg(F.min(struct(row_hash.alias("_draw"), *keys, *order)).alias("_cut"))
        .select("_cut.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
    )

    # Unroll the binary search so that it stays in codegen and avoids copying the array.
    sort_key_sql = f"struct({', '.join(order)})"
    chunked = rows.join(broadcast(split_points), list(keys), "left").withColumn(
        "_chunk", lit(0)
    )
    for bit in reversed(range(max_splits.bit_length())):
        step_sql = (
            f"if(get(_cuts, _chunk + {2**bit - 1}) < {sort_key_sql}, {2**bit}, 0)"
        )
        chunked = chunked.withColumn("_chunk", expr(f"_chunk + {step_sql}"))
    return chunked.withColumns(
        {
            "_is_cut": expr(f"get(_cuts, _chunk) <=> {sort_key_sql}"),
            "_has_cuts": expr("_cuts is not null"),
        }
    ).drop("_cuts")
