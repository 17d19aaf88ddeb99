"""Compute the rolling minimum and maximum over a trailing time window in linear time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, pmod, when

from shelfwatch.operators.ordered import RunningAggregate, with_running_aggregates

# Tags for the three copies of each row, in their sort order at equal offsets: the output row, a
# value from the current block, and a value from the previous block.
_ASKS, _SAME_BLOCK, _BLOCK_BEFORE = 0, 1, 2


def with_trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add ``prior_low`` and ``prior_high``, the min and max per key over [time - window_size, time).

    A sliding window frame would rescan the whole frame for each row. Instead, the integer time
    column is bucketed into blocks of ``window_size``. A row's window then consists of its own block
    before its offset, plus the previous block from that offset onward. Both parts are running
    aggregates, which can also be chunked for hot keys.
    """
    offset = pmod(col(time_col), lit(window_size))
    row_tag = col("_part")
    exploded = df.withColumn(
        "_part", explode(lit([_ASKS, _SAME_BLOCK, _BLOCK_BEFORE]))
    ).withColumns(
        {
            "_offset": offset,
            "_block": col(time_col)
            - offset
            + when(row_tag == _BLOCK_BEFORE, window_size).otherwise(0),
        }
    )
    current_block_value = when(row_tag == _SAME_BLOCK, col(value_col))
    previous_block_value = when(row_tag == _BLOCK_BEFORE, col(value_col))
    aggregated = with_running_aggregates(
        exploded,
        [*keys, "_block"],
        ["_offset", "_part", id_col],
        recent_low=RunningAggregate("min", current_block_value),
        recent_high=RunningAggregate("max", current_block_value),
        older_low=RunningAggregate("min", previous_block_value, backward=True),
        older_high=RunningAggregate("max", previous_block_value, backward=True),
    )
    return aggregated.filter(row_tag == _ASKS).select(
        *df.columns,
        least("recent_low", "older_low").alias("prior_low"),
        greatest("recent_high", "older_high").alias("prior_high"),
    )
