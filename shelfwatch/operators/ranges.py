"""Explode integer ranges of any length into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_DEFAULT_BLOCK_SIZE = 50_000


def expand_range(
    df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    block_size: int = _DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return one row per integer in [``start_col``, ``end_col``], or none if start exceeds end.

    Ranges are split into blocks and repartitioned before being exploded, so a very large range is
    neither built as a single array nor processed by a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_starts = sequence(
        col(start_col).cast("bigint"), col(end_col).cast("bigint"), lit(block_size)
    )
    return (
        df.filter(col(start_col) <= col(end_col))
        .withColumn("_start", explode(block_starts))
        .repartition(num_partitions, *df.columns, "_start")
        .withColumn(
            output_col,
            explode(sequence("_start", least(col("_start") + block_size - 1, end_col))),
        )
        .drop("_start")
    )
