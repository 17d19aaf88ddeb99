"""Read input tables from a data directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwatch.runtime import configure, estimate_size_bytes
from shelfwatch.sources.schemas import INPUT_SCHEMAS

# HTML and JSON compress about tenfold, so this much Parquet justifies a separate parsing task.
_BYTES_PER_PARSING_TASK = 96 * 1024


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a Parquet file or folder using its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[table])
        .parquet(table_path(data_dir, table))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table that will be fully parsed, repartitioning small inputs for parallelism."""
    return repartition_if_small(read_table(spark, data_dir, table))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it is too small to give each core a file split.

    Larger tables keep their input partitioning to avoid shuffling raw text.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_PARSING_TASK)
    has_enough_splits = size_bytes >= num_cores * spark._jconf.filesOpenCostInBytes()
    return (
        df
        if has_enough_splits or num_tasks < 2
        else df.repartition(num_tasks, df.columns[0])
    )


def is_successful_fetch(body_col: str = "html") -> Column:
    """Check whether a fetch returned HTTP 200 with a non-empty body. Never evaluates to null."""
    return (
        col("http_status").eqNullSafe(200)
        & col(body_col).isNotNull()
        & (col(body_col) != "")
    )
