"""Reader for the manually maintained text file of tracked brands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, regexp_replace, split

from shelfwatch.sources.files import HadoopPath


def read_brand_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file as numbered ``brand_lines`` rows. A missing file yields no rows."""
    paths = [path] if HadoopPath(spark, path).exists() else []
    lines = split(regexp_replace("value", r"\A\ufeff", ""), r"\r\n|\r|\n")
    return (
        spark.read.schema("value string")
        .text(paths, wholetext=True)
        .select(posexplode(lines))
        .select(
            (col("pos") + 1).cast("bigint").alias("line_no"),
            col("col").alias("line_text"),
        )
    )
