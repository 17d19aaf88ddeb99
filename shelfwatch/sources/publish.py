"""Publish reports and fetch plans for downstream consumers.

Each run writes a new version to ``edition-<id>/`` under the output directory, then atomically adds
a numbered pointer file to ``CURRENT/``. The highest-numbered pointer names the current version, so
a rerun replaces the output for readers and an interrupted run leaves the previous version intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import HadoopPath


def publish(df: DataFrame, output_dir: str, file_format: str) -> str:
    """Write ``df`` as the current version and return its path. Part file order is preserved."""
    with new_edition(df.sparkSession, output_dir) as version_path:
        df.write.format(file_format).save(version_path)
    return version_path


@contextmanager
def new_edition(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield an output path that becomes the current version if the block succeeds."""
    version_name = f"edition-{uuid.uuid4().hex[:12]}"
    yield f"{output_dir}/{version_name}"
    while True:
        next_number = int(_get_latest_pointer(spark, output_dir) or 0) + 1
        with suppress(FileExistsError):
            HadoopPath(spark, f"{output_dir}/CURRENT/{next_number:010d}").create_text(
                version_name
            )
            return


def get_current_version_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the most recently published version."""
    if (pointer := _get_latest_pointer(spark, output_dir)) is None:
        raise FileNotFoundError(f"Nothing has been published to {output_dir}.")
    return f"{output_dir}/{HadoopPath(spark, f'{output_dir}/CURRENT/{pointer}').read_text()}"


def _get_latest_pointer(spark: SparkSession, output_dir: str) -> str | None:
    return HadoopPath(spark, f"{output_dir}/CURRENT").last_name("[0-9]*")
