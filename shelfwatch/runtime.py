"""Spark session configuration, shared scratch space and concurrent actions."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import HadoopPath

T = TypeVar("T")

# Maximum keys pushed down individually to a Parquet scan. Limited because the predicates nest.
MAX_PUSHDOWN_KEYS = 500

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above this threshold, Parquet reads every page between the minimum and maximum key.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
}

# Optional settings that must be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fetched pages reach 100 KB, so the default of 4096 rows per batch would use too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A job runs more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Folders created by ``materialize`` within the innermost ``tidy`` call.
_INTERMEDIATES: ContextVar[list[HadoopPath]] = ContextVar("intermediates")

_SHIP_PACKAGE_LOCK = threading.Lock()
_SHIPPED_TO = WeakSet()


def build_session(
    app_name: str = "shelfwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. The master and resources come from ``spark-submit`` or from ``settings``."""
    conf = {**STARTUP_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library's results and query plans depend on."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext so Python tasks can import it."""
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if spark.sparkContext in _SHIPPED_TO or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = HadoopPath(
            spark, f"{create_scratch_folder(spark, 'code')}/{package_dir.name}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _SHIPPED_TO.add(spark.sparkContext)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a plain scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest scan in the query plan, ignoring sources of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    default_size = df.sparkSession._jconf.defaultSizeInBytes()
    return max((size for size in sizes if size < default_size), default=0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a written table is within the session's ``autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` that lives as long as the application."""
    folder = HadoopPath(spark, f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return folder.uri


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in shared scratch space and reading it back.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader,
    and gives the optimizer accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, "stage")
    if (intermediates := _INTERMEDIATES.get(None)) is not None:
        intermediates.append(HadoopPath(df.sparkSession, folder))
    return _write_and_read(df, folder)


def tidy(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediates = []
        token = _INTERMEDIATES.set(intermediates)
        try:
            try:
                result = func(*args, **kwargs)
            finally:
                _INTERMEDIATES.reset(token)
            return materialize(result)
        finally:
            for folder in intermediates:
                folder.discard_temporary_folder()

    return wrapper


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so loops and streams don't leak space."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    try:
        yield _write_and_read(df, folder)
    finally:
        HadoopPath(df.sparkSession, folder).discard_temporary_folder()


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    # Vectored reads retain an off-heap buffer the size of a column chunk in each thread.
    reader = df.sparkSession.read.option("parquet.hadoop.vectored.io.enabled", False)
    return reader.schema(df.schema).parquet(f"{folder}/rows")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
