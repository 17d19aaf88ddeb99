"""Helpers for reading landing folders as streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwatch.runtime import configure
from shelfwatch.sources.schemas import INPUT_SCHEMAS
from shelfwatch.sources.store import Store

# Stay below 32 folders, above which Spark launches a separate job for file listing.
MOST_FOLDERS = 30

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a folder or glob with the schema of ``table``, oldest first."""
    reader = configure(spark).readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if none is given.

    Unless the session configures a state store, RocksDB is used so state need not fit in memory.
    """
    writer = writer.option("checkpointLocation", f"{store.root}/_streams/{name}")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = store.spark.conf
    if conf.get(_STATE_STORE_PROVIDER_SETTING, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_SETTING)


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df)

    return df.writeStream.outputMode("update").foreachBatch(write_batch)


def compact_small_folders(store: Store, *tables: str) -> None:
    """Compact tables that have accumulated more than ``MOST_FOLDERS`` per-batch folders."""
    with store.change() as txn:
        for table in tables:
            if len(txn.folders.get(table, [])) > MOST_FOLDERS:
                txn.merge_newest(table)
