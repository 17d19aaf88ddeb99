"""Streaming ingestion and deduplication of store calls."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.calendar import epoch_microseconds
from shelfwatch.ingest.calls import apply_calls
from shelfwatch.ingest.validation import accepted_states
from shelfwatch.runtime import staged
from shelfwatch.sources.schemas import PRIMARY_KEYS, SNAPSHOT_KEY
from shelfwatch.sources.store import Store
from shelfwatch.streaming.clock import EventTimeClock
from shelfwatch.streaming.landing import for_each_batch, compact_small_folders, start

_CLOCK = EventTimeClock("passed_calls_clock")
_NUM_SALT_BUCKETS = 64


def ingest_calls(
    store: Store,
    calls: DataFrame,
    kinds: Collection[str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of calls using the same rules as batch ingestion.

    Calls are deduplicated against the store, so the query is stateless and never drops late data.
    """
    if kinds is not None:
        calls = calls.filter(col("kind").isin(*kinds))

    def process_batch(batch_df: DataFrame) -> None:
        apply_calls(store, batch_df, kinds)
        compact_small_folders(store, *PRIMARY_KEYS, "call_outcomes", "rejected_calls")

    query_name = "-".join(["calls", *sorted(kinds or [])])
    return start(for_each_batch(calls, process_batch), store, query_name, every)


def drop_repeated_states(
    store: Store,
    calls: DataFrame,
    retention: str = "24 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Append product calls to ``passed_calls``, deduplicated by snapshot key within ``retention``.

    Keys expire as the watermark advances, so state stays bounded and stored snapshots are never
    read. The trade-off is that a duplicate can pass once its key has expired. Calls that are late
    by ``retention`` or more cannot be deduplicated and are written to ``late_calls``.
    """
    states_df = accepted_states(calls, store.read("crawl_sessions")).filter(
        "price is not null and bought is not null"
    )
    # Deduplicate on a salted key first to spread hot keys across tasks, then on the key alone.
    deduplicated_df = (
        states_df.withColumn(
            "event_time", timestamp_micros(epoch_microseconds("sent_at"))
        )
        .withWatermark("event_time", retention)
        .withColumn("salt", pmod(xxhash64("call_id"), lit(_NUM_SALT_BUCKETS)))
        .dropDuplicatesWithinWatermark([*SNAPSHOT_KEY, "salt"])
        .dropDuplicatesWithinWatermark(SNAPSHOT_KEY)
        .drop("salt", "event_time")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df, store.change() as txn:
            if _CLOCK.has_handled(txn, batch_id):
                return
            passed_df = txn.append("passed_calls", staged_df.filter("has_passed"))
            is_late = col("sent_at") + lit(retention).cast("interval") <= _CLOCK.time(
                txn
            )
            late_df = staged_df.filter(is_late).join(passed_df, "call_id", "left_anti")
            txn.append("late_calls", late_df.distinct())
            _CLOCK.advance(txn, staged_df.select("sent_at"), batch_id)
        compact_small_folders(store, "passed_calls", "late_calls")

    # The watermark drops late rows silently, so union in an unwatermarked copy to capture them.
    combined_df = deduplicated_df.withColumn("has_passed", lit(True)).unionByName(
        states_df.withColumn("has_passed", lit(False))
    )
    return start(
        combined_df.writeStream.foreachBatch(write_batch),
        store,
        "repeated-states",
        every,
    )
