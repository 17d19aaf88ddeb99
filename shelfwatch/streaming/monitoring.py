"""Streaming metrics and alerts for sessions and fetches. Late data is always counted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.calendar import hours, utc_hour
from shelfwatch.operators.joins import exclude_processed
from shelfwatch.runtime import staged
from shelfwatch.sources.store import Transaction, Store
from shelfwatch.sources.tables import is_successful_fetch
from shelfwatch.streaming.clock import EventTimeClock
from shelfwatch.streaming.landing import for_each_batch, compact_small_folders, start
from shelfwatch.streaming.upserts import KeyedTable

# These row counts only increase, so the row with the highest count is the latest for its key.
SESSION_COUNTERS = KeyedTable(
    "session_counters", keys=("session_id",), order=("total_products",)
)
FETCH_HEALTH = KeyedTable(
    "fetch_health", keys=("source_name", "hour_start"), order=("fetches",)
)

_CLOCK = EventTimeClock("overdue_sessions_clock")

_FETCH_COUNTS = {
    "fetches": "true",
    "failed": "not is_good",
    "blocked": "http_status in (403, 429)",
    "timeouts": "http_status is null",
}
_ALERT_CONDITION = "fetches >= 10 and failed * 5 > fetches"


def count_session_rows(
    store: Store, listings: DataFrame, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running listing and snapshot counts per session in ``SESSION_COUNTERS``."""
    events_df = listings.selectExpr(
        "session_id", "created_at", "true as is_listing"
    ).union(snapshots.selectExpr("session_id", "created_at", "false as is_listing"))
    counters_df = events_df.groupBy("session_id").agg(
        count_if("is_listing").alias("listings"),
        count_if(~col("is_listing")).alias("snapshots"),
        count("*").alias("total_products"),
        F.max("created_at").alias("last_row_at"),
    )
    writer = for_each_batch(counters_df, partial(SESSION_COUNTERS.publish, store))
    return start(writer, store, "session-counters", every)


def watch_fetch_health(
    store: Store, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly fetch counts per shop in ``FETCH_HEALTH`` and flag high failure rates.

    A fetch can be redelivered at any time, so deduplicating in the stream would need unbounded
    state. Processed IDs are instead written to a table in the same transaction as the counts.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with store.change() as txn:
            new_df = exclude_processed(
                batch_df, txn.read("counted_fetches"), "fetch_id"
            ).distinct()
            appended_df = txn.append("counted_fetches", new_df)
            FETCH_HEALTH.upsert(
                txn, _merge_hourly_counts(appended_df, FETCH_HEALTH.read(txn))
            )
        compact_small_folders(store, "counted_fetches")

    fetches_df = pages.select(
        "fetch_id",
        "source_name",
        utc_hour("fetched_at").alias("hour_start"),
        "http_status",
        is_successful_fetch().alias("is_good"),
    )
    return start(
        for_each_batch(fetches_df, process_batch), store, "fetch-health", every
    )


def _merge_hourly_counts(fetches_df: DataFrame, health_df: DataFrame) -> DataFrame:
    """Add new fetches to the existing hourly counts and return only the updated rows."""
    increments_df = fetches_df.groupBy(*FETCH_HEALTH.keys).agg(
        *[
            count_if(expr(cond)).alias(f"new_{name}")
            for name, cond in _FETCH_COUNTS.items()
        ]
    )
    totals = {name: expr(f"coalesce({name}, 0) + new_{name}") for name in _FETCH_COUNTS}
    updated_df = increments_df.join(
        health_df, list(FETCH_HEALTH.keys), "left"
    ).withColumns(totals)
    return updated_df.withColumn("alarm", expr(_ALERT_CONDITION))


def watch_overdue_sessions(
    store: Store, calls: DataFrame, sla_hours: int = 3, every: str | None = None
) -> StreamingQuery:
    """Track sessions not closed within ``sla_hours`` of event time in ``overdue_sessions``.

    The query is stateless and uses the latest call's timestamp as the current time. Each batch
    appends to ``session_times``, then re-evaluates only its own sessions and those still open.
    A late-arriving call can therefore clear a session's overdue status.
    """
    is_close_call = (
        "kind = 'complete' and (status is null or status in ('completed', 'failed'))"
    )
    times_df = calls.selectExpr(
        "session_id",
        "if(kind = 'create', sent_at, null) as started_at",
        f"if({is_close_call}, sent_at, null) as closed_at",
        "sent_at",
    )

    def process_batch(batch_df: DataFrame) -> None:
        with store.change() as txn:
            keys_df = txn.append("session_times", _earliest_times(batch_df)).select(
                "session_id"
            )
            _CLOCK.advance(txn, batch_df.select("sent_at"))
            _update_overdue_sessions(txn, keys_df, sla_hours)
        compact_small_folders(store, "session_times")

    return start(
        for_each_batch(times_df, process_batch), store, "overdue-sessions", every
    )


def _earliest_times(times_df: DataFrame) -> DataFrame:
    return times_df.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"), F.min("closed_at").alias("closed_at")
    )


def _update_overdue_sessions(
    txn: Transaction, keys_df: DataFrame, sla_hours: int
) -> None:
    def read_unchanged(table: str) -> DataFrame:
        return txn.read(table).join(keys_df, "session_id", "left_anti")

    times_df = txn.read_for("session_times", keys_df).join(
        keys_df, "session_id", "left_semi"
    )
    df = (
        _earliest_times(times_df)
        .filter("started_at is not null")
        .union(read_unchanged("open_sessions"))
    )
    end_time = coalesce("closed_at", _CLOCK.time(txn))
    with staged(
        df.withColumn("is_late", end_time > col("started_at") + hours(sla_hours))
    ) as df:
        overdue_df = df.filter("is_late").drop("is_late")
        txn.replace_all(
            {
                "overdue_sessions": read_unchanged("overdue_sessions").union(
                    overdue_df
                ),
                "open_sessions": df.filter("closed_at is null and not is_late"),
            }
        )
