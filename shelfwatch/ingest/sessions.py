"""Crawl session lifecycle and per-session row counts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
)

from shelfwatch.functions.calendar import seconds_between, shop_day
from shelfwatch.ingest.validation import first_violated_rule, is_too_long
from shelfwatch.operators.joins import lookup_join, exclude_processed
from shelfwatch.runtime import run_in_parallel, staged
from shelfwatch.sources.quarantine import quarantine
from shelfwatch.sources.schemas import SESSION_STATUSES
from shelfwatch.sources.store import Transaction, Store

_COUNTED_TABLES = ["listing_api", "product_api"]


def duration_until(end: Column) -> Column:
    """Return the seconds elapsed between the session's start and ``end``."""
    return seconds_between(col("started_at"), end)


def with_totals(sessions: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add each session's duration and its row count in each of the given tables.

    ``tables`` must include ``listings`` and ``snapshots``, whose counts sum to ``total_products``.
    """
    tagged_rows = reduce(
        DataFrame.unionByName,
        [
            table.select("session_id", lit(name).alias("counter"))
            for name, table in tables.items()
        ],
    )
    counts = tagged_rows.groupBy("session_id").agg(
        *[count_if(col("counter") == name).alias(name) for name in tables]
    )
    return (
        sessions.join(counts, "session_id", "left")
        .fillna(0, list(tables))
        .withColumn("total_products", col("listings") + col("snapshots"))
        .withColumn("duration_s", duration_until(col("finished_at")))
    )


def aggregate_by_day(totals: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_totals`` by shop and session start day."""
    return totals.groupBy("source_name", shop_day("started_at").alias("crawl_day")).agg(
        count("*").alias("sessions"),
        count_if(col("status") == "failed").alias("failed_sessions"),
        count_if(col("finished_at").isNull()).alias("open_sessions"),
        *[
            F.sum(name).alias(name)
            for name in ("listings", "snapshots", "review_pages")
        ],
        F.max("duration_s").alias("longest_s"),
    )


def increment_session_totals(
    txn: Transaction, inserted: Mapping[str, DataFrame]
) -> None:
    """Increment ``total_products`` by the number of inserted listings and snapshots.

    This is a no-op for a linked export, which has no counters.
    """
    session_ids = [
        inserted[t].select("session_id") for t in _COUNTED_TABLES if t in inserted
    ]
    if not session_ids or txn.is_linked("crawl_sessions"):
        return
    counts = reduce(DataFrame.union, session_ids).groupBy("session_id").count()
    sessions = txn.read("crawl_sessions").join(counts, "session_id", "left")
    new_total = expr("total_products + coalesce(count, 0)")
    txn.replace("crawl_sessions", sessions.withColumn("total_products", new_total))


def build_new_sessions(create_calls: DataFrame) -> DataFrame:
    """Build running sessions from rows with ``session_id``, ``source_name`` and ``sent_at``."""
    return create_calls.selectExpr(
        "session_id",
        "source_name",
        "sent_at as started_at",
        "sent_at as created_at",
        "'running' as status",
        "0L as total_products",
    )


def closed(
    sessions: DataFrame, first_end: Column, last_end: Column, status: Column
) -> DataFrame:
    """Close sessions where the given columns are non-null. Only the first close sets duration."""
    return sessions.withColumns(
        {
            "duration_s": coalesce(
                "duration_s", duration_until(coalesce("finished_at", first_end))
            ),
            "finished_at": coalesce(last_end, "finished_at"),
            "status": coalesce(status, "status"),
        }
    )


def validate_session_calls(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Deduplicate and validate calls in call order, setting ``reason`` on rejected ones."""
    is_create = col("kind") == "create"
    is_complete = col("kind") == "complete"
    violations = {
        "unknown_kind": ~is_create & ~is_complete,
        "missing_field": is_create & col("source_name").isNull(),
        "too_long": is_create & is_too_long("source_name"),
        "bad_status": is_complete & ~col("status").isin(SESSION_STATUSES),
    }
    validated = calls.withColumn("reason", first_violated_rule(violations))

    # A session is either already stored or exists from its first valid create call onward.
    session_origins = (
        validated.filter(is_create & col("reason").isNull())
        .selectExpr("session_id", "call_id", "false as is_stored")
        .unionByName(
            sessions.selectExpr("session_id", "true as is_stored"),
            allowMissingColumns=True,
        )
        .groupBy("session_id")
        .agg(
            F.max("is_stored").alias("is_stored"), F.min("call_id").alias("created_by")
        )
    )
    exists = (col("is_stored") | (col("created_by") < col("call_id"))).eqNullSafe(True)
    conflicts = {
        "session_exists": is_create & exists,
        "unknown_session": is_complete & ~exists,
    }
    return lookup_join(
        validated.distinct(), session_origins, ["session_id"], "left"
    ).select(
        *calls.columns,
        coalesce("reason", first_violated_rule(conflicts)).alias("reason"),
    )


def apply_session_calls(store: Store, calls: DataFrame) -> DataFrame:
    """Apply create and complete calls, quarantine rejected calls, and return all sessions.

    Calls processed by an earlier run are skipped.
    """
    with store.change() as txn:
        existing_sessions = txn.read("crawl_sessions")
        pending = exclude_processed(calls, txn.read("applied_session_calls"), "call_id")
        with staged(validate_session_calls(pending, existing_sessions)) as validated:
            accepted = validated.filter("reason is null")
            completions = (
                accepted.filter("kind = 'complete'")
                .groupBy("session_id")
                .agg(
                    min_by("sent_at", "call_id").alias("first_end"),
                    max_by("sent_at", "call_id").alias("last_end"),
                    max_by(coalesce("status", lit("completed")), "call_id").alias(
                        "last_status"
                    ),
                )
            )
            sessions = existing_sessions.unionByName(
                build_new_sessions(accepted.filter("kind = 'create'")),
                allowMissingColumns=True,
            )
            sessions = closed(
                sessions.join(completions, "session_id", "left"),
                col("first_end"),
                col("last_end"),
                col("last_status"),
            )
            updated_sessions, *_ = run_in_parallel(
                store.spark,
                partial(txn.replace, "crawl_sessions", sessions),
                partial(txn.append, "applied_session_calls", validated),
                partial(
                    quarantine,
                    txn,
                    "rejected_session_calls",
                    validated.filter("reason is not null"),
                ),
            )
    return updated_sessions
