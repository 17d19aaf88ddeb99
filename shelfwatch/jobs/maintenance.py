"""Deletes and compaction. Each operation rewrites its tables in a single commit."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelfwatch.functions.fingerprints import with_data_hash
from shelfwatch.jobs.counts import row_counts
from shelfwatch.operators.joins import with_match_flag
from shelfwatch.quality.duplicates import surplus_copies
from shelfwatch.runtime import run_in_parallel, materialize
from shelfwatch.sources.files import HadoopPath
from shelfwatch.sources.schemas import (
    PRIMARY_KEYS,
    REVIEW_PAGE_KEY,
    SNAPSHOT_KEY,
    STORE_SCHEMAS,
)
from shelfwatch.sources.store import Store, Version

# Sort orders that let common lookups skip most of a table using Parquet statistics.
_CLUSTERING = {
    "listing_api": ["source_name", "product_id"],
    "product_api": ["product_id", "created_at", "id"],
    "review_api": ["product_id", "pages", "id"],
    "call_outcomes": ["call_id"],
    "applied_session_calls": ["call_id"],
    "judged_state_calls": ["call_id"],
    "counted_fetches": ["fetch_id"],
}


def delete_duplicates(store: Store) -> DataFrame:
    """Deduplicate home documents, snapshots and review pages, keeping the earliest; return counts.

    Snapshot deletes cascade to reviews, and only the remaining reviews are deduplicated. The ids
    to delete are materialized first: if there are few, the large tables are not shuffled.
    """
    with store.change() as change:
        home, snapshots, reviews = map(
            change.read, ("home_api", "product_api", "review_api")
        )

        def find_duplicate_home_ids() -> DataFrame:
            hashes = materialize(
                with_data_hash(home).select("home_id", "data_hash", "created_at")
            )
            return materialize(
                surplus_copies(hashes, ["data_hash"], "home_id").select("home_id")
            )

        home_ids, snapshot_ids = run_in_parallel(
            store.spark,
            find_duplicate_home_ids,
            lambda: materialize(
                surplus_copies(snapshots, SNAPSHOT_KEY, "id").select("id")
            ),
        )
        flagged_reviews = with_match_flag(
            reviews, snapshot_ids.toDF("product_snapshot_id"), "cascades"
        )
        remaining_reviews = flagged_reviews.filter(~col("cascades"))
        review_ids = materialize(
            surplus_copies(remaining_reviews, REVIEW_PAGE_KEY, "id").select("id")
        )
        deduplicated = {
            "home_api": home.join(home_ids, "home_id", "left_anti"),
            "product_api": snapshots.join(snapshot_ids, "id", "left_anti"),
            "review_api": remaining_reviews.join(review_ids, "id", "left_anti"),
        }
        change.replace_all(deduplicated)
    return row_counts(
        deleted_count={
            "home_api": home_ids,
            "product_api": snapshot_ids,
            "review_api": review_ids,
        },
        cascaded_count={"review_api": flagged_reviews.filter("cascades")},
        kept_count={table: change.read(table) for table in deduplicated},
    )


def delete_sessions(store: Store, condition: Column) -> DataFrame:
    """Delete the sessions matching ``condition``, cascading to all dependent rows.

    Returns every deleted row with its ``cause``: requested, session or snapshot.
    """
    with store.change() as change:
        flagged_tables = _with_deletion_causes(change, condition)
        change.replace_all(
            {table: df.filter("cause is null") for table, df in flagged_tables.items()}
        )
    deleted = [
        df.filter("cause is not null").selectExpr(
            f"'{table}' as table_name",
            f"string({PRIMARY_KEYS[table]}) as row_id",
            "cause",
        )
        for table, df in flagged_tables.items()
    ]
    return reduce(DataFrame.union, deleted)


def _with_deletion_causes(version: Version, condition: Column) -> dict[str, DataFrame]:
    """Return the five tables with each row's deletion ``cause``, or null if it is retained."""
    sessions = version.read("crawl_sessions").withColumn(
        "cause", when(condition, "requested")
    )
    session_ids = sessions.filter("cause is not null").select("session_id")
    flagged_tables = {"crawl_sessions": sessions}
    for table in ("home_api", "listing_api", "product_api", "review_api"):
        df = with_match_flag(version.read(table), session_ids, "loses_session")
        flagged_tables[table] = df.withColumn(
            "cause", when(col("loses_session"), "session")
        )

    snapshot_ids = (
        flagged_tables["product_api"]
        .filter("loses_session")
        .selectExpr("id as product_snapshot_id")
    )
    reviews = with_match_flag(
        flagged_tables["review_api"], materialize(snapshot_ids), "loses_snapshot"
    )
    cause = coalesce("cause", when(col("loses_snapshot"), "snapshot"))
    return flagged_tables | {"review_api": reviews.withColumn("cause", cause)}


def compact(store: Store, tables: Iterable[str] | None = None) -> None:
    """Compact each table into one folder. Defaults to all tables that span multiple folders."""
    with store.change() as change:
        fragmented = [
            table for table, folders in change.folders.items() if len(folders) > 1
        ]
        for table in fragmented if tables is None else tables:
            df, sort_columns = change.read(table), _CLUSTERING.get(table)
            change.replace(
                table,
                df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance"),
            )


def unused_folders(store: Store) -> list[str]:
    """List folders unreferenced by the current version: superseded, or left by an interrupted job.

    They can be removed once no job is running and no reader is using an earlier version.
    """
    referenced = {
        folder for folders in store.current().folders.values() for folder in folders
    }
    return [
        f"{store.root}/{table}/{name}"
        for table in STORE_SCHEMAS
        for name in HadoopPath(store.spark, f"{store.root}/{table}").names()
        if f"{table}/{name}" not in referenced
    ]
