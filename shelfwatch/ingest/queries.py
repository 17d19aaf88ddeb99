"""Dry runs of the ingestion logic on a temporary store seeded from a data directory's export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.documents import with_document
from shelfwatch.ingest import sessions, states
from shelfwatch.ingest.validation import (
    validate_calls,
    validate_snapshot_links,
    write_validated_calls,
)
from shelfwatch.runtime import create_scratch_folder
from shelfwatch.sources.publish import publish
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_for_parsing, read_table


def call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write calls that fail validation, each with the first rule it violates."""
    read = partial(read_table, spark, data_dir)
    validated = validate_calls(
        read_for_parsing(spark, data_dir, "store_calls"), read("crawl_sessions")
    )
    validated = validate_snapshot_links(validated, read("product_api"))
    rejected = write_validated_calls(
        validated, f"{create_scratch_folder(spark, 'calls')}/checked"
    )
    return rejected.select("call_id", "kind", "reason").distinct()


def snapshot_insert_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states inserted because they differ from the product's previous state."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "product_api"])
    inserted = states.append_changes(
        store, read_for_parsing(spark, data_dir, "store_calls")
    )
    return inserted.select(
        "call_id", "product_id", "price", "bought", "previous_price", "previous_bought"
    )


def current_catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product calls into the catalogue and return the result, one row per product."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "product_api"])
    return states.merge_into_catalogue(
        store, read_for_parsing(spark, data_dir, "store_calls")
    )


def session_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions after applying the workers' create and complete calls."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions"])
    updated = sessions.apply_session_calls(
        store, read_table(spark, data_dir, "session_calls")
    )
    return updated.select(
        "session_id", "source_name", "status", "started_at", "finished_at", "duration_s"
    )


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored row counts and duration of each crawl session."""
    return _read_sessions_with_totals(spark, data_dir).drop(
        "started_at", "finished_at", "created_at"
    )


def daily_crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, failed and open session counts and stored row counts per shop and day."""
    return sessions.aggregate_by_day(_read_sessions_with_totals(spark, data_dir))


def _read_sessions_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    read = partial(read_table, spark, data_dir)
    return sessions.with_totals(
        read("crawl_sessions"),
        listings=read("listing_api"),
        snapshots=read("product_api"),
        review_pages=read("review_api"),
    )
