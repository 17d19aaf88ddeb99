"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import os
import shutil
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import shelfwatch.streaming
from shelfwatch.sources.layout import BUCKET_BYTES_SETTING
from shelfwatch.sources.schemas import PRIMARY_KEYS, SNAPSHOT_KEY
from shelfwatch.sources.store import Store
from shelfwatch.sources.tables import table_path
from shelfwatch.streaming import ingest, monitoring, prices
from shelfwatch.streaming.landing import compact_small_folders, read_landing
from shelfwatch.streaming.upserts import KeyedTable
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    load_tables,
    run_sql,
    collect_tuples,
)
from tests.plain import extraction as plain_extraction
from tests.plain import ingest as plain_ingest


class StreamingHarness:
    """Write files to landing directories one at a time and run a streaming job over them."""

    def __init__(self, store, landing_dir, job, *tables):
        self.store = store
        self.folder = landing_dir
        self.job = job
        self.tables = tables
        self.files = 0

    def deliver(self, table, rows):
        self.files += 1
        path = self.folder / table / f"{self.files}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), path)
        os.utime(path, (self.files, self.files))

    def catch_up(self):
        streams = [
            read_landing(self.store.spark, str(self.folder / table), table, 1)
            for table in self.tables
        ]
        query = self.job(self.store, *streams)
        query.awaitTermination()
        return query

    def lose_last_acknowledgement(self):
        """Simulate a crash by switching to a store copy without Spark's last checkpoint commit."""
        last_commit = max(
            Path(self.store.root).glob("_streams/*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        copy_root = shutil.copytree(
            self.store.root,
            self.folder / "after-crash",
            ignore=lambda directory, _: (
                [last_commit.name, f".{last_commit.name}.crc"]
                if Path(directory) == last_commit.parent
                else []
            ),
        )
        self.store = Store(self.store.spark, str(copy_root))

    def run_with_a_crash(self, data_dir, redeliver=False):
        """Stream each table in three batches, crashing after the second, and return the store."""
        for batch_idx in range(3):
            for table in self.tables:
                rows = sorted(
                    load_tables(data_dir)[table],
                    key=lambda row: next(iter(row.values())),
                )
                start = len(rows) * batch_idx // 3
                end = len(rows) * (batch_idx + 1) // 3
                self.deliver(
                    table, rows[start:end] + (rows[:start:5] if redeliver else [])
                )
            if batch_idx == 1:
                self.catch_up()
                self.lose_last_acknowledgement()
        assert len(self.catch_up().recentProgress) == 2
        return self.store


def run_reference_sql(data_dir, name):
    return run_sql(
        data_dir,
        (
            Path(shelfwatch.streaming.__file__).parent / "sql" / f"{name}.sql"
        ).read_text(),
    )


@pytest.fixture
def linked(store, awkward_dir):
    with store.change() as txn:
        for table in PRIMARY_KEYS:
            txn.link(table, table_path(awkward_dir, table))
    return store


def test_call_ingestion_matches_batch(linked, tmp_path, awkward_dir):
    start_version = linked.current()
    tables = load_tables(awkward_dir)
    store = StreamingHarness(
        linked, tmp_path, ingest.ingest_calls, "store_calls"
    ).run_with_a_crash(awkward_dir, redeliver=True)
    for table, columns, reference_fn in [
        ("home_api", ["data"], plain_ingest.stream_home_ingest),
        (
            "listing_api",
            ["product_id", "brand_id", "product_url"],
            plain_ingest.stream_listing_ingest,
        ),
        ("product_api", [*SNAPSHOT_KEY, "data"], plain_ingest.stream_snapshot_ingest),
        (
            "review_api",
            ["product_id", "pages", "data"],
            plain_ingest.review_page_insert,
        ),
        ("rejected_calls", ["reason"], plain_ingest.call_validation),
    ]:
        assert_same_rows(
            store.read(table, since=start_version).select("call_id", *columns),
            reference_fn(tables),
        )


@pytest.mark.parametrize("fold_after", [1, 24])
def test_price_alerts_match_batch(
    store, tmp_path, sample_dir, setting, monkeypatch, fold_after
):
    setting(BUCKET_BYTES_SETTING, 4000)
    monkeypatch.setattr(
        prices, "LAST_PRICES", replace(prices.LAST_PRICES, fold_after=fold_after)
    )
    store = StreamingHarness(
        store, tmp_path, prices.watch_prices, "product_api"
    ).run_with_a_crash(sample_dir)
    assert_same_rows(
        store.read("price_alerts"),
        run_reference_sql(sample_dir, "stream_price_changes"),
    )


def test_page_prices_match_batch(store, tmp_path, awkward_dir):
    store = StreamingHarness(
        store, tmp_path, prices.follow_page_prices, "product_pages"
    ).run_with_a_crash(awkward_dir, redeliver=True)
    assert_same_rows(
        prices.PAGE_PRICES.read(store),
        plain_extraction.stream_page_prices(load_tables(awkward_dir)),
    )
    unparsed_count = sum(
        day["unparsed"]
        for day in plain_extraction.page_parse_outcomes(load_tables(awkward_dir))
    )
    assert store.read("rejected_pages").count() == unparsed_count


def test_session_counters_match_batch(store, tmp_path, awkward_dir):
    store = StreamingHarness(
        store, tmp_path, monitoring.count_session_rows, "listing_api", "product_api"
    ).run_with_a_crash(awkward_dir)
    assert_same_rows(
        monitoring.SESSION_COUNTERS.read(store),
        run_reference_sql(awkward_dir, "stream_session_totals"),
    )


def test_fetch_health_matches_batch(store, tmp_path, awkward_dir):
    store = StreamingHarness(
        store, tmp_path, monitoring.watch_fetch_health, "product_pages"
    ).run_with_a_crash(awkward_dir, redeliver=True)
    assert_same_rows(
        monitoring.FETCH_HEALTH.read(store),
        run_reference_sql(awkward_dir, "stream_fetch_health"),
    )


def test_overdue_sessions_match_batch(store, tmp_path, awkward_dir):
    store = StreamingHarness(
        store, tmp_path, monitoring.watch_overdue_sessions, "session_calls"
    ).run_with_a_crash(awkward_dir, redeliver=True)
    assert_same_rows(
        store.read("overdue_sessions"),
        run_reference_sql(awkward_dir, "stream_overdue_sessions"),
    )


def test_late_completion_retracts_overdue_session(store, tmp_path):
    harness = StreamingHarness(
        store, tmp_path, monitoring.watch_overdue_sessions, "session_calls"
    )
    harness.deliver(
        "session_calls",
        [
            (1, "create", "a", "site_a", None, at(0)),
            (2, "create", "b", "site_a", None, at(4)),
        ],
    )
    harness.catch_up()
    assert collect_tuples(store.read("overdue_sessions"), "session_id") == [("a",)]
    harness.deliver("session_calls", [(3, "complete", "a", None, None, at(3))])
    harness.catch_up()
    assert store.read("overdue_sessions").isEmpty()


def test_deduplicates_within_24_hours_and_evicts_state(linked, tmp_path, awkward_dir):
    tables = load_tables(awkward_dir)
    calls = sorted(tables["store_calls"], key=lambda call: call["sent_at"])
    harness = StreamingHarness(
        linked, tmp_path, ingest.drop_repeated_states, "store_calls"
    )
    for batch_idx in range(4):
        harness.deliver(
            "store_calls",
            calls[len(calls) * batch_idx // 4 : len(calls) * (batch_idx + 1) // 4],
        )
        if batch_idx % 2:
            query = harness.catch_up()

    event_times_by_key = defaultdict(list)
    for *key, sent_at in collect_tuples(
        linked.read("passed_calls"), *SNAPSHOT_KEY, "sent_at"
    ):
        event_times_by_key[tuple(key)].append(sent_at)
    input_keys = {
        tuple(call[name] for name in SNAPSHOT_KEY)
        for call in plain_ingest.accepted_states(tables)
    }
    assert set(event_times_by_key) == {key for key in input_keys if None not in key}
    assert all(
        later - earlier >= timedelta(hours=24)
        for event_times in event_times_by_key.values()
        for earlier, later in pairwise(event_times)
    )
    assert all(
        state.numRowsTotal < len(event_times_by_key) / 4
        for state in query.lastProgress.stateOperators
    )


def test_deduplication_routes_late_events_to_late_calls(linked, tmp_path, awkward_dir):
    harness = StreamingHarness(
        linked, tmp_path, ingest.drop_repeated_states, "store_calls"
    )
    store = harness.run_with_a_crash(awkward_dir)
    deduped_df = store.read("passed_calls")
    late_df = store.read("late_calls")
    accepted_calls = plain_ingest.accepted_states(load_tables(awkward_dir))
    input_keys = {tuple(call[name] for name in SNAPSHOT_KEY) for call in accepted_calls}
    output_keys = set(collect_tuples(deduped_df.union(late_df), *SNAPSHOT_KEY))
    assert output_keys == {key for key in input_keys if None not in key}
    assert set(collect_tuples(late_df, *SNAPSHOT_KEY)) - set(
        collect_tuples(deduped_df, *SNAPSHOT_KEY)
    )
    assert deduped_df.count() == deduped_df.distinct().count()


def test_open_sessions_become_overdue_without_stateful_operators(store, tmp_path):
    harness = StreamingHarness(
        store, tmp_path, monitoring.watch_overdue_sessions, "session_calls"
    )
    create_calls = [
        (i, "create", session_id, "site_a", None, at(0))
        for i, session_id in enumerate("ab")
    ]
    harness.deliver(
        "session_calls", [*create_calls, (2, "complete", "b", None, None, at(1))]
    )
    assert not harness.catch_up().lastProgress.stateOperators
    assert collect_tuples(store.read("open_sessions"), "session_id") == [("a",)]
    harness.deliver("session_calls", [(3, "create", "c", "site_a", None, at(4))])
    harness.catch_up()
    assert collect_tuples(store.read("open_sessions"), "session_id") == [("c",)]
    assert collect_tuples(store.read("overdue_sessions"), "session_id") == [("a",)]


def test_compaction_merges_only_small_folders(spark, store, monkeypatch):
    monkeypatch.setattr("shelfwatch.streaming.landing.MOST_FOLDERS", 3)
    for row_count in (100_000, 1, 2, 3):
        compact_small_folders(store, "product_api")
        with store.change() as txn:
            txn.append("product_api", spark.range(row_count, numPartitions=1))
    large_folder, *small_folders = store.current().folders["product_api"]
    compact_small_folders(store, "product_api")
    assert len(small_folders) == 3 and store.current().folders["product_api"][:-1] == [
        large_folder
    ]
    assert store.read("product_api").count() == 100_006


def test_compaction_removes_superseded_rows(spark, store):
    table = KeyedTable(
        "session_counters", ("session_id",), ("total_products",), fold_after=2
    )
    for total in (1, 3, 2):
        table.publish(
            store, spark.sql(f"select 's' as session_id, {total} as total_products")
        )
    assert collect_tuples(store.read(table.name), "total_products") == [(3,)]
