"""Tests for the store's state after ID renumbering and listing repair."""

import json

import pytest

from shelfwatch.jobs.curation import curate_snapshots
from shelfwatch.jobs.listing_repair import repair_listings
from shelfwatch.jobs.renumbering import MAPPING_TABLE, SERIAL_TABLES, renumber_store
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.store import Transaction, create_dry_run_store
from tests.helpers import at, make_df, collect_tuples


def populate_store(spark, store, **tables):
    with store.change() as txn:
        for table, rows in tables.items():
            txn.append(table, make_df(spark, table, rows))


def test_renumbering_changes_only_ids_and_is_idempotent(spark, awkward_dir):
    store = create_dry_run_store(spark, awkward_dir, SERIAL_TABLES)
    curate_snapshots(store, store)
    before = store.current()
    id_mapping = collect_tuples(renumber_store(store))
    for table in SERIAL_TABLES:
        old_rows, new_rows = (
            collect_tuples(source.read(table).drop("product_snapshot_id"))
            for source in (before, store)
        )
        assert new_rows == [
            (new_id, *row[1:]) for new_id, row in enumerate(old_rows, 1)
        ]
    after = store.current()
    assert all(
        old_id == new_id for _, old_id, new_id in renumber_store(store).collect()
    )
    assert store.current().number == after.number == before.number + 1
    assert collect_tuples(store.read(MAPPING_TABLE)) == [
        (*row, after.number) for row in id_mapping
    ]
    assert curate_snapshots(store, store).isEmpty()


def test_renumbering_remaps_foreign_keys_without_linking_orphans(spark, store):
    old_ids = [-(2**63), 0, 5, 2**63 - 1]
    foreign_keys = [*old_ids, 2]
    populate_store(
        spark,
        store,
        product_api=[
            dict(id=old_id, created_at=at(-i)) for i, old_id in enumerate(old_ids)
        ],
        review_api=[
            dict(id=10 * i, product_snapshot_id=key)
            for i, key in enumerate(foreign_keys)
        ],
    )
    renumber_store(store)
    actual = collect_tuples(store.read("review_api"), "id", "product_snapshot_id")
    assert actual == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 0)]


def test_orphan_foreign_key_is_reset_even_if_no_id_changes(spark, store):
    populate_store(
        spark,
        store,
        product_api=[dict(id=1)],
        review_api=[dict(id=1, product_snapshot_id=2)],
    )
    folders_before = store.current().folders
    renumber_store(store)
    assert collect_tuples(store.read("review_api"), "product_snapshot_id") == [(0,)]
    assert store.current().folders["product_api"] == folders_before["product_api"]


def test_inserts_continue_id_sequence_after_renumbering(spark, store):
    populate_store(spark, store, product_api=[dict(id=10**12), dict(id=7)])
    with store.change() as txn:
        txn.highest_id("product_api")
        txn.append("home_api", spark.range(1).toDF("home_id"))
    renumber_store(store)
    batch_df = spark.range(3000, numPartitions=12).selectExpr(
        "id as call_id", "string(id) product_id"
    )
    with store.change() as txn:
        new_df = txn.new_rows("product_api", batch_df, ["product_id"], ["call_id"])
        txn.append("product_api", new_df)
    assert collect_tuples(store.read("product_api"), "id") == [
        (row_id,) for row_id in range(1, 3003)
    ]


def test_interrupted_renumbering_leaves_tables_unchanged(spark, store, monkeypatch):
    populate_store(
        spark, store, **{table: [{PRIMARY_KEYS[table]: 9}] for table in SERIAL_TABLES}
    )

    def interrupt_append(txn, table, rows):
        assert table == MAPPING_TABLE and txn.read("home_api").first()[0] == 1
        raise KeyboardInterrupt

    monkeypatch.setattr(Transaction, "append", interrupt_append)
    with pytest.raises(KeyboardInterrupt):
        renumber_store(store)
    assert [store.read(table).first()[0] for table in SERIAL_TABLES] == [9, 9, 9, 9]


def test_listing_repair_uses_latest_product_card_and_is_idempotent(spark, store):
    def make_page(fetch_id, hours, *cards):
        card_template = "<div class=product-inner data-proid={}><h3 class=titleproduct><a href={}>New</a>"
        html = "</div>".join(card_template.format(*card) for card in cards)
        return (fetch_id, 1, "site_a", "Lumi", 1, 200, html, at(hours))

    def make_listing(listing_id, product_id, data, source_name="site_a", hours=0):
        return (
            listing_id,
            "s",
            source_name,
            product_id,
            "brand",
            at(hours),
            "/column",
            data,
        )

    populate_store(
        spark,
        store,
        listing_api=[
            make_listing(1, "1", None),
            make_listing(2, "1", '{"url": "/old"}'),
            make_listing(3, "1", '{"url": "/last"}'),
            make_listing(4, "1", '{"url": "/old"}', source_name="site_b"),
            make_listing(5, "1", '{"url": "/old"}', hours=3),
            make_listing(6, "01", '{"url": 5}'),
            make_listing(7, "2", '{"url": 5}', hours=1),
        ],
    )
    latest_page = make_page(1, 2, (1, "/first"), ("01", "/last"))
    pages_df = make_df(
        spark,
        "listing_pages",
        [latest_page, latest_page, make_page(2, 1, (1, "/older"), (2, "/2"))],
    )
    rows_before = collect_tuples(store.read("listing_api").drop("product_url", "data"))
    outcomes = ["filled", "moved", "kept", "unseen", "unseen", "unseen", "filled"]
    fetch_ids = [1, 1, 1, None, None, None, 2]
    assert collect_tuples(repair_listings(store, pages_df)) == list(
        zip(range(1, 8), outcomes, fetch_ids)
    )

    listings_df = store.read("listing_api")
    assert collect_tuples(listings_df.drop("product_url", "data")) == rows_before
    _, urls, documents = zip(
        *collect_tuples(listings_df, "listing_id", "product_url", "data")
    )
    assert urls == ("/last", "/last", *4 * ["/column"], "/2")
    repaired_doc = dict(id=1, sku=None, name="New", url="/last", brand={"name": "Lumi"})
    assert list(map(json.loads, documents[:3])) == [
        repaired_doc,
        repaired_doc,
        {"url": "/last"},
    ]

    version = store.current().number
    assert (
        repair_listings(store, pages_df)
        .filter("outcome in ('filled', 'moved')")
        .isEmpty()
    )
    assert store.current().number == version
