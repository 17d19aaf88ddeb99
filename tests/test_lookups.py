"""Test that key lookups return all matches with a scan cost roughly independent of store size."""

import re
from decimal import Decimal
from functools import partial

import pytest

from shelfwatch.jobs.lookup import look_up_products
from shelfwatch.jobs.refresh import refresh_reviews
from shelfwatch.runtime import MAX_PUSHDOWN_KEYS, estimate_size_bytes, materialize
from shelfwatch.sources.layout import BUCKET_BYTES_SETTING, PAGE_ROWS, bucket_count
from shelfwatch.sources.store import Store, Version, create_dry_run_store
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.prices import LAST_PRICES
from shelfwatch.views import register_views
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    load_tables,
    count_plan_node_rows,
    collect_tuples,
)
from tests.plain.upkeep import reference_product_lookup

TABLES = ["product_api", "listing_api", "review_api"]


def make_batch_df(spark, keys):
    return make_df(spark, "call_id bigint, product_id string", enumerate(keys))


@pytest.fixture
def grown(spark, tmp_path, setting):
    """Return a factory for stores with `buckets` buckets per table and five rows per product."""

    def make_store(num_products, *tables, buckets=2):
        df = materialize(
            spark.range(5 * num_products).selectExpr(
                "id",
                "id as listing_id",
                f"string(id % {num_products}) as product_id",
                "id as price",
                "timestamp_ntz '2025-01-06' as created_at",
            )
        )
        setting(BUCKET_BYTES_SETTING, 2 * estimate_size_bytes(df) // buckets)
        store = Store(spark, str(tmp_path / str(num_products)))
        with store.change() as txn:
            txn.replace_all(dict.fromkeys(tables, df))
        assert bucket_count(txn.folders[tables[0]][0]) == buckets
        return store

    return make_store


@pytest.mark.parametrize("products", [20_000, 200_000])
def test_batch_lookup_scans_at_most_one_page_per_key_and_bucket(
    spark, grown, setting, capsys, products
):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    keys = [str(number) for number in range(7, 20_000, 1700)]
    with grown(products, "product_api").change() as txn:
        batch = make_batch_df(spark, [*keys, "new"])
        stored = txn.read_for("product_api", batch)
        new_rows = txn.new_rows("product_api", batch, ["product_id"], ["call_id"])
    assert 0 < sum(count_plan_node_rows(stored)) <= 2 * len(keys) * PAGE_ROWS
    assert collect_tuples(stored, "product_id") == sorted(5 * [(key,) for key in keys])
    new_rows.explain()
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(product_id, \[10207,", capsys.readouterr().out
    )
    assert collect_tuples(new_rows, "product_id", "id") == [("new", 5 * products)]


def test_large_key_sets_are_split_into_scans_by_bucket(spark, grown):
    store = grown(300_000, "product_api", buckets=8)
    keys = [f"{prefix}{suffix:03}" for prefix in (100, 299) for suffix in range(1000)]
    stored = store.current().read_for("product_api", make_batch_df(spark, keys))
    scan_row_counts = count_plan_node_rows(stored)
    assert len(scan_row_counts) >= 4 and sum(scan_row_counts) <= 8 * 12 * PAGE_ROWS
    assert collect_tuples(stored, "product_id") == sorted(5 * [(key,) for key in keys])


def test_bloom_filters_skip_appended_files_without_matching_keys(spark, store):
    with store.change() as txn:
        even_ids = spark.range(80_000, numPartitions=8).selectExpr(
            "string(2 * id) as product_id"
        )
        txn.append("listing_api", even_ids.repartition(8))
    read_listings = partial(store.current().read_for, "listing_api")
    assert count_plan_node_rows(
        read_listings(make_batch_df(spark, map(str, range(1, 160_000, 2000))))
    ) == [0]
    assert (
        0
        < sum(count_plan_node_rows(read_listings(make_batch_df(spark, ["5000"]))))
        <= PAGE_ROWS
    )


@pytest.mark.parametrize("bucket_bytes", [1, 2**40])
@pytest.mark.parametrize("count", [0, 1, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1])
def test_lookup_finds_all_keys_regardless_of_pushdown_limit(
    spark, store, setting, bucket_bytes, count
):
    df = materialize(spark.range(1200).selectExpr("string(id) as product_id"))
    setting(BUCKET_BYTES_SETTING, max(bucket_bytes, estimate_size_bytes(df) // 8))
    with store.change() as txn:
        txn.replace("product_api", df)
    batch = make_batch_df(spark, [*map(str, range(count)), None])
    matched = txn.read_for("product_api", batch).join(batch, "product_id", "left_semi")
    assert matched.count() == count


@pytest.mark.parametrize(
    "key", ["''", r"'it\'s \\ ${a} %é '", "string(x'ff41')", "repeat('long', 1000)"]
)
def test_lookup_handles_edge_case_keys(spark, store, key):
    batch = spark.range(1).selectExpr(f"{key} as product_id")
    with store.change() as txn:
        txn.append("product_api", batch)
    assert txn.read_for("product_api", batch).count() == 1


def test_null_key_lookup_scans_one_bucket(spark, store, setting):
    df = materialize(
        spark.range(999).selectExpr("if(id < 3, null, md5(string(id))) data_hash")
    )
    setting(BUCKET_BYTES_SETTING, estimate_size_bytes(df) // 32)
    with store.change() as txn:
        txn.replace("home_api", df)
    null_key_rows = txn.read_unkeyed("home_api")
    assert (null_key_rows.count(), len(null_key_rows.inputFiles())) == (3, 1)


def test_last_price_lookup_reads_only_batch_keys(spark, grown):
    store = grown(100_000, LAST_PRICES.name)
    newer_snapshot = dict(product_id="7", id=0, price=Decimal(9), created_at=at(100))
    LAST_PRICES.publish(store, make_df(spark, "product_api", [newer_snapshot]))
    last_prices = LAST_PRICES.read_for(
        store.current(), make_batch_df(spark, ["7", "8", "8", "new"])
    )
    assert 0 < sum(count_plan_node_rows(last_prices)) <= 2 * 2 * PAGE_ROWS + 1
    assert collect_tuples(last_prices, "product_id", "price") == [
        ("7", 9),
        ("8", 400_008),
    ]


def test_python_and_sql_lookup_scans_stay_bounded_as_store_grows(
    spark, grown, setting, capsys
):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    for num_products in (5_000, 100_000):
        store = grown(num_products, *TABLES)
        register_views(store)
        sql_history = spark.sql("select * from product_price_history('42')")
        for history in (look_up_products(store, ["42"]), sql_history):
            assert 0 < max(count_plan_node_rows(history)) <= 2 * PAGE_ROWS
            assert collect_tuples(history, "price_change") == [
                (None,),
                *4 * [(num_products,)],
            ]
        sql_history.explain()
        assert re.search(
            r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", capsys.readouterr().out
        )


def test_review_refresh_avoids_full_table_scans(spark, store, awkward_dir, monkeypatch):
    responses = read_table(spark, awkward_dir, "review_responses")
    expected = refresh_reviews(
        create_dry_run_store(spark, awkward_dir, TABLES), responses
    ).drop("session_id")
    with store.change() as txn:
        txn.replace_all(
            {table: read_table(spark, awkward_dir, table) for table in TABLES}
        )
    original_read = Version.read
    fully_scanned_tables = set()

    def spy_read(version, table, since=None):
        fully_scanned_tables.add(table)
        return original_read(version, table, since)

    monkeypatch.setattr(Version, "read", spy_read)
    assert (
        collect_tuples(refresh_reviews(store, responses).drop("session_id"))
        == collect_tuples(expected)
        != []
    )
    assert fully_scanned_tables.isdisjoint(TABLES)


def test_lookups_include_appended_rows_and_are_read_only(spark, store, awkward_dir):
    tables = load_tables(awkward_dir)
    product_ids = [row["product_id"] for table in TABLES for row in tables[table]] + [
        " 1",
        "01",
    ]
    for write_mode, parity in (("replace", 0), ("append", 1)):
        with store.change() as txn:
            for table in TABLES:
                df = read_table(spark, awkward_dir, table)
                getattr(txn, write_mode)(table, df.filter(df[0] % 2 == parity))
    actual = look_up_products(store, product_ids)
    assert_same_rows(actual, reference_product_lookup(tables, product_ids))
    assert look_up_products(store, []).isEmpty()
    assert store.current().number == txn.number
