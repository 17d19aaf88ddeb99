"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shelfwatch.estimates import queries
from shelfwatch.estimates.seen import write_bloom_filter
from shelfwatch.estimates.sketches import frequent_products
from shelfwatch.sources.schemas import SNAPSHOT_KEY
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.queries import stream_snapshot_dedup_bounded
from tests.helpers import load_tables, collect_tuples
from tests.plain.ingest import accepted_states
from tests.plain.values import get_field, parse_json


def count_non_null_keys(rows):
    return Counter(
        key
        for row in rows
        if None not in (key := tuple(row[name] for name in SNAPSHOT_KEY))
    )


def test_active_product_counts_within_error_bounds(spark, data_dir):
    ids_by_source_day = defaultdict(list)
    for row in load_tables(data_dir)["product_api"]:
        ids_by_source_day[
            row["source_name"], (row["created_at"] + timedelta(hours=7)).date()
        ].append(row["product_id"])
    actual = queries.approx_active_products(spark, data_dir).collect()
    assert {row[:2]: row.snapshots for row in actual} == {
        key: len(ids) for key, ids in ids_by_source_day.items()
    }
    for source, day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 28)):
            exact = len(
                {
                    product_id
                    for days_ago in range(window_days)
                    for product_id in ids_by_source_day.get(
                        (source, day - timedelta(days_ago)), []
                    )
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_price_quantiles_within_rank_error_bounds(spark, data_dir):
    prices_by_group = defaultdict(list)
    for row in load_tables(data_dir)["product_api"]:
        if row["price"] and row["price"] > 0:
            prices_by_group[
                row["source_name"],
                get_field(parse_json(row["data"]), "category_name", str, ""),
            ].append(row["price"])
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.snapshots for row in actual} == {
        group: len(prices) for group, prices in prices_by_group.items()
    }
    for source, category, count, *estimates in actual:
        prices = prices_by_group[source, category]
        assert estimates == sorted(estimates) and set(estimates) <= set(prices)
        for estimate, rank in zip(estimates, (0.1, 0.5, 0.9, 0.99)):
            assert (
                sum(price < estimate for price in prices) <= (rank + 0.005) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices) >= (rank - 0.005) * count - 1
            )


def assert_finds_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {row.product_id for row in actual}
    assert {
        key for key, count in exact_counts.items() if count > 0.001 * total
    } <= reported_ids
    assert all(exact_counts[key] >= 0.0005 * total for key in reported_ids)
    assert all(
        abs(row.snapshots - exact_counts[row.product_id]) <= 0.0005 * total
        for row in actual
    )
    assert all(row.total_snapshots == total for row in actual)


def test_busiest_products_finds_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        row["product_id"] for row in load_tables(data_dir)["product_api"]
    )
    assert_finds_heavy_hitters(
        queries.approx_busiest_products(spark, data_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "case when id % 3 = 0 then 0 when id % 3 = 1 then -int(sqrt(id) / 2) else id end"
    snapshots = spark.range(900_000).selectExpr(
        f"string({product_id_expr}) as product_id"
    )
    exact_counts = Counter(snapshots.toArrow()["product_id"].to_pylist())
    assert_finds_heavy_hitters(frequent_products(snapshots).collect(), exact_counts)


def test_seen_snapshots_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dir
):
    tables = load_tables(data_dir)
    incoming = count_non_null_keys(accepted_states(tables))
    stored = count_non_null_keys(tables["product_api"])
    actual = queries.approx_seen_snapshots(spark, data_dir).collect()
    positive_keys = {row[:3] for row in actual if row.maybe_stored}
    assert {row[:3]: row.calls for row in actual} == incoming
    assert incoming.keys() & stored.keys() <= positive_keys
    assert (
        len(positive_keys - stored.keys())
        <= 0.02 * len(incoming.keys() - stored.keys()) + 3
    )


def test_bloom_filter_uses_under_four_bytes_per_snapshot(spark, large_dir, tmp_path):
    snapshots = read_table(spark, large_dir, "product_api")
    write_bloom_filter(snapshots, str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*/part-*"))
        < 4 * snapshots.count()
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_bounded_dedup_emits_each_snapshot_key_exactly_once(
    spark, data_dir, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    actual = stream_snapshot_dedup_bounded(spark, data_dir)
    assert collect_tuples(actual, *SNAPSHOT_KEY) == sorted(
        count_non_null_keys(accepted_states(load_tables(data_dir)))
    )
