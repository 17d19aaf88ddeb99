"""Compare queries with exact results to DuckDB or plain Python references on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import shelfwatch
from shelfwatch.catalog import AREAS, discover_queries
from shelfwatch.operators.joins import BROADCAST_ROWS_SETTING
from tests.helpers import assert_same_rows, load_tables, run_sql
from tests.plain import analysis, extraction, ingest, refresh, upkeep

QUERIES = discover_queries()
PACKAGE = Path(shelfwatch.__file__).parent
SQL_PATHS = {
    path.stem: path for area in AREAS for path in PACKAGE.glob(f"{area}/sql/*.sql")
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (extraction, ingest, refresh, analysis, upkeep)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Run the selected tests' queries concurrently and yield futures keyed by (query, data dir).

    On tables this small, scheduling overhead dominates, so the queries parallelize well.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["data_dir"] + "_dir"),
        )
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "first_load_job",
        "store_cleanup_job",
        "latest_snapshots",
        "snapshot_curation_job",
        "product_lookup_job",
        "store_renumber_job",
        "listing_repair_job",
    ],
)
def test_matches_reference_with_broadcast_disabled(spark, awkward_dir, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_ROWS_SETTING, 0)
    if name in SQL_PATHS:
        expected = run_sql(awkward_dir, SQL_PATHS[name].read_text("utf-8"))
    else:
        expected = REFERENCE_IMPLEMENTATIONS[name](load_tables(awkward_dir))
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name, column",
    [
        ("orphan_reviews", "created_at"),
    ],
)
def test_diagnostics_are_sorted_descending(spark, awkward_dir, name, column):
    values = [row[column] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert values == sorted(values, reverse=True) and values[0] != values[-1]


def test_single_product_history_is_sorted_chronologically(spark, awkward_dir):
    all_rows = QUERIES["price_history"](spark, awkward_dir).collect()
    product_rows = [row for row in all_rows if row.product_id == "1"]
    actual = QUERIES["price_history"](spark, awkward_dir, product_id="1").collect()
    assert actual == sorted(
        product_rows, key=lambda row: (row.created_at, row.snapshot_id)
    )
