"""Tests for performance-critical properties of physical query plans."""

import re

import pytest

from shelfwatch.catalog import discover_queries
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.product_step import parse_product_pages
from shelfwatch.jobs.review_step import filter_selected_bodies
from shelfwatch.operators.joins import BROADCAST_ROWS_SETTING, exclude_existing_keys
from shelfwatch.operators.sieve import SIEVE_BYTES_SETTING
from shelfwatch.plans.listings import build_listing_plan
from shelfwatch.runtime import materialize
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_table
from shelfwatch.views import register_views
from tests.helpers import count_plan_node_rows, collect_tuples

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, awkward_dir, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 1000)

    def explain(query, **options):
        df = (
            QUERIES[query](spark, awkward_dir, **options)
            if isinstance(query, str)
            else query
        )
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "price_history",
        "price_periods",
        "price_outliers",
        "review_snapshot_asof",
        "review_resume_points",
        "session_totals",
        "product_coverage",
    ],
)
def test_unused_data_column_is_pruned(plan, name):
    assert not re.search(r"ReadSchema: \S*data:", plan(name))


def test_price_history_limit_avoids_single_partition(plan):
    assert not re.search("TakeOrdered|SinglePartition", plan("price_history"))


def test_filters_are_pushed_down(plan):
    assert "EqualTo(source_name,site_b)" in plan("product_variants_site_b")


@pytest.mark.parametrize(
    "name",
    [
        "latest_snapshots",
        "snapshot_field_changes",
        "discount_claim_check",
        "weekly_brand_sales",
        "snapshot_column_drift",
        "cross_site_price_gaps",
        "listings_by_brand",
        "product_variants_site_a",
        "page_parse_outcomes",
    ],
)
def test_json_is_parsed_once_without_python_udfs_or_cross_joins(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_text
    )


def test_pages_from_both_sources_are_read_in_one_scan(plan):
    assert plan("page_parse_outcomes").count("FileScan") == 1


def test_product_filter_is_pushed_down_to_every_history_scan(spark, awkward_dir, plan):
    register_views(create_dry_run_store(spark, awkward_dir, ["product_api"]))
    sql_df = spark.sql("select * from product_price_history('1')")
    python_df = QUERIES["price_history"](spark, awkward_dir, product_id="1")
    for df in (sql_df, python_df):
        scans = re.findall("FileScan.*", plan(df))
        assert scans and all("EqualTo(product_id,1)" in scan for scan in scans)
    assert sql_df.columns == python_df.columns and collect_tuples(
        sql_df
    ) == collect_tuples(python_df)


def test_latest_snapshots_avoids_sort_and_shuffle(plan):
    assert not re.search("Sort|hashpartitioning", plan("latest_snapshots"))


def test_pages_are_filtered_by_brand_before_parsing(spark, awkward_dir, plan):
    brands_df = materialize(QUERIES["brand_list_read"](spark, awkward_dir))
    plan_text = plan(
        build_listing_plan(read_table(spark, awkward_dir, "listing_pages"), brands_df)
    )
    pre_parse_plan = plan_text[plan_text.rindex("markup#") :].partition("FileScan")[0]
    assert re.search(r"BroadcastHashJoin \[brand#.*LeftSemi", pre_parse_plan)


def test_review_bodies_are_filtered_in_scan_stage(spark, awkward_dir, plan):
    selected_df = materialize(spark.range(3).toDF("fetch_id"))
    plan_text = plan(
        filter_selected_bodies(
            read_table(spark, awkward_dir, "review_responses"), selected_df
        )
    )
    assert "EqualNullSafe(http_status,200)" in plan_text and "LeftSemi" in plan_text
    assert (
        "hashpartitioning" not in plan_text
        and "LessThanOrEqual(fetch_id,2)" in plan_text
    )


@pytest.fixture
def no_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_ROWS_SETTING, 0)


def test_review_body_filter_avoids_shuffle_above_broadcast_limit(
    spark, awkward_dir, plan, no_broadcasts
):
    responses_df = read_table(spark, awkward_dir, "review_responses")
    selected_df = materialize(
        responses_df.select("fetch_id").where("fetch_id % 10 = 0")
    )
    bodies_df = filter_selected_bodies(responses_df, selected_df)
    assert "LeftSemi" in plan(bodies_df) and "hashpartitioning" not in plan(bodies_df)
    assert 0 < bodies_df.count() <= selected_df.count() + 2


def test_unlisted_pages_are_not_parsed_above_broadcast_limit(
    spark, sample_dir, plan, no_broadcasts
):
    pages_df = read_table(spark, sample_dir, "product_pages")
    listed_df = pages_df.where("crc32(url) % 10 = 0")
    parsed_df = parse_product_pages(
        pages_df, materialize(listed_df.select("source_name", "url")), RefreshOptions()
    )
    plan_text = plan(parsed_df)
    assert (
        "LeftSemi" in plan_text[plan_text.rindex("markup#") :]
        and "hashpartitioning" not in plan_text
    )
    assert 0 < max(count_plan_node_rows(parsed_df, "Generate")) <= listed_df.count() + 2


def test_existing_keys_are_prefiltered_above_broadcast_limit(spark, no_broadcasts):
    def make_states(*range_args):
        price_expr = "if(id % 1000 = 0, null, decimal(id)) as price"
        return materialize(
            spark.range(*range_args).selectExpr(
                "id", "string(id % 7) as key", price_expr
            )
        )

    existing_df = make_states(100_000)
    batch_df = make_states(0, 101_000, 100)
    new_df = exclude_existing_keys(batch_df, existing_df, ["key", "price"])
    assert max(count_plan_node_rows(new_df, "HashAggregate")) <= 1.5 * batch_df.count()
    expected_ids = [*range(0, 100_000, 1000), *range(100_000, 101_000, 100)]
    assert sorted(row.id for row in new_df.collect()) == expected_ids


def test_prefilter_keeps_about_one_document_per_product(
    spark, sample_dir, plan, no_broadcasts
):
    latest_df = QUERIES["latest_snapshots"](spark, sample_dir)
    post_parse_plan, pre_parse_plan = plan(latest_df).split("Generate")
    assert (
        "data#" not in post_parse_plan
        and "hashpartitioning" not in pre_parse_plan.split("FileScan")[0]
    )
    (parsed_count,) = count_plan_node_rows(latest_df, "Generate")
    assert latest_df.count() <= parsed_count <= 1.05 * latest_df.count()


def test_one_document_per_product_is_parsed_with_prefilter_disabled(
    spark, sample_dir, setting
):
    expected = collect_tuples(QUERIES["latest_snapshots"](spark, sample_dir))
    setting(BROADCAST_ROWS_SETTING, 0)
    setting(SIEVE_BYTES_SETTING, 0)
    latest_df = QUERIES["latest_snapshots"](spark, sample_dir)
    assert (
        count_plan_node_rows(latest_df, "Generate") == [len(expected)]
        and collect_tuples(latest_df) == expected
    )
