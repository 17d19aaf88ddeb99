"""Test job outputs (sessions, documents, quarantined rows, summaries) and rerun behavior."""

import json
from collections import Counter
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error

from shelfwatch.ingest import states
from shelfwatch.ingest.sessions import apply_session_calls
from shelfwatch.jobs import refresh
from shelfwatch.jobs.brand_catalogue import build_catalogue
from shelfwatch.jobs.curation import curate_snapshots
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.rating_merge import merge_ratings
from shelfwatch.jobs.setup import recount_sessions, set_up_store
from shelfwatch.plans.brands import build_target_brands
from shelfwatch.quality.links import find_orphaned_reviews
from shelfwatch.sources.publish import get_current_version_path
from shelfwatch.sources.schemas import PRIMARY_KEYS, SNAPSHOT_KEY
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_table
from tests.helpers import assert_same_rows, at, make_df, load_tables, collect_tuples
from tests.plain import refresh as plain_refresh
from tests.plain import upkeep as plain_upkeep


@pytest.fixture
def read(spark, awkward_dir):
    return partial(read_table, spark, awkward_dir)


@pytest.fixture
def filled(spark, awkward_dir):
    store = create_dry_run_store(spark, awkward_dir, PRIMARY_KEYS)
    recount_sessions(store)
    return store


@pytest.fixture
def brands(read):
    return build_target_brands(read("brand_lines"))


def read_summaries(store):
    summary_paths = sorted(
        Path(store.root.removeprefix("file:")).glob("reports/*/summary.json")
    )
    return [json.loads(path.read_text()) for path in summary_paths]


def read_report_lines(store, report_name):
    parts = Path(store.root.removeprefix("file:")).glob(
        f"reports/*/{report_name}/part-*"
    )
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def read_store_contents(store, tables=None):
    version = store.current()
    return {
        table: collect_tuples(version.read(table))
        for table in tables or version.folders
    }


def assert_consistent(store):
    """Assert that primary keys are unique and each session's total matches its stored row count."""
    for table, primary_key in PRIMARY_KEYS.items():
        ids = collect_tuples(store.read(table), primary_key)
        assert len(ids) == len(set(ids))
    session_row_counts = Counter(
        collect_tuples(store.read("listing_api"), "session_id")
        + collect_tuples(store.read("product_api"), "session_id")
    )
    for session_id, total in collect_tuples(
        store.read("crawl_sessions"), "session_id", "total_products"
    ):
        assert total == session_row_counts[(session_id,)]


def test_listing_refresh_records_sessions_and_inserts_no_listings_on_rerun(
    filled, brands, read
):
    inserted_count = refresh.refresh_listings(
        filled, brands, read("listing_pages")
    ).count()
    after_first_run = read_store_contents(filled, ["listing_api", "rejected_cards"])
    refresh.refresh_listings(filled, brands, read("listing_pages"))
    assert (
        read_store_contents(filled, after_first_run) == after_first_run
        and after_first_run["rejected_cards"]
    )

    first, second = read_summaries(filled)
    assert first["listings_seen"] == second["listings_seen"]
    assert (
        first["listings_inserted"]["total"],
        second["listings_inserted"]["total"],
    ) == (inserted_count, 0)
    assert first["brands"] == {"processed": brands.count(), "failed": 0}
    run_sessions = filled.read("crawl_sessions").filter(
        col("session_id").isin(*first["sessions"].values())
    )
    assert collect_tuples(
        run_sessions, "source_name", "status", col("duration_s") > 0, "total_products"
    ) == [
        (shop, "completed", True, first["listings_inserted"][shop])
        for shop in ("site_a", "site_b")
    ]
    assert_consistent(filled)


def test_listing_refresh_reports_failed_brands(filled, brands, read, awkward_dir):
    refresh.refresh_and_report_listings(filled, brands, read("listing_pages"))
    expected_crawls = list(plain_refresh.listing_run_report(load_tables(awkward_dir)))
    runs = read_report_lines(filled, "listing_runs")
    assert len(read_report_lines(filled, "walks")) == len(expected_crawls)
    assert any(run["failed_brands"] for run in runs)
    for run in runs:
        run_crawls = [
            crawl for crawl in expected_crawls if crawl["run_id"] == run["run_id"]
        ]
        assert run["failed_brands"] == sorted(
            {c["brand"] for c in run_crawls if c["outcome"] == "failed"}
        )
        assert run["new_listings_total"] == sum(
            crawl["new_listings"] for crawl in run_crawls
        )


@pytest.mark.parametrize(
    "option, stored",
    [
        (None, [("1", 5, 2), ("2", 5, 2), ("3", 0, 2)]),
        ("exact_brands", [("1", 5, 2), ("3", 0, 2)]),
        ("abbreviated_counters", [("1", 5, 2100), ("2", 5, 2100), ("3", 0, 2100)]),
        ("strict_amounts", [("1", 5, 2), ("2", 5, 2)]),
    ],
)
def test_daily_refresh_applies_options(spark, store, option, stored):
    listings, pages = [], []
    for row_id, brand, price in [
        (1, "Lumi", 500),
        (2, "Lumi Lab", 500),
        (3, "LUMI", None),
    ]:
        listing_json = json.dumps({"url": f"/{row_id}", "brand": {"name": brand}})
        listings.append(
            (row_id, "s", "site_a", str(row_id), None, at(), None, listing_json)
        )
        product_json = json.dumps({"price_min": price})
        html = f"<script>window.F1GENZ_vars = {{product: {{data: {product_json}}}}}</script>"
        html += "<p class=bottomloopend21>2,1k"
        pages.append(
            (row_id, "site_a", f"https://shop-a.example/{row_id}", 200, html, at())
        )
    with store.change() as txn:
        txn.append("listing_api", make_df(spark, "listing_api", listings))
    counts = refresh.refresh_all(
        store,
        make_df(spark, "brand string, batch_no int", [("Lumi", 1)]),
        make_df(spark, "product_pages", pages),
        make_df(spark, "review_responses", []),
        RefreshOptions(**({option: True} if option else {})),
    )
    assert collect_tuples(store.read("product_api"), *SNAPSHOT_KEY) == stored
    expected_rejected = [(3, "null_amount")] if option == "strict_amounts" else []
    assert (
        collect_tuples(store.read("rejected_pages"), "fetch_id", "reason")
        == expected_rejected
    )
    assert_same_rows(counts, read_report_lines(store, "brand_counts"))
    assert (
        collect_tuples(counts.filter("source_name = 'site_a'"), "new_snapshots")
        == [(len(stored),)] * 2
    )


def test_per_shop_listing_key_allows_same_product_id_in_both_shops(spark, store):
    link = "<a href=/p>Balm</a>"
    cards = {
        "site_a": f"<div class=product-inner data-proid=7><h3 class=titleproduct>{link}",
        "site_b": f"<div class=proLoop><p class=productName data-product-id=7>{link}",
    }
    pages = [
        (fetch_id, 1, shop, "Lumi", 1, 200, cards[shop], at())
        for fetch_id, shop in enumerate(cards)
    ]
    brands = make_df(spark, "brand string, batch_no int", [("Lumi", 1)])
    run_refresh = partial(
        refresh.refresh_listings, store, brands, make_df(spark, "listing_pages", pages)
    )
    assert collect_tuples(run_refresh(), "source_name") == [("site_a",)]
    assert collect_tuples(
        run_refresh(RefreshOptions(listing_key_per_shop=True)), "source_name"
    ) == [("site_b",)]


def test_empty_brand_list_writes_nothing(filled, brands, read):
    initial_version_number = filled.current().number
    empty_brands = brands.limit(0)
    assert refresh.refresh_listings(
        filled, empty_brands, read("listing_pages")
    ).isEmpty()
    assert refresh.refresh_products(
        filled, empty_brands, read("product_pages")
    ).isEmpty()
    assert refresh.refresh_all(
        filled, empty_brands, read("product_pages"), read("review_responses")
    ).isEmpty()
    assert filled.current().number == initial_version_number and not read_summaries(
        filled
    )


def test_error_marks_sessions_failed_and_preserves_committed_rows(filled, brands, read):
    initial_version = filled.current()
    failing_responses = read("review_responses").withColumn(
        "body", raise_error(concat(lit("lost "), "fetch_id")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        refresh.refresh_all(filled, brands, read("product_pages"), failing_responses)
    (summary,) = read_summaries(filled)
    run_sessions = filled.read("crawl_sessions").filter(
        col("session_id").isin(*summary["sessions"].values())
    )
    assert collect_tuples(run_sessions, "status") == [("failed",), ("failed",)]
    assert (
        filled.read("product_api", since=initial_version).count()
        == summary["pages_inserted"]["total"]
        > 0
    )
    assert filled.read("review_api", since=initial_version).isEmpty()


def test_review_refresh_saves_unique_pages_and_quarantines_malformed_json(
    spark, filled, read
):
    initial_version = filled.current()
    responses = read("review_responses")
    saved_counts = [
        refresh.refresh_reviews(filled, responses).count() for _ in range(2)
    ]
    inserted = filled.read("review_api", since=initial_version)
    assert (
        inserted.select("product_id", "pages").distinct().count()
        == sum(saved_counts)
        > 0
    )
    assert set(collect_tuples(inserted, "fetch_id", "data")) <= set(
        collect_tuples(responses, "fetch_id", "body")
    )
    assert [
        summary["review_pages_saved"]["total"] for summary in read_summaries(filled)
    ] == saved_counts
    pages_per_product = spark.read.json(
        f"{filled.root}/reports/*/review_pages_per_product"
    )
    assert pages_per_product.agg(F.sum("pages_saved")).first()[0] == sum(saved_counts)
    assert ('{"id": 1',) in collect_tuples(filled.read("rejected_responses"), "body")


def test_product_refresh_stores_expected_documents(spark, store):
    variants = [
        {
            "id": 1,
            "title": "S",
            "sku": "a",
            "barcode": "1",
            "available": True,
            "price": 22300000,
            "inventory_quantity": 4,
        },
        {},
    ]
    embedded_product = {
        "id": 9,
        "title": "Balm }",
        "vendor": "Lumi",
        "price_min": 22300000,
        "compare_at_price_min": 27900000,
        "variants": variants,
    }
    page_a = (
        f"<script>window.F1GENZ_vars = {{product: {{data: {json.dumps(embedded_product)}}}}}</script>"
        '<p class="bottomloopend21">Sold 31'
    )
    page_b = (
        '<h1 class="page-product-info-title">Gloss</h1>'
        '<p class="page-product-info-newprice"><span>369.000₫</span></p>'
        '<select id="product-select"><option data-sku="s" data-max="7">One</select>'
    )
    listings = [
        dict(
            listing_id=1,
            source_name="site_a",
            product_id="9",
            data='{"url": "/products/balm"}',
        ),
        dict(
            listing_id=2,
            source_name="site_b",
            product_id="site_b-12",
            data='{"url": "products/gloss"}',
        ),
    ]
    pages = [
        (1, "site_a", "https://shop-a.example/products/balm", 200, page_a, at()),
        (2, "site_b", "https://shop-b.example/products/gloss", 200, page_b, at()),
    ]
    with store.change() as txn:
        txn.append("listing_api", make_df(spark, "listing_api", listings))
    inserted = refresh.refresh_products(
        store,
        make_df(spark, "brand string, batch_no int", [("Lumi", 1)]),
        make_df(spark, "product_pages", pages),
    )
    balm, gloss = [
        json.loads(data) for _, data in collect_tuples(inserted, "id", "data")
    ]

    assert balm.pop("variant") == {
        "has_variants": True,
        "options": [],
        "variants": [
            dict(
                id=1,
                title="S",
                sku="a",
                barcode="1",
                available=True,
                price=223000,
                final_price="223.000 ₫",
                market_price="0.000 ₫",
                qty=4,
                old_qty=0,
            ),
            dict(
                id=None,
                title="",
                sku=None,
                barcode=None,
                available=False,
                price=0,
                final_price="0.000 ₫",
                market_price="0.000 ₫",
                qty=0,
                old_qty=0,
            ),
        ],
    }
    assert balm == dict(
        id=9,
        sku=None,
        name="Balm }",
        url="",
        brand={"name": "Lumi"},
        category_name="",
        price=223000,
        final_price="223.000 ₫",
        market_price="279.000 ₫",
        discount_market_percent=-20,
        bought=31,
        can_buy=False,
        is_saleable=False,
    )
    assert gloss == dict(
        id=12,
        sku="s",
        name="Gloss",
        url="gloss",
        brand={"name": ""},
        price=369000,
        final_price="369.000₫",
        market_price="0.000₫",
        discount_market_percent=0,
        bought=0,
        can_buy=True,
        is_saleable=True,
        qty=7,
        max_order=0,
    )


def test_out_of_order_calls_are_appended_to_change_history(spark, filled):
    def apply_call(call_id, product_id, price):
        data = json.dumps({"price": price})
        call = (call_id, "product", "s1", "site_a", product_id, None, None, data, at())
        return collect_tuples(
            states.append_changes(filled, make_df(spark, "store_calls", [call])),
            "call_id",
        )

    assert apply_call(10, "a", 1) == [(10,)]
    assert apply_call(5, "b", 1) == [(5,)]
    assert apply_call(4, "a", 2) == [(4,)]
    assert apply_call(10, "a", 1) == apply_call(11, "a", 2) == []


def test_rating_merge_is_idempotent(filled, read):
    first_result = merge_ratings(filled, read("review_responses"))
    after_first_run = read_store_contents(filled, ["ratings", "rejected_responses"])
    assert set(collect_tuples(first_result, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }
    assert set(
        collect_tuples(merge_ratings(filled, read("review_responses")), "outcome")
    ) == {("kept",)}
    assert (
        read_store_contents(filled, after_first_run) == after_first_run
        and after_first_run["rejected_responses"]
    )


def test_curation_processes_only_new_snapshots(spark, store):
    documents = [
        '{"brand": "Lumi", "category": "Lips", "price_sale": 80.005, "final_price": "10.000"}',
        '{"brand": "", "price_sale": "80"}',
        '{"brand": {"name": "Lumi"}, "final_price": "10.000 ₫ - 9", "market_price": "12.345 ₫"}',
        '{"final_price": "100", "market_price": "ask us"}',
        "[]",
    ]
    rows = [
        dict(
            id=row_id,
            product_id="p",
            source_name="s",
            data=data,
            price=Decimal(100),
            bought=None,
        )
        | {"created_at": at(-row_id)}
        for row_id, data in enumerate(documents)
    ]
    for batch in (rows[2:], rows[:2], []):
        with store.change() as txn:
            txn.append("product_api", make_df(spark, "product_api", batch))
        expected = plain_upkeep.snapshot_curation_job({"product_api": batch})
        assert_same_rows(curate_snapshots(store, store), expected)


def test_brand_report_lists_sorted_distinct_brands_per_shop(spark, tmp_path):
    html = "".join(
        f'<input data-filter="(vendor:product={name})">'
        for name in ["Ôra", "zed", "Zed", "Zed"]
    )
    build_catalogue(make_df(spark, "brand_pages", []), str(tmp_path))
    build_catalogue(
        make_df(spark, "brand_pages", [(1, "site_a", "/", 200, html, at())]),
        str(tmp_path),
    )
    (report_path,) = Path(get_current_version_path(spark, str(tmp_path))).glob("part-*")
    assert [
        line for line in report_path.read_text("utf-8").splitlines() if line.strip("=-")
    ] == [
        "SITE_A (3 brands)",
        "  1. Zed",
        "  2. zed",
        "  3. Ôra",
        "SITE_B (0 brands)",
        "TOTAL: 3 unique brands",
    ]
