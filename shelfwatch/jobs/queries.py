"""Run the jobs against a scratch store initialized from the export in a data folder."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by, struct

from shelfwatch.functions.documents import with_document
from shelfwatch.history.snapshots import NAME_AND_BRAND_SCHEMA
from shelfwatch.jobs import curation, maintenance, refresh
from shelfwatch.jobs.brand_catalogue import build_catalogue
from shelfwatch.jobs.listing_repair import repair_listings
from shelfwatch.jobs.lookup import look_up_products
from shelfwatch.jobs.rating_merge import merge_ratings
from shelfwatch.jobs.renumbering import SERIAL_TABLES, renumber_store
from shelfwatch.jobs.setup import recount_sessions, set_up_store
from shelfwatch.plans.brands import (
    parse_brand_names,
    assign_single_batch,
    build_target_brands,
)
from shelfwatch.plans.reviews import (
    PageSelector,
    pages_below_highest,
    pages_in_sequence,
)
from shelfwatch.runtime import create_scratch_folder
from shelfwatch.shops import SHOP_NAMES
from shelfwatch.sources.schemas import PRIMARY_KEYS, SNAPSHOT_KEY, TIME_ORDER
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_for_parsing, read_table
from shelfwatch.views import register_views

_PRODUCT_TABLES = ["crawl_sessions", "listing_api", "product_api"]
_REVIEW_TABLES = [*_PRODUCT_TABLES, "review_api"]


def brand_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered brand catalogue of both shops, and publish it as a text report."""
    return build_catalogue(
        read_for_parsing(spark, data_dir, "brand_pages"),
        create_scratch_folder(spark, "catalogue"),
    )


def listing_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings inserted by the weekly run."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "listing_api"])
    inserted = refresh.refresh_listings(
        store,
        _all_brands(spark, data_dir),
        read_for_parsing(spark, data_dir, "listing_pages"),
    )
    return _with_names(inserted).select(
        "product_id", "source_name", "name", "product_url", "brand_name", "fetch_id"
    )


def listing_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly run's crawl report for each logged run and target brand."""
    store = create_dry_run_store(spark, data_dir, ["listing_api"])
    return refresh.refresh_and_report_listings(
        store,
        _all_brands(spark, data_dir),
        read_for_parsing(spark, data_dir, "listing_pages"),
    )


def product_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots inserted by a product run."""
    store = create_dry_run_store(spark, data_dir, _PRODUCT_TABLES)
    inserted = refresh.refresh_products(
        store,
        _all_brands(spark, data_dir),
        read_for_parsing(spark, data_dir, "product_pages"),
    )
    return _with_names(inserted).selectExpr(
        *SNAPSHOT_KEY,
        "source_name",
        "fetch_id",
        "created_at as fetched_at",
        "name",
        "brand_name"
    )


def review_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages inserted by a review run."""
    store = create_dry_run_store(spark, data_dir, _REVIEW_TABLES)
    inserted = refresh.refresh_reviews(
        store, read_for_parsing(spark, data_dir, "review_responses")
    )
    return inserted.select(
        "product_id", "pages", "product_snapshot_id", "fetch_id", "rating_count"
    )


def review_walk_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages inserted by a review run that never skips a missing page."""
    return _added_review_pages(spark, data_dir, pages_in_sequence)


def review_gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages inserted to backfill gaps below each product's highest page."""
    return _added_review_pages(spark, data_dir, pages_below_highest)


def _added_review_pages(
    spark: SparkSession, data_dir: str, page_selector: PageSelector
) -> DataFrame:
    store = create_dry_run_store(
        spark, data_dir, ["listing_api", "product_api", "review_api"]
    )
    inserted = refresh.refresh_reviews(
        store, read_for_parsing(spark, data_dir, "review_responses"), page_selector
    )
    return inserted.select("product_id", "pages", "product_snapshot_id", "fetch_id")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the daily product and review run, per brand and shop."""
    read_log = partial(read_for_parsing, spark, data_dir)
    store = create_dry_run_store(spark, data_dir, _REVIEW_TABLES)
    return refresh.refresh_all(
        store,
        _all_brands(spark, data_dir),
        read_log("product_pages"),
        read_log("review_responses"),
    )


def first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty store from the four fetch logs, and return a summary per listing."""
    logs = ("brand_pages", "listing_pages", "product_pages", "review_responses")
    loaded = refresh.first_load(
        create_dry_run_store(spark, data_dir),
        *[read_for_parsing(spark, data_dir, log) for log in logs]
    )
    return _with_names(loaded).select(
        "product_id",
        "source_name",
        "brand_name",
        "snapshots",
        "review_pages",
        "latest_price",
    )


def store_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the export; return read, loaded and quarantined row counts per table."""
    store = create_dry_run_store(spark, data_dir)
    counts = set_up_store(
        store, {table: read_table(spark, data_dir, table) for table in PRIMARY_KEYS}
    )
    register_views(store)
    return counts


def store_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store; return deleted, cascade-deleted and retained row counts per table."""
    return maintenance.delete_duplicates(
        create_dry_run_store(spark, data_dir, ["home_api", "product_api", "review_api"])
    )


def session_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed by a cascading delete of the failed sessions."""
    return maintenance.delete_sessions(
        create_dry_run_store(spark, data_dir, PRIMARY_KEYS), col("status") == "failed"
    )


def rating_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of individual ratings after merging all fetched review pages into it."""
    store = create_dry_run_store(spark, data_dir, ["review_api"])
    return merge_ratings(store, read_for_parsing(spark, data_dir, "review_responses"))


def snapshot_curation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of both layouts as one typed table, with 100x price labels corrected."""
    store = create_dry_run_store(spark, data_dir, ["product_api"])
    return curation.curate_snapshots(store, create_dry_run_store(spark, data_dir))


def product_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store, then look up sample products' histories, listings and review pages."""
    tables = {table: read_table(spark, data_dir, table) for table in _REVIEW_TABLES[1:]}
    store = create_dry_run_store(spark, data_dir)
    with store.change() as change:
        change.replace_all(tables)
    return look_up_products(
        store, _sample_product_ids(tables["product_api"], tables["review_api"])
    )


def _sample_product_ids(snapshots: DataFrame, reviews: DataFrame) -> list[str]:
    """Return an unknown id, the last reviewed product, and each shop's first and last seen."""
    earliest, latest = (
        agg_func("product_id", struct(*TIME_ORDER)) for agg_func in (min_by, max_by)
    )
    snapshots_by_shop = snapshots.filter(col("source_name").isin(SHOP_NAMES)).groupBy(
        "source_name"
    )
    sample = (
        snapshots_by_shop.agg(earliest, latest)
        .drop("source_name")
        .union(reviews.agg(latest, latest))
    )
    return [
        "no-such-product",
        *(
            product_id
            for row in sample.collect()
            for product_id in row
            if product_id is not None
        ),
    ]


def store_renumber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the store; return each row's old and new id, and each review's new snapshot id."""
    store = create_dry_run_store(spark, data_dir, SERIAL_TABLES)
    id_mapping = renumber_store(store)
    snapshot_links = store.read("review_api").selectExpr(
        "id as new_id", "product_snapshot_id"
    )
    review_mapping = id_mapping.filter("table_name = 'review_api'").join(
        snapshot_links, "new_id"
    )
    other_mappings = id_mapping.filter("table_name != 'review_api'")
    return other_mappings.unionByName(review_mapping, allowMissingColumns=True)


def listing_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing and outdated URLs from cards, and return each listing's outcome."""
    store = create_dry_run_store(spark, data_dir, ["listing_api"])
    outcomes = repair_listings(
        store, read_for_parsing(spark, data_dir, "listing_pages")
    )
    listings = _with_names(store.read("listing_api").drop("fetch_id"))
    return listings.join(outcomes, "listing_id").select(
        "listing_id",
        "product_id",
        "outcome",
        "fetch_id",
        "product_url",
        "name",
        "brand_name",
    )


def _all_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_single_batch(
        parse_brand_names(read_table(spark, data_dir, "brand_lines"))
    )


def _with_names(df: DataFrame) -> DataFrame:
    return with_document(df, NAME_AND_BRAND_SCHEMA).selectExpr(
        "*", "doc.name", "doc.brand.name as brand_name"
    )
