"""Refresh jobs that incrementally load fetched data into the store.

``brands`` has the columns ``brand`` and ``batch_no``. If it is empty, the job writes nothing. Rows
are timestamped with their fetch time, and each job returns what it added. Each step commits its
rows, quarantined records and session counters atomically and inserts only new keys, so a job can
safely be stopped and rerun at any time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit, max_by, struct

from shelfwatch.extraction.brands import extract_directory_brands
from shelfwatch.jobs.listing_step import CRAWL_REPORT_SCHEMA, ListingStep
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.product_step import ProductStep
from shelfwatch.jobs.review_step import store_review_pages
from shelfwatch.jobs.run import BrandList, RunStopped, crawl_run
from shelfwatch.plans.brands import assign_single_batch, match_listings
from shelfwatch.plans.reviews import PageSelector, pages_after_resume
from shelfwatch.shops import SHOP_NAMES, SITE_B
from shelfwatch.sources.store import Store

TOTAL = "#total"
_MEASURES = ["listings", "parsed_listings", "new_snapshots", "new_review_pages"]


def refresh_listings(
    store: Store,
    brands: DataFrame,
    pages: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Run the weekly refresh, which inserts new listings for the requested brands."""
    brand_list = BrandList.of(brands)
    if not brand_list.size:
        return store.read("listing_api").limit(0)
    with crawl_run(store, "refresh-listings", brand_list) as run:
        return ListingStep(run, brand_list.rows, pages).store_listings(options)


def refresh_and_report_listings(
    store: Store,
    brands: DataFrame,
    pages: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Like ``refresh_listings``, but write and return a crawl report per brand and run."""
    brand_list = BrandList.of(brands)
    if not brand_list.size:
        return store.spark.createDataFrame([], CRAWL_REPORT_SCHEMA)
    with crawl_run(store, "refresh-listings", brand_list) as run:
        step = ListingStep(run, brand_list.rows, pages)
        return step.report(step.store_listings(options))


def refresh_products(
    store: Store,
    brands: DataFrame,
    pages: DataFrame,
    batches_per_commit: int | None = None,
    should_stop: Callable[[int], bool] = lambda batches_done: False,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Insert snapshots with a new price or units sold for the requested brands' listings.

    By default all brands are written in one commit, so existing keys are read only once. Set
    ``batches_per_commit`` to commit incrementally. ``should_stop`` is called after each commit; if
    it returns True, the sessions are closed as failed and ``RunStopped`` is raised.
    """
    brand_list = BrandList.of(brands)
    if not brand_list.size:
        return store.read("product_api").limit(0)
    with crawl_run(store, "refresh-products", brand_list) as run:
        product_step = ProductStep(run, brand_list.rows, pages, options)
        commit_interval = batches_per_commit or brand_list.batches
        for first_batch in range(1, brand_list.batches + 1, commit_interval):
            last_batch = min(first_batch + commit_interval - 1, brand_list.batches)
            inserted_df = product_step.store_snapshots(first_batch, last_batch)
            run.finished_batches = last_batch
            if should_stop(last_batch):
                raise RunStopped(
                    f"Stopped after batch {last_batch} of {brand_list.batches}."
                )
    return inserted_df


def refresh_reviews(
    store: Store, responses: DataFrame, page_selector: PageSelector = pages_after_resume
) -> DataFrame:
    """Insert new review pages, by default resuming after each product's highest stored page."""
    with crawl_run(store, "refresh-reviews", shop_names=[SITE_B.name]) as run:
        return store_review_pages(run, responses, page_selector)


def refresh_all(
    store: Store,
    brands: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Run the daily refresh: load products, then reviews for the products that were parsed.

    Writes and returns counts per brand and shop, with shop totals under the brand ``#total``.
    """
    brand_list = BrandList.of(brands)
    if not brand_list.size:
        return _zero_counts(brand_list.rows)
    with crawl_run(store, "refresh-all", brand_list) as run:
        matches = match_listings(
            store.read("listing_api"), brand_list.rows, options.exact_brands
        )
        product_step = ProductStep(run, brand_list.rows, pages, options)
        snapshots = product_step.store_snapshots()
        valid_states = product_step.states.filter("reason is null")
        parsed_listings = valid_states.select("product_id", "source_name").distinct()
        review_pages = store_review_pages(run, responses, listings=parsed_listings)

        listing_counts = product_step.listings.selectExpr(
            "listing_id", "product_id", "source_name", "1 as listings"
        )
        for measure, df in zip(
            _MEASURES[1:], [parsed_listings, snapshots, review_pages]
        ):
            listing_counts = listing_counts.join(
                _count_per_product(df, measure), "product_id", "left"
            )
        return run.write_report(
            "brand_counts",
            _aggregate_by_brand(listing_counts, matches, brand_list.rows),
        )


def first_load(
    store: Store,
    brand_pages: DataFrame,
    listing_pages: DataFrame,
    product_pages: DataFrame,
    responses: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """Load all brands in the shops' directories into a new store and summarise each listing."""
    brand_list = BrandList.of(
        assign_single_batch(extract_directory_brands(brand_pages))
    )
    with crawl_run(store, "first-load", brand_list) as run:
        ListingStep(run, brand_list.rows, listing_pages).store_listings(options)
        ProductStep(run, brand_list.rows, product_pages, options).store_snapshots()
        store_review_pages(run, responses)

    snapshot_stats = (
        store.read("product_api")
        .groupBy("product_id")
        .agg(
            count("*").alias("snapshots"),
            max_by("price", struct("created_at", "fetch_id")).alias("latest_price"),
        )
    )
    return (
        store.read("listing_api")
        .join(snapshot_stats, "product_id", "left")
        .join(
            _count_per_product(store.read("review_api"), "review_pages"),
            "product_id",
            "left",
        )
        .fillna(0, ["snapshots", "review_pages"])
    )


def _aggregate_by_brand(
    listing_counts: DataFrame, matches: DataFrame, brands: DataFrame
) -> DataFrame:
    total_label = lit(TOTAL).alias("brand")
    return (
        matches.select("brand", "listing_id")
        .join(listing_counts, "listing_id")
        .unionByName(listing_counts.select(total_label, "*"))
        .drop("listing_id", "product_id")
        .unionByName(
            _zero_counts(
                brands.select(explode(array("brand", total_label)).alias("brand"))
            )
        )
        .groupBy("brand", "source_name")
        .agg(*[F.sum(measure).alias(measure) for measure in _MEASURES])
    )


def _count_per_product(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("product_id").agg(count("*").alias(count_col))


def _zero_counts(brands: DataFrame) -> DataFrame:
    zeros = [lit(0).cast("bigint").alias(measure) for measure in _MEASURES]
    return brands.select("brand", explode(lit(SHOP_NAMES)).alias("source_name"), *zeros)
