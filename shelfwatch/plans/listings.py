"""Track crawl progress through each brand's collection pages and plan the next page to fetch.

A crawl is identified by (run, shop, brand). Fetches are filtered to the shop's page limit and
deduplicated per page before being grouped by crawl, so no group has more rows than that limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from shelfwatch.extraction.cards import CARD
from shelfwatch.functions import html
from shelfwatch.functions.urls import by_shop, collection_url
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.operators.picking import first_per_key
from shelfwatch.shops import SHOP_NAMES, SITE_A
from shelfwatch.sources.tables import is_successful_fetch

CRAWL_KEY = ["run_id", "source_name", "brand"]


def filter_usable_fetches(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Return successful fetches within the page limits.

    Non-target brands are filtered out only where that does not require a shuffle.
    """
    successful_fetches = pages.filter(
        is_successful_fetch() & col("page_no").between(1, _page_limit())
    )
    return prefilter_by_keys(successful_fetches, brands.select("brand"))


def get_crawled_pages(fetches: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each target crawl's consecutive pages, stopping at a gap or after an empty page.

    ``fetches`` must have an ``is_empty`` column.
    """
    crawl_window = Window.partitionBy(*CRAWL_KEY).orderBy("page_no")
    prior_empty_count = count_if("is_empty").over(
        crawl_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _get_first_fetches(fetches, brands)
        .withColumns(
            {
                "place": row_number().over(crawl_window),
                "empty_before": prior_empty_count,
            }
        )
        .filter("place = page_no and empty_before = 0")
        .drop("place", "empty_before")
    )


def get_crawl_outcomes(
    pages: DataFrame, brands: DataFrame, crawled_pages: DataFrame
) -> DataFrame:
    """Return ``pages_read`` and ``outcome`` for every expected crawl in the logged runs."""
    started_crawls = pages.select(*CRAWL_KEY, lit(True).alias("has_fetch")).distinct()
    outcome = (
        when(col("has_fetch").isNull(), "not_started")
        .when(col("is_finished"), "completed")
        .otherwise("failed")
    )
    return (
        _get_crawl_progress(pages, brands, crawled_pages)
        .join(started_crawls, CRAWL_KEY, "left")
        .select(*CRAWL_KEY, "pages_read", outcome.alias("outcome"))
    )


def build_listing_plan(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Plan the next page of every unfinished or unstarted crawl of a target brand.

    Only site_a is paginated beyond page 1, so only its HTML is parsed.
    """
    site_a_html = when(col("source_name") == SITE_A.name, col("html"))
    parsed = html.with_markup(
        filter_usable_fetches(pages, brands).withColumn("html", site_a_html)
    )
    is_empty = array_size(html.start_tags("markup", CARD[SITE_A.name])).eqNullSafe(0)
    crawled_pages = get_crawled_pages(parsed.withColumn("is_empty", is_empty), brands)
    unfinished_crawls = _get_crawl_progress(pages, brands, crawled_pages).filter(
        "not is_finished"
    )
    return _build_requests(unfinished_crawls, col("pages_read") + 1)


def build_new_run_plan(brands: DataFrame, run_id: int) -> DataFrame:
    """Plan page 1 of every target brand in each shop, with the schema of ``build_listing_plan``."""
    crawls = _explode_by_shop(brands).withColumn("run_id", lit(run_id).cast("bigint"))
    return _build_requests(crawls, lit(1))


def get_next_run_id(pages: DataFrame) -> int:
    """Return the highest logged run ID plus one, or 1 if no runs are logged."""
    return pages.agg(coalesce(F.max("run_id"), lit(0))).first()[0] + 1


def _page_limit() -> Column:
    return by_shop(lambda shop: shop.collection_pages)


def _get_first_fetches(fetches: DataFrame, brands: DataFrame) -> DataFrame:
    page_key = [*CRAWL_KEY, "page_no"]
    first_fetches = first_per_key(
        fetches.select(*page_key, "fetch_id", "is_empty"), page_key, ["fetch_id"]
    )
    return first_fetches.join(brands.select("brand"), "brand", "left_semi")


def _get_crawl_progress(
    pages: DataFrame, brands: DataFrame, crawled_pages: DataFrame
) -> DataFrame:
    progress = crawled_pages.groupBy(*CRAWL_KEY).agg(
        F.max("page_no").alias("pages_read"),
        F.max(col("is_empty") | (col("page_no") == _page_limit())).alias("is_finished"),
    )
    expected_crawls = _get_expected_crawls(pages, brands).join(
        progress, CRAWL_KEY, "left"
    )
    return expected_crawls.fillna({"pages_read": 0, "is_finished": False})


def _get_expected_crawls(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one crawl per logged run, shop and brand, across all brand batches."""
    return _explode_by_shop(
        pages.select("run_id")
        .distinct()
        .withColumn("batches", brands.agg(F.max("batch_no")).scalar())
        .select("run_id", explode(sequence(lit(1), "batches")).alias("batch_no"))
        .join(brands, "batch_no")
    )


def _explode_by_shop(df: DataFrame) -> DataFrame:
    return df.withColumn("source_name", explode(lit(SHOP_NAMES)))


def _build_requests(crawls: DataFrame, page_no: Column) -> DataFrame:
    return crawls.withColumn("page_no", page_no).select(
        *CRAWL_KEY,
        "page_no",
        "batch_no",
        collection_url("slug", "page_no").alias("url")
    )
