"""The refresh step that loads listings from collection pages and reports on each crawl."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from shelfwatch.extraction.cards import card_slots, listing_document
from shelfwatch.functions.text import null_if_empty
from shelfwatch.functions.urls import brand_slug
from shelfwatch.ingest.validation import is_too_long
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.run import Run, write_step
from shelfwatch.plans.listings import (
    CRAWL_KEY,
    filter_usable_fetches,
    get_crawl_outcomes,
    get_crawled_pages,
)
from shelfwatch.runtime import materialize
from shelfwatch.shops import SHOP_NAMES, SITE_A

CRAWL_REPORT_SCHEMA = (
    "run_id bigint, source_name string, brand string, pages_read int, seen_listings bigint, "
    "quarantined_cards bigint, new_listings bigint, outcome string"
)
_COUNT_COLUMNS = ["seen_listings", "quarantined_cards", "new_listings"]


class ListingStep:
    """Parses the target brands' pages once, to find where each crawl ends and extract its cards."""

    def __init__(self, run: Run, brands: DataFrame, pages: DataFrame):
        self._run = run
        self._brands = brands
        self._pages = pages
        slots = materialize(
            card_slots(
                filter_usable_fetches(pages, brands), "run_id", "brand", "page_no"
            )
        )
        is_empty = (col("source_name") == SITE_A.name) & col("card_no").isNull()
        self._walked = materialize(
            get_crawled_pages(slots.withColumn("is_empty", is_empty), brands)
        )
        self._cards = slots.filter("is_complete").join(
            self._walked, "fetch_id", "left_semi"
        )

    def store_listings(self, options: RefreshOptions) -> DataFrame:
        """Insert the crawled listings that are not yet stored, and return them."""
        slug = brand_slug("brand_name")
        candidates = self._cards.filter("id is not null").select(
            col("id").cast("string").alias("product_id"),
            self._run.session_id().alias("session_id"),
            "source_name",
            when(~is_too_long(slug), null_if_empty(slug)).alias("brand_id"),
            col("fetched_at").alias("created_at"),
            col("url").alias("product_url"),
            listing_document().alias("data"),
            "fetch_id",
            "card_no",
        )
        rejected = self._cards.filter("id is null").withColumn(
            "reason", lit("id_is_no_number")
        )
        with self._run.store.change() as change:
            arrival_order = ["fetch_id", "card_no"]
            new_listings = change.new_rows(
                "listing_api", candidates, options.listing_key, arrival_order
            )
            inserted = write_step(
                change, "listing_api", new_listings, "rejected_cards", rejected
            )

        self._run.tally("listings_seen", _deduplicate_cards(candidates))
        self._run.tally("listings_inserted", inserted)
        self._run.tally("cards_quarantined", _deduplicate_cards(rejected))
        return inserted

    def report(self, inserted: DataFrame) -> DataFrame:
        """Write per-crawl counts and a summary of each logged run. Return the per-crawl counts."""
        seen = self._cards.filter("id is not null")
        quarantined = self._cards.filter("id is null")
        rows_to_count = [
            _deduplicate_cards(seen),
            _deduplicate_cards(quarantined),
            inserted,
        ]
        tagged = [
            df.select("fetch_id", lit(name))
            for name, df in zip(_COUNT_COLUMNS, rows_to_count)
        ]
        counts = (
            reduce(DataFrame.union, tagged)
            .toDF("fetch_id", "measure")
            .join(self._walked, "fetch_id")
            .groupBy(*CRAWL_KEY)
            .agg(
                *[
                    count_if(col("measure") == name).alias(name)
                    for name in _COUNT_COLUMNS
                ]
            )
        )
        crawls = self._run.write_report(
            "walks",
            get_crawl_outcomes(self._pages, self._brands, self._walked)
            .join(counts, CRAWL_KEY, "left")
            .fillna(0, _COUNT_COLUMNS)
            .select(*CRAWL_KEY, "pages_read", *_COUNT_COLUMNS, "outcome"),
        )
        self._run.write_report("listing_runs", _summarize_runs(crawls))
        return crawls


def _deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Deduplicate cards so that a page delivered twice is not double-counted."""
    return cards.select("fetch_id", "card_no", "source_name").distinct()


def _summarize_runs(crawls: DataFrame) -> DataFrame:
    """Summarize each run: brands completed in both shops, failed brand names, listings by shop."""
    scopes = {name: col("source_name") == name for name in SHOP_NAMES} | {
        "total": lit(True)
    }
    sum_columns = {
        f"{measure}_{scope}": when(in_scope, col(measure))
        for measure in ("seen_listings", "new_listings")
        for scope, in_scope in scopes.items()
    }
    return (
        crawls.groupBy("run_id", "brand")
        .agg(
            expr("every(outcome = 'completed')").alias("is_done"),
            expr("any(outcome = 'failed')").alias("has_failed"),
            *[F.sum(column).alias(name) for name, column in sum_columns.items()],
        )
        .groupBy("run_id")
        .agg(
            count_if("is_done").alias("brands_processed"),
            expr("array_sort(collect_list(if(has_failed, brand, null)))").alias(
                "failed_brands"
            ),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )
