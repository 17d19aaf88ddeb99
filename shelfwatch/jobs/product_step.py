"""The refresh step that loads snapshots from product pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfwatch.extraction.products import (
    parse_products,
    build_product_document,
    filter_unparseable_pages,
)
from shelfwatch.jobs.options import RefreshOptions
from shelfwatch.jobs.run import Run, write_step
from shelfwatch.operators.inserts import with_payload
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.operators.picking import first_per_key
from shelfwatch.plans.brands import filter_target_listings
from shelfwatch.runtime import materialize
from shelfwatch.sources.schemas import SNAPSHOT_KEY

_URL_KEY = ["source_name", "url"]


class ProductStep:
    """Parses the pages once, and then stores snapshots in one commit or batch by batch.

    ``listings`` holds the target listings, with their URL and first batch. ``states`` has one row
    per listing and distinct fetch outcome, with that outcome's first fetch and fetch count.
    """

    def __init__(
        self, run: Run, brands: DataFrame, pages: DataFrame, options: RefreshOptions
    ):
        self._run = run
        self._start = run.store.current()
        target_listings = filter_target_listings(
            self._start.read("listing_api"), brands, options.exact_brands
        )
        self.listings = materialize(
            target_listings.drop("product_url").withColumnRenamed("full_url", "url")
        )
        self._fetches = materialize(parse_product_pages(pages, self.listings, options))

        # Aggregate before joining to listings, so frequently fetched pages don't cause fan-out.
        outcomes = first_per_key(
            self._fetches.drop("fields").distinct(),
            [*_URL_KEY, "reason", "price", "bought"],
            ["fetch_id"],
            fetches=count("*"),
        )
        self.states = materialize(outcomes.join(self.listings, _URL_KEY))

    def store_snapshots(
        self, first_batch: int = 1, last_batch: int | None = None
    ) -> DataFrame:
        """Insert the given batches' new states. Return all snapshots this step has inserted."""
        up_to_last_batch = (
            lit(True) if last_batch is None else col("batch_no") <= last_batch
        )
        states = self.states.filter(up_to_last_batch & (col("batch_no") >= first_batch))
        candidates = states.filter("reason is null").select(
            *SNAPSHOT_KEY,
            "source_name",
            self._run.session_id().alias("session_id"),
            "fetch_id",
            col("fetched_at").alias("created_at"),
        )
        unparseable_urls = filter_unparseable_pages(states).select(*_URL_KEY)
        rejected = filter_unparseable_pages(self._fetches).join(
            unparseable_urls, _URL_KEY, "left_semi"
        )
        with self._run.store.change() as change:
            arrival_order = ["fetch_id", "product_id"]
            new_snapshots = change.new_rows(
                "product_api", candidates, SNAPSHOT_KEY, arrival_order
            )
            new_snapshots = with_payload(
                new_snapshots,
                self._fetches.select("fetch_id", "fields"),
                "fetch_id",
                "id",
            )
            new_snapshots = new_snapshots.withColumn(
                "data", build_product_document("fields", "product_id")
            )
            write_step(change, "product_api", new_snapshots, "rejected_pages", rejected)

        inserted = change.read("product_api", since=self._start)
        self._tally(up_to_last_batch, inserted)
        return inserted

    def _tally(self, batch_filter: Column, inserted: DataFrame) -> None:
        states = self.states.filter(batch_filter)
        parsed = states.filter("reason is null").select("source_name", "fetches")
        parsed_minus_inserted = parsed.union(inserted.selectExpr("source_name", "-1"))
        self._run.tally("listings", self.listings.filter(batch_filter))
        self._run.tally("pages_parsed", parsed, "fetches")
        self._run.tally("pages_inserted", inserted)
        self._run.tally("pages_duplicate", parsed_minus_inserted, "fetches")
        self._run.tally("pages_failed", states.filter("reason is not null"), "fetches")


def parse_product_pages(
    pages: DataFrame, listings: DataFrame, options: RefreshOptions
) -> DataFrame:
    """Parse the pages of the materialized ``listings``. The scan filters out nearly all others."""
    pages = prefilter_by_keys(pages, listings.select(*_URL_KEY))
    price = col("price").try_cast("decimal(18,2)")
    reason = coalesce("reason", when(price.isNull(), "price_too_large"))
    parsed = parse_products(pages, options.shops).drop("name", "brand_name")
    return parsed.withColumns({"price": price, "reason": reason})
