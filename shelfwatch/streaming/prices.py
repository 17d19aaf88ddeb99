"""Stream price alerts from snapshots and current prices from product pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.extraction.products import parse_products, filter_unparseable_pages
from shelfwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shelfwatch.runtime import run_in_parallel, staged
from shelfwatch.sources.quarantine import quarantine
from shelfwatch.sources.store import Store
from shelfwatch.sources.tables import is_successful_fetch
from shelfwatch.streaming.landing import for_each_batch, compact_small_folders, start
from shelfwatch.streaming.upserts import KeyedTable

LAST_PRICES = KeyedTable(
    "last_prices", keys=("product_id",), order=("created_at", "id")
)
PAGE_PRICES = KeyedTable(
    "page_prices", keys=("source_name", "url"), order=("fetched_at", "fetch_id")
)


def watch_prices(
    store: Store, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each price change to ``price_alerts``. Snapshots are assumed to arrive in ID order.

    The latest prices are stored in a table committed atomically with the alerts. Per-key streaming
    state would cause skew by sending all rows for a hot product to a single task.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with store.change() as txn:
            last_prices_df = LAST_PRICES.read_for(txn, batch_df)
            run_in_parallel(
                store.spark,
                partial(
                    txn.append, "price_alerts", price_alerts(batch_df, last_prices_df)
                ),
                partial(LAST_PRICES.upsert, txn, LAST_PRICES.winners(batch_df)),
            )
        compact_small_folders(store, "price_alerts")

    prices_df = snapshots.filter("price > 0").select(
        "product_id", "id", "price", "created_at"
    )
    return start(for_each_batch(prices_df, process_batch), store, "price-alerts", every)


def price_alerts(incoming_df: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return an alert for each change in a product's price, ignoring out-of-order snapshots."""
    history_df = last_prices.withColumn("is_new", lit(False)).unionByName(
        incoming_df.withColumn("is_new", lit(True))
    )
    prior_latest = RunningAggregate(
        "max", struct("created_at", "id", "price"), exclusive=True
    )
    return (
        with_running_aggregates(
            history_df, ["product_id"], ["is_new", "id"], before=prior_latest
        )
        .filter("struct(created_at, id) > struct(before.created_at, before.id)")
        .filter("price != before.price")
        .selectExpr(
            "id as snapshot_id",
            "product_id",
            "before.price as old_price",
            "price as new_price",
            "price - before.price as price_change",
            "created_at as changed_at",
        )
    )


def follow_page_prices(
    store: Store, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each URL's latest parseable fetch to ``PAGE_PRICES``, regardless of arrival order."""

    def process_batch(batch_df: DataFrame) -> None:
        with store.change() as txn, staged(batch_df) as staged_df:
            run_in_parallel(
                store.spark,
                partial(
                    PAGE_PRICES.upsert,
                    txn,
                    PAGE_PRICES.winners(staged_df.filter("reason is null")),
                ),
                partial(
                    quarantine,
                    txn,
                    "rejected_pages",
                    filter_unparseable_pages(staged_df),
                ),
            )
        compact_small_folders(store, "rejected_pages")

    parsed_df = parse_products(pages.filter(is_successful_fetch())).drop(
        "brand_name", "fields"
    )
    return start(for_each_batch(parsed_df, process_batch), store, "page-prices", every)
