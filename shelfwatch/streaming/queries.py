"""Run each streaming job over all available data in a data directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.ingest.validation import LISTING_KINDS
from shelfwatch.sources.schemas import SNAPSHOT_KEY
from shelfwatch.sources.store import Store, create_dry_run_store
from shelfwatch.streaming import ingest, monitoring, prices
from shelfwatch.streaming.landing import read_landing


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product calls and return the inserted snapshots."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "product_api"])
    return _ingest_and_read(store, data_dir, ["product"], "product_api").select(
        "call_id", *SNAPSHOT_KEY, "created_at"
    )


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream single and batch listing calls and return the inserted listings."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "listing_api"])
    inserted_df = _ingest_and_read(store, data_dir, LISTING_KINDS, "listing_api")
    return inserted_df.select(
        "product_id", "call_id", "source_name", "brand_id", "product_url"
    )


def stream_home_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream home calls and return the inserted home documents."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions", "home_api"])
    return _ingest_and_read(store, data_dir, ["home"], "home_api").select(
        "call_id", "source_name", "created_at"
    )


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review calls and return those that were stored or quarantined."""
    store = create_dry_run_store(
        spark, data_dir, ["crawl_sessions", "product_api", "review_api"]
    )
    call_cols = ["call_id", "product_id", "pages"]
    stored_df = _ingest_and_read(store, data_dir, ["review"], "review_api").selectExpr(
        *call_cols, "'stored' as outcome"
    )
    return stored_df.union(
        store.read("rejected_calls").selectExpr(*call_cols, "'quarantined'")
    )


def stream_snapshot_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls per snapshot key that remain after deduplication with a 24-hour watermark."""
    store = create_dry_run_store(spark, data_dir, ["crawl_sessions"])
    ingest.drop_repeated_states(
        store, _read_stream(spark, data_dir, "store_calls")
    ).awaitTermination()
    return (
        store.read("passed_calls")
        .groupBy(*SNAPSHOT_KEY)
        .count()
        .withColumnRenamed("count", "passed")
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and return the price change alerts."""
    store = create_dry_run_store(spark, data_dir)
    prices.watch_prices(
        store, _read_stream(spark, data_dir, "product_api")
    ).awaitTermination()
    return store.read("price_alerts")


def stream_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price and units sold for each product URL."""
    store = create_dry_run_store(spark, data_dir)
    prices.follow_page_prices(
        store, _read_stream(spark, data_dir, "product_pages")
    ).awaitTermination()
    return prices.PAGE_PRICES.read(store)


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running listing and snapshot counts for each session."""
    store = create_dry_run_store(spark, data_dir)
    streams = [
        _read_stream(spark, data_dir, table) for table in ("listing_api", "product_api")
    ]
    monitoring.count_session_rows(store, *streams).awaitTermination()
    return monitoring.SESSION_COUNTERS.read(store)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fetch failures per shop, flagging hours when the crawler may be blocked."""
    store = create_dry_run_store(spark, data_dir)
    monitoring.watch_fetch_health(
        store, _read_stream(spark, data_dir, "product_pages")
    ).awaitTermination()
    return monitoring.FETCH_HEALTH.read(store)


def stream_overdue_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that were not closed within three hours."""
    store = create_dry_run_store(spark, data_dir)
    monitoring.watch_overdue_sessions(
        store, _read_stream(spark, data_dir, "session_calls")
    ).awaitTermination()
    return store.read("overdue_sessions")


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The streaming file source accepts directories and globs but not single files, so use a glob.
    return read_landing(spark, f"{data_dir.rstrip('/')}/{{{table}}}.parquet", table)


def _ingest_and_read(
    store: Store, data_dir: str, kinds: list[str], table: str
) -> DataFrame:
    start_version = store.current()
    ingest.ingest_calls(
        store, _read_stream(store.spark, data_dir, "store_calls"), kinds
    ).awaitTermination()
    return store.read(table, since=start_version)
