"""Plan fetches for product pages that are missing, stale or known to have a new price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit, struct, when

from shelfwatch.functions.calendar import shop_day_start
from shelfwatch.functions.urls import numeric_id
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.picking import latest_per_key
from shelfwatch.sources.schemas import TIME_ORDER
from shelfwatch.sources.tables import is_successful_fetch

_URL_KEY = ["source_name", "full_url"]


def build_product_plan(target_listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return URLs from ``filter_target_listings`` with no successful fetch, with attempt counts."""
    urls = (
        target_listings.filter("product_url != ''")
        .groupBy(*_URL_KEY)
        .agg(count("*").alias("listings"))
    )
    # Successful fetches deduplicate to one row per URL; failures stay distinct for counting.
    failure = when(
        ~is_successful_fetch(), struct("fetched_at", "fetch_id", "http_status")
    )
    fetch_stats = (
        pages.select(
            "source_name", col("url").alias("full_url"), failure.alias("failure")
        )
        .distinct()
        .groupBy(*_URL_KEY)
        .agg(
            F.max(col("failure").isNull()).alias("is_fetched"),
            count("failure").alias("attempts"),
            F.max("failure").alias("last"),
        )
    )
    return (
        urls.join(fetch_stats, _URL_KEY, "left")
        .filter(~col("is_fetched").eqNullSafe(True))
        .select(
            *_URL_KEY,
            "listings",
            coalesce("attempts", lit(0)).alias("attempts"),
            col("last.http_status").alias("last_status"),
            col("last.fetched_at").alias("last_fetched_at"),
        )
    )


def build_refetch_plan(
    target_listings: DataFrame, pages: DataFrame, due_since: Column | None = None
) -> DataFrame:
    """Return URLs from ``filter_target_listings`` with no successful fetch since ``due_since``.

    The cutoff is inclusive and defaults to the start of the shop-local day of the latest fetch.
    ``attempts`` counts the failed fetches since the cutoff.
    """
    if due_since is None:
        due_since = pages.agg(F.max(shop_day_start("fetched_at"))).scalar()
    urls = (
        target_listings.filter("product_url != ''")
        .groupBy(*_URL_KEY)
        .agg(count("*").alias("listings"), F.min("batch_no").alias("batch_no"))
    )
    fetch_stats = (
        pages.withColumns(
            {"full_url": col("url"), "is_recent": col("fetched_at") >= due_since}
        )
        .groupBy(*_URL_KEY)
        .agg(
            F.max(when(is_successful_fetch(), col("fetched_at"))).alias("last_good_at"),
            countDistinct(when(col("is_recent"), col("fetch_id"))).alias("attempts"),
        )
    )
    return (
        urls.withColumn("due_since", due_since)
        .join(fetch_stats, _URL_KEY, "left")
        .filter("(last_good_at >= due_since) is not true")
        .fillna(0, ["attempts"])
    )


def find_repriced_products(cards: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find products whose latest card is newer than their latest snapshot and differs in price.

    A collection page lists dozens of prices, so this detects changes without fetching each product.
    """
    priced_cards = cards.filter("id is not null and list_price > 0").selectExpr(
        "source_name", "id as number", "list_price", "fetched_at", "fetch_id", "card_no"
    )
    latest_cards = latest_per_key(
        priced_cards, ["source_name", "number"], ["fetched_at", "fetch_id", "card_no"]
    )
    snapshot_prices = snapshots.select(
        "product_id", "source_name", "price", *TIME_ORDER
    )
    latest_snapshots = latest_per_key(snapshot_prices, ["product_id"], TIME_ORDER)
    keyed_snapshots = latest_snapshots.withColumn("number", numeric_id("product_id"))
    return (
        lookup_join(keyed_snapshots, latest_cards, ["source_name", "number"])
        .filter("fetched_at > created_at and list_price is distinct from price")
        .selectExpr(
            "product_id",
            "price as stored_price",
            "created_at as stored_at",
            "list_price",
            "fetched_at as listed_at",
        )
    )
