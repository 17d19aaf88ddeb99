"""Repair the URLs of stored listings using the shops' current product cards.

A listing is stored once and never refreshed. If it was ingested without a URL, or the URL has
since changed, the product page is no longer fetched and its history stops updating.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from shelfwatch.extraction.cards import card_slots, listing_document
from shelfwatch.functions.documents import with_document
from shelfwatch.operators.joins import lookup_join, sparse_left_join
from shelfwatch.operators.picking import latest_per_key
from shelfwatch.runtime import materialize
from shelfwatch.sources.store import Store

_PRODUCT_KEY = ["source_name", "product_id"]
_OUTCOME = """case
    when (fetched_at >= created_at) is not true then 'unseen'
    when coalesce(doc.url, '') = '' then 'filled'
    when doc.url != url then 'moved'
    else 'kept' end"""


def repair_listings(store: Store, pages: DataFrame) -> DataFrame:
    """Update each listing's document and URL from its latest card, if the card's URL differs.

    Cards match listings on shop and product id, regardless of which brand's page they appear on.
    Returns every ``listing_id`` with its card's ``fetch_id`` and an ``outcome``: ``unseen`` if no
    card is at least as recent as the listing, ``filled`` if its document had no URL, ``moved`` if
    it had a different URL, and ``kept`` otherwise.

    No other column changes, and no rows are inserted or deleted. The table is replaced in one
    commit, which is skipped if there is nothing to repair, as on a rerun.
    """
    with store.change() as change:
        listings = change.read("listing_api")
        outcomes = materialize(_classify_listings(listings, latest_cards(pages)))
        updates = outcomes.filter("new_url is not null").select(
            "listing_id", "new_url", "new_data"
        )
        if not updates.isEmpty():
            repaired = sparse_left_join(listings, updates, ["listing_id"]).withColumns(
                {
                    "product_url": coalesce("new_url", "product_url"),
                    "data": coalesce("new_data", "data"),
                }
            )
            change.replace("listing_api", repaired)
    return outcomes.select("listing_id", "outcome", "fetch_id")


def latest_cards(pages: DataFrame) -> DataFrame:
    """Return the latest complete card per shop and ``product_id`` from collection pages."""
    cards = (
        card_slots(pages)
        .filter("is_complete and id is not null")
        .drop("raw_id", "is_complete")
    )
    keyed_cards = cards.withColumn("product_id", col("id").cast("string"))
    return latest_per_key(
        keyed_cards, _PRODUCT_KEY, ["fetched_at", "fetch_id", "card_no"]
    )


def _classify_listings(listings: DataFrame, cards: DataFrame) -> DataFrame:
    """Determine each listing's repair outcome.

    Only the URL of a stored document is shuffled, and only rows to repair carry a new document.
    """
    stored_urls = with_document(listings, "url string").select(
        "listing_id", *_PRODUCT_KEY, "created_at", "doc"
    )
    needs_repair = col("outcome").isin("filled", "moved")
    return (
        lookup_join(stored_urls, cards, _PRODUCT_KEY, "left")
        .withColumn("outcome", expr(_OUTCOME))
        .select(
            "listing_id",
            "outcome",
            when(col("outcome") != "unseen", col("fetch_id")).alias("fetch_id"),
            when(needs_repair, col("url")).alias("new_url"),
            when(needs_repair, listing_document()).alias("new_data"),
        )
    )
