"""Maintain one current row per rating.

A stored review page is never refreshed, so ratings that are added or edited later only appear in
new responses for the same page numbers. This job captures those changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from shelfwatch.extraction.reviews import malformed_responses, with_envelopes
from shelfwatch.history.ratings import dated_ratings
from shelfwatch.runtime import materialize
from shelfwatch.sources.quarantine import quarantine
from shelfwatch.sources.store import Store
from shelfwatch.sources.tables import is_successful_fetch

_KEY = ["product_id", "rating_id"]
_VALUE_COLUMNS = ["rate", "content", "author", "rated_at"]


def merge_ratings(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the responses' ratings into the ``ratings`` table; return each row with its outcome.

    The table is initialized from the stored review pages. A response replaces a row only if it was
    fetched after the row's ``as_of``, so stale responses are ignored and the merge is idempotent.
    """
    if not store.current().folders.get("ratings"):
        with store.change() as change:
            change.replace("ratings", dated_ratings(change.read("review_api")))

    pages = responses.filter(is_successful_fetch("body")).selectExpr(
        "product_id", "fetch_id as id", "fetched_at as created_at", "body as data"
    )
    with store.change() as change:
        merged = materialize(
            _pack_rating_versions(change.read("ratings"), "old")
            .join(_pack_rating_versions(dated_ratings(pages), "new"), _KEY, "full")
            .withColumn(
                "kept", expr("if(old is null or new.as_of > old.as_of, new, old)")
            )
            .selectExpr(
                *_KEY,
                "kept.shown.*",
                "kept.as_of",
                "case when old is null then 'inserted' when kept.shown != old.shown then 'updated' "
                "else 'kept' end as outcome",
            )
        )
        change.replace("ratings", merged)
        quarantine(
            change, "rejected_responses", malformed_responses(with_envelopes(responses))
        )
    return merged


def _pack_rating_versions(ratings: DataFrame, alias: str) -> DataFrame:
    return ratings.select(
        *_KEY, struct(struct(*_VALUE_COLUMNS).alias("shown"), "as_of").alias(alias)
    )
