"""Parse review service responses into outcomes, rating counts and pagination metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from shelfwatch.functions.documents import with_document
from shelfwatch.functions.money import truncated_division
from shelfwatch.shops import RATINGS_PER_PAGE
from shelfwatch.sources.tables import is_successful_fetch

_ENVELOPE_SCHEMA = "total bigint, list_ratings array<struct<id: bigint>>"


def page_count(total: Column) -> Column:
    """Return the number of pages needed for ``total`` ratings, using exact integer arithmetic."""
    return truncated_division(total, RATINGS_PER_PAGE) + (
        total % RATINGS_PER_PAGE > 0
    ).cast("int")


def with_envelopes(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` (failed, malformed, empty or ok) and pagination columns.

    If a parsed body has no total, ``stated_total`` is null and ``total`` defaults to 0.
    """
    is_successful = is_successful_fetch("body")
    parsed = with_document(
        responses, _ENVELOPE_SCHEMA, when(is_successful, col("body"))
    )
    is_parsed = col("doc").isNotNull()
    rating_count = coalesce(array_size("doc.list_ratings"), lit(0))
    total = when(is_parsed, coalesce("stated_total", lit(0)))
    is_empty = col("rating_count") == 0
    return (
        parsed.withColumns(
            {
                "rating_count": when(is_parsed, rating_count),
                "stated_total": col("doc.total"),
            }
        )
        .withColumns(
            {
                "outcome": when(~is_successful, "failed")
                .when(~is_parsed, "malformed")
                .when(is_empty, "empty")
                .otherwise("ok"),
                "is_readable": is_parsed,
                "total": total,
                "total_pages": page_count(total),
                "is_last": is_empty
                | (col("page_no").cast("bigint") * RATINGS_PER_PAGE >= total),
            }
        )
        .drop("doc")
    )


def drop_parseable_bodies(envelopes: DataFrame) -> DataFrame:
    """Shrink rows for planning by nulling all bodies except malformed ones needed for quarantine."""
    return envelopes.withColumn(
        "body", when(col("outcome") == "malformed", col("body"))
    )


def malformed_responses(envelopes: DataFrame) -> DataFrame:
    """Return deduplicated responses whose body is not a single JSON object, for quarantine."""
    malformed = envelopes.filter("outcome = 'malformed'").dropDuplicates(["fetch_id"])
    return malformed.withColumn("reason", lit("not_a_json_object"))
