"""Compute review resume points, plan page requests and select the responses to store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    row_number,
    struct,
)

from shelfwatch.extraction.reviews import page_count
from shelfwatch.functions.urls import numeric_id, review_url
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import with_previous
from shelfwatch.operators.picking import first_per_key
from shelfwatch.operators.ranges import expand_range
from shelfwatch.shops import SEQUENTIAL_REVIEW_PAGES, SITE_B
from shelfwatch.sources.schemas import TIME_ORDER

# Takes resume points and responses with parsed envelopes, and returns the pages to store.
PageSelector = Callable[[DataFrame, DataFrame], DataFrame]


def get_resume_points(
    listings: DataFrame, snapshots: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the numeric ID, latest snapshot and next review page for each reviewable product.

    The next page follows the highest stored page. Only site_b products with a snapshot and a
    nonzero numeric ID are reviewable.
    """
    reviewable_products = (
        listings.filter(col("source_name") == SITE_B.name)
        .select("product_id", numeric_id("product_id").alias("numeric_id"))
        .filter("numeric_id != 0")
        .dropDuplicates(["product_id"])
    )
    latest_snapshots = snapshots.groupBy("product_id").agg(
        F.max(struct(*TIME_ORDER))["id"].alias("product_snapshot_id")
    )
    highest_pages = reviews.groupBy("product_id").agg(
        F.max("pages").alias("latest_page")
    )
    return (
        reviewable_products.join(latest_snapshots, "product_id")
        .join(highest_pages, "product_id", "left")
        .withColumn("latest_page", greatest("latest_page", lit(0)))
        .withColumn("next_page", col("latest_page").cast("bigint") + 1)
    )


def build_review_plan(resume_points: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Plan requests from the resume point through the last page implied by the latest known total.

    If a product's total is unknown, only its next page is requested; that response gives the total.
    """
    latest_totals = (
        envelopes.filter("stated_total is not null")
        .groupBy("product_id")
        .agg(max_by("stated_total", struct("fetched_at", "fetch_id")).alias("total"))
    )
    page_ranges = resume_points.join(latest_totals, "product_id", "left").withColumn(
        "last_page", coalesce(page_count(col("total")), "next_page")
    )
    return expand_range(page_ranges, "next_page", "last_page", "page_no").select(
        "product_id",
        "page_no",
        "total",
        review_url("numeric_id", "page_no").alias("url"),
    )


def find_page_gaps(reviews: DataFrame) -> DataFrame:
    """Find missing page ranges below each product's highest page, which resuming would skip."""
    stored_pages = reviews.filter("pages >= 1").select("product_id", "pages").distinct()
    return (
        with_previous(stored_pages, ["product_id"], ["pages"], ["pages"])
        .selectExpr(
            "product_id",
            "coalesce(previous.pages, 0) + 1 as first_page",
            "pages - 1 as last_page",
        )
        .filter("first_page <= last_page")
        .withColumn("missing_pages", expr("last_page - first_page + 1"))
    )


def build_gap_plan(resume_points: DataFrame, reviews: DataFrame) -> DataFrame:
    """Plan requests to backfill the gaps from ``find_page_gaps`` for reviewable products."""
    gaps = lookup_join(
        find_page_gaps(reviews),
        resume_points.select("product_id", "numeric_id"),
        ["product_id"],
    )
    return expand_range(gaps, "first_page", "last_page", "page_no").select(
        "product_id", "page_no", review_url("numeric_id", "page_no").alias("url")
    )


def pages_after_resume(resume_points: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Select the pages to store when they are fetched concurrently, allowing gaps.

    The page at the resume point must contain ratings. Its total determines the last page to keep.
    """
    responses = envelopes.filter("is_readable")
    resume_candidates = responses.select(
        "product_id",
        col("page_no").cast("bigint").alias("next_page"),
        "fetch_id",
        "rating_count",
        "total_pages",
    )
    page_ranges = (
        first_per_key(resume_candidates, ["product_id", "next_page"], ["fetch_id"])
        .filter("rating_count > 0")
        .join(resume_points, ["product_id", "next_page"])
        .select(
            "product_id",
            "product_snapshot_id",
            "next_page",
            greatest("total_pages", "next_page").alias("last_page"),
        )
    )
    pages = lookup_join(_get_first_responses(responses), page_ranges, ["product_id"])
    return pages.filter("page_no between next_page and last_page").withColumnRenamed(
        "page_no", "pages"
    )


def pages_in_sequence(
    resume_points: DataFrame,
    envelopes: DataFrame,
    last_page: int = SEQUENTIAL_REVIEW_PAGES,
) -> DataFrame:
    """Select the pages to store when fetched sequentially, up to a missing, empty or final page.

    Each window partition (one product) holds at most ``last_page`` rows.
    """
    responses = _get_first_responses(
        envelopes.filter(col("is_readable") & (col("page_no") <= last_page))
    )
    product_window = Window.partitionBy("product_id").orderBy("page_no")
    return (
        responses.filter("page_no >= 1")
        .join(resume_points, "product_id")
        .filter("page_no >= next_page")
        .withColumn("step", row_number().over(product_window))
        .withColumn(
            "ends_passed",
            count_if("is_last").over(
                product_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("page_no = next_page + step - 1 and ends_passed = 0")
        .withColumnRenamed("page_no", "pages")
    )


def pages_below_highest(resume_points: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Select fetched pages up to each product's highest page. Any not yet stored backfill gaps."""
    pages = lookup_join(
        _get_first_responses(envelopes.filter("is_readable")),
        resume_points,
        ["product_id"],
    )
    return pages.filter("page_no between 1 and latest_page").withColumnRenamed(
        "page_no", "pages"
    )


def _get_first_responses(responses: DataFrame) -> DataFrame:
    """Return the first readable response per page, dropping it if it has no ratings."""
    return first_per_key(responses, ["product_id", "page_no"], ["fetch_id"]).filter(
        "rating_count > 0"
    )
