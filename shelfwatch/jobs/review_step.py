"""Refresh step that loads review pages from the review service's responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfwatch.extraction import reviews
from shelfwatch.ingest.validation import with_snapshot_match
from shelfwatch.jobs.run import Run, write_step
from shelfwatch.operators.inserts import with_payload
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.plans.reviews import PageSelector, pages_after_resume, get_resume_points
from shelfwatch.runtime import materialize
from shelfwatch.shops import SITE_B
from shelfwatch.sources.schemas import REVIEW_PAGE_KEY
from shelfwatch.sources.tables import is_successful_fetch


def store_review_pages(
    run: Run,
    responses: DataFrame,
    page_selector: PageSelector = pages_after_resume,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Insert new review pages and return them with their ``rating_count``.

    Each page is linked to its product's latest snapshot. Only products in ``listings`` are loaded,
    which defaults to all listed products. Store reads are mostly pruned to the products that
    appear in ``responses``.
    """
    envelopes = materialize(
        reviews.drop_parseable_bodies(reviews.with_envelopes(responses))
    )
    malformed_df = reviews.malformed_responses(envelopes)
    with run.store.change() as txn:
        if listings is None:
            listings = txn.read_for("listing_api", envelopes)
        snapshots = txn.read_for("product_api", envelopes)
        resume_points = get_resume_points(
            listings, snapshots, txn.read_for("review_api", envelopes)
        )
        selected_df = materialize(
            page_selector(resume_points, envelopes.drop("body")).select(
                *REVIEW_PAGE_KEY,
                "product_snapshot_id",
                "fetch_id",
                "rating_count",
                lit(run.sessions[SITE_B.name]).alias("session_id"),
                col("fetched_at").alias("created_at"),
            )
        )
        matched_df = with_snapshot_match(selected_df, snapshots).filter("has_snapshot")
        new_df = txn.new_rows("review_api", matched_df, REVIEW_PAGE_KEY, ["fetch_id"])
        new_df = with_payload(
            new_df, filter_selected_bodies(responses, selected_df), "fetch_id", "id"
        )
        inserted_df = write_step(
            txn, "review_api", new_df, "rejected_responses", malformed_df
        )

    page_counts = inserted_df.groupBy("product_id").agg(count("*").alias("pages_saved"))
    run.write_report("review_pages_per_product", page_counts)
    run.tally(
        "review_pages_saved", inserted_df.withColumn("source_name", lit(SITE_B.name))
    )
    return inserted_df.join(selected_df.select("fetch_id", "rating_count"), "fetch_id")


def filter_selected_bodies(responses: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Prefilter response bodies by the selected fetch ids at scan time, before any shuffle."""
    bodies = responses.filter(is_successful_fetch("body")).selectExpr(
        "fetch_id", "body as data"
    )
    return prefilter_by_keys(bodies, selected_df.select("fetch_id"))
