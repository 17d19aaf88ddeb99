"""Referential integrity checks between review pages and product snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from shelfwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shelfwatch.sources.schemas import TIME_ORDER


def find_orphaned_reviews(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return review pages that reference a missing snapshot, newest first."""
    snapshot_ids = snapshots.select(col("id").alias("product_snapshot_id"))
    return (
        reviews.join(snapshot_ids, "product_snapshot_id", "left_anti")
        .select(
            col("id").alias("review_id"),
            "product_id",
            "product_snapshot_id",
            "created_at",
        )
        .orderBy(desc("created_at"), desc("review_id"))
    )


def check_links_as_of(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each review page's linked snapshot with the latest snapshot as of its creation.

    The as-of join unions pages and snapshots into one timeline per product and forward-fills the
    latest snapshot, which avoids joining each page to all of its product's snapshots.
    """
    timeline = snapshots.select(
        "product_id", *TIME_ORDER, "price", lit(False).alias("is_review")
    ).unionByName(
        reviews.select(
            "product_id",
            *TIME_ORDER,
            "product_snapshot_id",
            lit(True).alias("is_review")
        ),
        allowMissingColumns=True,
    )
    snapshot = when(~col("is_review"), struct(*TIME_ORDER, "price"))
    asof_df = with_running_aggregates(
        timeline,
        ["product_id"],
        ["created_at", "is_review", "id"],
        current=RunningAggregate("max", snapshot),
    )
    snapshot_products = snapshots.selectExpr(
        "id as product_snapshot_id", "product_id as owner"
    )
    link_state = (
        when(col("owner").isNull(), "missing")
        .when(col("owner") != col("product_id"), "other_product")
        .when(col("product_snapshot_id") == col("current.id"), "current")
        .otherwise("other_time")
    )
    return (
        asof_df.filter("is_review")
        .join(snapshot_products, "product_snapshot_id", "left")
        .select(
            col("id").alias("review_id"),
            "product_id",
            col("current.id").alias("asof_snapshot_id"),
            col("current.price").alias("asof_price"),
            link_state.alias("link_state"),
        )
    )
