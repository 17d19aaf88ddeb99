"""Report each product's coverage across listings, snapshots and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfwatch.functions.calendar import hours


def coverage(
    listings: DataFrame,
    snapshots: DataFrame,
    reviews: DataFrame,
    stale_hours: int = 336,
) -> DataFrame:
    """Return each product's first listing time, snapshot and review page counts, and freshness."""
    product_events = (
        listings.selectExpr("product_id", "created_at as listed_at")
        .unionByName(
            snapshots.selectExpr("product_id", "created_at as seen_at"),
            allowMissingColumns=True,
        )
        .unionByName(
            reviews.select("product_id", "pages").distinct(), allowMissingColumns=True
        )
    )
    max_snapshot_at = snapshots.agg(F.max("created_at")).scalar()
    coverage_state = (
        when(col("listed_at").isNull(), "unlisted")
        .when(col("snapshots") == 0, "never_crawled")
        .when(col("last_snapshot_at") < max_snapshot_at - hours(stale_hours), "stale")
        .otherwise("fresh")
    )
    return (
        product_events.groupBy("product_id")
        .agg(
            F.min("listed_at").alias("listed_at"),
            count("seen_at").alias("snapshots"),
            F.max("seen_at").alias("last_snapshot_at"),
            count("pages").alias("review_pages"),
        )
        .withColumn("coverage_state", coverage_state)
    )
