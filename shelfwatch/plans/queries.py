"""Fetch planning queries over a data directory. Plans are published as Parquet and read back."""

from pyspark.sql import DataFrame, SparkSession
from shelfwatch.extraction.reviews import with_envelopes
from shelfwatch.plans import brands, reviews
from shelfwatch.plans.listings import (
    build_listing_plan,
    build_new_run_plan,
    get_next_run_id,
)
from shelfwatch.plans.products import (
    build_product_plan,
    build_refetch_plan,
    find_repriced_products,
)
from shelfwatch.runtime import materialize, create_scratch_folder
from shelfwatch.sources.publish import publish
from shelfwatch.sources.tables import read_for_parsing, read_table


def brand_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the brand file as an ordered list with slugs and batch numbers."""
    return brands.build_target_brands(read_table(spark, data_dir, "brand_lines"))


def listings_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target brand's listings and product URLs, matching names by substring."""
    brand_names = brands.parse_brand_names(read_table(spark, data_dir, "brand_lines"))
    listings = read_table(spark, data_dir, "listing_api")
    return brands.match_listings(listings, brand_names).drop("listing_id")


def listings_by_exact_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target brand's listings, matching names by case-insensitive equality."""
    brand_names = brands.parse_brand_names(read_table(spark, data_dir, "brand_lines"))
    listings = read_table(spark, data_dir, "listing_api")
    return brands.match_listings(listings, brand_names, exact=True).drop(
        "listing_id", "exact_match"
    )


def listing_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next collection page for each unfinished brand crawl."""
    target_brands = materialize(brand_list_read(spark, data_dir))
    return _publish_and_read(
        build_listing_plan(
            read_for_parsing(spark, data_dir, "listing_pages"), target_brands
        )
    )


def listing_run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the first collection pages of a new listing run, using the next run ID."""
    run_id = get_next_run_id(read_table(spark, data_dir, "listing_pages"))
    plan = build_new_run_plan(materialize(brand_list_read(spark, data_dir)), run_id)
    return plan if plan.isEmpty() else _publish_and_read(plan)


def product_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target product URLs that have not been fetched successfully."""
    target_brands = brands.assign_single_batch(
        brands.parse_brand_names(read_table(spark, data_dir, "brand_lines"))
    )
    target_listings = brands.filter_target_listings(
        read_table(spark, data_dir, "listing_api"), target_brands
    )
    return _publish_and_read(
        build_product_plan(
            target_listings, read_table(spark, data_dir, "product_pages")
        )
    )


def product_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target product URLs with no successful fetch on the latest day in the log."""
    listings = read_table(spark, data_dir, "listing_api")
    target_listings = brands.filter_target_listings(
        listings, brand_list_read(spark, data_dir)
    )
    return _publish_and_read(
        build_refetch_plan(
            target_listings, read_table(spark, data_dir, "product_pages")
        )
    )


def review_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot and next review page for each reviewable product."""
    tables = [
        read_table(spark, data_dir, table)
        for table in ("listing_api", "product_api", "review_api")
    ]
    return reviews.get_resume_points(*tables)


def review_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending review pages with their request URLs."""
    envelopes = with_envelopes(read_for_parsing(spark, data_dir, "review_responses"))
    return _publish_and_read(
        reviews.build_review_plan(review_resume_points(spark, data_dir), envelopes)
    )


def review_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing review page ranges that resuming from the highest page would skip."""
    return reviews.find_page_gaps(read_table(spark, data_dir, "review_api"))


def review_gap_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests to backfill missing review pages of reviewable products."""
    resume_points = review_resume_points(spark, data_dir)
    return _publish_and_read(
        reviews.build_gap_plan(resume_points, read_table(spark, data_dir, "review_api"))
    )


def _publish_and_read(plan: DataFrame) -> DataFrame:
    spark = plan.sparkSession
    return spark.read.schema(plan.schema).parquet(
        publish(plan, create_scratch_folder(spark, "plan"), "parquet")
    )
