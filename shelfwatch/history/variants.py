"""Variant-level stock and prices, and cross-shop price comparison by barcode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode_outer, struct, when

from shelfwatch.functions.documents import with_document
from shelfwatch.history.snapshots import latest_documents
from shelfwatch.operators.ordered import runs
from shelfwatch.runtime import materialize
from shelfwatch.shops import SITE_A, SITE_B
from shelfwatch.sources.schemas import TIME_ORDER

_OFFERS_SCHEMA = """
    sku string, qty int, can_buy boolean,
    variant struct<variants: array<struct<
        id: bigint, title: string, sku: string, barcode: string, price: bigint, qty: int,
        available: boolean>>>
"""
_AVAILABILITY_SCHEMA = (
    "variant struct<variants: array<struct<id: bigint, available: boolean>>>"
)


def is_barcode(code: Column) -> Column:
    return code.rlike(r"\A[0-9]{13}\z")


def current_offers(snapshots: DataFrame) -> DataFrame:
    """Explode each product's latest snapshot into variant rows, using variant 0 if it has none."""
    variants = posexplode_outer("doc.variant.variants").alias("place", "variant")
    return (
        latest_documents(snapshots, _OFFERS_SCHEMA)
        .select(
            "product_id",
            "source_name",
            "price",
            "doc.sku",
            "doc.qty",
            "doc.can_buy",
            variants,
        )
        .selectExpr(
            "product_id",
            "coalesce(place + 1, 0) as variant_no",
            "source_name",
            "variant.id as variant_id",
            "variant.title as title",
            "if(place is null, sku, variant.sku) as sku",
            "if(place is null, sku, variant.barcode) as barcode",
            "if(place is null, price, try_cast(variant.price as decimal(18,2))) as price",
            "if(place is null, qty, variant.qty) as qty",
            "if(place is null, can_buy, variant.available) as available",
        )
    )


def price_gaps(snapshots: DataFrame) -> DataFrame:
    """Return each shop's cheapest current offer and the price gap for barcodes listed by both."""

    def get_cheapest_offer(shop_name: str) -> Column:
        return F.min(
            when(col("source_name") == shop_name, struct("price", "product_id"))
        )

    gap = col("b.price") - col("a.price")
    return (
        current_offers(snapshots)
        .filter(is_barcode(col("barcode")) & (col("price") > 0))
        .groupBy("barcode")
        .agg(
            get_cheapest_offer(SITE_A.name).alias("a"),
            get_cheapest_offer(SITE_B.name).alias("b"),
        )
        .filter("a is not null and b is not null")
        .select(
            "barcode",
            col("a.product_id").alias("product_a"),
            col("a.price").alias("price_a"),
            col("b.product_id").alias("product_b"),
            col("b.price").alias("price_b"),
            gap.alias("gap"),
            when(gap > 0, SITE_A.name)
            .when(gap < 0, SITE_B.name)
            .otherwise("same")
            .alias("cheaper"),
        )
    )


def stockouts(snapshots: DataFrame) -> DataFrame:
    """Return each variant's out-of-stock intervals and when it was next observed in stock."""
    valid_variants_expr = "filter(doc.variant.variants, one -> one.id is not null and one.available is not null)"
    dedup_expr = "filter(seen, (one, place) -> array_position(ids, one.id) = place + 1)"
    observations = materialize(
        with_document(snapshots, _AVAILABILITY_SCHEMA)
        .withColumn("seen", expr(valid_variants_expr))
        .withColumn("ids", col("seen.id"))
        .selectExpr(
            "product_id",
            *TIME_ORDER,
            f"inline({dedup_expr}) as (variant_id, available)",
        )
    )
    return (
        runs(observations, ["product_id", "variant_id"], TIME_ORDER, "available")
        .filter("not available")
        .selectExpr(
            "product_id",
            "variant_id",
            "first.id as first_snapshot_id",
            "first.created_at as started_at",
            "length as observations",
            "following.created_at as restocked_at",
        )
    )
