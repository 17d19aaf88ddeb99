"""Product matching by barcode or name similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode_outer,
)

from shelfwatch.functions.documents import with_document
from shelfwatch.functions.text import words
from shelfwatch.history.variants import is_barcode
from shelfwatch.ingest.listings import first_listings
from shelfwatch.operators.components import connected_groups
from shelfwatch.operators.similarity import jaccard_join
from shelfwatch.shops import SITE_A, SITE_B, Shop

_PRODUCT_CODES_SCHEMA = (
    "sku string, variant struct<variants: array<struct<barcode: string>>>"
)


def group_by_shared_barcode(snapshots: DataFrame) -> DataFrame:
    """Group products that ever shared a barcode, directly or transitively via sets and refills."""
    codes = array_append(
        coalesce("doc.variant.variants.barcode", array()), col("doc.sku")
    )
    product_barcodes = with_document(snapshots, _PRODUCT_CODES_SCHEMA).select(
        "product_id", explode_outer(F.filter(codes, is_barcode)).alias("barcode")
    )
    return connected_groups(product_barcodes, "product_id", "barcode")


def match_listings_by_name(listings: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pair listings across the two shops whose name words meet a Jaccard similarity threshold."""
    listing_names = with_document(listings, "name string").select(
        "listing_id", "product_id", "source_name", "doc.name"
    )

    def tokenize_names(shop: Shop, id_col: str) -> DataFrame:
        shop_listings = first_listings(listing_names).filter(
            col("source_name") == shop.name
        )
        return shop_listings.select(
            col("product_id").alias(id_col),
            array_distinct(words("name")).alias("words"),
        )

    return jaccard_join(
        tokenize_names(SITE_A, "product_a"),
        tokenize_names(SITE_B, "product_b"),
        threshold,
    )
