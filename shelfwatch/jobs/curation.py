"""Normalize raw snapshot documents in both layouts into one typed history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    substring_index,
    try_variant_get,
    when,
)

from shelfwatch.functions.documents import (
    variant_to_amount,
    extract_raw_number,
    variant_to_string,
    with_document,
)
from shelfwatch.functions.text import extract_digits
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.runtime import staged
from shelfwatch.sources.store import Store

TABLE = "curated_snapshots"

# Fields of the current nested layout, followed by those specific to the legacy flat layout.
_DOCUMENT_SCHEMA = (
    "name string, brand variant, category_name string, final_price string, market_price string, "
    "category string, price_sale variant"
)


def curate_snapshots(store: Store, output_store: Store) -> DataFrame:
    """Append and return the snapshots missing from ``output_store``, regardless of their age."""
    snapshots = store.read("product_api").withColumnRenamed("id", "snapshot_id")
    with output_store.change() as change:
        missing = snapshots.join(change.read(TABLE), "snapshot_id", "left_anti")
        with staged(missing.select("snapshot_id")) as missing_ids:
            typed = typed_snapshots(prefilter_by_keys(snapshots, missing_ids))
            return change.append(TABLE, typed.join(missing_ids, "snapshot_id"))


def typed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's ``data`` document with typed columns.

    Some historical price labels were written 100 times too high. These are detected by a sale label
    of exactly 100 times the price column, in which case the market price is corrected too.
    """
    flat_brand = variant_to_string(col("doc.brand"))
    nested_brand = variant_to_string(try_variant_get("doc.brand", "$.name", "variant"))
    layout = when(isnull("doc"), "unreadable").when(flat_brand.isNotNull(), "flat")
    is_flat = col("layout") == "flat"
    price = col("price")
    is_scaled_by_100 = (
        ~is_flat & (price > 0) & (_parse_label_amount("doc.final_price") == price * 100)
    )
    market_price = _parse_label_amount("doc.market_price")
    market_price = when(col("labels_mended"), market_price / 100).otherwise(
        market_price
    )
    sale_price = col("doc.price_sale")
    sale_price = when(
        variant_to_string(sale_price).isNull(),
        variant_to_amount(sale_price, extract_raw_number("data", "$.price_sale")),
    )
    return (
        with_document(snapshots, _DOCUMENT_SCHEMA)
        .withColumn("layout", layout.otherwise("nested"))
        .withColumn("labels_mended", is_scaled_by_100.eqNullSafe(True))
        .withColumns(
            {
                "name": col("doc.name"),
                "brand_name": coalesce(flat_brand, nested_brand),
                "category_name": expr(
                    "if(layout = 'flat', doc.category, doc.category_name)"
                ),
                "sale_price": coalesce(when(is_flat, sale_price), price),
                "market_price": when(is_flat, price).otherwise(
                    market_price.try_cast("decimal(18,2)")
                ),
            }
        )
        .drop("data", "doc")
    )


def _parse_label_amount(label_column: str) -> Column:
    return extract_digits(substring_index(label_column, "-", 1)).try_cast(
        "decimal(18,0)"
    )
