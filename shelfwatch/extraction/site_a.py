"""Extract products from site_a pages, which embed the product as JSON in a script."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    get,
    is_variant_null,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from shelfwatch.functions import html, money
from shelfwatch.functions.documents import parse_leading_object
from shelfwatch.functions.evaluation import with_columns_evaluated_once, let
from shelfwatch.functions.text import first_number, or_default
from shelfwatch.runtime import configure
from shelfwatch.shops import SITE_A, Shop

# The script variable that holds the product, and the CSS selector of the units-sold label.
SCRIPT_VARIABLE = "window.F1GENZ_vars"
SOLD_LABEL = ".bottomloopend21"

# Schema of the embedded product JSON. Amounts are in hundredths of a dong.
PRODUCT_SCHEMA = """
    id bigint, title string, handle string, vendor string, type string, available boolean,
    price_min bigint, compare_at_price_min bigint, options array<string>,
    variants array<struct<
        id: bigint, title: string, sku: string, barcode: string, available: boolean, price: bigint,
        compare_at_price: bigint, inventory_quantity: int, old_inventory_quantity: int>>
"""

# Fields that must not be null in strict mode. Variant prices are unused for single-variant products.
PRODUCT_AMOUNTS = ["price_min", "compare_at_price_min"]
VARIANT_QUANTITIES = ["inventory_quantity", "old_inventory_quantity"]
VARIANT_AMOUNTS = ["price", "compare_at_price"]
NULL_AMOUNT = "null_amount"

# Captures a script from the first brace after ``product:`` and ``data:``, unless that object is empty.
_PRODUCT_JSON_PATTERN = r"(?s)\A(?>.*?product:)(?>.*?data:)[^{]*+(\{(?!\s*+\}).*)"


def with_record(pages: DataFrame, shop: Shop) -> DataFrame:
    """Add a ``site_a`` struct with the extracted product, or the ``reason`` extraction failed.

    If the shop rejects null amounts, the record also lists its ``null_fields``.
    """
    configure(pages.sparkSession)
    parsed_df = with_columns_evaluated_once(
        pages, **_parsed_columns(shop.rejects_null_amounts)
    )
    return parsed_df.select(*pages.columns, _build_record(shop).alias(SITE_A.name))


@cache
def _parsed_columns(is_strict: bool) -> dict[str, Column]:
    is_site_a = col("source_name") == SITE_A.name

    def parse_first_product(schema: str) -> Column:
        scripts = when(is_site_a, col("scripts"))
        return get(
            array_compact(
                transform(scripts, lambda script: _parse_embedded_json(script, schema))
            ),
            0,
        )

    columns = {
        "product": parse_first_product(PRODUCT_SCHEMA),
        "sold_label": html.text_of(
            html.find(when(is_site_a, col("markup")), SOLD_LABEL)
        ),
    }
    if is_strict:
        product_ddl, variant_ddl = (
            ", ".join(f"{name} variant" for name in names)
            for names in (PRODUCT_AMOUNTS, VARIANT_QUANTITIES + VARIANT_AMOUNTS)
        )
        amounts = parse_first_product(
            f"{product_ddl}, variants array<struct<{variant_ddl}>>"
        )
        columns["null_fields"] = let(amounts, _null_fields)
    return columns


def _null_fields(product: Column) -> Column:
    """List the amounts set to JSON null, with their 1-based variant number (0 for the product)."""

    def find_nulls(record: Column, variant_no: Column, names: list[str]) -> Column:
        fields = [
            when(
                is_variant_null(record[name]),
                struct(variant_no.alias("variant_no"), lit(name).alias("field_name")),
            )
            for name in names
        ]
        return array_compact(array(*fields))

    def find_variant_nulls(variant: Column, index: Column) -> Column:
        return when(
            size(product["variants"]) > 1,
            find_nulls(variant, index + 1, VARIANT_QUANTITIES + VARIANT_AMOUNTS),
        ).otherwise(find_nulls(variant, index + 1, VARIANT_QUANTITIES))

    variant_nulls = coalesce(
        flatten(transform(product["variants"], find_variant_nulls)), array()
    )
    return concat(find_nulls(product, lit(0), PRODUCT_AMOUNTS), variant_nulls)


@cache
def _build_record(shop: Shop) -> Column:
    product = col("product")
    sold_label = col("sold_label")
    price = _hundredths_to_dong(product["price_min"])
    market_price = _hundredths_to_dong(product["compare_at_price_min"])
    variants = product["variants"]
    has_single_variant = size(variants) == 1
    first_variant = get(variants, 0)
    reason = when(product.isNull(), "no_product_object")
    diagnostic_cols = []
    if shop.rejects_null_amounts:
        reason = reason.when(size("null_fields") > 0, NULL_AMOUNT)
        diagnostic_cols = ["null_fields"]
    return struct(
        reason.alias("reason"),
        *diagnostic_cols,
        product["id"].alias("id"),
        when(has_single_variant, first_variant["sku"]).alias("sku"),
        or_default(product["title"], "").alias("name"),
        or_default(product["handle"], "").alias("url"),
        or_default(product["vendor"], "").alias("brand_name"),
        or_default(product["type"], "").alias("category_name"),
        price.alias("price"),
        money.format_price_label(price, money.SITE_A_LABEL_END).alias("final_price"),
        money.format_price_label(market_price, money.SITE_A_LABEL_END).alias(
            "market_price"
        ),
        money.market_discount(price, market_price).alias("discount_market_percent"),
        money.parse_sold_count(
            sold_label, first_number(sold_label, "int"), shop.abbreviates_sold
        ).alias("bought"),
        or_default(product["available"], False).alias("can_buy"),
        when(
            has_single_variant, or_default(first_variant["inventory_quantity"], 0)
        ).alias("qty"),
        when(
            has_single_variant, or_default(first_variant["old_inventory_quantity"], 0)
        ).alias("old_qty"),
        or_default(product["options"], []).alias("options"),
        when(size(variants) > 1, transform(variants, _build_variant)).alias("variants"),
    )


def _parse_embedded_json(script: Column, schema: str) -> Column:
    """Parse a script's product JSON. The parser finds its end, so braces in strings are safe."""
    json_text = get(regexp_extract_all(script, lit(_PRODUCT_JSON_PATTERN)), 0)
    return when(
        script.contains(SCRIPT_VARIABLE), parse_leading_object(json_text, schema)
    )


def _build_variant(variant: Column) -> Column:
    price = _hundredths_to_dong(variant["price"])
    market_price = _hundredths_to_dong(variant["compare_at_price"])
    return struct(
        variant["id"].alias("id"),
        or_default(variant["title"], "").alias("title"),
        variant["sku"].alias("sku"),
        variant["barcode"].alias("barcode"),
        or_default(variant["available"], False).alias("available"),
        price.alias("price"),
        money.format_price_label(price, money.SITE_A_LABEL_END).alias("final_price"),
        money.format_price_label(market_price, money.SITE_A_LABEL_END).alias(
            "market_price"
        ),
        or_default(variant["inventory_quantity"], 0).alias("qty"),
        or_default(variant["old_inventory_quantity"], 0).alias("old_qty"),
    )


def _hundredths_to_dong(hundredths: Column) -> Column:
    return money.truncated_division(or_default(hundredths, 0), 100)
