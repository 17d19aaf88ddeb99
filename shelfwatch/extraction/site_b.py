"""Extract products from site_b pages, which render the product in plain HTML."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from shelfwatch.functions import html, money
from shelfwatch.functions.evaluation import with_columns_evaluated_once
from shelfwatch.functions.text import as_number, null_if_empty, or_default
from shelfwatch.functions.urls import product_slug
from shelfwatch.shops import SITE_B, Shop

# CSS selectors and attribute names of the product fields.
NAME = "h1.page-product-info-title"
BRAND = "a.fill-vendor span"
PRICE_LABEL = ".page-product-info-newprice span"
MARKET_PRICE_LABEL = ".page-product-info-oldprice span"
SOLD_LABEL = ".sold-qtt strong"
VARIANT_OPTION = "#product-select option"
OPTION_ATTRIBUTES = {
    "id": "value",
    "title": "data-title",
    "sku": "data-sku",
    "price": "data-price",
    "max_order": "data-max-order",
    "qty": "data-max",
}

# The shop's only variant option name, and the fallback quantity for non-numeric stock values.
OPTION_NAME = "Tiêu đề"
UNTRACKED_STOCK_QTY = 999


def with_record(pages: DataFrame, shop: Shop) -> DataFrame:
    """Add a ``site_b`` struct with the extracted product, or the ``reason`` extraction failed."""
    parsed_df = with_columns_evaluated_once(pages, shown=_extract_texts()).withColumns(
        _parsed_columns()
    )
    return parsed_df.select(
        *pages.columns, _build_record(shop.abbreviates_sold).alias(SITE_B.name)
    )


def _site_markup() -> Column:
    return when(col("source_name") == SITE_B.name, col("markup"))


@cache
def _extract_texts() -> Column:
    return html.extract_texts(
        _site_markup(),
        name=NAME,
        brand=BRAND,
        price=PRICE_LABEL,
        market=MARKET_PRICE_LABEL,
        sold=SOLD_LABEL,
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    return {
        "price": money.parse_price_label(_price_label_or_default("shown.price")),
        "market": money.parse_price_label(_price_label_or_default("shown.market")),
        "options": transform(
            html.start_tags(_site_markup(), VARIANT_OPTION), _extract_option_attributes
        ),
    }


@cache
def _build_record(abbreviates_sold: bool) -> Column:
    price = col("price")
    market_price = col("market")
    sold_label = col("shown.sold")
    has_single_option = size("options") == 1
    first_option = get("options", 0)
    variants = transform("options", lambda option: _build_variant(option, price))
    return struct(
        when(price.isNull() | market_price.isNull(), "unreadable_price").alias(
            "reason"
        ),
        when(has_single_option, or_default(first_option["sku"], "")).alias("sku"),
        or_default("shown.name", "").alias("name"),
        product_slug("url").alias("url"),
        or_default("shown.brand", "").alias("brand_name"),
        price,
        _price_label_or_default("shown.price").alias("final_price"),
        _price_label_or_default("shown.market").alias("market_price"),
        money.market_discount(price, market_price).alias("discount_market_percent"),
        money.parse_sold_count(
            sold_label, as_number(sold_label, "int"), abbreviates_sold
        ).alias("bought"),
        lit(True).alias("can_buy"),
        when(has_single_option, _parse_count(first_option["qty"])).alias("qty"),
        when(has_single_option, _parse_count(first_option["max_order"])).alias(
            "max_order"
        ),
        array(lit(OPTION_NAME)).alias("options"),
        when(size("options") > 1, variants).alias("variants"),
    )


def _extract_option_attributes(option: Column) -> Column:
    return html.values(
        **{
            field: html.raw_attribute(option, name)
            for field, name in OPTION_ATTRIBUTES.items()
        }
    )


def _build_variant(option: Column, page_price: Column) -> Column:
    """Build a variant struct. Missing numbers default to zero; unparseable ones use a fallback."""

    def parse_number(field: str, number_type: str) -> Column:
        return as_number(or_default(option[field], "0"), number_type)

    sku = or_default(option["sku"], "")
    price = coalesce(
        money.truncated_division(parse_number("price", "bigint"), 100), page_price
    )
    return struct(
        as_number(option["id"]).alias("id"),
        or_default(option["title"], "").alias("title"),
        sku.alias("sku"),
        sku.alias("barcode"),
        (~parse_number("max_order", "int").eqNullSafe(0)).alias("available"),
        price.alias("price"),
        money.format_price_label(price, money.SITE_B_LABEL_END).alias("final_price"),
        or_default(parse_number("qty", "int"), UNTRACKED_STOCK_QTY).alias("qty"),
        _parse_count(option["max_order"]).alias("max_order"),
    )


def _price_label_or_default(label_col: str) -> Column:
    return or_default(null_if_empty(label_col), "0" + money.SITE_B_LABEL_END)


def _parse_count(text: Column) -> Column:
    return or_default(as_number(text, "int"), 0)
