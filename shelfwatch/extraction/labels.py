"""Lenient parsing of the free-form price and units-sold labels on product pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfwatch.extraction import site_a, site_b
from shelfwatch.functions import html, money
from shelfwatch.functions.urls import by_shop
from shelfwatch.shops import SHOP_NAMES, SITE_A, SITE_B
from shelfwatch.sources.tables import is_successful_fetch

_SOLD_LABEL = {SITE_A.name: site_a.SOLD_LABEL, SITE_B.name: site_b.SOLD_LABEL}


def extract_price_labels(pages: DataFrame) -> DataFrame:
    """Extract both price labels, their values and the discount percent per successful site_b fetch."""
    labels = html.extract_texts(
        "markup", sale_text=site_b.PRICE_LABEL, original_text=site_b.MARKET_PRICE_LABEL
    )
    return (
        html.with_markup(
            pages.filter(is_successful_fetch() & (col("source_name") == SITE_B.name))
        )
        .select("fetch_id", labels.alias("labels"))
        .select("fetch_id", "labels.*")
        .fillna("")
        .distinct()
        .withColumn("sale_value", money.parse_min_price(col("sale_text")))
        .withColumn("original_value", money.parse_min_price(col("original_text")))
        .withColumn(
            "discount_percent",
            money.percent_off(col("original_value"), col("sale_value")),
        )
    )


def extract_sold_labels(pages: DataFrame) -> DataFrame:
    """Extract and parse the units-sold label of each successful fetch, handling abbreviations."""
    label = by_shop(lambda shop: html.find("markup", _SOLD_LABEL[shop.name]))
    return (
        html.with_markup(
            pages.filter(is_successful_fetch() & col("source_name").isin(SHOP_NAMES))
        )
        .select(
            "fetch_id",
            "source_name",
            coalesce(html.text_of(label), lit("")).alias("sold_text"),
        )
        .distinct()
        .withColumn("sold_units", money.sold_units(col("sold_text")))
        .withColumn("unreadable", col("sold_units").isNull())
    )
