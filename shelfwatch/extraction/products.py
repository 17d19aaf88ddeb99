"""Parse product pages into records and build the JSON documents saved in the store."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    substr,
    when,
)

from shelfwatch.extraction import site_a, site_b
from shelfwatch.functions import html
from shelfwatch.functions.calendar import shop_day
from shelfwatch.functions.documents import to_document
from shelfwatch.functions.urls import by_shop, numeric_id
from shelfwatch.shops import SHOPS, SITE_A, SITE_B, Shop
from shelfwatch.sources.tables import is_successful_fetch

FETCH_FAILED = "fetch_failed"

_FETCH_COLUMNS = ["fetch_id", "source_name", "url", "fetched_at"]
_PARSERS = {SITE_A.name: site_a.with_record, SITE_B.name: site_b.with_record}

# Document fields specific to each shop, and each shop's stock fields for single-variant products.
_SHOP_SPECIFIC_FIELDS = {SITE_A: ["id", "category_name"], SITE_B: []}
_STOCK_FIELDS = {SITE_A: ["qty", "old_qty"], SITE_B: ["qty", "max_order"]}


def parse_shop_pages(pages: DataFrame, shop: Shop) -> DataFrame:
    """Parse each successful fetch of a shop into a row of record fields or a failure ``reason``."""
    parsed = _with_records(pages.filter(is_successful_fetch()), shop)
    return parsed.select(struct(*_FETCH_COLUMNS).alias("fetch"), f"{shop.name}.*")


def product_records(parsed: DataFrame) -> DataFrame:
    """Return one flat row per fetch that ``parse_shop_pages`` parsed successfully."""
    records = parsed.filter("reason is null").select("fetch.fetch_id", "*")
    return records.drop("fetch", "reason", "options", "variants").distinct()


def product_variants(parsed: DataFrame) -> DataFrame:
    """Explode multi-variant records from ``parse_shop_pages`` into one row per variant."""
    return (
        parsed.filter("reason is null")
        .select("fetch.fetch_id", "options", posexplode_outer("variants"))
        .filter("pos is not null")
        .selectExpr(
            "fetch_id",
            "pos + 1 as variant_no",
            "col.id as variant_id",
            "options",
            "col.*",
        )
        .drop("id")
        .distinct()
    )


def split_by_null_amounts(pages: DataFrame, output_dir: str) -> DataFrame:
    """Parse site_a strictly and write its records partitioned by ``verdict`` (accepted, rejected).

    Returns one row for each null amount or quantity on a rejected page.
    """
    parsed = parse_shop_pages(pages, replace(SITE_A, rejects_null_amounts=True))
    verdict = when(col("reason").isNull(), "accepted").when(
        col("reason") == site_a.NULL_AMOUNT, "rejected"
    )
    classified = (
        parsed.withColumn("verdict", verdict).dropna(subset="verdict").distinct()
    )
    classified.write.partitionBy("verdict").parquet(output_dir)
    written = pages.sparkSession.read.schema(classified.schema).parquet(output_dir)
    rejected = written.filter("verdict = 'rejected'")
    return rejected.select("fetch.fetch_id", inline("null_fields"), "fetch.url")


def parse_products(pages: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Parse each fetch of ``shops`` into a row with the product state or a failure ``reason``.

    ``fields`` is the product as a JSON string, which ``build_product_document`` completes.
    """
    masked_pages = pages.withColumn("html", when(is_successful_fetch(), col("html")))

    def get_field(name: str) -> Column:
        return by_shop(lambda shop: col(shop.name)[name])

    return _with_records(masked_pages, *shops).select(
        *_FETCH_COLUMNS,
        when(col("markup").isNull(), FETCH_FAILED)
        .otherwise(get_field("reason"))
        .alias("reason"),
        *[
            get_field(name).alias(name)
            for name in ("name", "brand_name", "price", "bought")
        ],
        by_shop(_fields).alias("fields"),
    )


def filter_unparseable_pages(parsed: DataFrame) -> DataFrame:
    """Return the successful fetches that could not be parsed into a record."""
    return parsed.filter(col("reason") != FETCH_FAILED)


def build_product_document(fields_col: str, product_id_col: str) -> Column:
    """Build the full JSON document. site_b pages omit the product id, so use the listing's id."""
    id_json = coalesce(numeric_id(product_id_col).cast("string"), lit("null"))
    doc_with_id = concat(lit('{"id":'), id_json, lit(","), substr(fields_col, lit(2)))
    return when(col("source_name") == SITE_B.name, doc_with_id).otherwise(
        col(fields_col)
    )


def summarize_parse_outcomes(pages: DataFrame) -> DataFrame:
    """Count failed, unparseable and parsed fetches, and missing fields, per shop and day."""
    conditions = {
        "failed": f"reason = '{FETCH_FAILED}'",
        "unparsed": f"reason != '{FETCH_FAILED}'",
        "parsed": "reason is null",
        "without_name": "reason is null and name = ''",
        "without_brand": "reason is null and brand_name = ''",
        "without_price": "reason is null and price = 0",
    }
    return (
        parse_products(pages)
        .select(
            "fetch_id",
            "source_name",
            shop_day("fetched_at").alias("fetch_day"),
            *[expr(condition).alias(name) for name, condition in conditions.items()],
        )
        .distinct()
        .groupBy("source_name", "fetch_day")
        .agg(
            count("*").alias("fetches"),
            *[count_if(name).alias(name) for name in conditions],
        )
    )


def _with_records(pages: DataFrame, *shops: Shop) -> DataFrame:
    """Parse the shops' pages in a single scan; each parser skips the other shop's rows."""
    shop_names = [shop.name for shop in shops]
    shop_pages = pages.filter(col("source_name").isin(shop_names))
    parsed = html.with_markup(shop_pages, scripts=SITE_A.name in shop_names)
    for shop in shops:
        parsed = _PARSERS[shop.name](parsed, shop)
    return parsed


@cache
def _fields(shop: Shop) -> Column:
    record = col(shop.name)

    def get_fields(*names: str) -> list[Column]:
        return [col(f"{shop.name}.{name}") for name in names]

    base_cols = [
        *get_fields(*_SHOP_SPECIFIC_FIELDS[shop], "sku", "name", "url"),
        struct(record["brand_name"].alias("name")).alias("brand"),
        *get_fields(
            "price",
            "final_price",
            "market_price",
            "discount_market_percent",
            "bought",
            "can_buy",
        ),
        record["can_buy"].alias("is_saleable"),
    ]
    variant_struct = struct(
        lit(True).alias("has_variants"), *get_fields("options", "variants")
    )
    return (
        when(
            record["variants"].isNotNull(),
            to_document(*base_cols, variant_struct.alias("variant")),
        )
        .when(
            record["qty"].isNotNull(),
            to_document(*base_cols, *get_fields(*_STOCK_FIELDS[shop])),
        )
        .otherwise(to_document(*base_cols))
    )
