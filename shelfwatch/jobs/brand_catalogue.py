"""Build the numbered catalogue of all shops' brands, from which target brands are selected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    format_string,
    lit,
    posexplode,
)

from shelfwatch.extraction.brands import extract_directory_brands
from shelfwatch.functions.urls import by_shop
from shelfwatch.operators.ordered import with_row_number
from shelfwatch.runtime import materialize
from shelfwatch.shops import SHOP_NAMES
from shelfwatch.sources.publish import publish

_RULE, _UNDERLINE = "=" * 80, "-" * 80


def build_catalogue(pages: DataFrame, output_dir: str) -> DataFrame:
    """Number each shop's brands in code point order, publish the text report, return the rows."""
    brands = materialize(extract_directory_brands(pages))
    *shop_counts, distinct_count = brands.agg(
        *[count_if(col("source_name") == name) for name in SHOP_NAMES],
        count_distinct("brand"),
    ).first()
    counts = dict(zip(SHOP_NAMES, shop_counts))
    catalogue = materialize(
        with_row_number(brands, ["source_name"], ["brand"], "brand_no").withColumns(
            {
                "report_line": format_string("%3d. %s", "brand_no", "brand"),
                "source_brands": by_shop(lambda shop: counts[shop.name]).cast("bigint"),
                "unique_brands": lit(distinct_count).cast("bigint"),
            }
        )
    )
    publish(_build_report_lines(catalogue, counts, distinct_count), output_dir, "text")
    return catalogue


def _build_report_lines(
    catalogue: DataFrame, counts: dict[str, int], distinct_count: int
) -> DataFrame:
    """Return the report lines in order: each shop's heading and brands, then the total."""
    headings = [
        f"{_RULE}\n{name.upper()} ({count} brands)\n{_UNDERLINE}"
        for name, count in counts.items()
    ]
    headings_and_footer = catalogue.sparkSession.range(1, numPartitions=1).select(
        posexplode(
            lit([*headings, f"{_RULE}\nTOTAL: {distinct_count} unique brands\n{_RULE}"])
        ).alias("section", "line"),
        lit(0).alias("brand_no"),
    )
    brand_lines = catalogue.select(
        by_shop(lambda shop: SHOP_NAMES.index(shop.name)).alias("section"),
        col("report_line").alias("line"),
        "brand_no",
    )
    return (
        headings_and_footer.unionByName(brand_lines)
        .orderBy("section", "brand_no")
        .select("line")
    )
