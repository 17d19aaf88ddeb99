"""Extract brand names from the shops' directory pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, btrim, col, explode, lit, substring_index, when

from shelfwatch.functions import html
from shelfwatch.functions.text import trimmed
from shelfwatch.shops import SHOP_NAMES, SITE_A
from shelfwatch.sources.tables import is_successful_fetch

# Brand selectors: site_a exposes brands as search filters, site_b as a list.
SITE_A_FILTER = "input[data-filter]"
SITE_A_BRAND_FILTER_MARK = "vendor"
SITE_B_BRAND = "div.boxlistbrand span.brand-title"


def extract_directory_brands(pages: DataFrame) -> DataFrame:
    """Return distinct (source_name, brand) pairs from all successful brand directory fetches."""
    is_site_a = col("source_name") == SITE_A.name
    elements = when(is_site_a, html.start_tags("markup", SITE_A_FILTER)).otherwise(
        html.find_all("markup", SITE_B_BRAND)
    )
    # Directories repeat the same entries, so deduplicate before decoding.
    entries = (
        html.with_markup(
            pages.filter(is_successful_fetch() & col("source_name").isin(SHOP_NAMES))
        )
        .select("source_name", explode(elements).alias("entry"))
        .distinct()
    )
    condition = html.decode_entities(html.raw_attribute("entry", "data-filter"))
    brand_from_filter = btrim(trimmed(substring_index("condition", "=", -1)), lit(")"))
    brand = when(~is_site_a, html.text_of(col("entry"))).when(
        col("condition").contains(SITE_A_BRAND_FILTER_MARK), brand_from_filter
    )
    return (
        entries.withColumn("condition", condition)
        .select("source_name", explode(array(brand)).alias("brand"))
        .filter(col("brand") != "")
        .distinct()
    )
