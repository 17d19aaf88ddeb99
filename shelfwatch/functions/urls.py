"""Column functions for slugs, product IDs and the URLs that the fetcher requests."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from shelfwatch.functions.text import as_number
from shelfwatch.shops import REVIEW_URL, SHOPS, Shop


def by_shop(value_fn: Callable[[Shop], Column | str | int]) -> Column:
    """Return ``value_fn(shop)`` for the shop in ``source_name``, or null for an unknown source."""
    return coalesce(
        *[when(col("source_name") == shop.name, value_fn(shop)) for shop in SHOPS]
    )


def brand_slug(brand: Column | str) -> Column:
    """Convert a brand name to its URL slug: ``Pia's Choice`` becomes ``pias-choice``."""
    return translate(lower(brand), " '", "-")


def product_slug(url: Column | str) -> Column:
    """Return everything after the first ``/products/``, or the whole URL if there is none."""
    return regexp_replace(url, r"(?s)\A.*?/products/", "")


def numeric_id(product_id: Column | str) -> Column:
    """Return the numeric suffix of an ID such as ``site_b-2147500123``, or null."""
    return as_number(substring_index(product_id, "-", -1))


def absolute_url(url: Column) -> Column:
    """Resolve a listing URL against the base URL of the shop in ``source_name``."""
    base_url = by_shop(lambda shop: shop.base_url)
    return (
        when(url.startswith("http://") | url.startswith("https://"), url)
        .when((url == "") | url.startswith("/"), concat(base_url, url))
        .otherwise(concat(base_url, lit("/"), url))
    )


def collection_url(slug_col: str, page_col: str) -> Column:
    return by_shop(
        lambda shop: format_string(
            shop.base_url + shop.collection_path, slug_col, page_col
        )
    )


def review_url(product_number_col: str, page_col: str) -> Column:
    return format_string(REVIEW_URL, product_number_col, page_col)
