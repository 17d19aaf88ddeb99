"""Tracked shops and shared crawl settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Shop:
    """A shop's URLs, per-brand pagination limit and number parsing options."""

    name: str
    base_url: str
    collection_path: (
        str  # printf template taking the brand's slug, then the page number
    )
    collection_pages: int
    abbreviates_sold: bool = (
        False  # whether a units-sold label such as "2,1k" is parsed as 2100
    )
    rejects_null_amounts: bool = (
        False  # whether to reject pages with null amounts in embedded JSON
    )


SITE_A = Shop(
    "site_a", "https://shop-a.example", "/collections/vendors?q=%s&page=%d", 100
)
SITE_B = Shop("site_b", "https://shop-b.example", "/collections/%s", 1)
SHOPS = (SITE_A, SITE_B)
SHOP_NAMES = [shop.name for shop in SHOPS]

# UTC offset of the shops' local time, used for day, week and month boundaries.
UTC_OFFSET_HOURS = 7

BRANDS_PER_BATCH = 5

# Review API for site_b: page size, and a printf template taking the product ID and page number.
RATINGS_PER_PAGE = 10
REVIEW_URL = (
    "https://reviews.example/product_rating?org_id=7001&product_id=%d&page=%d"
    f"&limit={RATINGS_PER_PAGE}&source_cr_at=desc"
)
SEQUENTIAL_REVIEW_PAGES = 100
