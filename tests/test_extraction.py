"""Page parsing edge cases not covered by randomly generated pages. All test pages are synthetic."""

import json
import timeit
from dataclasses import replace

import pytest
from shelfwatch.extraction.products import parse_shop_pages, product_records
from shelfwatch.shops import SITE_A, SITE_B
from tests.helpers import at, make_df, collect_tuples


def script(product):
    return f"<script>window.F1GENZ_vars = {{product: {{data: {json.dumps(product)}}}}}</script>"


def records(spark, shop, html):
    pages = make_df(spark, "product_pages", [(1, shop.name, "/", 200, html, at())])
    return product_records(parse_shop_pages(pages, shop))


@pytest.mark.parametrize("shop, plain_reading", [(SITE_A, 2), (SITE_B, 0)])
def test_abbreviated_counters_are_expanded_only_when_enabled(
    spark, shop, plain_reading
):
    html = (
        script({"id": 1})
        + '<div class="bottomloopend21 sold-qtt"><strong>2,1k</strong></div>'
    )
    assert records(spark, shop, html).first().bought == plain_reading
    assert (
        records(spark, replace(shop, abbreviates_sold=True), html).first().bought
        == 2100
    )


def test_parses_multi_megabyte_page_without_truncation(spark):
    filler = "<p>Crème &amp; <b>more<!-- note -->" * 40_000
    product = {"note": '}"{ <' * 200_000, "title": "Last"}
    html = (
        f'{filler}{script(product)}{filler}<div class="bottomloopend21">{filler}7</div>'
    )
    assert collect_tuples(records(spark, SITE_A, html), "name", "bought") == [
        ("Last", 7)
    ]


def make_listing_page_df(spark, num_cards, extra_html=""):
    link_template = "<h3 class=titleproduct><a href=/p>n{0}</a></h3>"
    card_template = (
        f"<div class=product-inner data-proid={{0}}>{extra_html}{link_template}</div>"
    )
    html = "".join(map(card_template.format, range(1, num_cards + 1)))
    return make_df(
        spark, "listing_pages", [(1, 1, "site_a", "Lumi", 1, 200, html, at())]
    )
