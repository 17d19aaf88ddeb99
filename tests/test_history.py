"""History report edge cases rarely covered by randomly generated tables."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwatch.history.indexes import panel_index
from shelfwatch.history.variants import price_gaps
from tests.helpers import at, make_df, collect_tuples


def test_price_index_is_null_for_weeks_not_connected_by_shared_products(spark):
    observations = [
        ("a", 0, 100),
        ("a", 1, 110),
        ("b", 1, 50),
        ("b", 3, 100),
        ("c", 2, 7),
    ]
    rows = [
        dict(
            id=row_id,
            product_id=product_id,
            source_name="s",
            price=Decimal(price),
            created_at=at(168 * week),
        )
        for row_id, (product_id, week, price) in enumerate(observations)
    ]
    actual = collect_tuples(
        panel_index(make_df(spark, "product_api", rows)),
        "week_start",
        F.round("price_index", 6),
    )
    assert [index for _, index in actual] == [100, 110, None, 220]


def test_price_gaps_compare_the_cheapest_current_offers(spark):
    barcode = "2000000000001"
    product_with_variants = {
        "sku": "2000000000002",
        "variant": {
            "variants": [
                {"barcode": barcode, "price": 0},
                {"barcode": barcode, "price": 80},
            ]
        },
    }
    offers = [
        ("a2", "site_a", 10, {"sku": barcode}),
        ("a2", "site_a", 90, {"sku": barcode}),
        ("a1", "site_a", 90, {"sku": barcode}),
        ("a3", "site_a", 5, {"sku": "2000000000002"}),
        ("b", "site_b", 1, product_with_variants),
    ]
    rows = [
        (row_id, product_id, "s", shop, json.dumps(data), Decimal(price), 1, at(row_id))
        for row_id, (product_id, shop, price, data) in enumerate(offers)
    ]
    assert collect_tuples(price_gaps(make_df(spark, "product_api", rows))) == [
        (barcode, "a1", 90, "b", 80, -10, "site_b")
    ]
