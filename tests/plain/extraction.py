"""Reference implementations of brand, listing card, product and label extraction."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.plain.markup import Page
from tests.plain.values import (
    DECODER,
    digits,
    get_field,
    int_or_none,
    good,
    number,
    deduplicate_log,
)


def _divide_toward_zero(amount, divisor):
    return abs(amount) // divisor * (1 if amount >= 0 else -1)


def _format_price_label(price, suffix):
    return f"{_divide_toward_zero(price, 1000):_}".replace("_", ".") + suffix


def _discount_percent(price, market):
    return (
        int_or_none(int(float(price - market) / market * 100), 32)
        if market and price < market
        else 0
    )


def brand_catalogue_job(tables):
    source_brand_pairs = set()
    for row in good(tables["brand_pages"], "site_a"):
        for element in Page(row["html"]).root.select("input"):
            condition = element.attributes.get("data-filter", "")
            if "vendor" in condition:
                source_brand_pairs.add(
                    ("site_a", condition.rpartition("=")[2].strip().strip(")"))
                )
    for row in good(tables["brand_pages"], "site_b"):
        for element in Page(row["html"]).root.select(
            "div.boxlistbrand span.brand-title"
        ):
            source_brand_pairs.add(("site_b", element.text()))
    unique_brands = {brand for _, brand in source_brand_pairs if brand}
    for source in ("site_a", "site_b"):
        brands = sorted(
            brand for brand in unique_brands if (source, brand) in source_brand_pairs
        )
        for brand_no, brand in enumerate(brands, 1):
            yield dict(
                source_name=source,
                brand=brand,
                brand_no=brand_no,
                report_line=f"{brand_no:>3}. {brand}",
                source_brands=len(brands),
                unique_brands=len(unique_brands),
            )


def parse_cards(row):
    is_site_a = row["source_name"] == "site_a"
    link_selector = "h3.titleproduct a" if is_site_a else "p.productName a"
    cards = Page(row["html"]).root.select(
        "div.product-inner" if is_site_a else "div.proLoop"
    )
    for card_no, card in enumerate(cards, 1):
        if is_site_a:
            raw_id = card.attributes.get("data-proid")
            brand = row["brand"]
        else:
            raw_id = card.attribute_at("[data-product-id]", "data-product-id")
            raw_id = raw_id or card.attribute_at(
                "button.js-favorites[data-id]", "data-id"
            )
            brand = card.text_at(".loopvendor .fill-vendor", row["brand"])
        url = card.attribute_at(link_selector, "href").strip()
        name = card.text_at(link_selector)
        price_text = card.text_at(".proPrice .pro-price")
        market_price_text = card.text_at(
            ".proPrice .pro-price-del .compare-price", price_text
        )
        if raw_id and url and name:
            yield dict(
                fetch_id=row["fetch_id"],
                source_name=row["source_name"],
                card_no=card_no,
                id=number(raw_id),
                name=name,
                url=url,
                brand_name=brand,
                brand_url="/collections/all?vendors=" + brand,
                list_price=number(digits(price_text), default=0),
                list_market_price=number(digits(market_price_text), default=0),
                sold_out=card.first(".sold-out") is not None,
            )


def listing_cards_site_a(tables):
    return [
        card
        for row in good(tables["listing_pages"], "site_a")
        for card in parse_cards(row)
    ]


def listing_cards_site_b(tables):
    return [
        card
        for row in good(tables["listing_pages"], "site_b")
        for card in parse_cards(row)
    ]


def _extract_embedded_products(page):
    for script in page.scripts:
        json_tail = (
            script.partition("product:")[2].partition("data:")[2].partition("{")[2]
        )
        try:
            yield (
                DECODER.raw_decode("{" + json_tail)[0]
                if "window.F1GENZ_vars" in script
                else None
            )
        except ValueError:
            continue


def null_amount_validation(tables):
    for row in good(tables["product_pages"], "site_a"):
        product = next(filter(None, _extract_embedded_products(Page(row["html"]))), {})
        variants = get_field(product, "variants", list, [])
        variant_fields = ["inventory_quantity", "old_inventory_quantity"]
        variant_fields += ["price", "compare_at_price"] if len(variants) > 1 else []
        for variant_no, record in enumerate([product, *variants]):
            for name in (
                variant_fields if variant_no else ["price_min", "compare_at_price_min"]
            ):
                if isinstance(record, dict) and record.get(name, 0) is None:
                    yield dict(row, variant_no=variant_no, field_name=name)


def _parse_site_a_variant(variant):
    price, market_price = (
        _divide_toward_zero(get_field(variant, name, int, 0), 100)
        for name in ("price", "compare_at_price")
    )
    return dict(
        variant_id=get_field(variant, "id", int),
        title=get_field(variant, "title", str, ""),
        sku=get_field(variant, "sku", str),
        barcode=get_field(variant, "barcode", str),
        available=get_field(variant, "available", bool, False),
        price=price,
        final_price=_format_price_label(price, ".000 ₫"),
        market_price=_format_price_label(market_price, ".000 ₫"),
        qty=get_field(variant, "inventory_quantity", int, 0, bits=32),
        old_qty=get_field(variant, "old_inventory_quantity", int, 0, bits=32),
    )


def _parse_site_a_record(page):
    product = next(filter(None, _extract_embedded_products(page)), None)
    if product is None:
        return None
    price, market_price = (
        _divide_toward_zero(get_field(product, name, int, 0), 100)
        for name in ("price_min", "compare_at_price_min")
    )
    variants = [
        _parse_site_a_variant(item) for item in get_field(product, "variants", list, [])
    ]
    text_fields = {
        "name": "title",
        "url": "handle",
        "brand_name": "vendor",
        "category_name": "type",
    }
    sold_matches = re.findall("[0-9]+", page.root.text_at(".bottomloopend21"))
    return dict(
        {
            column: get_field(product, name, str, "")
            for column, name in text_fields.items()
        },
        **{
            name: variants[0][name] if len(variants) == 1 else None
            for name in ("sku", "qty", "old_qty")
        },
        id=get_field(product, "id", int),
        price=price,
        final_price=_format_price_label(price, ".000 ₫"),
        market_price=_format_price_label(market_price, ".000 ₫"),
        discount_market_percent=_discount_percent(price, market_price),
        bought=number(sold_matches[0], 32, 0) if sold_matches else 0,
        can_buy=get_field(product, "available", bool, False),
        options=[
            name if isinstance(name, str) else None
            for name in get_field(product, "options", list, [])
        ],
        variants=variants,
    )


def _parse_site_b_variant(option, page_price):
    attrs = {
        "data-price": "0",
        "data-max-order": "0",
        "data-max": "0",
        "data-sku": "",
    } | option
    price = number(attrs["data-price"], default=page_price * 100) // 100
    return dict(
        variant_id=number(attrs.get("value")),
        title=attrs.get("data-title", ""),
        sku=attrs["data-sku"],
        barcode=attrs["data-sku"],
        available=not re.fullmatch("0+", attrs["data-max-order"]),
        price=price,
        final_price=_format_price_label(price, ".000₫"),
        qty=number(attrs["data-max"], 32, 999),
        max_order=number(attrs["data-max-order"], 32, 0),
    )


def _parse_site_b_record(page, url):
    price_labels = [
        page.root.text_at(f".page-product-info-{price_type}price span") or "0.000₫"
        for price_type in ("new", "old")
    ]
    if not all(1 <= len(digits(label)) <= 16 for label in price_labels):
        return None
    price, market_price = (int(digits(label)) for label in price_labels)
    options = [
        option.attributes for option in page.root.select("#product-select option")
    ]
    is_single_variant = len(options) == 1
    return dict(
        sku=options[0].get("data-sku", "") if is_single_variant else None,
        qty=number(options[0].get("data-max"), 32, 0) if is_single_variant else None,
        max_order=(
            number(options[0].get("data-max-order"), 32, 0)
            if is_single_variant
            else None
        ),
        name=page.root.text_at("h1.page-product-info-title"),
        url=url.split("/products/", 1)[-1],
        brand_name=page.root.text_at("a.fill-vendor span"),
        price=price,
        final_price=price_labels[0],
        market_price=price_labels[1],
        discount_market_percent=_discount_percent(price, market_price),
        bought=number(page.root.text_at(".sold-qtt strong"), 32, 0),
        can_buy=True,
        options=None,
        variants=[_parse_site_b_variant(option, price) for option in options],
    )


def records(tables, source_name=None):
    """Return the parsed product records, keyed by fetch ID."""
    parsed = {}
    for row in good(tables["product_pages"], source_name):
        if row["source_name"] == "site_a":
            parsed[row["fetch_id"]] = _parse_site_a_record(Page(row["html"]))
        elif row["source_name"] == "site_b":
            parsed[row["fetch_id"]] = _parse_site_b_record(
                Page(row["html"]), row["url"]
            )
    return {
        fetch_id: dict(record, fetch_id=fetch_id)
        for fetch_id, record in parsed.items()
        if record
    }


def _flatten_variants(tables, source_name):
    return [
        dict(
            variant,
            fetch_id=record["fetch_id"],
            variant_no=variant_no,
            options=record["options"],
        )
        for record in records(tables, source_name).values()
        for variant_no, variant in enumerate(record["variants"], 1)
        if len(record["variants"]) > 1
    ]


def product_records_site_a(tables):
    return records(tables, "site_a").values()


def product_records_site_b(tables):
    return records(tables, "site_b").values()


def product_variants_site_a(tables):
    return _flatten_variants(tables, "site_a")


def product_variants_site_b(tables):
    return _flatten_variants(tables, "site_b")


def percent_off(original, sale):
    with localcontext(prec=60):
        percent = (
            Decimal(original - sale) * 100 / original
            if original > 0 and sale > 0
            else Decimal(0)
        )
        return percent.quantize(Decimal("0.01"), ROUND_HALF_UP)


def price_text_values(tables):
    for row in good(tables["product_pages"], "site_b"):
        price_labels = [
            Page(row["html"]).root.text_at(f".page-product-info-{price_type}price span")
            for price_type in ("new", "old")
        ]
        price_digits = [digits(text.partition("-")[0]) for text in price_labels]
        sale, original = (
            int(text) if 1 <= len(text) <= 16 else 0 for text in price_digits
        )
        yield dict(
            row,
            sale_text=price_labels[0],
            original_text=price_labels[1],
            sale_value=sale,
            original_value=original,
            discount_percent=percent_off(original, sale),
        )


def sold_text_values(tables):
    for source, selector in (
        ("site_a", ".bottomloopend21"),
        ("site_b", ".sold-qtt strong"),
    ):
        for row in good(tables["product_pages"], source):
            text = Page(row["html"]).root.text_at(selector)
            _, number_text, suffix = (
                re.split("([0-9.,]+)", text, maxsplit=1) + ["0", ""]
            )[:3]
            multiplier = {"k": 1e3, "m": 1e6}.get(suffix.lstrip()[:1].lower(), 1)
            try:
                units = int_or_none(
                    int(float(number_text.replace(",", ".")) * multiplier), 64
                )
            except (ValueError, OverflowError):
                units = None
            yield dict(row, sold_text=text, sold_units=units, unreadable=units is None)


def page_parse_outcomes(tables):
    parsed = records(tables)
    successful_ids = {row["fetch_id"] for row in good(tables["product_pages"])}
    daily_counts = defaultdict(Counter)
    for row in deduplicate_log(tables["product_pages"]):
        if row["source_name"] in ("site_a", "site_b"):
            record = parsed.get(row["fetch_id"], {})
            daily_counts[
                row["source_name"], (row["fetched_at"] + timedelta(hours=7)).date()
            ].update(
                fetches=1,
                failed=int(row["fetch_id"] not in successful_ids),
                unparsed=int(row["fetch_id"] in successful_ids and not record),
                parsed=int(bool(record)),
                without_name=int(record.get("name") == ""),
                without_brand=int(record.get("brand_name") == ""),
                without_price=int(record.get("price") == 0),
            )
    return [
        dict(counts, source_name=source, fetch_day=day)
        for (source, day), counts in daily_counts.items()
    ]


def stream_page_prices(tables):
    parsed = records(tables)
    rows = sorted(
        deduplicate_log(tables["product_pages"]), key=lambda row: row["fetched_at"]
    )
    latest_fetches = {
        (row["source_name"], row["url"]): row
        for row in rows
        if row["fetch_id"] in parsed
    }
    return [parsed[row["fetch_id"]] | row for row in latest_fetches.values()]
