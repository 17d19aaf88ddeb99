"""Row-by-row reference implementations of the store's export, merge, lookup and repair jobs."""

import re
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

from tests.plain.extraction import parse_cards
from tests.plain.values import (
    parse_amount,
    digits,
    get_field,
    good,
    canonical_json_key,
    sort_by_time,
    parse_json,
)

_NATURAL_KEYS = {
    "crawl_sessions": lambda row: (None,),
    "home_api": lambda row: (("document", canonical_json_key(row["data"])),),
    "listing_api": lambda row: (row["product_id"],),
    "product_api": lambda row: (row["product_id"], row["price"], row["bought"]),
    "review_api": lambda row: (row["product_id"], row["pages"]),
}


def store_export_job(tables):
    sessions, snapshots = set(), {}

    def satisfies_constraints(table, row):
        length_limited_columns = ("source_name", "product_id", "brand_id")
        if any(len(row.get(name) or "") > 100 for name in length_limited_columns):
            return False
        if table == "crawl_sessions":
            return row["status"] in ("running", "completed", "failed")
        snapshot_key = (row.get("product_snapshot_id"), row.get("product_id"))
        return row["session_id"] in sessions and (
            table != "review_api" or snapshot_key in snapshots
        )

    for table, get_key in _NATURAL_KEYS.items():
        first_id_by_key = {}
        for row_id, row in sorted(
            (next(iter(row.values())), row) for row in tables[table]
        ):
            outcome = "rejected"
            kept_id = row_id
            snapshot_id = None
            if satisfies_constraints(table, row):
                if None not in get_key(row):
                    kept_id = first_id_by_key.setdefault(get_key(row), row_id)
                outcome = "exported" if kept_id == row_id else "duplicate"
                if table == "crawl_sessions":
                    sessions.add(row_id)
                elif table == "product_api":
                    snapshots[row_id, row["product_id"]] = kept_id
                elif table == "review_api" and outcome == "exported":
                    snapshot_id = snapshots[
                        row["product_snapshot_id"], row["product_id"]
                    ]
            yield dict(
                table_name=table,
                row_id=str(row_id),
                outcome=outcome,
                kept_id=kept_id if outcome == "duplicate" else None,
                product_snapshot_id=snapshot_id,
            )


def _rated_at(rating):
    with suppress(ValueError):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", get_field(rating, "created_at", str, "")
        ):
            return datetime.fromisoformat(rating["created_at"][:-1])
    return None


def _get_latest_versions(pages, text, timestamp_column):
    versions = {}
    for page in pages:
        for rating in reversed(
            get_field(parse_json(page[text]), "list_ratings", list, [])
        ):
            fields = dict(
                rate=(
                    rating["rate"]
                    if 1 <= get_field(rating, "rate", int, 0) <= 5
                    else None
                ),
                content=get_field(rating, "content", str),
                author=get_field(rating, "author", str),
                rated_at=_rated_at(rating),
            )
            if get_field(rating, "id", int) is not None:
                versions[page["product_id"], rating["id"]] = (
                    fields,
                    page[timestamp_column],
                )
    return versions


def rating_merge_job(tables):
    stored = _get_latest_versions(
        sort_by_time(tables["review_api"]), "data", "created_at"
    )
    responses = sorted(
        good(tables["review_responses"]), key=lambda row: row["fetched_at"]
    )
    merged = dict(stored)
    for key, version in _get_latest_versions(responses, "body", "fetched_at").items():
        if key not in stored or version[1] > stored[key][1]:
            merged[key] = version
    for key, (fields, as_of) in merged.items():
        outcome = "inserted"
        if key in stored:
            outcome = "kept" if fields == stored[key][0] else "updated"
        yield dict(
            fields, product_id=key[0], rating_id=key[1], as_of=as_of, outcome=outcome
        )


def _parse_label_amount(document, name):
    amount_digits = digits(get_field(document, name, str, "").partition("-")[0])
    return Decimal(amount_digits) if amount_digits else None


def snapshot_curation_job(tables):
    for row in tables["product_api"]:
        document = parse_json(row["data"])
        price = row["price"]
        common_fields = dict(
            row, snapshot_id=row["id"], name=get_field(document, "name", str)
        )
        if get_field(document, "brand", str) is not None:
            sale_price = get_field(document, "price_sale")
            sale_price = (
                None if isinstance(sale_price, str) else parse_amount(sale_price)
            )
            yield dict(
                common_fields,
                layout="flat",
                brand_name=document["brand"],
                category_name=get_field(document, "category", str),
                sale_price=price if sale_price is None else sale_price,
                market_price=price,
                labels_mended=False,
            )
            continue
        needs_rescaling = (price or 0) > 0 and _parse_label_amount(
            document, "final_price"
        ) == 100 * price
        market_price = _parse_label_amount(document, "market_price")
        yield dict(
            common_fields,
            layout="nested" if isinstance(document, dict) else "unreadable",
            brand_name=get_field(document, "brand.name", str),
            category_name=get_field(document, "category_name", str),
            sale_price=price,
            market_price=parse_amount(
                market_price / 100 if needs_rescaling and market_price else market_price
            ),
            labels_mended=needs_rescaling,
        )


def reference_product_lookup(tables, product_ids):
    def compute_delta(row, previous, name):
        return (
            None
            if None in (row.get(name), previous.get(name))
            else row[name] - previous[name]
        )

    for product_id in set(product_ids):
        snapshots, listings, reviews = (
            [
                row
                for row in sort_by_time(tables[table])
                if row["product_id"] == product_id
            ]
            for table in ("product_api", "listing_api", "review_api")
        )
        snapshot_pairs = list(enumerate(zip(snapshots, [{}, *snapshots]), 1)) or [
            (0, ({}, {}))
        ]
        for snapshot_no, (row, previous) in snapshot_pairs:
            yield dict(
                {name: row.get(name) for name in ("created_at", "price", "bought")},
                product_id=product_id,
                snapshot_no=snapshot_no,
                snapshot_id=row.get("id"),
                price_change=compute_delta(row, previous, "price"),
                bought_change=compute_delta(row, previous, "bought"),
                latest_snapshot_id=snapshots[-1]["id"] if snapshots else None,
                listing_id=min(
                    (listing["listing_id"] for listing in listings), default=None
                ),
                latest_page=max([0, *(review["pages"] for review in reviews)]),
            )


def product_lookup_job(tables):
    rows = sort_by_time(tables["review_api"])[-1:]
    for shop in ("site_a", "site_b"):
        shop_rows = [
            row
            for row in sort_by_time(tables["product_api"])
            if row["source_name"] == shop
        ]
        rows += shop_rows[:1] + shop_rows[-1:]
    return reference_product_lookup(
        tables, ["no-such-product", *(row["product_id"] for row in rows)]
    )


def store_renumber_job(tables):
    snapshot_id_map = {}
    for table in ("home_api", "listing_api", "product_api", "review_api"):
        rows_by_id = {next(iter(row.values())): row for row in tables[table]}
        for new_id, old_id in enumerate(sorted(rows_by_id), 1):
            snapshot_id = None
            if table == "product_api":
                snapshot_id_map[old_id] = new_id
            elif table == "review_api":
                snapshot_id = snapshot_id_map.get(
                    rows_by_id[old_id]["product_snapshot_id"], 0
                )
            yield dict(
                table_name=table,
                old_id=old_id,
                new_id=new_id,
                product_snapshot_id=snapshot_id,
            )


def listing_repair_job(tables):
    pages = [
        row
        for shop in ("site_a", "site_b")
        for row in good(tables["listing_pages"], shop)
    ]
    latest_cards = {
        (page["source_name"], str(card["id"])): (page["fetched_at"], card)
        for page in sorted(pages, key=lambda row: (row["fetched_at"], row["fetch_id"]))
        for card in parse_cards(page)
        if card["id"] is not None
    }
    for row in tables["listing_api"]:
        document = parse_json(row["data"])
        name, brand_name, url = (
            get_field(document, key, str) for key in ("name", "brand.name", "url")
        )
        name_fields = dict(name=name, brand_name=brand_name)
        fetched_at, card = latest_cards.get(
            (row["source_name"], row["product_id"]), (None, None)
        )
        if card is None or fetched_at < row["created_at"]:
            yield dict(row, **name_fields, outcome="unseen", fetch_id=None)
        elif url == card["url"]:
            yield dict(row, **name_fields, outcome="kept", fetch_id=card["fetch_id"])
        else:
            yield dict(
                row | card,
                product_url=card["url"],
                outcome="moved" if url else "filled",
            )
