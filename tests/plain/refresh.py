"""Reference implementations of the refresh jobs, processing pages and products sequentially."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import count, product, takewhile

from tests.plain.extraction import brand_catalogue_job, parse_cards, records
from tests.plain.markup import Page
from tests.plain.values import (
    get_field,
    first_listings,
    good,
    latest,
    number,
    parse_json,
)

_BASE_URLS = {"site_a": "https://shop-a.example", "site_b": "https://shop-b.example"}
_PAGE_LIMITS = {"site_a": 100, "site_b": 1}


def get_target_brands(tables):
    lines = [
        row["line_text"].strip()
        for row in sorted(tables["brand_lines"], key=lambda row: row["line_no"])
    ]
    return [line for line in Counter(lines) if line[:1] not in ("", "#")]


def _group_pages_by_crawl(tables):
    crawls = defaultdict(dict)
    for row in good(tables["listing_pages"]):
        if 1 <= row["page_no"] <= _PAGE_LIMITS.get(row["source_name"], 0):
            crawls[row["run_id"], row["source_name"], row["brand"]].setdefault(
                row["page_no"], row
            )
    return {
        key: list(takewhile(bool, map(pages.get, count(1))))
        for key, pages in crawls.items()
    }


def _should_continue_crawl(row):
    return row["source_name"] == "site_b" or Page(row["html"]).root.first(
        "div.product-inner"
    )


def listing_fetch_plan(tables):
    crawls = _group_pages_by_crawl(tables)
    for run_id in {row["run_id"] for row in tables["listing_pages"]}:
        for brand_index, brand in enumerate(get_target_brands(tables)):
            for source, page_limit in _PAGE_LIMITS.items():
                pages = crawls.get((run_id, source, brand), [])
                slug = brand.lower().translate({ord(" "): "-", ord("'"): None})
                path = (
                    f"vendors?q={slug}&page={len(pages) + 1}"
                    if source == "site_a"
                    else slug
                )
                if len(pages) < page_limit and all(map(_should_continue_crawl, pages)):
                    yield dict(
                        run_id=run_id,
                        source_name=source,
                        brand=brand,
                        page_no=len(pages) + 1,
                        batch_no=brand_index // 5 + 1,
                        url=f"{_BASE_URLS[source]}/collections/{path}",
                    )


def listing_run_start(tables):
    run_id = max((row["run_id"] for row in tables["listing_pages"]), default=0) + 1
    placeholder_fetch = dict(fetch_id=0, run_id=run_id, http_status=None)
    return listing_fetch_plan(tables | {"listing_pages": [placeholder_fetch]})


def listing_run_report(tables):
    def get_crawl_key(row):
        return row["run_id"], row["source_name"], row["brand"]

    crawls = _group_pages_by_crawl(tables)
    started = set(map(get_crawl_key, tables["listing_pages"]))
    unfinished = set(map(get_crawl_key, listing_fetch_plan(tables)))
    new_listing_counts = Counter(row["fetch_id"] for row in listing_refresh_job(tables))
    for crawl_key in product(
        {run_id for run_id, _, _ in started}, _PAGE_LIMITS, get_target_brands(tables)
    ):
        pages = crawls.get(crawl_key, [])
        pages = pages[: len(list(takewhile(_should_continue_crawl, pages))) + 1]
        card_ids = [card["id"] for row in pages for card in parse_cards(row)]
        outcome = "failed" if crawl_key in unfinished else "completed"
        yield dict(
            zip(("run_id", "source_name", "brand"), crawl_key),
            pages_read=len(pages),
            seen_listings=len(card_ids) - card_ids.count(None),
            quarantined_cards=card_ids.count(None),
            new_listings=sum(new_listing_counts[row["fetch_id"]] for row in pages),
            outcome=outcome if crawl_key in started else "not_started",
        )


def listing_refresh_job(tables, brands=None):
    brands = set(get_target_brands(tables) if brands is None else brands)
    crawled_pages = [
        row
        for crawl_key, pages in _group_pages_by_crawl(tables).items()
        if crawl_key[2] in brands
        for row in takewhile(_should_continue_crawl, pages)
    ]
    seen_ids = {row["product_id"] for row in tables["listing_api"]}
    for row in sorted(crawled_pages, key=lambda row: row["fetch_id"]):
        for card in parse_cards(row):
            if card["id"] is not None and str(card["id"]) not in seen_ids:
                seen_ids.add(str(card["id"]))
                yield dict(card, product_id=str(card["id"]), product_url=card["url"])


def _get_target_listings(tables, brands):
    """Yield listings matching any brand, with the matched brands and parsed product records."""
    parsed = records(tables)
    records_by_url = defaultdict(list)
    for row in good(tables["product_pages"]):
        if row["fetch_id"] in parsed:
            records_by_url[row["source_name"], row["url"]].append(
                row | parsed[row["fetch_id"]]
            )
    for listing in first_listings(tables["listing_api"]):
        document = parse_json(listing["data"])
        source = listing["source_name"]
        name, url = get_field(document, "brand.name", str, "").lower(), get_field(
            document, "url", str, ""
        )
        matched = [
            brand for brand in brands if brand.lower() in name or name in brand.lower()
        ]
        if matched and source in _BASE_URLS:
            if not url.startswith(("http://", "https://")):
                url = _BASE_URLS[source] + ("" if url[:1] in ("", "/") else "/") + url
            yield dict(
                listing,
                brands=matched,
                full_url=url,
                records=records_by_url[source, url],
            )


def product_refetch_plan(tables):
    brands, utc_offset, due_since = get_target_brands(tables), timedelta(hours=7), None
    listings_by_url = defaultdict(list)
    fetches = defaultdict(list)
    for row in sorted(tables["product_pages"], key=lambda row: row["fetched_at"]):
        fetches[row["source_name"], row["url"]].append(row)
        midnight = (row["fetched_at"] + utc_offset).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        due_since = midnight - utc_offset
    for listing in _get_target_listings(tables, brands):
        if get_field(parse_json(listing["data"]), "url", str):
            listings_by_url[listing["source_name"], listing["full_url"]].append(listing)
    for url_key, listings in listings_by_url.items():
        last_success_at = max(
            (row["fetched_at"] for row in good(fetches[url_key])), default=None
        )
        recent_ids = {
            row["fetch_id"]
            for row in fetches[url_key]
            if row["fetched_at"] >= due_since
        }
        if last_success_at is None or last_success_at < due_since:
            yield dict(
                listings[0],
                listings=len(listings),
                batch_no=min(brands.index(listing["brands"][0]) for listing in listings)
                // 5
                + 1,
                due_since=due_since,
                last_good_at=last_success_at,
                attempts=len(recent_ids),
            )


def product_refresh_job(tables, brands=None):
    seen_keys = {
        (row["product_id"], row["price"], row["bought"])
        for row in tables["product_api"]
    }
    target_listings = _get_target_listings(
        tables, get_target_brands(tables) if brands is None else brands
    )
    candidates = [
        (listing, record)
        for listing in target_listings
        for record in listing["records"]
    ]
    for listing, record in sorted(
        candidates, key=lambda candidate: candidate[1]["fetch_id"]
    ):
        key = (listing["product_id"], Decimal(record["price"]), record["bought"])
        if key not in seen_keys:
            seen_keys.add(key)
            yield dict(record, key=key, product_id=key[0], price=key[1])


def refresh_restart_job(tables):
    first_batch_keys = {
        row["key"] for row in product_refresh_job(tables, get_target_brands(tables)[:5])
    }
    for row in product_refresh_job(tables):
        in_first_batch = row["key"] in first_batch_keys
        yield dict(
            row,
            attempt=1 if in_first_batch else 2,
            session_status="failed" if in_first_batch else "completed",
        )


def repriced_products(tables):
    latest_cards = {}
    for row in sorted(
        good(tables["listing_pages"], "site_b"), key=lambda row: row["fetched_at"]
    ):
        for card in parse_cards(row):
            if card["id"] is not None and card["list_price"]:
                latest_cards[card["id"]] = dict(
                    list_price=card["list_price"], listed_at=row["fetched_at"]
                )
    for product_id, row in latest(tables["product_api"]).items():
        card = row["source_name"] == "site_b" and latest_cards.get(
            number(product_id.rpartition("-")[2])
        )
        if (
            card
            and card["listed_at"] > row["created_at"]
            and card["list_price"] != row["price"]
        ):
            yield dict(
                row, **card, stored_price=row["price"], stored_at=row["created_at"]
            )


def _get_reviewable_products(tables):
    """Yield each reviewable product's start page and valid responses keyed by page number."""
    snapshots = latest(tables["product_api"])
    max_page = Counter()
    responses = defaultdict(dict)
    for row in tables["review_api"]:
        max_page[row["product_id"]] = max(max_page[row["product_id"]], row["pages"])
    for row in good(tables["review_responses"]):
        body = parse_json(row["body"])
        if isinstance(body, dict) and row["product_id"] in snapshots:
            response = dict(
                row,
                pages=row["page_no"],
                product_snapshot_id=snapshots[row["product_id"]]["id"],
                rating_count=len(get_field(body, "list_ratings", list, [])),
                total=get_field(body, "total", int, 0),
            )
            responses[row["product_id"]].setdefault(row["page_no"], response)
    listed_ids = {
        row["product_id"]
        for row in tables["listing_api"]
        if row["source_name"] == "site_b"
    }
    for product_id in listed_ids:
        if number(product_id.rpartition("-")[2]):
            yield (
                max_page[product_id] + 1,
                {
                    page_no: row
                    for page_no, row in responses[product_id].items()
                    if row["rating_count"]
                },
            )


def review_refresh_job(tables):
    for start_page, responses in _get_reviewable_products(tables):
        if start_page in responses:
            last_page = max(start_page, -(-responses[start_page]["total"] // 10))
            yield from (
                row
                for page_no, row in responses.items()
                if start_page <= page_no <= last_page
            )


def review_walk_sequential(tables):
    for start_page, responses in _get_reviewable_products(tables):
        for row in takewhile(bool, map(responses.get, range(start_page, 101))):
            yield row
            if row["pages"] * 10 >= row["total"]:
                break


def review_gap_fill_job(tables):
    existing_keys = {(row["product_id"], row["pages"]) for row in tables["review_api"]}
    return [
        row
        for start_page, responses in _get_reviewable_products(tables)
        for page_no, row in responses.items()
        if 1 <= page_no < start_page
        and (row["product_id"], page_no) not in existing_keys
    ]


def _as_snapshots(inserted_rows):
    return [
        dict(
            id=row["fetch_id"],
            product_id=row["product_id"],
            created_at=row["fetched_at"],
            price=row["price"],
        )
        for row in inserted_rows
    ]


def full_refresh_job(tables):
    brands = get_target_brands(tables)
    target_listings = list(_get_target_listings(tables, brands))
    new_snapshots = _as_snapshots(product_refresh_job(tables))
    updated_tables = dict(
        tables,
        listing_api=[row for row in target_listings if row["records"]],
        product_api=tables["product_api"] + new_snapshots,
    )
    snapshot_counts = Counter(row["product_id"] for row in new_snapshots)
    review_page_counts = Counter(
        row["product_id"] for row in review_refresh_job(updated_tables)
    )
    for brand in [*brands, "#total"] if brands else []:
        for source in _BASE_URLS:
            brand_listings = [
                row
                for row in target_listings
                if row["source_name"] == source and brand in [*row["brands"], "#total"]
            ]
            yield dict(
                brand=brand,
                source_name=source,
                listings=len(brand_listings),
                parsed_listings=sum(bool(row["records"]) for row in brand_listings),
                new_snapshots=sum(
                    snapshot_counts[row["product_id"]] for row in brand_listings
                ),
                new_review_pages=sum(
                    review_page_counts[row["product_id"]] for row in brand_listings
                ),
            )


def first_load_job(tables):
    brands = {row["brand"] for row in brand_catalogue_job(tables)}
    store = dict(tables, listing_api=[], product_api=[], review_api=[])
    store["listing_api"] = [
        dict(
            card,
            data=json.dumps(
                {"url": card["url"], "brand": {"name": card["brand_name"]}}
            ),
        )
        | {"listing_id": listing_id}
        for listing_id, card in enumerate(listing_refresh_job(store, brands))
    ]
    store["product_api"] = _as_snapshots(product_refresh_job(store, brands))
    snapshot_counts = Counter(row["product_id"] for row in store["product_api"])
    latest_snapshots = latest(store["product_api"])
    review_page_counts = Counter(row["product_id"] for row in review_refresh_job(store))
    for row in store["listing_api"]:
        product_id = row["product_id"]
        yield dict(
            row,
            snapshots=snapshot_counts[product_id],
            review_pages=review_page_counts[product_id],
            latest_price=latest_snapshots.get(product_id, {}).get("price"),
        )
