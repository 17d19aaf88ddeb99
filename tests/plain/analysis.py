"""Reference implementations of pairwise entity matching and the least-squares price index."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from os.path import commonprefix

import numpy as np

from tests.plain.extraction import brand_catalogue_job
from tests.plain.refresh import get_target_brands
from tests.plain.values import get_field, first_listings, sort_by_time, parse_json


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def approx_name_matches(tables):
    tokens = defaultdict(dict)
    for row in first_listings(tables["listing_api"]):
        name = unicodedata.normalize(
            "NFC", get_field(parse_json(row["data"]), "name", str, "")
        )
        tokens[row["source_name"]][row["product_id"]] = set(name.lower().split())
    return [
        dict(
            product_a=product_a, product_b=product_b, similarity=len(a & b) / len(a | b)
        )
        for product_a, a in tokens["site_a"].items()
        for product_b, b in tokens["site_b"].items()
        if a and 10 * len(a & b) >= 7 * len(a | b)
    ]


def product_identity_groups(tables):
    barcodes = defaultdict(set)
    for row in tables["product_api"]:
        document = parse_json(row["data"])
        codes = [
            get_field(variant, "barcode", str, "")
            for variant in get_field(document, "variant.variants", list, [])
        ]
        codes.append(get_field(document, "sku", str, ""))
        barcodes[row["product_id"]] |= {
            code for code in codes if re.fullmatch("[0-9]{13}", code)
        }
    components = groups(
        barcodes,
        [(a, b) for a, b in combinations(barcodes, 2) if barcodes[a] & barcodes[b]],
    )
    return [
        dict(product_id=product_id, group_id=min(group), group_size=len(group))
        for product_id, group in components.items()
    ]


def _are_aliases(a, b):
    if a == b or min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return a == b != ""
    prefix_len = len(commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def _normalize_name(name):
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower())


def brand_list_check(tables):
    catalogue = list(brand_catalogue_job(tables))
    for source in ("site_a", "site_b"):
        source_brands = [
            row["brand"] for row in catalogue if row["source_name"] == source
        ]
        for brand in get_target_brands(tables):
            matches = [
                name
                for name in source_brands
                if _normalize_name(name) == _normalize_name(brand) != ""
            ]
            status = (
                "listed"
                if brand in source_brands
                else "respelled" if matches else "missing"
            )
            spelling = brand if brand in source_brands else min(matches, default=None)
            yield dict(
                brand=brand, source_name=source, status=status, shop_spelling=spelling
            )


def brand_alias_groups(tables):
    names = {row["brand"] for row in brand_catalogue_job(tables)}
    normalized = {name: _normalize_name(name) for name in names}
    components = groups(
        names,
        [
            (a, b)
            for a, b in combinations(names, 2)
            if _are_aliases(normalized[a], normalized[b])
        ],
    )
    return [
        dict(
            brand=name,
            folded=normalized[name],
            canonical_brand=min(group),
            group_size=len(group),
        )
        for name, group in components.items()
    ]


def panel_price_index(tables):
    panels = defaultdict(dict)
    for row in sort_by_time(tables["product_api"]):
        if row["price"] and row["price"] > 0:
            day = (row["created_at"] + timedelta(hours=7)).date()
            panels[row["source_name"]][
                row["product_id"], day - timedelta(day.weekday())
            ] = math.log(row["price"])
    for source, log_prices in panels.items():
        weeks = Counter(week for _, week in log_prices)
        effect_cols = {
            level: i
            for i, level in enumerate({level for key in log_prices for level in key})
        }
        design_matrix = np.zeros((len(log_prices), len(effect_cols)))
        for i, key in enumerate(log_prices):
            design_matrix[i, [effect_cols[level] for level in key]] = 1
        coefs = np.linalg.lstsq(design_matrix, list(log_prices.values()))[0]
        base_component = groups(effect_cols, log_prices)[min(weeks)]
        for week, product_count in weeks.items():
            price_index = 100 * math.exp(
                coefs[effect_cols[week]] - coefs[effect_cols[min(weeks)]]
            )
            yield dict(
                source_name=source,
                week_start=week,
                products=product_count,
                price_index=price_index if week in base_component else None,
            )
