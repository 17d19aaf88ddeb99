"""Helpers for parsing JSON and numbers and for filtering, sorting and deduplicating rows."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

INVALID = object()


def _reject_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(parse_float=Decimal, parse_constant=_reject_constant)


def parse_json(text):
    try:
        return INVALID if text is None else DECODER.decode(text)
    except ValueError:
        return INVALID


def int_or_none(value, bits):
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def get_field(value, path, expected_type=None, default=None, bits=64):
    """Return the value at a dotted path, or the default if it is missing or null.

    If a type is given, the value must have exactly that type, and an int must fit in `bits`.
    """
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is not None and type(value) is not expected_type:
        value = None
    if expected_type is int:
        value = int_or_none(value, bits)
    return default if value is None else value


def number(text, bits=64, default=None):
    value = int_or_none(int(text), bits) if re.fullmatch("[0-9]+", text or "") else None
    return default if value is None else value


def digits(text):
    return re.sub("[^0-9]", "", text)


def _unquote(value):
    return parse_json(value.strip()) if isinstance(value, str) else value


def parse_amount(value):
    value = _unquote(value)
    if type(value) not in (int, Decimal) or abs(value) >= Decimal(
        "9999999999999999.995"
    ):
        return None
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def counter(value):
    value = _unquote(value)
    return int_or_none(value, 32) if type(value) is int else None


def canonical_json_key(text):
    """Return a hashable key that compares equal if and only if the JSON values are equal."""

    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset(
                (key, to_hashable(member)) for key, member in value.items()
            )
        if isinstance(value, list):
            return ("array", *map(to_hashable, value))
        return ("boolean", value) if isinstance(value, bool) else value

    value = parse_json(text)
    return ("text", text) if value is INVALID else to_hashable(value)


def deduplicate_log(log):
    """Return log rows in arrival order, deduplicated by ID."""
    return [
        row for _, row in sorted({next(iter(row.values())): row for row in log}.items())
    ]


def good(log, source_name=None):
    return [
        row
        for row in deduplicate_log(log)
        if row["http_status"] == 200
        and row.get("html", row.get("body"))
        and source_name in (None, row.get("source_name"))
    ]


def sort_by_time(rows):
    return sorted(rows, key=lambda row: (row["created_at"], next(iter(row.values()))))


def latest(snapshots):
    return {row["product_id"]: row for row in sort_by_time(snapshots)}


def first_listings(listings):
    listings_by_id_desc = sorted(listings, key=lambda row: -row["listing_id"])
    return list({row["product_id"]: row for row in listings_by_id_desc}.values())
