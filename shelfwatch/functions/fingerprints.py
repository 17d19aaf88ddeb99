"""Hash canonicalized JSON so that documents can be compared regardless of formatting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfwatch.functions.documents import (
    wrap_json,
    number_parts,
    unwrap_json,
    rewrite_numbers,
)
from shelfwatch.functions.evaluation import let
from shelfwatch.runtime import configure

_DECIMAL_DIGITS = 38
_UNUSUAL_NUMBER = rf"[-:,\[\s][0-9](?:[0-9.]*+[eE]|[0-9.]{{{_DECIMAL_DIGITS - 1}}})"
# Prefix and suffix of the hash input. Fingerprints are persisted, so this format must not change.
_HASH_WRAPPER = ('{"is_whole":true,"value":[', "]}")


def fingerprint(text: Column) -> Column:
    """Return a 32-character hex digest that depends only on the document's JSON value.

    A round trip through VARIANT sorts keys and normalizes whitespace, escapes and trailing zeros.
    Invalid JSON is hashed as raw text, so it only matches identical text.
    """
    configure(SparkSession.active())
    prefix, suffix = map(lit, _HASH_WRAPPER)
    canonical = concat(
        prefix, let(_normalize_numbers(text), _canonicalize_json), suffix
    )
    hash_input = coalesce(canonical, concat(lit("text:"), text))
    return substring(sha2(hash_input, 256), 1, 32)


def with_data_hash(home_df: DataFrame) -> DataFrame:
    """Add each home row's document fingerprint as ``data_hash``, reusing any stored value."""
    computed_hash = fingerprint(col("data"))
    has_hash_column = "data_hash" in home_df.columns
    return home_df.withColumn(
        "data_hash",
        coalesce("data_hash", computed_hash) if has_hash_column else computed_hash,
    )


def _canonicalize_json(text: Column) -> Column:
    wrapper = try_parse_json(wrap_json(text))
    keys = try_variant_get(wrapper, "$.keys", "map<string,array<variant>>")
    return to_json(unwrap_json(keys, text))


def _normalize_numbers(text: Column) -> Column:
    """Normalize numbers with an exponent or many digits, which VARIANT would store as doubles."""
    needs_normalization = concat(lit(" "), text).rlike(_UNUSUAL_NUMBER)
    return when(
        needs_normalization, rewrite_numbers(text, _normalize_number)
    ).otherwise(text)


def _normalize_number(token: Column) -> Column:
    """Format a JSON number as a plain decimal, or as a tagged exact value on precision overflow."""
    return let(
        number_parts(token),
        rf"""n -> case
            when n.digits = '' then '0'
            when greatest(len(n.digits), n.point, len(n.digits) - n.point) > {_DECIMAL_DIGITS}
                then format_string(r'{{"\u0000number":"%s0.%se%s"}}', n.sign, n.digits, n.point)
            when n.point <= 0 then n.sign || '0.' || repeat('0', -int(n.point)) || n.digits
            when n.point >= len(n.digits) then n.sign || rpad(n.digits, int(n.point), '0')
            else n.sign || overlay(n.digits, '.', int(n.point) + 1, 0) end""",
    )
