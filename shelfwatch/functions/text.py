"""Column functions for trimming, number parsing and Unicode normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def as_number(text: Column | str, number_type: str = "bigint") -> Column:
    """Parse a digits-only string as a number. Return null for other input or on overflow."""
    return regexp_substr(text, lit(r"\A[0-9]++\z")).try_cast(number_type)


def first_number(text: Column | str, number_type: str = "bigint") -> Column:
    """Parse the first digit sequence as a number. Return null if there is none or on overflow."""
    return regexp_substr(text, lit("[0-9]++")).try_cast(number_type)


def extract_digits(text: Column | str) -> Column:
    """Remove all non-digit characters."""
    return regexp_replace(text, "[^0-9]++", "")


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Normalize text to a Unicode form such as NFC, using a UDF since Spark has no built-in."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.astype("object").str.normalize(form)

    return normalize(text)


def words(text: Column | str) -> Column:
    """Tokenize text on whitespace after NFC normalization and lowercasing."""
    normalized = lower(normalize_unicode(text, "NFC"))
    return regexp_extract_all(normalized, lit(r"\P{IsWhite_Space}++"), 0)
