"""Bidirectional substring joins that avoid a cross join."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    length,
    lit,
    sort_array,
    struct,
)

from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import materialize

# Up to this many terms, checking each one against every row is cheaper than shuffling substrings.
MAX_INLINE_TERMS = 1000


def containment_join(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Join ``df`` to ``terms`` where the text contains the term or the term contains the text."""
    inline_terms = _collect_as_literal(terms, term_col, max_inline_terms)
    if inline_terms is not None:
        matches = F.filter(
            inline_terms, lambda candidate: _either_contains(col(text_col), candidate)
        )
        return df.withColumn(term_col, explode(matches)).join(terms, term_col)
    pairs = _find_matching_pairs(
        df.select(text_col), text_col, terms, term_col
    ).distinct()
    return lookup_join(df, pairs, [text_col]).join(terms, term_col)


def containment_filter(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    rank_col: str,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Keep the rows that match in ``containment_join``, with the minimum rank of their matches."""
    ranks = terms.groupBy(term_col).agg(F.min(rank_col).alias(rank_col))
    inline_terms = _collect_as_literal(
        ranks.select(struct(rank_col, term_col).alias("ranked")),
        "ranked",
        max_inline_terms,
    )
    if inline_terms is not None:
        matches = F.filter(
            inline_terms,
            lambda candidate: _either_contains(col(text_col), candidate[term_col]),
        )
        return df.withColumn(rank_col, explode(F.slice(matches[rank_col], 1, 1)))
    pairs = lookup_join(
        _find_matching_pairs(df.select(text_col), text_col, ranks, term_col),
        ranks,
        [term_col],
    )
    return lookup_join(
        df, pairs.groupBy(text_col).agg(F.min(rank_col).alias(rank_col)), [text_col]
    )


def _either_contains(text: Column, term: Column) -> Column:
    return text.contains(term) | term.contains(text)


def _collect_as_literal(df: DataFrame, col_name: str, max_rows: int) -> Column | None:
    """Return a column's distinct values as a sorted array literal, or None above ``max_rows`` rows."""
    rows = df.select(col_name).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    values_json = json.dumps([row.asDict(recursive=True)[col_name] for row in rows])
    array_literal = from_json(
        lit(values_json), f"array<{df.schema[col_name].dataType.simpleString()}>"
    )
    return sort_array(array_distinct(array_literal))


def _find_matching_pairs(
    df: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Return the matching (text, term) pairs. Exact matches appear twice."""
    texts = materialize(df.distinct())
    terms = materialize(terms.select(term_col).distinct())
    return _substring_join(texts, text_col, terms, term_col).unionByName(
        _substring_join(terms, term_col, texts, text_col)
    )


def _substring_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Find the patterns in each text with an equi-join on its substrings of each pattern length."""
    lengths = patterns.agg(collect_set(length(pattern_col))).scalar()
    substrings = expr(
        f"array_distinct(transform(sequence(1, length({text_col}) - _length + 1), "
        f"start -> substring({text_col}, start, _length)))"
    )
    candidates = (
        texts.withColumn("_lengths", lengths)
        .select(text_col, explode("_lengths").alias("_length"))
        .filter(col("_length") <= length(text_col))
        .select(text_col, explode(substrings).alias(pattern_col))
    )
    return lookup_join(candidates, patterns, [pattern_col], "left_semi")
