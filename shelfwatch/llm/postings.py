"""A positional inverted index stored as a table, with phrase and proximity search.

A posting records that a ``term`` occurs at a ``position`` in the document ``doc_key``. As in a
sharded search engine, the index is partitioned by document and sorted by term within each file.
Building it needs no shuffle, and the most frequent term's posting list is spread across all files.
A one-off search only needs to materialize the postings of its query terms.

A search makes three passes: it counts postings per term, extracts the short posting lists, and
probes the long lists at the candidate positions found in the short ones.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    when,
    xxhash64,
)

from shelfwatch.llm.corpus import ascii_lower, document_key
from shelfwatch.operators.joins import broadcast_if_small, prefilter_by_keys
from shelfwatch.operators.sieve import Sieve
from shelfwatch.runtime import configure, materialize

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Postings are joined in buckets of 2 ** 6 positions, which bounds the fan-out per join key.
_POSITION_BUCKET_BITS = 6
# Sentinel term that marks the end of each document. It never occurs in tokenized text.
_END_TERM = ""


class IndexStats(NamedTuple):
    """The frequency (``count``) per query ``term`` and the length (``n_words``) per ``doc_key``."""

    frequencies: DataFrame
    lengths: DataFrame


def words(text: Column) -> Column:
    """Extract runs of ASCII alphanumeric and non-ASCII characters. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def term(word: Column) -> Column:
    """Return the index term for a word: a 64-bit hash of its ASCII-lowercased form."""
    return xxhash64(ascii_lower(word))


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one posting per word in each ``text``, plus an end-of-document sentinel."""
    tokens = concat(words(col("text")), array(lit(_END_TERM)))
    return (
        docs.select(document_key(docs).alias("doc_key"), "text")
        .select("doc_key", posexplode(tokens).alias("position", "word"))
        .select(term(col("word")).alias("term"), "doc_key", "position")
    )


def build_phrase_index(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Materialize the postings needed to search for ``phrases``, unsorted and in a single scan."""
    return materialize(
        prefilter_by_keys(build_postings(docs), materialize(_vocabulary(phrases)))
    )


def compute_index_stats(index: DataFrame, phrases: DataFrame) -> IndexStats:
    """Compute query term frequencies and document lengths in one pass over the index."""
    sentinel_doc_key = when(col("term") == term(lit(_END_TERM)), col("doc_key"))
    stats = materialize(
        _get_posting_lists(index, _vocabulary(phrases))
        .groupBy("term", sentinel_doc_key.alias("doc_key"))
        .agg(count("*").alias("count"), F.max("position").alias("n_words"))
    )
    return IndexStats(
        stats.filter("doc_key is null").select("term", "count"),
        stats.filter("doc_key is not null").select("doc_key", "n_words"),
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Return the output of ``build_postings``, sorted by term within each partition.

    Sorting halves the stored size but uses all of a task's memory.
    """
    return build_postings(docs).sortWithinPartitions("term")


def search(
    index: DataFrame, phrases: DataFrame, slop: int = 0, stats: IndexStats | None = None
) -> DataFrame:
    """Search a materialized index for ``phrases`` (a unique ``phrase_id`` and its ``terms``).

    A phrase matches at an occurrence of its rarest term if every other term is within ``slop`` of
    its expected position. Returns ``doc_key``, ``phrase_id``, the ``start`` implied by the rarest
    term, the phrase ``length``, and ``shift``, the maximum distance of any term from its expected
    position (0 for an exact match).

    The posting lists of the two rarest terms are intersected first. The remaining lists are long,
    so a size-bounded Bloom filter prunes them to the position buckets that still have a candidate.
    """
    configure(index.sparkSession)
    ranked_terms = materialize(
        _rank_terms_by_rarity(
            phrases, (stats or compute_index_stats(index, phrases)).frequencies
        )
    )
    rare_postings = materialize(
        _get_posting_lists(index, ranked_terms.filter("rank <= 2"))
    )
    rarest_terms = ranked_terms.filter("rank = 1").select(
        "phrase_id", "length", "term", "offset"
    )
    anchors = rare_postings.join(broadcast_if_small(rarest_terms), "term")
    candidates = anchors.select(
        "doc_key",
        "phrase_id",
        "length",
        (col("position") - col("offset")).alias("start"),
        lit(0).alias("shift"),
    )
    # Phrases with too few terms for a step probe their last-ranked term again.
    second_terms = ranked_terms.filter("rank = least(2, length)")
    candidates = _nearest(
        _build_probes(candidates, second_terms, slop),
        _with_position_bucket(rare_postings),
        slop,
    )

    remaining_terms = ranked_terms.filter("rank >= least(3, length)")
    probes = materialize(
        _build_probes(candidates.drop("offset"), remaining_terms, slop)
    )
    filtered_postings = Sieve.of(probes.select("stretch")).passing(
        _with_position_bucket(index)
    )
    return (
        _nearest(probes, filtered_postings, slop)
        .groupBy("doc_key", "phrase_id", "start", "length")
        .agg(F.max("shift").alias("shift"), count("*").alias("found"))
        .filter("found = greatest(length - 2, 1)")
        .drop("found")
    )


def _vocabulary(phrases: DataFrame) -> DataFrame:
    sentinel = phrases.sparkSession.range(1, numPartitions=1).select(
        term(lit(_END_TERM))
    )
    return phrases.select(explode("terms").alias("term")).union(sentinel).distinct()


def _rank_terms_by_rarity(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row per term in each phrase, ranked by ascending frequency in the index."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    window = Window.partitionBy("phrase_id").orderBy(asc_nulls_first("count"), "offset")
    return terms.join(frequencies, "term", "left").select(
        "phrase_id", "length", "term", "offset", row_number().over(window).alias("rank")
    )


def _get_posting_lists(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the postings for the given terms."""
    return index.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _with_position_bucket(postings: DataFrame) -> DataFrame:
    return postings.withColumn("stretch", _position_bucket(col("position")))


def _position_bucket(position: Column) -> Column:
    """Hash the term, document and position bucket into a join key."""
    return xxhash64("term", "doc_key", shiftright(position, _POSITION_BUCKET_BITS))


def _build_probes(candidates: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Return the position buckets to probe for each candidate and each given term of its phrase."""
    deltas = sorted({*range(-slop, slop, 1 << _POSITION_BUCKET_BITS), slop})
    buckets = array(
        *(_position_bucket(col("start") + col("offset") + delta) for delta in deltas)
    )
    terms = broadcast_if_small(terms.select("phrase_id", "term", "offset"))
    return (
        candidates.join(terms, "phrase_id")
        .withColumn("stretch", explode(array_distinct(buckets)))
        .drop("term")
    )


def _nearest(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Keep probes that match within ``slop``, raising ``shift`` to the nearest match's distance."""
    distance = F.abs(col("position") - col("start") - col("offset"))
    return (
        probes.join(postings.select("stretch", "position"), "stretch")
        .filter(distance <= slop)
        .groupBy("doc_key", "phrase_id", "length", "start", "offset")
        .agg(F.min(greatest("shift", distance)).alias("shift"))
    )
