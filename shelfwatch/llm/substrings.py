"""Exact substring deduplication across documents using super-k-mer partitioning.

A window's minimiser is the smallest hash among its short word n-grams, so identical windows share a
minimiser, and adjacent windows usually do. A run of windows with the same minimiser is a
super-k-mer. It is shuffled as one packed string to its minimiser's bucket, where sorting groups
identical windows. Hashes only determine the bucket: windows are compared by their words.

Minimisers are counted first. Those that occur in only one document need no bucket, so most text is
never shuffled. A hot minimiser is salted into sub-buckets; the earliest occurrences of a window in
each sub-bucket are then compared across sub-buckets by SHA-256 digest.
"""

from collections.abc import Callable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwatch.llm.arrays import (
    sizes_to_bounds,
    distinct_keys,
    extended,
    flatten_bytes,
    hash_words,
    map_group_batches,
    map_slices,
    positions_in_lists,
    run_bounds,
)
from shelfwatch.llm.corpus import document_key
from shelfwatch.operators.joins import lookup_join, sparse_left_join
from shelfwatch.operators.sieve import Sieve
from shelfwatch.runtime import configure, materialize, tidy

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*+"
_MAX_RANK = 2**63 - 1

# `doc_rank` orders documents by ID; `doc_key` distinguishes documents that share an ID.
_DOCUMENT_KEYS = ["doc_rank", "doc_key"]
_RUNS_SCHEMA = "doc_rank long, doc_key long, start int, windows int"


@tidy
def repeated_spans(
    docs: DataFrame, window: int = 50, minimiser_words: int = 12, bucket_size: int = 512
) -> DataFrame:
    """Find spans covered by a ``window`` of words that also occurs in a document with a smaller ID.

    Returns one row per affected document: ``doc_rank`` (its ID), ``doc_key`` and ``spans``, the
    sorted maximal ranges of duplicated words as zero-based ``[start, end)`` offsets. Words are
    split on ASCII whitespace and are case-sensitive. A bucket holds at most about ``bucket_size``
    super-k-mers; neither that nor ``minimiser_words`` affects the result.

    Null texts and texts shorter than a window have no spans, and empty input returns no rows.
    Duplicates within a document, or among rows with the same ID, are ignored. A null ID ranks as
    the maximum long. Invalid UTF-8 is replaced with U+FFFD. Texts are searched without truncation,
    and other columns are ignored.
    """
    if min(window, minimiser_words, bucket_size) < 1:
        raise ValueError("window, minimiser_words and bucket_size must be positive.")
    configure(docs.sparkSession)
    docs = _with_document_keys(docs).drop("doc_id")
    split_into_runs = partial(_minimiser_runs, window, min(minimiser_words, window))
    runs = materialize(
        map_slices(docs, split_into_runs, f"{_RUNS_SCHEMA}, minimiser long")
    )
    super_kmers = _build_super_kmers(
        docs, _bucket_shared_runs(runs, bucket_size), window
    )
    bucket_results = materialize(
        map_group_batches(
            super_kmers,
            "bucket",
            partial(_find_duplicate_windows, window),
            f"{_RUNS_SCHEMA}, digest binary",
        )
    )
    candidates = bucket_results.filter("digest is not null")
    shared_digests = (
        candidates.groupBy("digest")
        .agg(F.min("doc_rank").alias("earliest"), F.max("doc_rank").alias("latest"))
        .filter("earliest < latest")
    )
    cross_bucket_duplicates = lookup_join(
        candidates, shared_digests, ["digest"]
    ).filter("doc_rank > earliest")
    return _merge_runs(
        bucket_results.filter("digest is null").union(
            cross_bucket_duplicates.select(bucket_results.columns)
        ),
        window,
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` from the documents.

    Returns one row per input row, including duplicates: ``doc_id``, the remaining ``text``, the
    original ``n_words``, ``n_removed`` and ``spans``. Other columns are dropped. In a modified
    text, each remaining word keeps its trailing whitespace. Other texts are unchanged, except that
    null becomes an empty string. Only texts with a span are shuffled.
    """
    tokens = regexp_extract_all("text", lit(_WORD_AND_SPACE_PATTERN), 0)
    remove_spans_expr = """pieces -> array_join(flatten(zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, size(pieces)),
        (start, end) -> slice(pieces, start + 1, end - start))), '')"""
    remaining_text = call_function("transform", array(tokens), expr(remove_spans_expr))[
        0
    ]
    return (
        sparse_left_join(_with_document_keys(docs), spans, _DOCUMENT_KEYS)
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            when(size("spans") > 0, remaining_text)
            .otherwise(col("text"))
            .alias("text"),
            size(split_words("text")).cast("long").alias("n_words"),
            expr(
                "aggregate(spans, 0L, (sum, one) -> sum + one.end - one.start) as n_removed"
            ),
            "spans",
        )
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        coalesce(docs["doc_id"].cast("long"), lit(_MAX_RANK)).alias("doc_rank"),
        document_key(docs).alias("doc_key"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )


def _bucket_shared_runs(runs: DataFrame, bucket_size: int) -> DataFrame:
    """Bucket the ``runs`` whose minimiser occurs in another document, and group by document."""
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg(
            ceil(count("*") / bucket_size).alias("parts"),
            (F.min("doc_rank") < F.max("doc_rank")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    salt = pmod(xxhash64("doc_key", "start"), "parts")
    bucket = xxhash64("minimiser", salt)
    is_salted = col("parts") > 1
    run = struct("start", "windows", bucket.alias("bucket"), is_salted.alias("is_part"))
    return (
        lookup_join(runs, shared_minimisers.select("minimiser", "parts"), ["minimiser"])
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(run).alias("runs"))
    )


def _build_super_kmers(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Return one row per run, with its words joined by single spaces in ``packed``."""
    pack_expr = f"""words -> transform(runs, run -> struct(
        run, array_join(slice(words, run.start + 1, run.windows + {window - 1}), ' ') as packed))"""
    packed = call_function("transform", array(split_words("text")), expr(pack_expr))[0]
    runs = materialize(runs)
    return (
        Sieve.of(runs.select(*_DOCUMENT_KEYS))
        .passing(docs)
        .join(runs.hint("merge"), _DOCUMENT_KEYS)
        .dropDuplicates(_DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, inline(packed))
        .select(*_DOCUMENT_KEYS, "run.*", "packed")
    )


def _merge_runs(runs: DataFrame, window: int) -> DataFrame:
    """Merge each document's runs into word ``spans``. Runs share no windows, so they never nest."""
    word_range = struct(
        "start", (col("start") + col("windows") + (window - 1)).alias("end")
    )
    spans_expr = """zip_with(
        filter(runs, (run, place) -> place = 0 or run.start > runs[place - 1].end).start,
        filter(runs, (run, place) -> (get(runs, place + 1).start <= run.end) is not true).end,
        (start, end) -> named_struct('start', start, 'end', end)) as spans"""
    return (
        runs.groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(word_range)).alias("runs"))
        .selectExpr(*_DOCUMENT_KEYS, spans_expr)
    )


def _minimiser_runs(window: int, minimiser_words: int, batch: pa.RecordBatch) -> dict:
    """Split each text into runs of at most ``window`` windows that share a minimiser."""
    hashes, bounds = hash_words(batch["text"])
    ngrams = _sliding_reduce(hashes, minimiser_words, extended)
    rows, starts = _window_indices(np.maximum(np.diff(bounds) - (window - 1), 0))
    minimisers = _sliding_reduce(ngrams, window - minimiser_words + 1, np.minimum)[
        bounds[rows] + starts
    ]
    group_bounds = np.union1d(run_bounds(minimisers), run_bounds(rows))
    run_starts = np.flatnonzero(positions_in_lists(group_bounds) % window == 0)
    return {name: batch[name].take(rows[run_starts]) for name in _DOCUMENT_KEYS} | {
        "start": starts[run_starts],
        "windows": np.diff(run_starts, append=len(rows)),
        "minimiser": minimisers[run_starts].view(np.int64),
    }


def _find_duplicate_windows(window: int, batch: pa.RecordBatch) -> dict:
    """Return runs of windows that also occur in an earlier document, with a null ``digest``.

    The batch must contain complete buckets. For salted buckets, each remaining window is also
    returned with its digest, for comparison across sub-buckets.
    """
    words = pc.split_pattern(batch["packed"], " ")
    rows, positions = _window_indices(batch["windows"].to_numpy())
    window_starts = words.offsets.to_numpy()[rows] + positions
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    window_ids = _sliding_reduce(word_ids, window, _dense_rank_pairs)[window_starts]
    doc_ranks = batch["doc_rank"].to_numpy()[rows]
    min_ranks = np.full(len(word_ids), _MAX_RANK)
    np.minimum.at(min_ranks, window_ids, doc_ranks)
    is_duplicate = doc_ranks > min_ranks[window_ids]

    bounds = run_bounds(2 * rows + is_duplicate)
    is_duplicate_run = is_duplicate[bounds[:-1]]
    candidates = np.flatnonzero(
        ~is_duplicate & batch["is_part"].to_numpy(zero_copy_only=False)[rows]
    )
    output_indices = np.concatenate([bounds[:-1][is_duplicate_run], candidates])
    digests = _hash_windows(
        batch["packed"], words, rows[candidates], window_starts[candidates], window
    )
    return {name: batch[name].take(rows[output_indices]) for name in _DOCUMENT_KEYS} | {
        "start": batch["start"].to_numpy()[rows[output_indices]]
        + positions[output_indices],
        "windows": np.concatenate(
            [np.diff(bounds)[is_duplicate_run], np.ones_like(candidates)]
        ),
        "digest": [None] * int(is_duplicate_run.sum()) + digests,
    }


def _hash_windows(
    packed: pa.Array,
    words: pa.Array,
    rows: np.ndarray,
    window_starts: np.ndarray,
    window: int,
) -> list[bytes]:
    """Hash the given windows with SHA-256. Assumes one space after each word but a row's last."""
    buffer = flatten_bytes(packed)[0].data
    offsets = sizes_to_bounds(pc.binary_length(words.flatten()).to_numpy() + 1)
    starts = offsets[window_starts] - rows
    ends = offsets[window_starts + window] - rows - 1
    return [
        sha256(buffer[start:end]).digest()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _window_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and position in that row, given per-row window counts."""
    return np.repeat(np.arange(len(counts)), counts), positions_in_lists(
        sizes_to_bounds(counts)
    )


def _sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` by combining two shorter windows that cover it."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _dense_rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the dense rank of each pair of 32-bit integers; only equal pairs share a rank."""
    pairs = first.astype(np.int64) << int(second.max(initial=0)).bit_length() | second
    return distinct_keys(pairs)[1]
