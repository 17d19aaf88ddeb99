"""Score documents with an n-gram language model represented as a weighted backoff automaton.

The model keeps every training n-gram, so it is about as large as the corpus and does not fit on one
machine. Documents are therefore hash-partitioned into blocks of a few megabytes, and each block
builds only the part of the automaton reachable from its own documents:

1. Each block counts its n-grams and sends them, sorted and packed, to shards chosen by hash.
2. It is told which n-grams also occur in an earlier block, so it can count repeated continuations
   per context. A context's count minus its repeats is its number of distinct continuations.
3. Each shard sums the counts and repeats across blocks and responds to each block in request order.
4. The block compiles the totals into states, arcs and failure arcs, and scores its documents.

The exchange is implemented in ``shared_counts`` and avoids hot keys for frequent words: a context's
distinct continuations are counted exactly without being collected in one place.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from shelfwatch.llm.arrays import (
    distinct_keys,
    extended,
    hash_words,
    map_slices,
    positions_in_lists,
    stable_argsort,
)
from shelfwatch.llm.shared_counts import (
    MAX_FAN_OUT,
    CountExchange,
    Counts,
    unpack_field,
)

_BLOCK_BYTES = 8 << 20
# Per-row overhead on top of the text size, so that blocks of empty documents are also bounded.
_ROW_BYTES = 32
# Unigrams use 64-bit hashes. Longer n-grams dominate shuffle volume, so they use this many bits:
# even with 10 ** 13 n-grams, only one in 7,000 shares its count due to a hash collision.
_NGRAM_HASH_BITS = 56
_LANE_TOKENS = 256
_END_TOKEN = np.uint64(1)
_ROOT_STATE = 0

_BLOCKED_DOCS_SCHEMA = "doc_id long, text binary, in_training boolean, block int"
_SCORES_SCHEMA = (
    "doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell smoothing: ``P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)``.

    The weight ``a`` of the shorter context is ``strength`` times the number of distinct tokens that
    follow ``h`` in the training data. An unseen context backs off entirely to the shorter one.
    Unigrams use additive smoothing with ``pseudo_count``.
    """

    strength: float = 4.0
    pseudo_count: float = 0.5


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton whose states are n-gram contexts.

    Arcs are sorted by ``state * symbols + symbol``, and weights are log10.
    """

    symbols: int
    arcs: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def traverse(self, stream: np.ndarray, context_size: int) -> np.ndarray:
        """Traverse the stream from left to right and return the weight of each symbol.

        If a state has no arc for a symbol, failure arcs back off to shorter contexts; the root has
        an arc for every symbol. A state depends only on the last ``context_size`` symbols, so the
        stream is processed in vectorized lanes, each starting that many symbols early.
        """
        padded = np.pad(stream, (context_size, -len(stream) % _LANE_TOKENS))
        lane_starts = np.arange(0, len(stream), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE, np.int64)
        weights_by_step = np.zeros((context_size + _LANE_TOKENS, len(lane_starts)))
        for step, weights in enumerate(weights_by_step):
            symbols = padded[lane_starts + step]
            lanes = np.arange(len(lane_starts))
            while len(lanes):
                arc_keys = states[lanes] * self.symbols + symbols[lanes]
                # Search in sorted order to keep the arcs in the CPU cache.
                sort_order = stable_argsort(arc_keys)
                lanes = lanes[sort_order]
                arc_keys = arc_keys[sort_order]
                arc_indices = np.searchsorted(self.arcs, arc_keys).clip(
                    max=len(self.arcs) - 1
                )
                found = self.arcs[arc_indices] == arc_keys
                weights[lanes[found]] += self.arc_weights[arc_indices[found]]
                states[lanes[found]] = self.arc_targets[arc_indices[found]]
                lanes = lanes[~found]
                weights[lanes] += self.failure_weights[states[lanes]]
                states[lanes] = self.failure_targets[states[lanes]]
        return weights_by_step[context_size:].T.ravel()[: len(stream)]


def score_documents(
    docs: DataFrame,
    in_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = _BLOCK_BYTES,
    most_partners: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``in_training`` is true, and score the ``text`` of every row.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. All
    out-of-vocabulary words are treated as a single unknown word. To score one corpus with a model
    trained on another, pass their union.

    Returns, for every row: ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the unigram model) and
    ``score`` (under the full model). Null text is treated as empty, a null condition as false, and
    duplicate rows are each counted. With no training rows, all tokens are unknown and scores are 0.
    Text is never truncated, and invalid UTF-8 bytes remain part of their word. Other columns are
    dropped, and empty input returns no rows.
    """
    spark = docs.sparkSession
    input_docs = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        in_training.eqNullSafe(True).alias("in_training"),
    )
    total_bytes = (
        input_docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    exchange = CountExchange(
        n_blocks, (64, *[_NGRAM_HASH_BITS] * (order - 1)), most_partners
    )

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, order, smoothing)

    blocked_docs = input_docs.withColumn(
        "block", pmod(F.hash("doc_id", "text"), lit(n_blocks))
    )
    count_ngrams = partial(_local_counts, order=order)
    count_repeats = partial(_local_repeats, order=order)
    return exchange.run(
        map_slices(blocked_docs, _compress_texts, _BLOCKED_DOCS_SCHEMA),
        count_ngrams,
        count_repeats,
        score,
        _SCORES_SCHEMA,
    )


def _compress_texts(batch: pa.RecordBatch) -> dict:
    """Compress each text with zstd, which is a third smaller than with LZ4 shuffle compression."""
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = list(map(compress, batch["text"].cast(pa.large_binary()).to_pylist()))
    return dict(zip(batch.column_names, batch.columns)) | {"text": texts}


def _token_stream(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's tokens, prefixed with an end token, and the document boundaries.

    Boundaries exclude the prefix. Each document's end token also marks the start of the next.
    """
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    word_hashes, bounds = hash_words(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    return np.insert(word_hashes, bounds, _END_TOKEN), bounds + np.arange(len(bounds))


def _iter_ngrams(
    stream: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, end_mask, hashes)`` for each n-gram length up to ``order``.

    ``end_mask`` selects the tokens that end an n-gram of that length within their document.
    """
    positions = positions_in_lists(bounds).clip(max=order).astype(np.int8)
    yield 1, np.ones(len(positions), bool), stream[1:]
    hashes = stream.copy()
    for length in range(2, order + 1):
        hashes[1:] = extended(hashes[:-1], stream[1:])
        end_mask = positions >= length - 2
        yield length, end_mask, hashes[1:][end_mask] >> (64 - _NGRAM_HASH_BITS)


def _local_counts(block: pa.Table, order: int) -> Iterator[Counts]:
    """Yield the block's distinct n-grams and their counts in its training rows, by length."""
    stream, bounds = _token_stream(block)
    in_training = np.repeat(block["in_training"].to_numpy(), np.diff(bounds))
    for _, end_mask, ngrams in _iter_ngrams(stream, bounds, order):
        keys, counts = np.unique(ngrams, return_counts=True)
        held_out, held_out_counts = np.unique(
            ngrams[~in_training[end_mask]], return_counts=True
        )
        counts[np.searchsorted(keys, held_out)] -= held_out_counts
        yield keys, counts


def _local_repeats(block: pa.Table, marks: pa.Table, order: int) -> Iterator[Counts]:
    """Yield the n-grams of ``_local_counts`` with their repeated continuation counts in training.

    Every occurrence of an (n+1)-gram is a repeat, except its first in the one block where it is
    unmarked.
    """
    stream, bounds = _token_stream(block)
    in_training = np.repeat(block["in_training"].to_numpy(), np.diff(bounds))
    # Map each stream position to the index in ``keys`` of the n-gram that ends there.
    keys, key_indices = distinct_keys(stream)
    for length, end_mask, ngrams in islice(
        _iter_ngrams(stream, bounds, order), 1, None
    ):
        next_keys, inverse = distinct_keys(ngrams)
        contexts = np.empty(len(next_keys), np.int32)
        contexts[inverse] = key_indices[:-1][end_mask]
        counts = np.bincount(inverse[in_training[end_mask]], minlength=len(next_keys))
        is_new = (counts > 0) & (unpack_field(marks, length - 1, "marks") == 0)
        yield keys, np.bincount(contexts, counts - is_new, len(keys))
        keys, key_indices[1:][end_mask] = next_keys, inverse
    yield keys, np.zeros(len(keys))


def _score_block(
    block: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    stream, bounds = _token_stream(block)
    train_tokens, vocab_size = responses["totals"][0].as_py().values()
    counts = [unpack_field(responses, level, "counts") for level in range(order)]
    context_levels = range(max(order - 1, 1))
    continuations = [
        counts[level] - unpack_field(responses, level, "tallies")
        for level in context_levels
    ]
    pseudo_count = smoothing.pseudo_count
    unigram_probs = (counts[0] + pseudo_count) / (
        train_tokens + pseudo_count * (vocab_size + 1)
    )
    _, symbols = distinct_keys(stream)
    automaton = _compile_automaton(
        stream, bounds, symbols, counts, continuations, unigram_probs, smoothing
    )

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], bounds[:-1])

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "in_training": block["in_training"],
            "n_tokens": np.diff(bounds),
            "n_known": sum_per_doc((counts[0] > 0)[symbols]),
            "train_tokens": np.full(block.num_rows, train_tokens),
            "base_score": sum_per_doc(np.log10(unigram_probs)[symbols]),
            "score": sum_per_doc(automaton.traverse(symbols, order - 1)),
        }
    )


def _compile_automaton(
    stream: np.ndarray,
    bounds: np.ndarray,
    symbols: np.ndarray,
    counts: list[np.ndarray],
    continuations: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> Automaton:
    """Build a block's automaton from its n-gram counts and distinct continuation counts by length.

    Node 0 is the root, followed by all unigrams, then the longer n-grams seen in training. Each
    node has an arc from its context node and a failure arc to its suffix node. Highest-order
    n-grams are not states, so their arcs lead to their suffix. The end token leads to the
    start-of-document state.
    """
    order = len(counts)
    n_symbols = len(unigram_probs)
    end_symbol = symbols[0]
    level_sizes = [1, n_symbols, *map(np.count_nonzero, counts[1:])]
    offsets = np.cumsum(level_sizes)
    probs = np.zeros(offsets[-1])
    arcs = np.full(offsets[-1], -1, np.int64)
    suffixes = np.zeros(offsets[-1], np.int32)
    probs[1 : offsets[1]], arcs[1 : offsets[1]] = unigram_probs, np.arange(n_symbols)

    def flatten_by_state(values: list[np.ndarray]) -> np.ndarray:
        higher_order = (
            values[level][counts[level] > 0] for level in range(1, order - 1)
        )
        return np.concatenate([[0], values[0], *higher_order])

    # Counts alone determine which contexts are states. An observed context can still have zero
    # continuations if the n-gram that extends it has a hash collision.
    state_counts = flatten_by_state(counts)
    state_continuations = flatten_by_state(continuations)
    backoff_mass = smoothing.strength * np.maximum(state_continuations, 1)
    node_ids = symbols + 1
    for length, end_mask, ngrams in islice(
        _iter_ngrams(stream, bounds, order), 1, None
    ):
        (_, inverse), seen = distinct_keys(ngrams), counts[length - 1] > 0
        positions = np.empty(len(seen), np.int32)
        positions[inverse] = np.flatnonzero(end_mask) + 1
        positions = positions[seen]
        nodes = slice(offsets[length - 1], offsets[length])
        contexts = node_ids[positions - 1]
        suffixes[nodes] = node_ids[positions]
        arcs[nodes] = contexts.astype(np.int64) * n_symbols + symbols[positions]
        probs[nodes] = (
            counts[length - 1][seen] + backoff_mass[contexts] * probs[suffixes[nodes]]
        )
        probs[nodes] /= (state_counts + backoff_mass)[contexts]
        node_ids[1:][end_mask] = (offsets[length - 1] + np.cumsum(seen) - 1)[inverse]

    targets = np.arange(offsets[-1], dtype=np.int32)
    targets[offsets[order - 1] :] = suffixes[offsets[order - 1] :]
    if order > 1:
        targets[arcs % n_symbols == end_symbol] = end_symbol + 1
    arc_order = 1 + stable_argsort(arcs[1:])
    return Automaton(
        n_symbols,
        arcs[arc_order],
        targets[arc_order],
        np.log10(probs, out=probs, where=probs > 0)[arc_order],
        suffixes,
        np.log10(backoff_mass / (state_counts + backoff_mass)),
    )
