"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of the n-grams that are typical of it. All filters use the same
hash functions and are stored side by side, one bit per language at every position, so that the
bitwise AND over an n-gram's positions gives the set of all languages that contain it.
"""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, sqrt

from shelfwatch.llm.arrays import flatten_bytes, map_slices, prepare_tasks
from shelfwatch.runtime import materialize

UNDETERMINED = "und"

# The filters take 128 KB per language, so this caps the collected and broadcast data at 128 MB.
MAX_LANGUAGES = 1024
_FILTER_INDEX_BITS = 20
# Odd multipliers, one for each of the filters' multiply-shift hash functions.
_HASH_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_MAX_NGRAM_BYTES = 4
_WINDOW_BYTES = 1 << 16
_SPACE = ord(" ")
# Maps ASCII digits, punctuation and control characters to a space; other bytes are unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Languages and their Bloom filters, in descending order of training text volume."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains.

        A filter's hit rate is ``s + (1 - s) * f``, where ``s`` is the true fraction and ``f`` its
        false positive rate. Solving for ``s`` removes the bias towards heavily loaded filters.
        """
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for first_row, row_offsets, ngrams in _iter_ngrams(texts):
            positions = _bloom_positions(ngrams)
            num_rows = row_offsets[-1] + 1
            rows = slice(first_row, first_row + num_rows)
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(masks.take(positions), axis=0)
                mask_counts = np.bincount(
                    row_offsets * 256 + hit_masks, minlength=num_rows * 256
                )
                hits[rows, plane] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            totals[rows] += np.diff(
                np.searchsorted(row_offsets, np.arange(num_rows + 1))
            )
        language_hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = language_hits / np.maximum(totals, 1)[:, None]
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letter.true_count:
            coverage = self.coverage(texts.filter(has_letter))
            is_scored = has_letter.to_numpy(zero_copy_only=False)
            labels[is_scored] = np.array(self.languages, object)[
                coverage.argmax(axis=1)
            ]
            scores[is_scored] = coverage.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_filters(
    labelled_docs: DataFrame, min_rate: float = 2e-6, min_share_of_top: float = 0.25
) -> LanguageFilters:
    """Build the Bloom filters from all rows with a non-null ``text`` and ``lang``.

    An n-gram of two to four bytes is typical of a language if it makes up at least ``min_rate`` of
    the language's n-grams, which bounds a filter's load regardless of corpus size. Its rate must
    also reach ``min_share_of_top`` of its highest rate in any language, which excludes quotations
    from other languages and mislabelled texts. That highest rate is reduced by two standard errors,
    so that a label with little training text cannot exclude common n-grams from other languages.
    Duplicate rows are all counted, and empty input produces a model with no languages.
    """
    training_rows = labelled_docs.select(
        *(make_valid_utf8(name).alias(name) for name in ("lang", "text"))
    )
    training_rows = training_rows.dropna()
    partial_counts = map_slices(
        training_rows, _count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    language_totals = counts.groupBy("lang").agg(F.sum("uses").alias("volume"))
    if language_totals.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    rate_lower_bound = (col("uses") - 2 * sqrt("uses")) / col("volume")
    filters = (
        counts.join(broadcast(language_totals), "lang")
        .withColumn("rate", col("uses") / col("volume"))
        .filter(col("rate") >= min_rate)
        .withColumn(
            "top_rate", F.max(rate_lower_bound).over(Window.partitionBy("gram"))
        )
        .filter(col("rate") >= col("top_rate") * min_share_of_top)
        .select("lang", "volume", "gram")
        .groupBy("lang")
        .applyInArrow(_build_bloom_filter, "lang string, volume long, bits binary")
        .collect()
    )
    filters.sort(key=lambda row: (-row.volume, row.lang))
    masks = np.zeros(((len(filters) + 7) // 8, 1 << _FILTER_INDEX_BITS), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[index // 8] |= bits << (7 - index % 8)
        fill_ratios[index] = bits.mean()
    return LanguageFilters(
        tuple(row.lang for row in filters), masks, fill_ratios ** len(_HASH_FACTORS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, computed from ``text`` only.

    The score is the fraction of the text's n-grams that the language contains. Ties go to the
    language with more training text, then by name. A text that is null or has no letters gets
    ``und`` and 0, as do all texts if no language was learned. Long texts are never truncated, and
    invalid UTF-8 bytes are treated as U+FFFD. All columns and rows, including duplicates, are kept.
    """
    filters_broadcast = _broadcast_filters(docs, filters)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return filters_broadcast.value.predict(texts)

    prediction = predict(make_valid_utf8(docs["text"]))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all learned languages; requesting any other raises ``ValueError``. If
    none was learned, texts cannot be classified, and only those without letters are dropped.
    """
    if unknown := set(languages or ()) - set(filters.languages):
        raise ValueError(
            f"No labelled text teaches these languages: {', '.join(sorted(unknown))}."
        )
    if languages is None and not filters.languages:
        logging.getLogger(__name__).warning(
            "No language was learned, so none is filtered out."
        )
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    target_languages = pa.array(
        filters.languages if languages is None else list(languages), pa.string()
    )
    filters_broadcast = _broadcast_filters(docs, filters)

    @arrow_udf("boolean")
    def is_target_language(texts: pa.Array) -> pa.Array:
        labels, scores = filters_broadcast.value.predict(texts).flatten()
        return pc.and_(
            pc.is_in(labels, target_languages), pc.greater_equal(scores, min_score)
        )

    return docs.filter(is_target_language(make_valid_utf8(docs["text"])))


def _broadcast_filters(docs: DataFrame, filters: LanguageFilters) -> Broadcast:
    prepare_tasks(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(filters)


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, row_offsets, ngrams)`` for each byte window and n-gram length.

    ``first_row + row_offsets`` indexes each n-gram's source text. Texts are lower-cased and padded
    with spaces, and consecutive spaces are collapsed. An n-gram's bytes are packed into an integer.
    """
    content, bounds = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    content = np.insert(_BYTE_NORMALIZATION_TABLE[content], bounds[1:], 0)
    is_repeated_space = np.append(
        False, (content[1:] == _SPACE) & (content[:-1] == _SPACE)
    )
    content = np.append(
        content[~is_repeated_space], np.zeros(_MAX_NGRAM_BYTES, np.uint8)
    )
    first_row = 0
    for start in range(0, len(content) - _MAX_NGRAM_BYTES, _WINDOW_BYTES):
        window = content[start : start + _WINDOW_BYTES + _MAX_NGRAM_BYTES].astype(
            np.uint32
        )
        ngrams = window[:-_MAX_NGRAM_BYTES]
        is_within_text = ngrams != 0
        row_offsets = np.cumsum(~is_within_text)
        for step in range(1, _MAX_NGRAM_BYTES):
            next_bytes = window[step : step + len(ngrams)]
            ngrams = ngrams << 8 | next_bytes
            is_within_text &= next_bytes != 0
            if is_within_text.any():
                yield first_row, row_offsets[is_within_text], ngrams[is_within_text]
        first_row += row_offsets[-1]


def _bloom_positions(ngrams: np.ndarray) -> np.ndarray:
    return _HASH_FACTORS[:, None] * (ngrams ^ ngrams >> 15) >> (32 - _FILTER_INDEX_BITS)


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    languages = batch["lang"].unique()
    histograms = []
    for language in languages:
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        ngram_chunks = [
            np.empty(0, np.uint32),
            *(ngrams for _, _, ngrams in _iter_ngrams(texts)),
        ]
        histograms.append(np.unique_counts(np.concatenate(ngram_chunks)))
    sizes = [len(histogram.values) for histogram in histograms]
    return {
        "lang": languages.take(np.repeat(np.arange(len(languages)), sizes)),
        "gram": np.concatenate([histogram.values for histogram in histograms]),
        "uses": np.concatenate([histogram.counts for histogram in histograms]),
    }


def _build_bloom_filter(typical_ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _FILTER_INDEX_BITS, bool)
    bits[_bloom_positions(typical_ngrams["gram"].to_numpy().astype(np.uint32))] = True
    language_row = typical_ngrams.select(["lang", "volume"]).slice(0, 1)
    return language_row.append_column("bits", pa.array([np.packbits(bits).tobytes()]))
