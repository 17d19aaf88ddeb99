"""Group spelling variants under their most frequent form using finite-state composition.

Two words are neighbours if the vocabulary's minimised acceptor, composed with a one-edit transducer
and then with itself, accepts them as a pair. The acceptor is partitioned so that no task holds all
of it. Given the length of the longer word and the segment that contains the edit, both words share
the prefix and suffix around that segment. This context defines an initial state whose language is
the words' segments, and every pair is accepted from exactly one such state. Segments start as half
a word and are bisected while their state has too many words, whatever those words have in common.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    when,
)

from shelfwatch.llm.acceptors import build_minimal_acceptor, one_edit_pairs
from shelfwatch.llm.arrays import map_group_batches
from shelfwatch.llm.corpus import ascii_lower
from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import configure, materialize, tidy

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_MAX_SEGMENT_LENGTH = 32
# End-of-word marker, outside the Unicode code point range.
_END_SENTINEL = 0x110000
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    docs: DataFrame, shortest: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``doc_id, word`` row for each maximal run of ``letters``, with A-Z lower-cased.

    Words with fewer than ``shortest`` code points are skipped. Null or empty texts yield no rows,
    long texts are not truncated, and duplicate rows are not deduplicated. Other columns are
    dropped.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{shortest},}}+"), 0)
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def count_words(words: DataFrame, shortest: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``."""
    counts = (
        words.filter(length("word") >= shortest)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


@tidy
def group_variants(
    vocabulary: DataFrame, ratio: float = 10, partition_words: int = 4096
) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its canonical spelling.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point.
    A word's ``form`` is its most frequent neighbour, with ties broken by ascending code point
    order, if that neighbour is at least ``ratio`` times as frequent; otherwise it is null. Its
    ``root`` is the last word in the chain of forms. Returns ``word``, ``form``, ``root``, ``n``,
    the neighbour count ``n_near`` and the form's count ``form_n``.

    Counts of duplicate words are summed. Null words and words without a positive count are filtered
    out, other columns are dropped, and empty input returns no rows. Words may be empty or of any
    length; invalid UTF-8 is replaced with U+FFFD. ``partition_words`` caps the number of words per
    initial state, down to the size of the alphabet, and never affects the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could run in a circle.")
    configure(vocabulary.sparkSession)
    words = materialize(
        vocabulary.groupBy(make_valid_utf8("word").alias("word"))
        .agg(F.sum("n").cast("long").alias("n"))
        .filter("word is not null and n > 0")
    )
    segments = _partition_words(words, partition_words)
    neighbour_stats = (
        map_group_batches(segments, "context", _find_neighbours, _NEIGHBOURS_SCHEMA)
        .unionByName(words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            expr("min(if(n_near > 0, struct(-best_n, best), null)).best").alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )
    has_form = col("best_n") >= col("n").cast("decimal(19,0)") * ratio
    word_forms = neighbour_stats.select(
        "word",
        when(has_form, col("best")).alias("form"),
        "n",
        "n_near",
        when(has_form, col("best_n")).alias("form_n"),
    )
    return _with_roots(materialize(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _partition_words(words: DataFrame, partition_words: int) -> DataFrame:
    """Partition words by initial state, identified by ``context``.

    Each row has the word's segment (``stretch``) and the next code point (``following``). Every
    word is emitted as both the longer and the shorter word of a pair. ``start`` and ``end`` delimit
    the segment in the longer word, so in the shorter word it ends one code point earlier.
    """
    word_length = length("word")
    segments = words.select(
        "word",
        "n",
        lit(0).alias("start"),
        explode(array(word_length, word_length + 1)).alias("longer"),
    )
    segments = _bisect_segments(segments.withColumn("end", col("longer")))
    completed = []
    while True:
        segments = segments.withColumn(
            "after", expr("right(word, longer - end)")
        ).withColumn(
            "context", expr("concat_ws(':', longer, start, left(word, start) || after)")
        )
        oversized = materialize(
            segments.filter("end - start > 1")
            .groupBy("context")
            .agg(count("*").alias("words"), expr("max(end - start)").alias("width"))
            .filter(
                (col("words") > partition_words) | (col("width") > _MAX_SEGMENT_LENGTH)
            )
        )
        completed.append(segments.join(oversized, "context", "left_anti"))
        to_bisect = oversized.filter("words > 1")
        if to_bisect.isEmpty():
            break
        segments = materialize(
            _bisect_segments(segments.join(to_bisect, "context", "left_semi"))
        )
    return reduce(DataFrame.unionByName, completed).selectExpr(
        "context",
        "word",
        "n",
        "length(word) = longer as is_longer",
        "substring(word, start + 1, length(word) - start - length(after)) as stretch",
        f"if(after = '', {_END_SENTINEL}, ascii(after)) as following",
    )


def _bisect_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.withColumn("middle", expr("int(start + (end - start) div 2)"))
        .selectExpr(
            "word",
            "n",
            "longer",
            "stack(2, start, middle, middle, end) as (start, end)",
        )
        .filter("start < end")
    )


def _find_neighbours(batch: pa.RecordBatch) -> dict:
    """Return each word's neighbour count and most frequent neighbour per initial state."""
    partition_ids = batch["context"].dictionary_encode().indices.to_numpy()
    labels = _encode_labels(batch["stretch"], batch["following"].to_numpy())
    sort_order = np.lexsort([*labels.T[::-1], partition_ids])
    acceptor = build_minimal_acceptor(partition_ids[sort_order], labels[sort_order])
    batch = batch.take(sort_order)

    frequency_order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    num_rows = len(batch)
    counts = np.zeros(num_rows, np.int64)
    best_ranks = np.full(num_rows, num_rows)
    is_longer = batch["is_longer"].to_numpy(zero_copy_only=False)
    for left, right in one_edit_pairs(acceptor):
        # Skip pairs of two shorter words; they are counted in the state where both are the longer.
        left, right = left[is_longer[left]], right[is_longer[left]]
        for source, target in ((left, right), (right, left)):
            counts += np.bincount(source, minlength=num_rows)
            np.minimum.at(best_ranks, source, ranks[target])
    matched_rows = np.flatnonzero(counts)
    best_neighbours = batch.take(frequency_order[best_ranks[matched_rows]])
    return {
        "word": batch["word"].take(matched_rows),
        "n_near": counts[matched_rows],
        "best": best_neighbours["word"],
        "best_n": best_neighbours["n"],
    }


def _encode_labels(segments: pa.Array, next_code_points: np.ndarray) -> np.ndarray:
    """Encode each segment and its next code point as a zero-padded row of code points plus one.

    The next code point shows whether a run of identical letters continues, in which case the run
    belongs to a later segment.
    """
    lengths = pc.utf8_length(segments).to_numpy()
    code_points = np.frombuffer(
        "".join(segments.to_pylist()).encode("utf-32-le"), "<u4"
    )
    labels = np.zeros((len(lengths), lengths.max() + 1), np.int64)
    labels[np.arange(labels.shape[1]) < lengths[:, None]] = code_points + 1
    labels[np.arange(len(lengths)), lengths] = next_code_points + 1
    return labels


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping over the words that both are a form and have one."""
    edges = words.filter("form is not null").selectExpr("word", "form as root")
    targets = edges.selectExpr("root as word").distinct()
    pointers = materialize(edges.join(targets, "word", "left_semi"))
    while True:
        next_hops = materialize(
            pointers.join(pointers.toDF("root", "next"), "root", "left")
        )
        if next_hops.filter("next is not null").isEmpty():
            break
        pointers = next_hops.selectExpr("word", "coalesce(next, root) as root")
    # A word without a form uses itself as the join key, which matches nothing and avoids null skew.
    return lookup_join(
        words.withColumn("step", coalesce("form", "word")),
        pointers.toDF("step", "root"),
        ["step"],
        "left",
    ).withColumn("root", coalesce("root", "step"))
