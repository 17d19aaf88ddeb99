import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfwatch.llm.queries import language_model_scores
from shelfwatch.llm.scoring import Smoothing, score_documents
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    prose,
    read_table_rows,
)

END = " "


class ReferenceModel:
    """Reference smoothed n-gram model that uses dictionaries instead of an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[-length:]
            for text in texts
            for ngram in self.ngrams(text)
            for length in range(1, len(ngram) + 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[(word,)] for word in self.words)

    def ngrams(self, text):
        tokens = (END, *reference_tokenize(text), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_mass = Smoothing.strength * max(self.followers[ngram[:-1]], 1)
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def report(self, text):
        ngrams = self.ngrams(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": self.tokens,
            "base_score": math.fsum(
                math.log10(self.probability(ngram[-1:])) for ngram in ngrams
            ),
            "score": math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        }


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([prose(seed, 30, ["a", "b"]) for seed in range(9)], 3)
    for history in [(), (END,), ("a",), ("a", "b"), (END, "b"), ("unseen", "a")]:
        total = sum(
            model.probability((*history, word)) for word in [*model.words, "unseen"]
        )
        assert total == pytest.approx(1)


def test_sample_matches_reference_and_beats_unigram_baseline(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    expected = [
        {"doc_id": doc_id, "held_out": doc_id in held_out, **model.report(text)}
        for doc_id, text in texts.items()
    ]
    assert_same_rows(language_model_scores(spark, sample_dir), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )


@pytest.mark.parametrize(
    "order, partners", [(1, 99), (2, 99), (3, 99), (5, 99), (3, 5), (4, 3)]
)
def test_edge_case_rows_across_ngram_orders_and_fanout_limits(
    spark, setting, order, partners
):
    setting("spark.sql.shuffle.partitions", 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed, ["a", "b"]) for seed in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (1, prose(0, 20_000)),
        (None, "a b"),
        (4, "a a"),
        (4, "a a"),
    ]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    model = ReferenceModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    docs = documents(spark, rows)
    in_training = col("doc_id") % 3 > 0
    assert_same_rows(
        score_documents(
            docs, in_training, order, block_bytes=9000, most_partners=partners
        ),
        [
            {"doc_id": doc_id, "in_training": is_train, **model.report(text)}
            for (doc_id, text), is_train in zip(rows, train_mask)
        ],
    )


def test_duplicate_texts_score_higher_than_unique_texts(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(random.Random(seed).choices(words, k=40)) for seed in range(200)]
    docs = documents(spark, list(enumerate([*texts, *texts[:20]])))
    scores = dict(
        collect_tuples(
            score_documents(docs, lit(True), block_bytes=4000), "doc_id", "score"
        )
    )
    unique_scores, duplicate_scores = (
        [scores[doc_id] / 41 for doc_id in ids]
        for ids in (range(20, 200), range(200, 220))
    )
    assert min(duplicate_scores) > max(unique_scores) + 0.15


@pytest.mark.parametrize("order, partners", [(3, 99), (4, 3)])
def test_hash_collision_only_merges_counts_of_colliding_trigrams(
    spark, order, partners
):
    # These synthetic trigrams collide when their hashes are truncated to 56 bits.
    colliding_trigrams = ["w346 w688 w664", "w486 w465 w631"]
    texts = [
        *(prose(seed, seed, ["a", "b", "c"]) for seed in range(60)),
        *colliding_trigrams,
    ]
    model = ReferenceModel(texts, order)
    for counter in (model.counts, model.followers):
        counter.update(tuple(trigram.split()) for trigram in colliding_trigrams)
    docs = documents(spark, list(enumerate(texts)))
    assert_same_rows(
        score_documents(
            docs, lit(True), order, block_bytes=1000, most_partners=partners
        ),
        [
            {"doc_id": doc_id, "in_training": True, **model.report(text)}
            for doc_id, text in enumerate(texts)
        ],
    )


def test_invalid_utf8_bytes_remain_part_of_token(spark):
    # The malformed texts are synthetic.
    docs = spark.range(2).selectExpr(
        "id as doc_id",
        "string(if(id = 0, x'41ff2062', x'61ff2061fe')) as text",
        "'x' as block",
    )
    actual = score_documents(docs, col("doc_id") == 0)
    assert collect_tuples(actual, "doc_id", "n_tokens", "n_known") == [
        (0, 3, 3),
        (1, 3, 2),
    ]


def test_empty_training_set_and_empty_input(spark):
    actual = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert collect_tuples(actual) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), lit(True)).collect() == []
