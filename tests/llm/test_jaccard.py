import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfwatch.llm import jaccard
from shelfwatch.llm.chosen_path import required_repetitions
from shelfwatch.llm.jaccard import deduplicate_by_class, similarity_classes
from shelfwatch.llm.queries import near_duplicate_classes
from shelfwatch.llm.shingles import intersection_sizes
from shelfwatch.operators.joins import BROADCAST_ROWS_SETTING
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    prose,
    read_table_rows,
)
from tests.plain.analysis import groups

RESULT_COLUMNS = ("doc_id", "class_id", "n_links")


def brute_force_clusters(rows):
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = groups(set(shingles), edges)
    return sorted(
        (doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def mutate_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_tuples(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(rows)


def test_handles_large_clusters_chains_and_shared_passages_across_tiles(spark, setting):
    setting(BROADCAST_ROWS_SETTING, 0)
    base_text = prose(1, 200)
    passage = prose(2, 60)
    long_text = prose(3, 30_000)
    chain_words = prose(4, 400).split()
    texts = [
        *[base_text] * 40,
        *(mutate_text(base_text, seed, 1 + seed % 2) for seed in range(70)),
        *(f"{passage} {prose(seed, 70)}" for seed in range(100, 180)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        long_text,
        mutate_text(long_text, 0, 50),
        long_text[: len(long_text) // 2],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    actual = similarity_classes(documents(spark, enumerate(texts)), bucket_size=25)
    assert collect_tuples(actual, *RESULT_COLUMNS) == brute_force_clusters(
        enumerate(texts)
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the number of tile rows passed to each similarity join."""
    row_counts, original_links = [], jaccard._links

    def links_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    return row_counts


def test_long_shared_passage_does_not_trigger_all_pairs_comparison(spark, searched):
    def make_unique_text(doc_id):
        return " ".join(f"d{doc_id}w{pos}" for pos in range(40))

    passage = prose(0, 160)
    short_passage = prose(1, 15)
    texts = [
        f"{passage} {short_passage * (i % 3 == 0)} {make_unique_text(i)}"
        for i in range(6000)
    ]
    texts += [mutate_text(text, i, 2) for i, text in enumerate(texts[:50])]
    actual = similarity_classes(documents(spark, enumerate(texts)), bucket_size=100)
    expected = [(offset + i, i, 1) for offset in (0, 6000) for i in range(50)]
    assert collect_tuples(actual.filter("n_links > 0"), *RESULT_COLUMNS) == expected
    # All-pairs tiling of even one bucket would replicate each text about 40 times.
    assert searched[0] < len(texts)


def test_varying_similarity_to_shared_passage_matches_brute_force(spark):
    rng = random.Random(0)
    passage = prose(0, 100)
    word_pool = prose(1, 400).split()
    starts = [rng.randrange(370) for _ in range(300)]
    texts = [
        " ".join([passage, *word_pool[start : start + rng.randrange(36)]])
        for start in starts
    ]
    texts += [mutate_text(text, i, 1) for i, text in enumerate(texts[:60])]
    actual = similarity_classes(
        documents(spark, enumerate(texts)), recall=0.99999, bucket_size=40
    )
    assert collect_tuples(actual, *RESULT_COLUMNS) == brute_force_clusters(
        enumerate(texts)
    )


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, searched):
    texts = [mutate_text(prose(1, 150), seed, 1) for seed in range(3000)]
    actual = similarity_classes(documents(spark, enumerate(texts)), bucket_size=150)
    assert collect_tuples(actual, *RESULT_COLUMNS) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]
    # All-pairs tiling of even one bucket would replicate each text about 20 times.
    assert searched[0] < 3 * len(texts)


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    # 44 words yield 40 shingles. Appending 10 words gives a Jaccard similarity of 0.8; 11, 0.784.
    rows = []
    for pair_id in range(600):
        words = [f"p{pair_id}w{i}" for i in range(54 + pair_id % 2)]
        rows += [
            (2 * pair_id, " ".join(words[:44])),
            (2 * pair_id + 1, " ".join(words)),
        ]
    linked = collect_tuples(
        similarity_classes(documents(spark, rows)).filter("n_links > 0"), "class_id"
    )
    assert all(class_id % 4 == 0 for (class_id,) in linked)
    assert len(linked) >= 0.99 * 600


def test_required_repetitions_increase_with_recall_and_depth():
    assert (
        required_repetitions(0.8, 0.9, 3)
        < required_repetitions(0.8, 0.999, 3)
        < required_repetitions(0.8, 0.999, 12)
    )
    assert required_repetitions(1.0, 0.999, 5) == 1


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 9000, size)) for size in (0, 5, 3000, 4000, 8000)]
    left_mask = np.array([1, 1, 1, 0, 1], bool)
    right_mask = np.array([1, 0, 1, 1, 0], bool)
    actual = intersection_sizes(sets, left_mask, right_mask)
    for row, i in enumerate(np.flatnonzero(left_mask)):
        for column, j in enumerate(np.flatnonzero(right_mask)):
            assert i == j or actual[row, column] == len(
                np.intersect1d(sets[i], sets[j])
            )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_class(spark, setting, broadcast_rows):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    text = prose(1, 80)
    rows = [
        (None, text),
        (7, text, "b"),
        (7, text, "a"),
        (7, text, "a"),
        (9, mutate_text(text, 0, 1).upper()),
        (7, "another text with that id"),
        (None, "no id"),
        (None, "no id"),
        (3, None),
        (4, None),
    ]
    docs = documents(spark, rows)
    classes = similarity_classes(docs)
    assert collect_tuples(classes.filter("n_links = 4"), "class_id") == [(7,)] * 5
    expected = documents(spark, [rows[i] for i in (2, 5, 6, 8, 9)])
    assert collect_tuples(deduplicate_by_class(docs, classes)) == collect_tuples(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    actual = similarity_classes(documents(spark, rows))
    assert collect_tuples(actual, *RESULT_COLUMNS) == [
        (doc_id, doc_id, 0) for doc_id, _ in rows
    ]
