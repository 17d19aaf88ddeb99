import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from shelfwatch.llm import spelling
from shelfwatch.llm.acceptors import build_minimal_acceptor, one_edit_pairs
from shelfwatch.llm.spelling import count_words, group_variants, extract_words
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_invalid_bytes,
)


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def near_by_all_pairs(words):
    return [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]


def reference_variants(counts, find_pairs=near_by_all_pairs):
    neighbours, corrections = defaultdict(set), {}
    for left, right in find_pairs(counts):
        neighbours[left].add(right)
        neighbours[right].add(left)
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        if counts[best] >= 10 * counts[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, rows, **options):
    vocabulary = with_conflicting_columns(
        make_df(spark, "spelt string, n long", list(rows))
    )
    vocabulary = with_invalid_bytes(
        vocabulary.withColumn("word", vocabulary["spelt"]), "word"
    )
    return collect_tuples(group_variants(vocabulary, **options))


def build_acceptor_from_partitions(partitions):
    rows = [
        (partition_id, word)
        for partition_id, words in enumerate(partitions)
        for word in sorted(words)
    ]
    width = max(len(word) for _, word in rows)
    code_points = np.array(
        [list(map(ord, word.ljust(width, "\0"))) for _, word in rows]
    )
    return rows, build_minimal_acceptor(
        np.array([partition_id for partition_id, _ in rows]), code_points
    )


@pytest.mark.parametrize("seed", range(20))
def test_acceptor_is_minimal_and_composition_yields_each_pair_once(seed):
    rng = random.Random(seed)
    partitions = [
        {"".join(rng.choices("abc", k=rng.randrange(6))) + "$" for _ in range(size)}
        for size in (1, 5, 60, 5)
    ]
    rows, acceptor = build_acceptor_from_partitions(partitions)
    suffix_sets = {
        frozenset(other[pos:] for other in words if other.startswith(word[:pos]))
        for words in partitions
        for word in words
        for pos in range(len(word) + 1)
    }
    assert len(acceptor.is_final) == len(suffix_sets)
    actual = [
        sorted(pair) for block in one_edit_pairs(acceptor) for pair in zip(*block)
    ]
    assert sorted(actual) == [
        [i, j]
        for i, j in combinations(range(len(rows)), 2)
        if rows[i][0] == rows[j][0] and is_one_edit_apart(rows[i][1], rows[j][1])
    ]


@pytest.mark.parametrize("partition_words", [1, 30, 4096])
def test_dense_vocabulary_matches_brute_force(spark, partition_words):
    rng = random.Random(0)
    words = {"".join(rng.choices("aa\0é😀￮", k=rng.randrange(7))) for _ in range(1500)}
    counts = {word: 10 ** rng.randrange(7) for word in sorted(words)}
    assert collect_variant_groups(
        spark, counts.items(), partition_words=partition_words
    ) == reference_variants(counts)


def test_common_prefix_and_suffix_do_not_skew_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    counts = {
        f"internation{''.join(middle)}isations": 1
        for middle in product("abcde", repeat=4)
    }
    partitioned = spelling._partition_words(
        make_df(spark, "word string, n long", list(counts.items())), 40
    )
    assert (
        max(row["count"] for row in partitioned.groupBy("context").count().collect())
        <= 40
    )
    assert {
        row[4]
        for row in collect_variant_groups(spark, counts.items(), partition_words=40)
    } == {16}


def test_resolves_long_chains_to_root_and_compares_long_words_in_full(spark):
    counts = {"a" * length: 10**length for length in range(1, 12)}
    counts |= {
        "z" * 300: 50,
        "z" * 299: 5,
        "z" * 170 + "y" + "z" * 129: 6,
        "y" * 90_000: 2,
    }
    actual = collect_variant_groups(spark, counts.items())
    assert actual == reference_variants(counts) and actual[0][:3] == (
        "a",
        "aa",
        "a" * 11,
    )


def test_edge_case_rows(spark):
    rows = [(None, 5), ("ab", None), ("ac", 0), ("a�", 6), ("a�", 4), ("a", 1), ("", 1)]
    assert collect_variant_groups(spark, rows) == reference_variants(
        {"a�": 10, "a": 1, "": 1}
    )
    assert collect_variant_groups(spark, []) == []


def test_extracts_letter_sequences_as_words(spark):
    rows = [
        (1, "ÉCOLES, Écoles3écoles; ab"),
        (None, "écoles ab"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    vocabulary = count_words(extract_words(documents(spark, rows)), shortest=4)
    assert collect_tuples(vocabulary) == [
        ("endoftext", 2),
        ("Écoles", 2),
        ("Élan", 2),
        ("écoles", 2),
    ]
