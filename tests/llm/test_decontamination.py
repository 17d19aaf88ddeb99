import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, transform

from shelfwatch.llm.decontamination import contamination, remove_contaminated
from shelfwatch.llm.postings import build_index, search, term, words
from shelfwatch.llm.queries import benchmark_overlap
from shelfwatch.operators.joins import BROADCAST_ROWS_SETTING
from shelfwatch.runtime import materialize
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(14))


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_window_index(items):
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            windows[tokens[start : start + 10]].add(item_id)
    return windows


def is_near_match(tokens, window, frequencies, slop=2):
    """Return whether every window word occurs within `slop` of its expected position.

    Positions are anchored on any one occurrence of the window's rarest word.
    """
    rarest_offset = min(
        range(len(window)), key=lambda offset: frequencies[window[offset]]
    )
    starts = [
        pos - rarest_offset
        for pos, word in enumerate(tokens)
        if word == window[rarest_offset]
    ]
    return any(
        all(
            word in tokens[max(pos - slop, 0) : max(pos + slop + 1, 0)]
            for pos, word in enumerate(window, start)
        )
        for start in starts
    )


def brute_force_contamination(docs, items):
    windows = build_window_index(items)
    lengths = set(map(len, windows))
    for doc_id, text in docs:
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := windows.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "n_items": len(matched_ids),
            "items_sha256": hashlib.sha256(
                ",".join(sorted(matched_ids)).encode()
            ).hexdigest(),
            "contaminated": bool(hit_positions),
        }


def test_sample_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = list(brute_force_contamination(docs, items))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, sample_dir).drop("n_near_items"), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_handles_edge_case_documents_and_items(spark, setting, broadcast_rows):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    short_items = [
        (3, "x"),
        (4, "Élan élan"),
        (5, "it's"),
        (6, "la " * 12),
        (None, "12 345"),
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (1, None),
        (2, "?!"),
        (7, "a a b"),
        *short_items,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        f"{prose(1, 20_000)} {BENCHMARK_ITEM} {BENCHMARK_ITEM[:34]}",
        BENCHMARK_ITEM[:26],
        "la " * 300,
        "la " * 9,
        "ÉLAN élan",
        "élan élan",
        *(prose(seed, 30, ["a ", "b "]) for seed in range(9)),
    ]
    docs = [
        *enumerate(texts),
        (None, BENCHMARK_ITEM),
        (10, "same id"),
        (50, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
    ]
    actual = contamination(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        actual.drop("n_near_items"), brute_force_contamination(docs, items)
    )


def test_slightly_altered_passages_are_near_matches_but_not_contaminated(spark):
    texts = [
        BENCHMARK_ITEM.replace("w6 w7", "w7 w6"),
        BENCHMARK_ITEM.replace("w6", "w6 and so"),
        BENCHMARK_ITEM.replace("w6", "w6 and so on and on"),
        BENCHMARK_ITEM.replace("w6", "other"),
    ]
    actual = contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_tuples(actual, "doc_id", "contaminated", "n_near_items") == [
        (0, False, 1),
        (1, False, 1),
        (2, False, 0),
        (3, False, 0),
    ]


@pytest.mark.parametrize("has_index", [False, True])
def test_near_match_counts_match_brute_force(spark, has_index):
    letters = [f"{letter} " for letter in "aabcdef"]
    docs = [(i, prose(i, i, letters)) for i in range(60)]
    items = [(i, prose(-i, 2 + i % 4, letters)) for i in range(100, 130)]
    frequencies = Counter(word for _, text in docs for word in split(text))
    expected = []
    for (_, text), row in zip(docs, brute_force_contamination(docs, items)):
        windows = build_window_index(items).items()
        near_ids = set().union(
            *(
                ids
                for window, ids in windows
                if is_near_match(split(text), window, frequencies)
            )
        )
        expected.append(row | {"n_near_items": len(near_ids) - row["n_items"]})
    index = materialize(build_index(documents(spark, docs))) if has_index else None
    actual = contamination(documents(spark, docs), benchmark(spark, items), index=index)
    assert_same_rows(actual, expected)
    assert len({row["n_near_items"] for row in expected}) > 5


def test_search_returns_start_positions_and_shifts(spark):
    index = materialize(
        build_index(documents(spark, [(1, "a " * 62 + "rare b x c b c b c")]))
    )
    phrases = benchmark(
        spark, [(1, "a rare b"), (2, "rare b c"), (3, "rare unknown")]
    ).select(
        col("item_id").alias("phrase_id"),
        transform(words(col("text")), term).alias("terms"),
    )
    assert collect_tuples(
        search(index, phrases, slop=1), "phrase_id", "start", "shift"
    ) == [
        (1, 61, 0),
        (2, 62, 1),
    ]


def test_only_contaminated_rows_are_removed(spark):
    docs = documents(
        spark,
        [
            (1, f"see {BENCHMARK_ITEM}"),
            (1, "clean"),
            (2, None),
            (None, BENCHMARK_ITEM[:20]),
        ],
    )
    clean_docs = remove_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert collect_tuples(clean_docs) == collect_tuples(
        docs.filter("text is null or text not like 'see%'")
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    actual = contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert_same_rows(
        actual.drop("n_near_items"),
        brute_force_contamination([(1, BENCHMARK_ITEM)], []),
    )
