import random
import re
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest

from shelfwatch.llm import substrings
from shelfwatch.llm.queries import deduplicated_passages
from shelfwatch.llm.substrings import remove_spans, repeated_spans
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_invalid_bytes,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force_deduplicate(rows, window=50):
    """Return (doc_id, n_words, n_removed, text) rows, removing windows seen in earlier rows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduplicated_text))
    return results


def run_deduplication(docs, **options):
    deduplicated = remove_spans(docs, repeated_spans(docs, **options))
    rows = collect_tuples(deduplicated, "doc_id", "n_words", "n_removed", "text")
    return [(*counts, " ".join(split_words(text))) for *counts, text in rows]


def test_sample_matches_brute_force_and_sql(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_deduplicate(rows)
    ]
    assert collect_tuples(deduplicated_passages(spark, sample_dir)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    sql = (
        Path(substrings.__file__).parent / "sql" / "deduplicated_passages.sql"
    ).read_text()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert sorted(conn.sql(sql).fetchall()) == expected


@pytest.mark.parametrize(
    "window, minimiser_words, bucket_size", [(1, 1, 9), (7, 2, 3), (9, 12, 99)]
)
def test_two_word_vocabulary_matches_brute_force(
    spark, window, minimiser_words, bucket_size
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "A"], k=rng.randrange(40))) for _ in range(80)]
    options = {
        "window": window,
        "minimiser_words": minimiser_words,
        "bucket_size": bucket_size,
    }
    actual = run_deduplication(documents(spark, enumerate(texts)), **options)
    assert actual == brute_force_deduplicate(enumerate(texts), window)


def test_frequent_passage_is_distributed_across_bounded_buckets(
    spark, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    group_sizes = []
    original_map_group_batches = substrings.map_group_batches

    def record_group_sizes(df, key, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(key).count().collect())
        return original_map_group_batches(df, key, *args)

    monkeypatch.setattr(substrings, "map_group_batches", record_group_sizes)
    passage = prose(0, 70)
    long_text = prose(1, 60_000)
    texts = [f"{prose(i, i % 60)} {passage} {prose(-i, 30)}" for i in range(2, 400)]
    texts += [
        long_text,
        long_text[1000:],
        "la " * 3000,
        "la " * 49,
        "la " * 50,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    actual = run_deduplication(documents(spark, enumerate(texts)), bucket_size=20)
    assert actual == brute_force_deduplicate(enumerate(texts))
    assert max(group_sizes) < 45


def test_span_removal_handles_whitespace_and_edge_case_rows(spark):
    rows = [
        (None, "a b c"),
        (5, "x\n a  b\tc d\ny  b c d � q r"),
        (2, "a b c d a b c"),
        (2, "a b c d a b c"),
        (2, " b c d "),
        (-1, "� q r"),
        (7, None),
    ]
    docs = with_invalid_bytes(documents(spark, rows), "text")
    deduplicated = remove_spans(docs, repeated_spans(docs, window=3))
    assert collect_tuples(
        deduplicated, "doc_id", "text", "n_words", "n_removed", "spans"
    ) == [
        (None, "", 3, 3, [(0, 3)]),
        (-1, "� q r", 3, 0, []),
        (2, " b c d ", 3, 0, []),
        (2, "a b c d a b c", 7, 0, []),
        (2, "a b c d a b c", 7, 0, []),
        (5, "x\n y  ", 12, 10, [(1, 5), (6, 12)]),
        (7, "", 0, 0, []),
    ]


def test_empty_table(spark):
    assert run_deduplication(documents(spark, [])) == []
