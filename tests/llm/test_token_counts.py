import random

import pytest
from tokenizers import Tokenizer

from shelfwatch.llm.encoding import default_tokenizer_path
from shelfwatch.llm.token_counts import EDITS_SCHEMA, TREE_SCHEMA, count_tokens
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_invalid_bytes

STATE_SCHEMA = f"doc_id long, text string, changes {EDITS_SCHEMA}, stored {TREE_SCHEMA}"
REPLACEMENTS = ["", " ", "\n", "  ", "'s", "é", "\u00a0", "ll", "😀 7", prose(9, 300)]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def updated(spark, rows):
    return (
        count_tokens(make_df(spark, STATE_SCHEMA, rows), "changes", "stored")
        .orderBy("doc_id")
        .collect()
    )


def random_edits(rng, text):
    offsets = sorted(rng.randint(0, len(text)) for _ in range(rng.randrange(5)))
    return [
        (start, min(rng.choice([0, 1, 3, 200]), end - start), rng.choice(REPLACEMENTS))
        for start, end in zip(offsets, [*offsets[1:], len(text)])
    ]


def test_counts_without_edits(spark, count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice �"), (None, "twice �")]
    actual = count_tokens(with_invalid_bytes(documents(spark, rows), "text")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_tokens == row.n_tokens_edited == count(row.text)
        assert row.n_edits == row.chars_reencoded == 0
    assert count_tokens(documents(spark, [])).collect() == []


def test_incremental_counts_stay_exact_across_repeated_edits(spark, count):
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(i, i) for i in range(150)]
    trees = [None] * len(texts)
    for _ in range(8):
        edits = [random_edits(rng, text) for text in texts]
        actual = updated(spark, list(zip(range(len(texts)), texts, edits, trees)))
        for row, text, doc_edits in zip(actual, texts, edits, strict=True):
            assert row.n_tokens == count(text)
            for start, length, replacement in reversed(doc_edits):
                text = text[:start] + replacement + text[start + length :]
            assert (row.text, row.n_tokens_edited, row.n_edits) == (
                text,
                count(text),
                len(doc_edits),
            )
            assert row.tree.chars[1] == len(text)
        texts, trees = [row.text for row in actual], [
            row.tree.asDict() for row in actual
        ]


def test_edit_at_every_position(spark, count):
    text = prose(3, 40)
    rows = [
        (0, text, [(start, length, replacement)], None)
        for start in range(len(text) + 1)
        for length, replacement in ((0, " "), (0, "\n"), (1, ""), (1, "x"), (1, " "))
    ]
    assert all(row.n_tokens_edited == count(row.text) for row in updated(spark, rows))


def test_reencodes_only_edited_leaves_of_long_text(spark, count):
    (before,) = updated(spark, [(1, prose(1, 50_000), None, None)])
    # Inflate the count of the unedited subtree. Re-encoding that subtree would reset it.
    tree = before.tree.asDict()
    tree["tokens"][3] += 1000
    (after,) = updated(spark, [(1, before.text, [(500, 4, "changed")], tree)])
    assert after.n_tokens_edited == count(after.text) + 1000
    assert 0 < after.chars_reencoded < 400


def test_rebuilds_incomplete_trees(spark, count):
    incomplete_trees = [
        ([0], [0]),
        ([0, 4], [0]),
        ([0, 4], [0, None]),
        ([0, 4, 4], [0, 1, 1]),
        (None, None),
    ]
    text_hash = updated(spark, [(1, "text", None, None)])[0].tree.text_hash
    actual = updated(
        spark,
        [
            (1, "text", [(4, 0, " goes on")], (*tree, text_hash))
            for tree in incomplete_trees
        ],
    )
    assert [row.n_tokens_edited for row in actual] == [count("text goes on")] * len(
        incomplete_trees
    )


def test_rebuilds_tree_for_different_text_of_same_length(spark, count):
    (before,) = updated(spark, [(1, "the international", None, None)])
    (after,) = updated(spark, [(1, "q1z;x9j#k2v!w7y?m", None, before.tree.asDict())])
    assert len(after.text) == len(before.text)
    assert after.n_tokens == count(after.text) > before.n_tokens


def test_edge_case_edits_and_stale_tree(spark, count):
    overlapping = [
        (4, 4, "B"),
        (2, 4, "A"),
        (-5, 6, None),
        (99, 9, "!"),
        (99, None, "?"),
    ]
    rows = [
        (1, "0123456789", [*overlapping, (None, 1, "void"), None], None),
        (2, None, [(3, -2, "new text")], None),
        (3, "longer than its tree", [], {"chars": [0, 2], "tokens": [0, 1]}),
    ]
    actual = count_tokens(make_df(spark, STATE_SCHEMA, rows), "changes", "stored")
    expected = ["1AB89!?", "new text", "longer than its tree"]
    assert collect_tuples(actual, "doc_id", "text", "n_tokens_edited") == [
        (doc_id, text, count(text)) for doc_id, text in enumerate(expected, 1)
    ]
