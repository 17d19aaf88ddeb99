import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import language
from shelfwatch.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from shelfwatch.llm.queries import document_languages
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_invalid_bytes,
)

# Use 11 synthetic languages so that the language bitmask spans more than one byte.
SYLLABLES = {
    f"l{i:02}": [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    for i, consonants in enumerate("bc df gh jk lm np qr st vw xz жш".split())
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (0, prose(0, 2000, syllables), lang) for lang, syllables in SYLLABLES.items()
    ]
    invalid_rows = [
        (1, None, "l00"),
        (2, "", "l01"),
        (3, "unlabelled words", None),
        (4, "", "mute"),
    ]
    return train_language_filters(documents(spark, rows + rows[:1] + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )


def test_bloom_filters_match_exact_ngram_sets(spark, sample_dir):
    def extract_ngrams(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        return [
            normalized[i : i + n]
            for n in (2, 3, 4)
            for i in range(len(normalized) - n + 1)
        ]

    rows = [tuple(row.values())[:3] for row in read_table_rows(sample_dir, "documents")]
    train_rows, test_rows = rows[:300], rows[300:500]
    counts = {lang: Counter() for _, _, lang in train_rows}
    for _, text, lang in train_rows:
        counts[lang].update(extract_ngrams(text))
    totals = {lang: counter.total() for lang, counter in counts.items()}

    def is_typical(lang, ngram):
        lower_bounds = [
            (counter[ngram] - 2 * counter[ngram] ** 0.5) / totals[name]
            for name, counter in counts.items()
        ]
        return counts[lang][ngram] / totals[lang] >= max(2e-6, max(lower_bounds) / 4)

    profiles = {
        lang: {ngram for ngram in counts[lang] if is_typical(lang, ngram)}
        for lang in counts
    }
    trained_filters = train_language_filters(documents(spark, train_rows))
    for row in identify_languages(
        documents(spark, test_rows), trained_filters
    ).collect():
        ngrams = extract_ngrams(row.text)
        coverage = {
            lang: np.mean([ngram in profile for ngram in ngrams])
            for lang, profile in profiles.items()
        }
        assert row.score == pytest.approx(max(coverage.values()), abs=0.005)
        assert coverage[row.lang_pred] == max(coverage.values())


def test_identifies_every_language_regardless_of_label(spark, filters):
    rows = [
        (1, prose(7, 12, syllables).upper(), "wrong", lang)
        for lang, syllables in SYLLABLES.items()
    ]
    actual = identify_languages(documents(spark, rows), filters).collect()
    assert [row.lang_pred for row in actual] == [row.source for row in actual]
    assert min(row.score for row in actual) > 0.9


def test_long_text_is_scored_in_full(spark, filters):
    text = prose(1, 30_000, SYLLABLES["l01"]) + " " + prose(2, 70_000, SYLLABLES["l09"])
    actual = identify_languages(
        documents(spark, [(1, "ba"), (2, text), (3, "xa")]), filters
    )
    assert collect_tuples(actual, "doc_id", "lang_pred") == [
        (1, "l00"),
        (2, "l09"),
        (3, "l09"),
    ]
    assert 0.7 < actual.filter("doc_id = 2").first().score < 0.8


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "42"), (None, "42")]
    actual = identify_languages(documents(spark, rows), filters).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)


def test_breaks_ties_by_training_size_then_name(spark):
    docs = documents(
        spark, [(1, "same text", lang) for lang in ("c", "c", "b", "b", "a")]
    )
    assert set(
        collect_tuples(
            identify_languages(docs, train_language_filters(docs)), "lang_pred"
        )
    ) == {("b",)}


def test_low_resource_labels_do_not_suppress_majority_language_ngrams(spark):
    syllables = [
        syllable for lang_syllables in SYLLABLES.values() for syllable in lang_syllables
    ]
    low_resource_rows = [(i, prose(i, 3, syllables), f"stray{i}") for i in range(1, 61)]
    trained_filters = train_language_filters(
        documents(spark, [(0, prose(0, 60_000, syllables), "main"), *low_resource_rows])
    )
    actual = identify_languages(
        documents(spark, [(1, prose(99, 200, syllables))]), trained_filters
    ).first()
    assert actual.lang_pred == "main" and actual.score > 0.98


def test_coverage_corrects_for_false_positives_in_saturated_filter(filters):
    noise = np.random.default_rng(0).random(filters.masks.shape[1]) < 0.9
    saturated_filter = language.LanguageFilters(
        ("noise",), noise[None].astype(np.uint8) << 7, np.array([0.9**3])
    )
    text = " ".join(prose(3, 500, syllables) for syllables in SYLLABLES.values())
    assert saturated_filter.coverage(pa.array([text]))[0, 0] == pytest.approx(
        0, abs=0.1
    )


def test_filtering_keeps_known_languages_unchanged(spark, filters):
    docs = documents(
        spark, [(1, prose(5, 30, SYLLABLES["l03"])), (2, "αβγ δεζ ηθι"), (3, None)]
    )
    assert collect_tuples(filter_by_language(docs, filters)) == collect_tuples(
        docs.filter("doc_id = 1")
    )


def test_filtering_keeps_only_requested_languages(spark, filters):
    docs = documents(spark, [(i, prose(5, 30, SYLLABLES[f"l0{i}"])) for i in range(3)])
    assert collect_tuples(
        filter_by_language(docs, filters, ["l00", "l02"]), "doc_id"
    ) == [(0,), (2,)]
    with pytest.raises(ValueError, match="teaches these languages: xx"):
        filter_by_language(docs, filters, ["l00", "xx"])


def test_handles_invalid_utf8(spark):
    docs = documents(spark, [(1, "a broken � byte", "x�"), (2, "�", None)])
    docs = with_invalid_bytes(with_invalid_bytes(docs, "text"), "lang")
    trained_filters = train_language_filters(docs)
    assert collect_tuples(identify_languages(docs, trained_filters), "lang_pred") == [
        ("und",),
        ("x�",),
    ]
    assert collect_tuples(filter_by_language(docs, trained_filters), "doc_id") == [(1,)]


def test_handles_empty_training_or_prediction_input(spark, filters):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, filters).collect() == []
    actual = identify_languages(
        documents(spark, [(1, "words")]), train_language_filters(empty_df)
    )
    assert collect_tuples(actual, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_filters(documents(spark, [(1, "one", "a"), (2, "two", "b")]))
