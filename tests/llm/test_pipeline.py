import pyarrow.parquet as pq

import corpus_pipeline
from shelfwatch.runtime import materialize
from tests.helpers import make_arrow_table, collect_tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, prose, with_invalid_bytes

PASSAGE = prose(99, 12)
ROWS = [
    (1, prose(1, 200), "xx", "web", 1),
    (2, prose(1, 200), "xx", None, None),
    (3, prose(1, 199), "xx"),
    (4, f"{prose(4, 100)} {PASSAGE}", "xx"),
    (5, prose(5, 20_000), None),
    (6, prose(6, 50), "xx"),
    (6, prose(6, 50), "xx"),
    (None, prose(7, 50), "xx"),
    (8, None, "xx"),
    (9, "", None),
    (10, "12 34 %%", "xx"),
    (11, "ξένη γλώσσα χωρίς ετικέτα", None),
]


def write_corpus(data_dir, rows):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    items = make_arrow_table("item_id long, text string", [(1, PASSAGE), (2, None)])
    pq.write_table(items, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir, docs = write_corpus(tmp_path, []), documents(spark, ROWS)
    input_dtypes = docs.dtypes
    input_rows = collect_tuples(docs)
    expected_ids_by_stage = [
        [None, 1, 2, 3, 4, 5, 6, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 5, 6],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes and set(collect_tuples(docs)) <= set(
            input_rows
        )
        assert [doc_id for (doc_id,) in collect_tuples(docs, "doc_id")] == expected_ids
    first_chunks = corpus_pipeline.pack(spark, docs, data_dir).filter("start = 0")
    assert collect_tuples(first_chunks, "doc_id") == collect_tuples(docs, "doc_id")


def test_non_orderable_columns_pass_through(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    docs = documents(spark, ROWS).selectExpr(
        "*", "map('licence', 'free') as `crawl.notes`"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    assert collect_tuples(docs, "doc_id", "`crawl.notes`.licence") == [
        (doc_id, "free") for doc_id in (None, 1, 5, 6)
    ]


def test_run_packs_all_tokens_of_retained_documents(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS))
    totals = collect_tuples(sequences.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [
        doc_id for doc_id, n_tokens, n_packed in totals if n_tokens == n_packed
    ] == [None, 1, 5, 6]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path, caplog):
    docs = documents(spark, [row[:2] for row in ROWS])
    filtered_docs = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert collect_tuples(filtered_docs) == collect_tuples(
        docs.filter("doc_id is null or doc_id not in (8, 9, 10)")
    )
    assert "No language was learned" in caplog.text


def test_invalid_utf8_passes_through_all_stages(spark, tmp_path):
    rows = [(i, f"� {prose(i // 2, 100)} {i}�", "xx") for i in range(4)]
    data_dir = write_corpus(tmp_path, [])
    docs = with_invalid_bytes(documents(spark, rows), "text")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    assert collect_tuples(docs.filter("start = 0"), "doc_id") == [(0,), (2,)]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
