import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import encoding
from shelfwatch.llm.encoding import (
    SegmentEncoder,
    default_tokenizer_path,
    split_segments,
)
from shelfwatch.llm.packing import bucket_sequences, decompose_documents, write_buckets
from shelfwatch.llm.queries import packed_sequences
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_invalid_bytes,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_segment_encoding_matches_full_text_encoding(ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_SEGMENTS", 50)
    encoder = SegmentEncoder(default_tokenizer_path())
    rng = random.Random(0)
    fragments = [
        *"ab1.,'  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000é漢😀",
        "'s",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)
        ]
        segments, segment_offsets = split_segments(pa.array(texts))
        token_ids, token_offsets = encoder.encode(segments)
        actual = np.split(token_ids, token_offsets[segment_offsets][1:-1])
        assert [ids.tolist() for ids in actual] == list(map(ids_of, texts))


def test_rejects_tokenizer_that_does_not_support_segmentation():
    encoder = SegmentEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    with pytest.raises(ValueError, match="byte-level"):
        encoder.encode(pa.array([b"word"]))


def test_chunks_reconstruct_document_tokens(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, prose(1, 40_000), "a" + " a" * 2046, "a broken � byte"]
    docs = with_invalid_bytes(documents(spark, enumerate(texts)), "text")
    chunks = decompose_documents(docs).orderBy("start").collect()
    for doc_id, text in enumerate(texts):
        doc_chunks, token_ids = [chunk for chunk in chunks if chunk.doc_id == doc_id], [
            *ids_of(text),
            1,
        ]
        remainder_lengths = [
            1 << bit for bit in range(10, -1, -1) if len(token_ids) >> bit & 1
        ]
        assert [chunk.length for chunk in doc_chunks] == [2048] * (
            len(token_ids) // 2048
        ) + remainder_lengths
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in doc_chunks), "<u4").tolist()
            == token_ids
        )
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(token_ids)}


def test_sample_is_packed_without_padding(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_table_rows(sample_dir, "documents")
    }
    chunks = packed_sequences(spark, sample_dir).orderBy("sequence_id").collect()
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert chunks == sorted(chunks, key=lambda chunk: -chunk.length)
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.offset) == (packed_counts[chunk.doc_id], 0)
        assert (
            chunk.ids_crc32 == zlib.crc32(token_ids) and chunk.length.bit_count() == 1
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_sequence_numbering_is_partition_independent_and_preserves_duplicates(
    spark, setting
):
    rows = [(i % 30 or None, prose(i % 30, 40)) for i in range(60)]
    chunks = decompose_documents(documents(spark, rows), max_length=16)
    sequences = collect_tuples(bucket_sequences(chunks))
    assert sorted(row[-2] for row in sequences) == list(range(chunks.count()))
    assert sum(row[1] == 0 for row in sequences) == 60
    setting("spark.sql.shuffle.partitions", 3)
    assert collect_tuples(bucket_sequences(chunks.repartition(5))) == sequences


def test_sequence_numbering_preserves_conflicting_columns(spark):
    columns = ["count", "draw", "first", "piece", "range"]
    chunks = decompose_documents(documents(spark, [(1, "a b c d e")]), max_length=4)
    chunks = chunks.selectExpr(
        "*", *(f"'mine' as {name}" for name in [*columns, "sequence_id"])
    )
    actual = collect_tuples(bucket_sequences(chunks), "sequence_id", "length", *columns)
    assert actual == [(0, 4, *5 * ["mine"]), (1, 2, *5 * ["mine"])]


def test_output_is_partitioned_by_length(spark, tmp_path):
    sequences = bucket_sequences(
        decompose_documents(documents(spark, [(1, "a b c d e")]), max_length=4)
    )
    write_buckets(sequences, str(tmp_path / "out"))
    assert sorted(path.name for path in tmp_path.glob("out/length=*")) == [
        "length=2",
        "length=4",
    ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert bucket_sequences(decompose_documents(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), max_length=1000)
