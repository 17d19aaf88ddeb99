"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of 5,000 tokens is split into chunks of 2048, 2048, 512, 256, 128 and 8. Each chunk is
its own sequence, and sequences of equal length form a bucket from which batches are sampled. As a
result, sequences never cross document boundaries and need no padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shelfwatch.llm.arrays import binary_array, sizes_to_bounds, map_slices
from shelfwatch.llm.encoding import SegmentEncoder, split_segments
from shelfwatch.runtime import materialize, shuffle_partitions

# Split each bucket into at most 2 ** 15 hash ranges to bound the size of the range offset table.
_MAX_RANGE_BITS = 15


def decompose_documents(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the token ids into chunks, longest first.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token.
    Text is never truncated, and invalid UTF-8 is replaced with U+FFFD. Every input row is treated
    as a document, even if its id is null or duplicated. Other columns are dropped, and empty input
    returns no rows. Does not shuffle.
    """
    if max_length.bit_count() != 1 or max_length < 0:
        raise ValueError("max_length must be a power of two.")
    return map_slices(
        docs.select("doc_id", make_valid_utf8("text").alias("text")),
        partial(_chunk_documents, SegmentEncoder(tokenizer), max_length, eos_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Assign each chunk its own ``sequence_id``, with an ``offset`` of 0 in that sequence.

    Ids are consecutive from 0, with buckets in descending ``length`` order, so any contiguous id
    range within a bucket forms a batch. Chunks in a bucket are ordered by hash, which is
    pseudorandom and independent of input partitioning. Ids are assigned per hash range in parallel
    rather than in a single task. Duplicate chunks get distinct ids, and other columns are kept.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    range_bits = min(
        shuffle_partitions(chunks.sparkSession).bit_length() + 2, _MAX_RANGE_BITS
    )
    hashed_chunks = chunks.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("piece")
    ).withColumn("range", shiftright("draw", 64 - range_bits))
    window = Window.orderBy(desc("length"), "range")
    range_offsets = (
        hashed_chunks.groupBy("length", "range")
        .count()
        .select(
            "length",
            "range",
            (F.sum("count").over(window) - col("count")).alias("first"),
        )
    )
    row_num = row_number().over(
        Window.partitionBy("length", "range").orderBy("draw", "piece")
    )
    return hashed_chunks.join(broadcast(range_offsets), ["length", "range"]).select(
        "piece.*",
        (col("first") + row_num - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences as Parquet, partitioned by ``length``. ``output_dir`` must not exist."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(output_dir)


def _chunk_documents(
    encoder: SegmentEncoder, max_length: int, eos_id: int, batch: pa.RecordBatch
) -> dict:
    segments, segment_bounds = split_segments(batch["text"])
    token_ids, token_bounds = encoder.encode(segments)
    doc_bounds = token_bounds[segment_bounds]
    token_ids = np.insert(token_ids, doc_bounds[1:], eos_id)
    doc_lengths = np.diff(doc_bounds) + 1

    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    chunk_bounds = sizes_to_bounds(chunk_lengths)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": chunk_bounds[:-1] - sizes_to_bounds(doc_lengths)[doc_indices],
        "length": chunk_lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": binary_array(token_ids, chunk_bounds),
    }
