"""Build training sequences from raw documents: filter by language, deduplicate, decontaminate, pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--languages en de]

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full
materialized output of the previous one, so executor loss never recomputes a completed stage.

Every stage processes texts without truncation, tolerates invalid UTF-8, and returns empty output
for empty input. The first three stages only filter rows and preserve any extra columns.
"""

import argparse
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfwatch.llm.corpus import read_corpus_table
from shelfwatch.llm.decontamination import remove_contaminated
from shelfwatch.llm.jaccard import deduplicate_by_class, similarity_classes
from shelfwatch.llm.language import filter_by_language, train_language_filters
from shelfwatch.llm.packing import bucket_sequences, decompose_documents, write_buckets
from shelfwatch.runtime import build_session, materialize


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter documents to the given ``languages`` (default: all languages in the training labels).

    Unlabelled documents are classified too, and duplicate rows get the same result. Texts that are
    null or contain no letters are dropped. If no document is labelled, only those are dropped, with
    a warning. Requesting a language missing from the training labels raises an error.
    """
    return filter_by_language(docs, train_language_filters(docs), languages)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group.

    Null ids sort last. Texts that are null or contain no words are always kept.
    """
    return deduplicate_by_class(docs, similarity_classes(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exactly those documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return remove_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split every row, including duplicates, into numbered sequences of token ``ids``.

    A null or empty text yields only the end token. ``doc_id`` is the only input column retained.
    """
    return bucket_sequences(decompose_documents(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession, data_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages and return the training sequences. Empty input gives an empty result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    stage_kwargs = {"language_id": {"languages": languages}}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir, **stage_kwargs.get(name, {})))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--languages", nargs="+", help="keep only these (default: all labelled)"
    )
    arguments = parser.parse_args()
    sequences = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.languages
    )
    write_buckets(sequences, arguments.output_dir)
