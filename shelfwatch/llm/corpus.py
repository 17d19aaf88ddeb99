"""Corpus table access and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from shelfwatch.operators.joins import is_broadcastable
from shelfwatch.operators.sieve import Sieve
from shelfwatch.runtime import configure
from shelfwatch.sources.tables import repartition_if_small, table_path

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = configure(spark).read.parquet(table_path(data_dir, table))
    return repartition_if_small(df.select(*TABLES[table]))


def document_key(docs: DataFrame) -> Column:
    """Return a 64-bit surrogate key that also works for documents with null or duplicate ids."""
    return xxhash64(docs["doc_id"], docs["text"])


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose key is not in ``keys``, a materialized single-column table."""
    return _filter_by_key(docs, keys, "left_anti")


def select_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose key is in ``keys``, a materialized single-column table."""
    return _filter_by_key(docs, keys, "left_semi")


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text``, coerced to valid UTF-8, onto a materialized table by ``doc_key``."""
    matched_docs = select_documents(docs, df.select("doc_key"))
    texts = matched_docs.select(
        document_key(matched_docs), make_valid_utf8("text")
    ).toDF("doc_key", "text")
    return df.join(texts.dropDuplicates(["doc_key"]), "doc_key")


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``keys``. If too large to broadcast, shuffle only possible matches."""
    if is_broadcastable(keys):
        return docs.join(broadcast(keys), document_key(docs) == keys[0], how)
    keyed_docs = docs.select(document_key(docs), struct("*")).toDF("key", "row")
    prefilter = Sieve.of(keys.toDF("key"))
    filtered = prefilter.passing(keyed_docs).join(keys.toDF("key"), "key", how)
    return (
        filtered.union(prefilter.failing(keyed_docs))
        if how == "left_anti"
        else filtered
    ).select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is only used as a fallback."""
    can_use_lower = (octet_length(text) == length(text)) | (lower(text) == text)
    return when(can_use_lower, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)
