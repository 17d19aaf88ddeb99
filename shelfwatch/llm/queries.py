"""Queries that run the corpus operators on a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, regexp_extract, sha2

from shelfwatch.llm.corpus import in_fold, read_corpus_table
from shelfwatch.llm.decontamination import contamination
from shelfwatch.llm.jaccard import similarity_classes
from shelfwatch.llm.language import identify_languages, train_language_filters
from shelfwatch.llm.neighbours import nearest_neighbours
from shelfwatch.llm.packing import bucket_sequences, decompose_documents
from shelfwatch.llm.reputation import Rule, classify_urls
from shelfwatch.llm.scoring import score_documents
from shelfwatch.llm.sharding import assign_shards
from shelfwatch.llm.substrings import remove_spans, repeated_spans, split_words
from shelfwatch.llm.templates import extract_text, find_templates

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# The last segment of a page's URL path, without any extension, is its document id.
_URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:\.\w+|/)?(?:[?#]|$)"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    filters = train_language_filters(docs.filter("not held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest among all embeddings for each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2048 tokens, replacing token ids with a checksum."""
    chunks = decompose_documents(read_corpus_table(spark, data_dir, "documents"))
    return bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    clusters = similarity_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 256 shards."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, in_training=~in_fold(5, 1)).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate repeated across its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_text(pages, find_templates(pages))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items, using 10-grams."""
    return contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A page is bad if its document is labelled toxic or low quality."""
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long")
    labels = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .select("url", expr("quality = 0 or toxic = 1").alias("bad"))
    )
    return classify_urls(pages, labels, URL_RULES)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_hash = sha2(array_join(split_words("text"), " "), 256)
    return remove_spans(docs, repeated_spans(docs)).select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )
