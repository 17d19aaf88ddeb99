"""Find and remove training documents that contain passages of benchmark items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    countDistinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from shelfwatch.llm.corpus import document_key, exclude_documents
from shelfwatch.llm.postings import (
    build_phrase_index,
    search,
    compute_index_stats,
    term,
    words,
)
from shelfwatch.operators.joins import broadcast_if_small, lookup_join
from shelfwatch.runtime import materialize, tidy


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id``, ``phrase_id`` and ``terms``.

    Each window has ``window`` words. Shorter items yield one window; null or wordless items, none.
    """
    last_start = greatest(size("all_terms") - window + 1, lit(1))
    windows = transform(
        sequence(lit(1), last_start), lambda start: F.slice("all_terms", start, window)
    )
    return (
        benchmark.select(
            "item_id", transform(words(col("text")), term).alias("all_terms")
        )
        .filter(size("all_terms") > 0)
        .select("item_id", explode(windows).alias("terms"))
        .distinct()
        .withColumn("phrase_id", xxhash64("terms"))
    )


@tidy
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Report how much of the ``benchmark`` (``item_id``, ``text``) occurs in each document.

    Returns, for each input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact
    window match), ``n_items`` (items with an exact match), ``items_sha256`` (hash of their ids,
    sorted as strings and comma-joined), ``contaminated`` (``n_hit > 0``) and ``n_near_items``
    (other items with a window whose words are all within ``slop`` of their expected positions).

    Null texts have no words, and texts of any length are searched in full. Duplicate rows get the
    same report, other columns are dropped, and empty input returns no rows. Items with the same id
    count once; items with a null id produce hits but are not listed. Pass a materialized
    ``build_index`` result for the same documents as ``index`` to avoid tokenizing them again.
    """
    windows = materialize(build_benchmark_windows(benchmark, window))
    phrases = windows.select("phrase_id", "terms").distinct()
    index = build_phrase_index(docs, windows) if index is None else index
    index_stats = compute_index_stats(index, windows)
    matches = materialize(search(index, phrases, slop, index_stats))
    hit_positions = sequence("start", col("start") + col("length") - 1)
    hit_counts = (
        matches.filter("shift = 0")
        .select("doc_key", explode(hit_positions).alias("position"))
        .groupBy("doc_key")
        .agg(countDistinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.join(
            broadcast_if_small(windows.select("phrase_id", "item_id").dropna()),
            "phrase_id",
        )
        .groupBy("doc_key", col("item_id").cast("string").alias("item"))
        .agg((F.min("shift") == 0).alias("is_exact"))
        .groupBy("doc_key")
        .agg(
            array_sort(collect_list(when(col("is_exact"), col("item")))).alias("items"),
            count_if(~col("is_exact")).alias("n_near_items"),
        )
    )
    doc_stats = index_stats.lengths.join(hit_counts, "doc_key", "left").join(
        matched_items, "doc_key", "left"
    )
    keyed_docs = docs.select("doc_id", document_key(docs).alias("doc_key"))
    return (
        lookup_join(keyed_docs, doc_stats, ["doc_key"], "left")
        .fillna(0, ["n_words", "n_hit", "n_near_items"])
        .select(
            "doc_id",
            col("n_words").cast("long"),
            "n_hit",
            coalesce(array_size("items"), lit(0)).cast("long").alias("n_items"),
            sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
            "n_near_items",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents containing a benchmark window. Other rows, even null texts, are unchanged."""
    return exclude_documents(docs, _contaminated_keys(docs, benchmark, window))


@tidy
def _contaminated_keys(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    windows = materialize(build_benchmark_windows(benchmark, window))
    phrases = windows.select("phrase_id", "terms").distinct()
    return (
        search(build_phrase_index(docs, windows), phrases).select("doc_key").distinct()
    )
