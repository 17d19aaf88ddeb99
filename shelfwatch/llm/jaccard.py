"""Self-join documents on the Jaccard similarity of their word n-grams and cluster the matches.

Identical n-gram sets are deduplicated first. Chosen Path hashing then assigns similar sets to
common buckets, which are searched by brute force in tiles of bounded size: first on short sketches,
to determine which texts to fetch, and then on the n-grams themselves. A pair is counted only in the
first bucket that its sets share. A tile emits one row per linked set rather than one per pair. In a
bucket that is too large for one tile, pairs within its core are skipped because they are guaranteed
to match, and pairs of remote sets are compared in smaller outlier buckets instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfwatch.llm.arrays import binary_array, sizes_to_bounds, map_groups, map_slices
from shelfwatch.llm.chosen_path import (
    NUM_MINHASHES,
    build_candidate_buckets,
    min_matching_tokens,
    compute_minhashes,
)
from shelfwatch.llm.cores import Cores, find_cores
from shelfwatch.llm.corpus import (
    document_key,
    select_documents,
    with_texts,
    exclude_documents,
)
from shelfwatch.llm.kin import bucket_outliers
from shelfwatch.llm.shingles import ngram_sets, intersection_sizes
from shelfwatch.operators.components import component_roots
from shelfwatch.operators.joins import lookup_join, with_match_flag
from shelfwatch.runtime import configure, materialize, tidy

# Approximate maximum number of n-grams on one side of a tile.
_BLOCK_ELEMENTS = 1_000_000
_SKETCH_BATCH_SIZE = 32

_FRINGE, _CORE, _REMOTE = _KINDS = range(3)
_BLOCK_ASSIGNMENT_COLUMNS = [
    "is_sampled",
    "path",
    "block",
    "meets",
    "skip_from",
    "skipped",
]
_SINGLE_BLOCK_ASSIGNMENT = {
    "is_sampled": True,
    "block": 0,
    "meets": 1,
    "skip_from": 0,
    "skipped": 0,
}

_SIGNATURE_SCHEMA = "doc_id long, doc_key long, set_id long, size long, tokens array<int>, sketch binary"


@tidy
def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    bucket_size: int = 1000,
) -> DataFrame:
    """Link documents whose sets of ``words``-grams reach a Jaccard similarity of ``threshold``.

    Returns, for every row: ``doc_id``, ``class_id`` (the minimum id in its connected component),
    ``n_links`` (the number of other rows linked to it, including duplicates), ``doc_key`` and
    ``class_key`` (the ``document_key`` of the row and of its class's first document) and
    ``class_size``.

    Every link is verified on the n-grams, which are compared by 64-bit hashes. A pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Text is split into words on ASCII whitespace, with A to Z lower-cased. A text with
    fewer than ``words`` words forms a single n-gram, and long texts are never truncated. A text
    that is null or has no words gets no links. Repeated rows count as duplicates, and null ids sort
    last. Other columns are dropped, empty input returns no rows, and invalid UTF-8 bytes are
    treated as U+FFFD.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1).")
    configure(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    keyed_docs = docs.withColumns(
        {"doc_key": document_key(docs), "text": make_valid_utf8("text")}
    )
    signatures = materialize(
        map_slices(keyed_docs, partial(_compute_signatures, words), _SIGNATURE_SCHEMA)
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "doc_key")
    sets = materialize(
        signatures.filter("size > 0")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *(first(name).alias(name) for name in ("size", "tokens", "sketch")),
        )
    )
    buckets = build_candidate_buckets(sets, threshold, recall, bucket_size)
    is_oversized = (col("members") > bucket_size) | (col("elements") > _BLOCK_ELEMENTS)
    cores = find_cores(buckets.filter(is_oversized), sets, docs, threshold, words)
    classified_members = materialize(
        _classify_members(buckets.filter(is_oversized), cores, threshold)
    )
    single_block_cols = [
        lit(value).alias(name) for name, value in _SINGLE_BLOCK_ASSIGNMENT.items()
    ]
    block_assignments = _assign_blocks(classified_members, bucket_size).unionByName(
        buckets.filter(~is_oversized).select("set_id", "path", *single_block_cols)
    )
    min_matches = min_matching_tokens(threshold, recall)
    links = _links(
        _build_tiles(block_assignments, sets, cores),
        docs,
        threshold,
        words,
        min_matches,
    )
    links = materialize(links.union(cores.links()))
    return signatures.join(_build_classes(sets, links), "set_id", "left").select(
        "doc_id",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "doc_key",
        coalesce("leader.doc_key", "doc_key").alias("class_key"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the first row of ``docs``, unchanged, for each class from ``similarity_classes``.

    Among rows with the same id and text, the one that sorts first on the other columns is kept;
    maps and variants are not orderable, so they are compared as strings. All rows whose text has
    no words are kept.
    """
    linked_docs = classes.filter("class_size > 1")
    keys = materialize(
        linked_docs.select("doc_key", expr("doc_key = class_key").alias("is_first"))
    )
    representatives = select_documents(docs, keys.filter("is_first").select("doc_key"))
    min_row = min_by(struct("*"), struct(*map(_to_sortable, docs.dtypes)))
    return exclude_documents(docs, keys.select("doc_key")).union(
        representatives.groupBy(document_key(representatives))
        .agg(min_row.alias("row"))
        .select("row.*")
    )


def _to_sortable(column: tuple[str, str]) -> Column:
    name, dtype = column
    value = col(f"`{name.replace('`', '``')}`")
    return value.cast("string") if "map<" in dtype or "variant" in dtype else value


def _compute_signatures(words: int, batch: pa.RecordBatch) -> dict:
    sets = ngram_sets(batch["text"], words)
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(sets)
    bounds = sizes_to_bounds(sizes[sizes > 0])
    set_ids = np.zeros(len(sets), np.uint64)
    set_ids[sizes > 0] = np.add.reduceat(elements, bounds[:-1])
    tokens = compute_minhashes(elements, bounds).ravel()
    token_bounds = sizes_to_bounds(sizes > 0) * NUM_MINHASHES
    return {
        "doc_id": batch["doc_id"],
        "doc_key": batch["doc_key"],
        "set_id": pa.array(set_ids.view(np.int64), mask=sizes == 0),
        "size": sizes,
        "tokens": pa.ListArray.from_arrays(token_bounds, tokens),
        "sketch": binary_array(tokens.astype(np.uint8), token_bounds),
    }


def _classify_members(
    oversized_buckets: DataFrame, cores: Cores, threshold: float
) -> DataFrame:
    """Return the members of oversized and outlier buckets with their ``kind`` in each bucket."""
    members = (
        oversized_buckets.join(cores.of_set, "set_id", "left")
        .join(cores.of_bucket.selectExpr("path", "core as own_core"), "path", "left")
        .withColumn(
            "kind", when(col("core") == col("own_core"), _CORE).otherwise(_FRINGE)
        )
        .selectExpr("set_id", "size", "path", "kind", "true as is_sampled")
    )
    if cores.outliers.isEmpty():
        return members
    outlier_buckets = bucket_outliers(cores.outliers, cores.of_bucket, threshold)
    return (
        with_match_flag(members, outlier_buckets.remote, "is_remote")
        .withColumn("kind", when(col("is_remote"), _REMOTE).otherwise(col("kind")))
        .drop("is_remote")
        .unionByName(
            outlier_buckets.buckets.withColumns(
                {"kind": lit(_FRINGE), "is_sampled": lit(False)}
            )
        )
    )


def _assign_blocks(classified_members: DataFrame, block_size: int) -> DataFrame:
    """Assign each bucket member a ``block`` and the number of blocks to compare with (``meets``).

    A bucket's fringe blocks come first and are compared with all its blocks. Its core and remote
    blocks follow. These skip their own kind: the ``skipped`` blocks starting at ``skip_from``.
    """

    def count_blocks(condition: Column) -> Column:
        load = greatest(lit(1 / block_size), col("size") / _BLOCK_ELEMENTS)
        return ceil(
            F.sum(when(condition, load).otherwise(0).cast("decimal(20,9)"))
        ).cast("long")

    block_counts = classified_members.groupBy("path").agg(
        array(*(count_blocks(col("kind") == kind) for kind in _KINDS)).alias("blocks")
    )
    return (
        lookup_join(classified_members, block_counts, ["path"])
        .withColumn(
            "skip_from", expr("array(0, blocks[0], blocks[0] + blocks[1])[kind]")
        )
        .withColumn("skipped", expr(f"if(kind = {_FRINGE}, 0, blocks[kind])"))
        .withColumn(
            "block", expr("skip_from + pmod(xxhash64(set_id, path), blocks[kind])")
        )
        .withColumn("meets", expr("blocks[0] + blocks[1] + blocks[2] - skipped"))
        .select("set_id", *_BLOCK_ASSIGNMENT_COLUMNS)
    )


def _build_tiles(
    block_assignments: DataFrame, sets: DataFrame, cores: Cores
) -> DataFrame:
    """Expand block assignments into tiles, each pairing two blocks of a bucket or one with itself.

    When deduplicating pairs, a set's core and outlier bucket precede its sampled-token buckets.
    """
    block = col("block")
    earlier_paths = array_compact(
        array_append(F.slice("own.path", 1, "place"), col("core"))
    )
    return (
        block_assignments.groupBy("set_id")
        .agg(array_sort(collect_list(struct(*_BLOCK_ASSIGNMENT_COLUMNS))).alias("own"))
        .join(sets.select("set_id", "copies", "first.doc_key", "sketch"), "set_id")
        .join(cores.of_set.select("set_id", "core"), "set_id", "left")
        .select("*", posexplode("own").alias("place", "seat"))
        .select("*", "seat.*")
        .filter("meets > 0")
        .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
        .withColumn("other", expr("if(other < skip_from, other, other + skipped)"))
        .select(
            xxhash64("path", least(block, "other"), greatest(block, "other")).alias(
                "tile"
            ),
            (block <= col("other")).alias("is_left"),
            (block >= col("other")).alias("is_right"),
            earlier_paths.alias("earlier_paths"),
            "set_id",
            "copies",
            "doc_key",
            "sketch",
        )
    )


def _links(
    tiles: DataFrame, docs: DataFrame, threshold: float, words: int, min_matches: int
) -> DataFrame:
    """Return, per tile, each linked set's component root (minimum set id) and linked row count."""
    schema = tiles.drop("sketch").schema.simpleString()
    candidates = materialize(
        map_groups(tiles, "tile", partial(_filter_by_sketch, min_matches), schema)
    )
    return map_groups(
        with_texts(candidates, docs),
        "tile",
        partial(_find_linked_members, threshold, words),
        "set_id long, hub long, partners long",
    )


def _build_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, class ``leader`` and ``class_size`` for each duplicated or linked set."""
    roots = component_roots(links.selectExpr("set_id as node", "hub as other"))
    set_attributes = (
        sets.select("set_id", "copies", "first")
        .unionByName(links.select("set_id", "partners"), allowMissingColumns=True)
        .unionByName(roots.toDF("set_id", "root"), allowMissingColumns=True)
    )
    linked_sets = (
        set_attributes.groupBy("set_id")
        .agg(
            F.max("copies").alias("copies"),
            F.min("first").alias("first"),
            (F.sum(coalesce("partners", "copies")) - 1).alias("n_links"),
            coalesce(F.min("root"), "set_id").alias("root"),
        )
        .filter("n_links > 0")
    )
    linked_sets = materialize(linked_sets)
    representatives = linked_sets.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(linked_sets, representatives, ["root"]).select(
        "set_id", "n_links", "leader", "class_size"
    )


def _field_to_array(members: list[dict], name: str) -> np.ndarray:
    return np.array([member[name] for member in members])


def _unseen_pair_mask(
    members: list[dict], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs of distinct sets that share no earlier bucket."""
    paths = [np.array(member["earlier_paths"], np.int64) for member in members]
    return (intersection_sizes(paths, left, right) == 0) & _distinct_pair_mask(
        left, right
    )


def _distinct_pair_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.flatnonzero(left)[:, None] != np.flatnonzero(right)


def _filter_by_sketch(min_matches: int, members: list[dict]) -> list[dict]:
    """Keep members of unseen pairs whose sketches match in at least ``min_matches`` positions."""
    left = _field_to_array(members, "is_left")
    right = _field_to_array(members, "is_right")
    common_earlier_paths = set.intersection(
        *(set(member["earlier_paths"]) for member in members)
    )
    if common_earlier_paths or not (left.any() and right.any()):
        return []
    sketches = np.frombuffer(b"".join(member["sketch"] for member in members), np.uint8)
    left_sketches = sketches.reshape(-1, 1, NUM_MINHASHES)[left]
    right_sketches = sketches.reshape(-1, NUM_MINHASHES)[right]
    match_counts = [
        (left_sketches[start : start + _SKETCH_BATCH_SIZE] == right_sketches)
        .view(np.uint8)
        .sum(2, np.uint8)
        for start in range(0, len(left_sketches), _SKETCH_BATCH_SIZE)
    ]
    candidate_pairs = (
        np.concatenate(match_counts) >= min_matches
    ) & _distinct_pair_mask(left, right)
    if candidate_pairs.any():
        candidate_pairs &= _unseen_pair_mask(members, left, right)
    is_candidate = np.zeros(len(members), bool)
    is_candidate[left] = candidate_pairs.any(axis=1)
    is_candidate[right] |= candidate_pairs.any(axis=0)
    return [members[index] for index in np.flatnonzero(is_candidate)]


def _find_linked_members(
    threshold: float, words: int, members: list[dict]
) -> list[dict]:
    members = sorted(members, key=lambda member: member["set_id"])
    left = _field_to_array(members, "is_left")
    right = _field_to_array(members, "is_right")
    sets = ngram_sets(
        pa.array([member["text"] for member in members], pa.large_string()), words
    )
    sizes = np.array(list(map(len, sets)))
    overlaps = intersection_sizes(sets, left, right)
    is_similar = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left, right)] = is_similar & _unseen_pair_mask(
        members, left, right
    )
    adjacency |= adjacency.T
    link_counts = adjacency @ _field_to_array(members, "copies")
    roots = _label_components(adjacency)
    return [
        {"set_id": member["set_id"], "hub": members[root]["set_id"], "partners": count}
        for member, root, count in zip(members, roots, link_counts.tolist())
        if count
    ]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
