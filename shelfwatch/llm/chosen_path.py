"""Bucket similar sets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a signature of 128 MinHash values, called tokens. Two sets match on each
token with a probability equal to their Jaccard similarity. A repetition starts with all sets in one
bucket. Each bucket samples ``1 / threshold`` hash functions on average and, for each one, groups
its sets by token into child buckets. A pair at the threshold therefore shares one child bucket in
expectation, while less similar pairs tend to be separated. This repeats until the recall is met.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwatch.llm.arrays import extended
from shelfwatch.operators.joins import broadcast_if_small, lookup_join
from shelfwatch.runtime import materialize

NUM_MINHASHES = 128
_HASH_FACTORS = (
    extended(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64), np.uint64(0)) | 1
)

# A child with at least (ratio * threshold) of its parent's members is too dense to split further.
_DENSE_BUCKET_RATIO = 0.9
# Fraction of the false-negative budget allotted to filtering pairs by their MinHash signatures.
_SKETCH_MISS_RATE = 0.01
_SAMPLING_RANGE = 1 << 20


def compute_minhashes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures for non-empty sets of 64-bit hashes, one row per set."""
    min_hashes = [
        np.minimum.reduceat(elements * factor, bounds[:-1]) for factor in _HASH_FACTORS
    ]
    return extended(np.stack(min_hashes, axis=1), _HASH_FACTORS).astype(np.int32)


def min_matching_tokens(threshold: float, recall: float) -> int:
    """Return the token match count that a pair at the threshold reaches with high probability."""
    cdf = np.cumsum(_token_match_pmf(threshold))
    return int(np.searchsorted(cdf, (1 - recall) * _SKETCH_MISS_RATE, side="right"))


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the repetitions needed to reach ``recall`` at ``depth`` for pairs at the threshold."""
    match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    extra_prob, min_branches = math.modf(1 / threshold)
    survival_prob = (
        np.arange(NUM_MINHASHES + 1) >= min_matching_tokens(threshold, recall)
    ).astype(float)
    for _ in range(depth):
        child_miss_prob = 1 - match_rate * survival_prob
        survival_prob = 1 - child_miss_prob**min_branches * (
            1 - extra_prob + extra_prob * child_miss_prob
        )
    pmf, repetitions = _token_match_pmf(threshold), 1
    while pmf @ (1 - survival_prob) ** repetitions > 1 - recall:
        repetitions += 1
    return repetitions


def build_candidate_buckets(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Build buckets for brute-force search from a materialized table of ``set_id, size, tokens``.

    Returns one row per bucket member: ``set_id``, ``size``, the bucket's ``path``, and its total
    ``members`` and ``elements``. A bucket is final if it has at most ``leaf_size`` members or is
    dense. Every other bucket has shrunk by a constant factor, so the depth is logarithmic.
    Repetitions run in parallel; more are added if the actual depth requires them.
    """
    num_sets = sets.count()
    depth = 1 + math.ceil(math.log(max(num_sets / leaf_size, 1), 3))
    levels, repetitions = [], 0
    while repetitions < (required := required_repetitions(threshold, recall, depth)):
        roots = sets.select(
            "set_id",
            "size",
            "tokens",
            lit(num_sets).cast("long").alias("members"),
            explode(
                sequence(lit(repetitions), lit(required - 1)).cast("array<long>")
            ).alias("path"),
        )
        new_levels = _split_recursively(roots, sets, threshold, leaf_size)
        levels = levels + new_levels
        repetitions = required
        depth = max(depth, len(new_levels))
    members = reduce(DataFrame.unionByName, levels).filter("is_final")
    return members.select("set_id", "size", "path", "members", "elements")


def _split_recursively(
    parents: DataFrame, sets: DataFrame, threshold: float, leaf_size: int
) -> list[DataFrame]:
    levels = []
    while True:
        children = _child_buckets(parents, threshold)
        bucket_stats = (
            children.groupBy("path")
            .agg(count("*").alias("members"), F.sum("size").alias("elements"))
            .filter("members > 1")
        )
        is_dense = col("members") >= col("parent_members") * (
            threshold * _DENSE_BUCKET_RATIO
        )
        is_final = (col("members") <= leaf_size) | is_dense
        level = lookup_join(children, bucket_stats, ["path"]).select(
            "set_id", "size", "path", "members", "elements", is_final.alias("is_final")
        )
        levels.append(materialize(level))
        pending = levels[-1].filter("not is_final").select("set_id", "path", "members")
        if pending.isEmpty():
            return levels
        parents = sets.select("set_id", "size", "tokens").join(
            broadcast_if_small(pending), "set_id"
        )


def _child_buckets(parents: DataFrame, threshold: float) -> DataFrame:
    extra_prob, min_branches = math.modf(1 / threshold)
    has_extra_branch = (
        pmod(xxhash64("path"), lit(_SAMPLING_RANGE)) < extra_prob * _SAMPLING_RANGE
    )
    branches = sequence(lit(1), int(min_branches) + has_extra_branch.cast("int"))
    token = get("tokens", pmod(F.hash("path", "branch"), lit(NUM_MINHASHES)))
    return parents.withColumn("branch", explode(branches)).select(
        "set_id",
        "size",
        xxhash64("path", "branch", token).alias("path"),
        col("members").alias("parent_members"),
    )


def _token_match_pmf(threshold: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
    return np.array(
        [
            math.comb(NUM_MINHASHES, matches)
            * threshold**matches
            * (1 - threshold) ** (NUM_MINHASHES - matches)
            for matches in range(NUM_MINHASHES + 1)
        ]
    )
