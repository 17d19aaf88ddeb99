import math

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import neighbours
from shelfwatch.llm.neighbours import cosine_bounds, nearest_neighbours, quantise
from shelfwatch.llm.queries import embedding_neighbours
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(rows, k=5):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    norms = np.linalg.norm(matrix, axis=1)
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        for rank, idx in enumerate(top_k, 1):
            yield {
                "query_id": int(ids[query_idx]),
                "rank": rank,
                "vec_id": int(ids[idx]),
                "score": float(scores[idx]),
            }


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_same_rows(
        embedding_neighbours(spark, sample_dir), brute_force_neighbours(rows)
    )


@pytest.mark.parametrize("block_components", [300, 10**7])
def test_handles_duplicates_and_differences_below_int8_precision(
    spark, block_components
):
    matrix = np.random.default_rng(1).normal(size=(3000, 8))
    matrix[:1000] = matrix[0]
    matrix[1000:1500] = matrix[1000] + matrix[1000:1500] * 1e-3
    rows = list(enumerate(matrix.tolist()))
    df = vectors(spark, rows)
    actual = nearest_neighbours(df.filter("vec_id % 50 = 0"), df, 5, block_components)
    assert_same_rows(actual, brute_force_neighbours(rows))


def test_multi_round_search_is_exact_and_limits_shuffle_across_many_tasks(
    spark, monkeypatch, setting
):
    setting("spark.sql.files.minPartitionNum", 40)
    candidate_counts = []
    original_nearest = neighbours._nearest

    def nearest_spy(candidates, k):
        candidate_counts.append(candidates.count())
        return original_nearest(candidates, k)

    monkeypatch.setattr(neighbours, "_nearest", nearest_spy)
    monkeypatch.setattr(neighbours, "_FIRST_WAVE", 7)
    matrix = np.random.default_rng(3).normal(size=(4000, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = vectors(spark, rows).repartition(40)
    assert_same_rows(
        nearest_neighbours(df.filter("vec_id % 50 = 0"), df),
        brute_force_neighbours(rows),
    )
    # With a single round, each of the 40 tasks would emit 5 rows for each of the 80 queries.
    assert len(candidate_counts) == 4 and max(candidate_counts) < 80 * 60


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(dimensions):
    matrix = np.random.default_rng(2).normal(size=(200, dimensions))
    block = quantise(pa.table({"vec_id": range(200), "embedding": matrix.tolist()}))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    lower, upper = cosine_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert (upper - lower).max() < 0.06


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *[(1, [1e300, 0.0])] * 6,
        (2, [0.0, 1e-300]),
        (3, [-2.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = vectors(spark, rows)
    actual = nearest_neighbours(df.filter("vec_id = 0 or vec_id >= 10"), df)
    assert collect_tuples(actual) == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    single_df = vectors(spark, [(0, [1.0])])
    empty_df = vectors(spark, [])
    for inputs in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(*inputs).collect() == []
