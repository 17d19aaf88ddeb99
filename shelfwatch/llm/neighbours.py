"""Nearest-neighbour search by cosine similarity, as a block matrix join on int8 codes.

Candidates are quantised once and never shuffled. Queries are split into blocks of bounded size,
which are broadcast one at a time. Each task multiplies the int8 codes tile by tile. The
quantisation error is bounded, so a pair can be pruned as soon as enough others are guaranteed to be
nearer. The few remaining pairs are rescored from the original vectors and merged using top-k heaps.
The search is exact: recall is 1.

Large candidate sets are searched in waves, each much larger than all previous ones combined. A task
emits only results that improve on earlier waves, so the number of rows shuffled per query does not
grow with the number of tasks.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from shelfwatch.llm.arrays import binary_array, flatten_bytes, prepare_tasks
from shelfwatch.runtime import materialize, tidy

# A query block takes at most nine bytes per component, so about 40 MB.
_BLOCK_COMPONENTS = 1 << 22
# Overhead of a query's id and heap, in components, so that blocks of short vectors are bounded too.
_ROW_COMPONENTS = 32
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_FIRST_WAVE, _WAVE_GROWTH = 20_000, 8
# Allows for float32 rounding error in a tile's estimates.
_ROUNDING_TOLERANCE = 1e-4

_QUANTISED_SCHEMA = (
    "ids long, vectors binary, norms double, codes binary, steps float, errors float"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# A neighbour as (score, -id), so that nearer neighbours compare greater.
HeapEntry = tuple[float, int]
_MIN_HEAP_ENTRY = (-2.0, 0)


class Block(NamedTuple):
    """Vectors in ascending id order. Each unit vector is within ``errors`` of ``codes * steps``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def tiles(self, rows: int) -> list["Block"]:
        starts = range(0, len(self.ids), rows)
        return [
            Block(*(field[start : start + rows] for field in self)) for start in starts
        ]


@tidy
def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_components: int = _BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``. The score is the cosine similarity in double
    precision, and ties go to the smaller id. A query never matches its own id and is only compared
    with vectors of the same dimension. Rows are ignored if their id is null, or their vector is
    null, empty or zero or has a null or non-finite component. Rows with the same id are
    deduplicated, keeping the best score. Vectors may have any dimension. Other columns are dropped,
    and no rows are returned if either input is empty.
    """
    prepare_tasks(queries.sparkSession)
    quantised = materialize(
        _filter_valid_embeddings(candidates).mapInArrow(
            _quantise_batches, _QUANTISED_SCHEMA
        )
    )
    waves = _split_candidates(quantised)
    results = [
        _search_block(block, waves, k)
        for block in _query_blocks(queries, block_components)
    ]
    return (
        _nearest(reduce(DataFrame.union, results), k)
        if len(results) > 1
        else results[0]
    )


def _query_blocks(queries: DataFrame, block_components: int) -> Iterator[list[Block]]:
    """Yield the quantised queries one block at a time, each as a list of tiles."""
    queries = materialize(_filter_valid_embeddings(queries).distinct())
    total_components = (
        queries.agg(F.sum(size("embedding") + _ROW_COMPONENTS)).first()[0] or 1
    )
    num_blocks = math.ceil(total_components / block_components)
    queries = queries.withColumn(
        "block", pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
    )
    if num_blocks > 1:
        queries = materialize(queries.orderBy("block"))
    for block in range(num_blocks):
        groups = _group_by_length(
            queries.filter(col("block") == block).toArrow(), "embedding"
        )
        yield [
            tile for group in groups for tile in quantise(group).tiles(_TILE_QUERIES)
        ]


def _split_candidates(quantised: DataFrame) -> list[DataFrame]:
    """Split the candidates by id hash into exponentially growing waves."""
    max_exponent = int(math.log(max(quantised.count() / _FIRST_WAVE, 1), _WAVE_GROWTH))
    hash_bucket = pmod(xxhash64("ids"), lit(_WAVE_GROWTH**max_exponent))
    ends = [_WAVE_GROWTH**wave for wave in range(max_exponent + 1)]
    return [
        quantised.filter(hash_bucket.between(end // _WAVE_GROWTH, end - 1))
        for end in ends
    ]


@tidy
def _search_block(
    query_tiles: list[Block], waves: list[DataFrame], k: int
) -> DataFrame:
    top_k = None
    for candidates in waves:
        kth_neighbours = (
            [] if top_k is None else top_k.filter(col("rank") == k).collect()
        )
        cutoffs = {row.query_id: (row.score, -row.vec_id) for row in kth_neighbours}
        query_broadcast = candidates.sparkSession.sparkContext.broadcast(
            (query_tiles, cutoffs)
        )
        matches = candidates.mapInArrow(
            partial(_search_partition, query_broadcast, k),
            "query_id long, vec_id long, score double",
        )
        if top_k is not None:
            matches = matches.union(top_k.drop("rank"))
        top_k = materialize(_nearest(matches, k))
        query_broadcast.destroy()
    return top_k


def _nearest(found: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def quantise(rows: pa.Table) -> Block:
    """Quantise equal-length vectors to int8 codes. Float32 input keeps float32 ``vectors``."""
    rows = rows.sort_by("vec_id")
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = components.astype(np.float64).reshape(rows.num_rows, -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    mantissas, exponents = np.frexp(np.abs(vectors).max(axis=1))
    vectors = np.ldexp(vectors, -exponents[:, None])
    norms = np.linalg.norm(vectors, axis=1)
    scaled = vectors * (127 / mantissas)[:, None]
    codes = np.rint(scaled).astype(np.int8)
    steps = mantissas / 127 / norms
    errors = np.linalg.norm(scaled - codes, axis=1) * steps
    vectors = vectors.astype(np.promote_types(components.dtype, np.float32))
    return Block(
        rows["vec_id"].to_numpy(), vectors, norms, codes, *np.float32([steps, errors])
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_arrow(field: np.ndarray) -> pa.Array:
        if field.ndim == 1:
            return pa.array(field)
        bounds = np.arange(len(field) + 1) * field.shape[1]
        return binary_array(field.ravel(), bounds).cast(pa.binary())

    for batch in batches:
        for rows in _group_by_length(pa.table(batch), "embedding"):
            yield pa.record_batch(list(map(to_arrow, quantise(rows))), Block._fields)


def _as_block(quantised: pa.Table) -> Block:
    quantised = quantised.sort_by("ids")
    codes, vectors = (
        flatten_bytes(quantised[name].combine_chunks())[0]
        for name in ("codes", "vectors")
    )
    return Block(
        vectors=vectors.view(f"f{len(vectors) // len(codes)}").reshape(
            quantised.num_rows, -1
        ),
        codes=codes.view(np.int8).reshape(quantised.num_rows, -1),
        **{
            name: quantised[name].to_numpy()
            for name in ("ids", "norms", "steps", "errors")
        },
    )


def _group_by_length(rows: pa.Table, name: str) -> list[pa.Table]:
    is_list = pa.types.is_nested(rows[name].type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(rows[name])
    return [rows.filter(pc.equal(lengths, length)) for length in lengths.unique()]


def cosine_bounds(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper Cauchy-Schwarz bounds on each pair's cosine similarity."""
    # NumPy has no fast integer matrix product, but floats hold these sums of int8 products exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates *= np.outer(queries.steps, candidates.steps)
    margins = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - _ROUNDING_TOLERANCE
    )
    return estimates - margins, estimates + margins


def _search_partition(
    query_broadcast: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``k`` nearest candidates per query in a partition, all above its cutoff."""
    query_tiles, previous_cutoffs = query_broadcast.value
    heaps = [[[] for _ in queries.ids] for queries in query_tiles]
    cutoffs = [
        [
            previous_cutoffs.get(query_id, _MIN_HEAP_ENTRY)
            for query_id in queries.ids.tolist()
        ]
        for queries in query_tiles
    ]
    for batch in batches:
        for rows in _group_by_length(pa.table(batch), "codes"):
            for tile in _as_block(rows).tiles(_TILE_CANDIDATES):
                for queries, query_heaps, query_cutoffs in zip(
                    query_tiles, heaps, cutoffs
                ):
                    if queries.codes.shape[1] == tile.codes.shape[1]:
                        _search_tile(queries, tile, query_heaps, query_cutoffs, k)
    for queries, query_heaps in zip(query_tiles, heaps):
        matches = [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(queries.ids, query_heaps)
            for score, negated_id in heap
        ]
        yield pa.RecordBatch.from_pylist(matches, _RESULT_SCHEMA)


def _search_tile(
    queries: Block,
    tile: Block,
    heaps: list[list[HeapEntry]],
    cutoffs: list[HeapEntry],
    k: int,
) -> None:
    """Update each query's heap from a candidate tile. A full heap's minimum becomes its cutoff."""
    lower, upper = cosine_bounds(queries, tile)
    is_self_match = queries.ids[:, None] == tile.ids
    lower[is_self_match] = upper[is_self_match] = -np.inf
    min_scores = np.array([score for score, _ in cutoffs])
    if len(tile.ids) >= k and _MIN_HEAP_ENTRY in cutoffs:
        lower[:, 1:][:, tile.ids[1:] == tile.ids[:-1]] = -np.inf
        min_scores = np.maximum(min_scores, np.partition(lower, -k, axis=1)[:, -k])
    needs_rescoring = upper >= min_scores[:, None]
    for query in np.flatnonzero(needs_rescoring.any(axis=1)):
        rows = np.flatnonzero(needs_rescoring[query])
        heap = heaps[query]
        dot_products = (
            tile.vectors[rows] * queries.vectors[query].astype(np.float64)
        ).sum(axis=1)
        scores = dot_products / (tile.norms[rows] * queries.norms[query])
        _update_top_k(heap, cutoffs[query], scores, tile.ids[rows], k)
        if len(heap) == k:
            cutoffs[query] = heap[0]


def _update_top_k(
    heap: list[HeapEntry],
    cutoff: HeapEntry,
    scores: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> None:
    """Merge candidates above ``cutoff`` into a min-heap of at most ``k`` entries, one per id."""
    for row in np.lexsort((ids, -scores)):
        entry = (float(scores[row]), -int(ids[row]))
        if entry <= (heap[0] if len(heap) == k else cutoff):
            return
        duplicate_indices = [
            index for index, existing in enumerate(heap) if existing[1] == entry[1]
        ]
        if duplicate_indices:
            heap[duplicate_indices[0]] = max(heap[duplicate_indices[0]], entry)
            heapq.heapify(heap)
        elif len(heap) == k:
            heapq.heapreplace(heap, entry)
        else:
            heapq.heappush(heap, entry)


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    # NaN sorts above infinity, so the last condition excludes both.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    return rows.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
        & ~exists("embedding", isnull)
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
