"""Arrow and NumPy helpers for code that runs inside Spark tasks.

A list of lists is stored as flat values plus an offsets array, ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from shelfwatch.runtime import ship_package

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size, unless one is configured.

    Both the JVM and the Python workers retain the off-heap buffers of their largest batch for the
    lifetime of the executor.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def map_slices(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    content_col: str = "text",
) -> DataFrame:
    """Apply ``transform`` to slices of rows that each hold about 2 MB of ``content_col``.

    This makes peak memory depend on the longest text rather than on Spark's batch size.
    ``transform`` must return a dict of the columns in ``schema``, keyed by name.
    """
    prepare_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[content_col]).fill_null(0).to_numpy()
            for start, end in pairwise(
                run_bounds(sizes_to_bounds(sizes)[:-1] // _SLICE_BYTES)
            ):
                yield pa.RecordBatch.from_pydict(
                    transform(batch[start:end]), arrow_schema
                )
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[list[dict]], list[dict]],
    schema: str,
) -> DataFrame:
    """Group rows by ``key`` and apply ``transform`` to each group. Callers must bound group size.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most are tiny.
    """
    prepare_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group = []
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                if group and row[key] != group[0][key]:
                    results += transform(group)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pylist(results, arrow_schema)
        if group:
            yield pa.RecordBatch.from_pylist(transform(group), arrow_schema)
        _release_unused_memory()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def map_group_batches(
    rows: DataFrame, key: str, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like ``map_groups``, but pass ``transform`` batches of complete groups, sorted by ``key``.

    ``transform`` must return a dict of the columns in ``schema``. The key must not be null.
    """
    prepare_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield pa.RecordBatch.from_pydict(
                    transform(batch[:last_group_start]), arrow_schema
                )
        for batch in pending:
            yield pa.RecordBatch.from_pydict(transform(batch), arrow_schema)
        _release_unused_memory()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _release_unused_memory() -> None:
    """Release memory freed by Arrow and NumPy so the JVM can use it while the worker is idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys, twice as fast as any of NumPy's.

    Each key's high bits are packed with its index into one integer for sorting. If low bits were
    truncated to fit, a merge sort finishes the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64, copy=False) >> truncated_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of unsigned ``keys`` and the inverse indices."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


def positions_in_lists(bounds: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its list."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one entry per list of numbers, without copying the values."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split on whitespace (ASCII only); return 64-bit word hashes and bounds."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


def extended(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element, given in ``following``."""
    mixed = hashes * _GOLDEN + following
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed
