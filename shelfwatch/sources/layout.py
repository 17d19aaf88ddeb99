"""Parquet file layout and pushdown filters for selective key lookups.

Lookups skip data at three levels, using built-in Spark and Parquet features:

- Partition pruning: large folders are hash-partitioned into buckets by key.
- Row group skipping: the dictionary, or else the Bloom filter, rules out groups without the key.
- Page skipping: files are sorted by key and use small pages, so the page index locates the rows.

Only row groups containing a requested key are read, and within each about one page per key.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from shelfwatch.runtime import MAX_PUSHDOWN_KEYS

BUCKET_BYTES_SETTING = "spark.shelfwatch.bucketBytes"
_BUCKET_BYTES = 128 << 20
# Bucket counts are powers of two up to this limit. Bucketed folder names end in "-buckets<count>".
_MAX_BUCKETS = 4096
_BUCKETS_SUFFIX = "-buckets"
_MAX_PUSHDOWN_KEY_LENGTH = 1024
_SAFE_KEY_PATTERN = re.compile(r"[\w .:/-]*")

PAGE_ROWS = 1024
# A null key hashes to Spark's hash seed.
NULL_BUCKET = 42


def write_by_key(df: DataFrame, key: str, path: str, expected_bytes: int) -> str:
    """Write a folder optimized for lookups by ``key`` and return the suffix added to ``path``."""
    bucket_bytes = int(
        df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES))
    )
    if expected_bytes < bucket_bytes:
        suffix = ""
        writer = df.sortWithinPartitions(key).write
    else:
        num_buckets = min(
            1 << (expected_bytes // bucket_bytes).bit_length(), _MAX_BUCKETS
        )
        suffix = f"{_BUCKETS_SUFFIX}{num_buckets}"
        writer = (
            df.withColumn("bucket", bucket_id(col(key), num_buckets))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", key)
            .write.partitionBy("bucket")
        )
    options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        # Keep false positives rare: a match on any of a batch's hundreds of keys reads a row group.
        f"parquet.bloom.filter.fpp#{key}": 1e-5,
        # Use the smallest sufficient Bloom filter, with candidates from 1 MB down to 1 KB.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 11,
    }
    writer.options(**options).parquet(path + suffix)
    return suffix


def bucket_count(folder: str) -> int:
    """Parse the bucket count from a folder name. Return 0 if the folder is not partitioned."""
    count = folder.rpartition(_BUCKETS_SUFFIX)[2]
    return int(count) if count.isdigit() else 0


def bucket_id(key: Column, num_buckets: int = _MAX_BUCKETS) -> Column:
    """Hash a key to a bucket ID. The default ID modulo a smaller count is the ID for that count."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def collect_bucket_ids(keys_df: DataFrame) -> set[int]:
    """Collect a key column's distinct bucket IDs, of which there are at most a few thousand."""
    return {
        bucket
        for (bucket,) in keys_df.select(bucket_id(keys_df[0])).distinct().collect()
    }


def collect_pushdown_keys(keys_df: DataFrame, max_keys: int) -> dict[str, int] | None:
    """Map non-null keys to bucket IDs. Return None if too many, or if any can't be pushed down."""
    key = keys_df[0]
    is_pushable = is_valid_utf8(key) & (octet_length(key) <= _MAX_PUSHDOWN_KEY_LENGTH)
    bucketed_df = keys_df.filter(key.isNotNull()).select(
        when(is_pushable, key), bucket_id(key)
    )
    key_buckets = dict(bucketed_df.distinct().take(max_keys + 1))
    return (
        key_buckets
        if len(key_buckets) <= max_keys and None not in key_buckets
        else None
    )


def split_keys_into_scans(
    key_buckets: Mapping[str, int], num_buckets: int
) -> Iterator[list[str]]:
    """Split keys into small batches, one per scan, so that no bucket is scanned twice."""
    keys_by_bucket, scan_keys = defaultdict(list), []
    for key, bucket in key_buckets.items():
        keys_by_bucket[bucket % num_buckets].append(key)
    for keys_in_bucket in keys_by_bucket.values():
        if scan_keys and len(scan_keys) + len(keys_in_bucket) > MAX_PUSHDOWN_KEYS:
            yield scan_keys
            scan_keys = []
        scan_keys += keys_in_bucket
    yield scan_keys


def is_one_of(key: str, values: Collection[str]) -> Column:
    """Build an IN predicate like ``isin``, but without a JVM call for each value."""
    literals = ", ".join(
        (
            f"'{value}'"
            if _SAFE_KEY_PATTERN.fullmatch(value)
            else f"string(x'{value.encode().hex()}')"
        )
        for value in sorted(values)
    )
    return expr(f"{key} in ({literals})") if values else lit(False)
