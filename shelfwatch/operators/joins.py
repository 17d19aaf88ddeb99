"""Join helpers that let Spark broadcast a small side or split a skewed partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import LongType

from shelfwatch.operators.sieve import Sieve
from shelfwatch.runtime import fits_broadcast

_NUM_SALTS = 32

# Broadcast row limit for tables of a few numeric columns: tens of megabytes as a hash table.
BROADCAST_ROWS_SETTING = "spark.shelfwatch.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def is_broadcastable(df: DataFrame) -> bool:
    """Count a materialized table's rows and return whether they are within the broadcast limit."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key to a lookup table that was just aggregated by that key.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by the key, so a rebalance hint adds that shuffle.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def with_match_flag(df: DataFrame, parent_keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag the rows that match ``parent_keys``, which must be unique and have only key columns."""
    if df.isStreaming and not fits_broadcast(parent_keys):
        # Stateful streams run without adaptive execution, so hot keys must be salted manually.
        df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
        parent_keys = parent_keys.withColumn(
            "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        )
    joined = df.join(
        parent_keys.withColumn(flag_col, lit(True)), parent_keys.columns, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull()).drop("_salt")


def prune_stored_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a table's keys to those needed to look up a batch.

    A small table is not pruned. A large one is filtered during its scan, by the batch's keys if
    Spark can broadcast them and otherwise by their ``Sieve``, so few unrelated keys are shuffled.
    """
    existing_keys = existing.select(*keys)
    if fits_broadcast(existing_keys):
        return existing_keys
    batch_keys = batch.select(*keys).distinct()
    if not fits_broadcast(batch_keys):
        existing_keys = Sieve.unwritten(batch.select(*keys)).passing(existing_keys)
    return (
        existing_keys.distinct()
        .join(batch_keys, list(keys), "left_semi")
        .hint("rebalance")
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Keys containing a null never match."""
    return df.join(prune_stored_keys(df, existing, keys), list(keys), "left_anti")


def exclude_processed(
    df: DataFrame, processed: DataFrame, sequence_col: str, *extra_keys: str
) -> DataFrame:
    """Return the log rows not in ``processed``, matching on sequence number and ``extra_keys``.

    Older files of ``processed`` are skipped without being read.
    """
    recent = processed.filter(col(sequence_col) >= df.agg(F.min(sequence_col)).scalar())
    return exclude_existing_keys(df, recent, [sequence_col, *extra_keys])


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop all or nearly all rows with no match in ``keys_df``, a materialized table of any size.

    This avoids parsing or shuffling unneeded pages. False positives may remain, so an exact join
    must follow. If the key is a sequence number, files outside the key range are skipped.
    """
    if (key_field := keys_df.schema[0]).dataType == LongType():
        min_key, max_key = keys_df.agg(
            F.min(key_field.name), F.max(key_field.name)
        ).first()
        df = df.filter(col(key_field.name).between(lit(min_key), lit(max_key)))
    if fits_broadcast(keys_df) and is_broadcastable(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return Sieve.of(keys_df).passing(df)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join wide rows to a materialized table in which most of them have no match.

    ``df`` is scanned twice, and only the rows that may match are shuffled.
    """
    key_filter = Sieve.of(lookup.select(*keys))
    joined = key_filter.passing(df).join(lookup.hint("merge"), list(keys), "left")
    return joined.unionByName(key_filter.failing(df), allowMissingColumns=True)
