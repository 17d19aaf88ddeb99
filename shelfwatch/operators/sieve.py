"""Prefilter rows by join key during a scan when the other side is too large to broadcast.

``Sieve`` is a split-block Bloom filter: each key hashes to a block of eight words and sets one bit
in each word. Each block is stored as a row, so the filter is built with an aggregation and probed
with a broadcast join. It uses about three bytes per key, at most a tenth of what a hash table
needs, and has a false positive rate of 0.1%.

The number of blocks is capped. The false positive rate rises to 3% at twice the intended capacity
and to one third at four times the capacity.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfwatch.runtime import materialize

# The default size has capacity for 64 million keys.
SIEVE_BYTES_SETTING = "spark.shelfwatch.sieveBytes"
_DEFAULT_SIEVE_BYTES = 192_000_000
_BLOCK_BYTES = 96
_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_MASKS_SQL = [f"shiftleft(1L, int(shiftright(_draws, {6 * i}) & 63))" for i in range(8)]


@dataclass(frozen=True)
class Sieve:
    key_fields: StructType
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build and materialize a Bloom filter from materialized keys. Duplicates are allowed."""
        bloom_filter = cls.unwritten(keys_df)
        return replace(bloom_filter, blocks=materialize(bloom_filter.blocks))

    @classmethod
    def unwritten(cls, keys_df: DataFrame) -> "Sieve":
        """Build a lazy filter, recomputed per query, so streaming jobs leave no scratch folders."""
        (distinct_count,) = keys_df.agg(approx_count_distinct(xxhash64("*"))).first()
        block_count = (
            min(
                distinct_count // _KEYS_PER_BLOCK, _get_max_blocks(keys_df.sparkSession)
            )
            + 1
        )
        word_aggs = [
            expr(f"bit_or({mask}) as {word}")
            for word, mask in zip(_WORD_COLUMNS, _MASKS_SQL)
        ]
        blocks = (
            _with_hash_and_block(keys_df, keys_df.schema, block_count)
            .groupBy("_block")
            .agg(*word_aggs)
        )
        return cls(keys_df.schema, block_count, blocks)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter, including false positives, without a shuffle."""
        return self._probed(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter (the complement of ``passing``)."""
        return self._probed(df, "left_anti")

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        blocks = broadcast(self.blocks.withColumnRenamed("_block", "_number"))
        all_bits_set = " and ".join(
            f"{word} & {mask} != 0" for word, mask in zip(_WORD_COLUMNS, _MASKS_SQL)
        )
        hashed = _with_hash_and_block(df, self.key_fields, self.block_count)
        probed = hashed.join(blocks, expr(f"_block = _number and {all_bits_set}"), how)
        return probed.drop("_block", "_draws")


def fits_sieve(keys_df: DataFrame) -> bool:
    """Return whether a Bloom filter of these materialized keys would reject most absent keys."""
    return keys_df.count() <= 3 * _KEYS_PER_BLOCK * _get_max_blocks(
        keys_df.sparkSession
    )


def _get_max_blocks(spark: SparkSession) -> int:
    return (
        int(spark.conf.get(SIEVE_BYTES_SETTING, str(_DEFAULT_SIEVE_BYTES)))
        // _BLOCK_BYTES
    )


def _with_hash_and_block(
    df: DataFrame, key_fields: StructType, block_count: int
) -> DataFrame:
    key_hash = xxhash64(
        *(df[field.name].try_cast(field.dataType) for field in key_fields)
    )
    return df.withColumn("_draws", key_hash).withColumn(
        "_block", pmod(xxhash64("_draws"), lit(block_count))
    )
