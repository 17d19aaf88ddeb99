"""A distributed Bloom filter, stored as a table so that it can scale beyond one machine.

Each key sets a few bits in one 64-bit word, and each word is a row. Building the filter is an
aggregation and probing it is an equi-join. It takes about three bytes per key and has a false
positive rate of about 0.5%.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

SCHEMA = "word_no bigint, bits bigint, word_count bigint"

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys``. It must be probed with key columns of the same types."""
    key_count = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    word_count = key_count // _KEYS_PER_WORD + 1
    return (
        df.withColumns(_word_and_mask(keys, word_count))
        .groupBy("word_no")
        .agg(bit_or("mask").alias("bits"))
        .withColumn("word_count", lit(word_count).cast("bigint"))
    )


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows whose key may be in the Bloom filter. There are no false negatives."""
    first_row = bloom_filter.select("word_count").first()
    hashed = df.withColumns(
        _word_and_mask(keys, first_row.word_count if first_row else 1)
    )
    might_contain = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return hashed.join(bloom_filter, "word_no", "left").select(
        *df.columns, might_contain.alias(flag_col)
    )


def _word_and_mask(keys: Sequence[str], word_count: int) -> dict[str, Column]:
    key_hash = xxhash64(lit("bits"), *keys)
    bits = [
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(_BITS_PER_KEY)
    ]
    return {
        "word_no": pmod(xxhash64(*keys), lit(word_count)),
        "mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }
