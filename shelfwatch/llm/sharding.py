"""Consistent, balanced sharding with Maglev hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order. A row is assigned to the shard that owns the slot its key
hashes to. Slot counts differ by at most one between shards, and adding or removing a shard moves
few rows between the other shards.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    countDistinct,
    input_file_name,
    lit,
    pmod,
    split,
    xxhash64,
)

# The lookup table is built on the driver and broadcast, so its size is capped.
MAX_SLOTS = 2_000_003
_MIN_SLOTS_PER_SHARD = 10


def build_slot_table(shard_ids: Sequence[int], slots: int) -> list[int]:
    """Return the shard ID for each slot, independent of the order of ``shard_ids``."""
    shard_ids = sorted(set(shard_ids))
    if not shard_ids or not _MIN_SLOTS_PER_SHARD * len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be a shard, {_MIN_SLOTS_PER_SHARD} slots for each, {MAX_SLOTS} at most."
        )
    if any(slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)):
        raise ValueError(
            "The number of slots must be prime, so that every stride reaches all."
        )
    next_slot = {shard: _draw("first", shard) % slots for shard in shard_ids}
    strides = {shard: _draw("stride", shard) % (slots - 1) + 1 for shard in shard_ids}
    slot_table = [None] * slots
    for shard in islice(cycle(shard_ids), slots):
        while slot_table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + strides[shard]) % slots
        slot_table[next_slot[shard]] = shard
    return slot_table


def assign_shards(
    df: DataFrame,
    shard_ids: Sequence[int] = range(256),
    key_cols: Sequence[str] = ("doc_id", "text"),
    slots: int = 65_537,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on the row's ``key_cols``, the set of shards and the number of
    slots, which should stay fixed when shards are added or removed. Null keys are hashed like any
    other, and duplicate rows go to the same shard. The default keys avoid skew from large sources,
    heavily duplicated texts and missing IDs. Texts are hashed without truncation, all other columns
    are preserved, and empty input returns no rows.
    """
    # Use a single string literal, since a list would be sent to the JVM element by element.
    slot_table = split(
        lit(",".join(map(str, build_slot_table(shard_ids, slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.tvf.posexplode(slot_table).toDF("slot", "shard")
    slot = pmod(xxhash64(*(df[key] for key in key_cols)), lit(slots)).cast("int")
    col_names = map(str.lower, df.columns)
    passthrough_cols = [
        df[i] for i, name in enumerate(col_names) if name not in lookup_df.columns
    ]
    sharded_df = df.join(broadcast(lookup_df), slot == lookup_df["slot"], "left")
    return sharded_df.select(*passthrough_cols, lookup_df["slot"], lookup_df["shard"])


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` and return per-shard ``rows`` and ``files`` counts.

    ``path`` must not exist yet. Adaptive query execution splits a shard that is too large for one
    task into several files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return (
        written_df.select("shard", input_file_name().alias("file"))
        .groupBy("shard")
        .agg(count("*").alias("rows"), countDistinct("file").alias("files"))
    )


def _draw(salt: str, shard: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt} {shard}".encode()).digest()[:8])
