"""Provide each block of a corpus with the corpus-wide counts of its hashed keys.

With one row per key, this is an aggregation and a join back, costing about 40 bytes per key per
shuffle. Here, one row packs all of a block's keys for one hash range (a shard), at about 6 bytes
per key. Keys are sent only once; later messages contain only values, in the same order:

1. Each block sends a request with its ``keys`` and their ``counts``.
2. The shards return ``marks`` that flag keys also counted by an earlier block. A key is unmarked in
   exactly one of the blocks that count it, which makes global distinct counts possible.
3. The block sends ``tallies``: a second value per key, derived from the marks.
4. The shards respond with the counts and tallies summed over all blocks.

With very many blocks and shards, the packed rows would shrink to a single key each, so fan-out is
capped. Above the cap, relays merge the messages of several blocks, forward them to finer-grained
shards and route the responses back. Every task holds about as many keys as one block.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from shelfwatch.llm.arrays import sizes_to_bounds, distinct_keys, run_bounds
from shelfwatch.runtime import shuffle_partitions

MAX_FAN_OUT = 4096

_ADDRESS_SCHEMA = "block int, shard int, kind int"
_REQUEST_SCHEMA = f"{_ADDRESS_SCHEMA}, keys binary, counts binary"
_MARKS_SCHEMA = f"{_ADDRESS_SCHEMA}, marks binary"
_TALLIES_SCHEMA = f"{_ADDRESS_SCHEMA}, tallies binary"
_RESPONSE_SCHEMA = f"{_ADDRESS_SCHEMA}, counts binary, tallies binary"
_TASKS_PER_PARTITION = 4

# Sorted, distinct keys and one value per key.
Counts = tuple[np.ndarray, np.ndarray]


class _Responses(NamedTuple):
    """Responses to a set of requests. ``answers`` is a function of the senders' tallies."""

    totals: Column
    marks: DataFrame
    answers: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CountExchange:
    """A count exchange among ``blocks`` blocks. ``key_bits`` is the bit width of each key kind."""

    blocks: int
    key_bits: tuple[int, ...]
    most_partners: int = MAX_FAN_OUT

    @property
    def partners(self) -> int:
        hops = max(math.ceil(math.log(self.blocks, self.most_partners)), 1)
        return math.ceil(self.blocks ** (1 / hops))

    def run(
        self,
        df: DataFrame,
        count_fn: Callable[[pa.Table], Iterable[Counts]],
        tally_fn: Callable[[pa.Table, pa.Table], Iterable[Counts]],
        result_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the exchange on ``df`` grouped by ``block`` and return the output of ``result_fn``.

        ``count_fn`` receives a block, ``tally_fn`` a block and its marks, and ``result_fn`` a block
        and its responses. The first two must yield the same keys for each kind. Read marks and
        responses with ``unpack_field``. Responses also include ``totals``: the sum of the first
        kind's counts and the number of those counts that are positive.
        """

        def build_requests(block: pa.Table) -> pa.Table:
            return self._messages(
                _get_sender_block(block), count_fn(block), self.partners, "counts"
            )

        def build_tallies(block: pa.Table, marks: pa.Table) -> pa.Table:
            return self._messages(
                _get_sender_block(block),
                tally_fn(block, marks),
                self.partners,
                "tallies",
            )

        def group_by_block(messages: DataFrame) -> GroupedData:
            return _group_round_robin(messages, "block", self.blocks)

        blocks = group_by_block(df)
        responses = self._replies(
            blocks.applyInArrow(build_requests, _REQUEST_SCHEMA),
            self.blocks,
            self.partners,
        )
        tallies = blocks.cogroup(group_by_block(responses.marks)).applyInArrow(
            build_tallies, _TALLIES_SCHEMA
        )
        global_counts = responses.answers(tallies).withColumn(
            "totals", responses.totals
        )
        return blocks.cogroup(group_by_block(global_counts)).applyInArrow(
            result_fn, schema
        )

    def _messages(
        self, block: int, counts_by_kind: Iterable[Counts], num_shards: int, field: str
    ) -> pa.Table:
        """Pack a block's values into one row per kind and shard. Only counts include the keys."""
        rows = []
        for kind, (keys, values) in enumerate(counts_by_kind):
            shard_ids = (keys >> (self.key_bits[kind] - 32)) * np.uint64(
                num_shards
            ) >> 32
            for start, end in pairwise(run_bounds(shard_ids)):
                row = dict(
                    zip(
                        ("block", "shard", "kind"),
                        np.int32([block, shard_ids[start], kind]),
                    )
                )
                if field == "counts":
                    row["keys"] = _pack_numbers(
                        np.diff(keys[start:end], prepend=np.uint64(0))
                    )
                rows.append(row | {field: _pack_numbers(values[start:end])})
        return pa.Table.from_pylist(rows)

    def _replies(
        self, requests: DataFrame, num_senders: int, num_shards: int
    ) -> _Responses:
        """Query the shards directly, or through relays if the senders exceed the fan-out."""
        fan_out = self.partners
        kinds = range(len(self.key_bits))
        if num_senders <= fan_out:
            return _query_shards(requests, num_shards)

        def merge_messages(
            relay_requests: pa.Table, messages: pa.Table, field: str
        ) -> pa.Table:
            merged_by_kind = (_MergedKeys(relay_requests, kind) for kind in kinds)
            sums = (
                (merged.keys, merged.sums(messages, field)) for merged in merged_by_kind
            )
            return self._messages(
                _get_sender_block(relay_requests) // fan_out,
                sums,
                num_shards * fan_out,
                field,
            )

        def group_by_relay(
            df: DataFrame, shard_expr: str, group_expr: str
        ) -> GroupedData:
            relay_id = expr(f"int(({shard_expr}) * {num_groups} + {group_expr})")
            return _group_round_robin(
                df.withColumn("relay", relay_id), "relay", num_shards * num_groups
            )

        def route_responses(
            responses: DataFrame, relay_fn: Callable, schema: str
        ) -> DataFrame:
            grouped_responses = group_by_relay(
                responses, f"shard div {fan_out}", "block"
            )
            return relays.cogroup(grouped_responses).applyInArrow(relay_fn, schema)

        def exchange_tallies(tallies: DataFrame) -> DataFrame:
            cogrouped = relays.cogroup(
                group_by_relay(tallies, "shard", f"block div {fan_out}")
            )
            merged_tallies = cogrouped.applyInArrow(
                lambda reqs, msgs: merge_messages(reqs, msgs, "tallies"),
                _TALLIES_SCHEMA,
            )
            return route_responses(
                next_hop.answers(merged_tallies), _relay_responses, _RESPONSE_SCHEMA
            )

        num_groups = math.ceil(num_senders / fan_out)
        relays = group_by_relay(requests, "shard", f"block div {fan_out}")
        merged_requests = relays.applyInArrow(
            lambda reqs: merge_messages(reqs, reqs, "counts"), _REQUEST_SCHEMA
        )
        next_hop = self._replies(merged_requests, num_groups, num_shards * fan_out)
        return _Responses(
            next_hop.totals,
            route_responses(next_hop.marks, _mark_duplicate_keys, _MARKS_SCHEMA),
            exchange_tallies,
        )


def unpack_field(messages: pa.Table, kind: int, field: str) -> np.ndarray:
    """Unpack the ``marks``, ``counts`` or ``tallies`` of one key kind, in key order."""
    chunks = (
        _unpack_numbers(packed.as_py())
        for packed in _filter_by_kind(messages, kind)[field]
    )
    return np.concatenate([np.zeros(0), *chunks])


class _MergedKeys:
    """The distinct ``keys`` of one kind across the requests of several senders."""

    def __init__(self, requests: pa.Table, kind: int):
        kind_requests = _filter_by_kind(requests, kind)
        key_arrays = [
            np.cumsum(_unpack_numbers(deltas.as_py()))
            for deltas in kind_requests["keys"]
        ]
        self.kind = kind
        self.askers = kind_requests.select(["block", "shard", "kind"])
        # `places` maps each requested key to its index in `keys`; `bounds` delimits the requests.
        self.keys, self.places = distinct_keys(
            np.concatenate([np.zeros(0, np.uint64), *key_arrays])
        )
        self.bounds = sizes_to_bounds(np.fromiter(map(len, key_arrays), np.int64))

    def sums(self, messages: pa.Table, field: str) -> np.ndarray:
        """Sum ``field`` over all senders for each distinct key."""
        return np.bincount(self.places, unpack_field(messages, self.kind, field))

    def replies(self, **fields: np.ndarray) -> pa.Table:
        """Split arrays aligned with the requested keys into one packed row per request."""
        table = self.askers
        for field, values in fields.items():
            packed = [
                _pack_numbers(values[start:end]) for start, end in pairwise(self.bounds)
            ]
            table = table.append_column(field, [packed])
        return table


def _query_shards(requests: DataFrame, num_shards: int) -> _Responses:
    def exchange_tallies(tallies: DataFrame) -> DataFrame:
        return by_shard.cogroup(
            _group_round_robin(tallies, "shard", num_shards)
        ).applyInArrow(_build_responses, _RESPONSE_SCHEMA)

    by_shard = _group_round_robin(requests, "shard", num_shards)
    totals = by_shard.applyInArrow(_compute_totals, "uses long, keys long").agg(
        struct(F.sum("uses").alias("uses"), F.sum("keys").alias("keys"))
    )
    marks = by_shard.applyInArrow(
        lambda reqs: _mark_duplicate_keys(reqs), _MARKS_SCHEMA
    )
    return _Responses(totals.scalar(), marks, exchange_tallies)


def _group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an ID below ``num_groups``, partitioning round-robin to avoid hash skew."""
    num_tasks = min(
        num_groups, _TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(num_tasks, id_col).groupBy(id_col)


def _get_sender_block(table: pa.Table) -> int:
    return table["block"][0].as_py()


def _filter_by_kind(messages: pa.Table, kind: int) -> pa.Table:
    """Select one kind's messages, sorted so they align and a retried task marks the same keys."""
    filtered = messages.filter(pc.equal(messages["kind"], kind))
    return filtered.sort_by([("block", "ascending"), ("shard", "ascending")])


def _merge_keys_by_kind(requests: pa.Table) -> Iterable[_MergedKeys]:
    return (
        _MergedKeys(requests, kind) for kind in requests["kind"].unique().to_pylist()
    )


def _compute_totals(requests: pa.Table) -> pa.Table:
    sums = _MergedKeys(requests, 0).sums(requests, "counts")
    return pa.table({"uses": [int(sums.sum())], "keys": [int(np.count_nonzero(sums))]})


def _mark_duplicate_keys(
    requests: pa.Table, shard_marks: pa.Table | None = None
) -> pa.Table:
    """Mark a key as a duplicate for every sender with a positive count except the first.

    In a relay, a key already marked in ``shard_marks`` is marked for the first sender too.
    """
    responses = []
    for merged in _merge_keys_by_kind(requests):
        marks = unpack_field(requests, merged.kind, "counts") > 0
        positive_indices = np.flatnonzero(marks)
        first_indices = np.full(len(merged.keys), len(marks))
        np.minimum.at(first_indices, merged.places[positive_indices], positive_indices)
        is_new = first_indices < len(marks)
        if shard_marks is not None:
            is_new &= unpack_field(shard_marks, merged.kind, "marks") == 0
        marks[first_indices[is_new]] = False
        responses.append(merged.replies(marks=marks))
    return pa.concat_tables(responses)


def _build_responses(requests: pa.Table, tallies: pa.Table) -> pa.Table:
    return pa.concat_tables(
        merged.replies(
            counts=merged.sums(requests, "counts")[merged.places],
            tallies=merged.sums(tallies, "tallies")[merged.places],
        )
        for merged in _merge_keys_by_kind(requests)
    )


def _relay_responses(requests: pa.Table, shard_responses: pa.Table) -> pa.Table:
    return pa.concat_tables(
        merged.replies(
            counts=unpack_field(shard_responses, merged.kind, "counts")[merged.places],
            tallies=unpack_field(shard_responses, merged.kind, "tallies")[
                merged.places
            ],
        )
        for merged in _merge_keys_by_kind(requests)
    )


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def _pack_numbers(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, prefixed with the number of planes used."""
    width = max(-(-int(values.max()).bit_length() // 8), 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].copy()
    stream = _compressor().compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = planes[-1].astype(np.uint64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
