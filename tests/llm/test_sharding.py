from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from shelfwatch.llm.queries import sharded_documents
from shelfwatch.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table_rows


def assign_slots_round_robin(shards, n_slots):
    """Return a slot-to-shard mapping, filled round-robin from each shard's preference list."""

    def iter_preferred_slots(shard):
        offset, stride = (
            int(sha256(f"{salt} {shard}".encode()).hexdigest()[:16], 16)
            for salt in ("first", "stride")
        )
        return (
            (offset + rank * (stride % (n_slots - 1) + 1)) % n_slots
            for rank in range(n_slots)
        )

    preferences = [(shard, iter_preferred_slots(shard)) for shard in shards]
    slot_to_shard = {}
    for i in range(n_slots):
        shard, candidates = preferences[i % len(preferences)]
        slot_to_shard[
            next(slot for slot in candidates if slot not in slot_to_shard)
        ] = shard
    return slot_to_shard


def compute_slot(doc_id, text, n_slots):
    digest = xxh64_intdigest(
        text, xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return int.from_bytes(digest.to_bytes(8), signed=True) % n_slots


def test_slot_table_is_balanced_and_order_independent():
    table = build_slot_table(range(50), 5003)
    assert set(Counter(table).values()) == {100, 101}
    assert build_slot_table(range(49, -1, -1), 5003) == table


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_slot_table(range(50), 65_537)
    after = build_slot_table(range(1, 50), 65_537)
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 0)
    assert 0 not in after and n_reassigned < 0.01 * 65_537


@pytest.mark.parametrize(
    "shards, slots", [(0, 101), (3, 100), (50, 101), (3, 2**31 - 1)]
)
def test_rejects_invalid_slot_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(range(shards), slots)


def test_sample_shard_assignments_match_reference(spark, sample_dir):
    slot_to_shard = assign_slots_round_robin(range(256), 65_537)
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        slot = compute_slot(row["doc_id"], row["text"], 65_537)
        expected.append((row["doc_id"], slot, slot_to_shard[slot]))
    assert collect_tuples(
        sharded_documents(spark, sample_dir), "doc_id", "slot", "shard"
    ) == sorted(expected)


def test_long_texts_are_hashed_in_full(spark):
    texts = ["long " * 500_000 + str(i) for i in range(4)]
    sharded = assign_shards(documents(spark, [(1, text) for text in texts]))
    assert collect_tuples(sharded, "slot") == sorted(
        (compute_slot(1, text, 65_537),) for text in texts
    )


def test_duplicates_and_null_ids_distribute_evenly_without_shuffle_or_python_udf(spark):
    rows = [(i, "copy") for i in range(2000)] + [
        (None, f"text {i}") for i in range(2000)
    ]
    sharded = assign_shards(documents(spark, rows), range(4))
    assert all(
        900 < size < 1100 for size in Counter(collect_tuples(sharded, "shard")).values()
    )
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)])
    sharded = assign_shards(docs, [3, 8, 11], slots=101)
    assert sharded.columns.count("shard") == 1
    manifest = write_shards(sharded, str(tmp_path / "shards"))
    assert collect_tuples(manifest, "shard", "rows") == collect_tuples(
        sharded.groupBy("shard").count()
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *sharded.columns
    ) == collect_tuples(sharded)
    assert collect_tuples(sharded, "doc_id", "text") == collect_tuples(
        docs, "doc_id", "text"
    )


def test_output_columns_replace_input_columns_case_insensitively(spark):
    docs = documents(spark, [(1, "text")]).withColumnsRenamed(
        {"shard": "Shard", "slot": "SLOT"}
    )
    assert collect_tuples(assign_shards(docs, [7], slots=101), "shard") == [(7,)]


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )
