"""Repair the structure of chat conversations at minimum edit cost.

A valid conversation is either empty or an optional system prompt followed by user/assistant turn
pairs. Spark sorts the rows and detects their faults. The search only receives role initials and
faults, so the texts are shuffled once and stay in the JVM.

Long conversations are split into chunks of bounded size. Each chunk is solved for every pair of
states, and the results are combined recursively in groups of bounded size to resolve the states at
the chunk boundaries. The repair is identical to that of a single search over the conversation.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.llm import branch_and_bound as search
from shelfwatch.llm.arrays import prepare_tasks
from shelfwatch.llm.branch_and_bound import EMPTY, FINISHED, Costs, Transition, Step
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shelfwatch.runtime import configure, materialize

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, audit: string>>"
)
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<place: int, role: string>>>"
)
_TURN_COLUMNS = ["turn", "role", "text"]
_CHUNK_KEYS = ["key", "piece"]

# The first matching fault for each row. Extra ``copies`` of a row are duplicates unless blank.
_FAULTS_SQL = r"""transform(rows, (row, place) -> named_struct(
    'initial', left(row.role, 1),
    'fault', case
        when row.last = '' then 'blank'
        when row.is_repeat or exists(
            slice(rows, 1, place), earlier -> earlier.role = row.role and earlier.text = row.text)
            then 'duplicate'
        when row.last not in ('.', '!', '?') then 'truncated' end,
    'copies', row.copies))"""
_FAULT_COUNTS_SQL = {
    "blank": "if(one.fault = 'blank', one.copies, 0)",
    "duplicate": "case one.fault when 'blank' then 0 when 'duplicate' then one.copies "
    "else one.copies - 1 end",
    "truncated": "if(one.fault = 'truncated', 1, 0)",
}
_ILLEGAL_COUNT_SQL = """aggregate(transform(faults, (one, place) -> one.copies - 1 + if(
    if(place = 0, left(before.role, 1), faults[place - 1].initial) || one.initial
        not in ('su', 'ua', 'au'), 1, 0)), 0L, (sum, more) -> sum + more)"""
_TURN_NUMBERS_SQL = (
    "array_distinct(array_compact(array_prepend(rows.turn, before.turn)))"
)
_GAP_COUNT_SQL = (
    "array_max(numbers) - cast(array_min(numbers) as decimal(20)) + 1 - size(numbers)"
)
_REPAIRED_TURNS_SQL = """transform(repair.turns, new -> named_struct(
    'turn', get(rows, new.place).turn,
    'role', coalesce(new.role, get(rows, new.place).role),
    'text', coalesce(get(rows, new.place).text, '')))"""


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), piece_rows: int = 512
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate``
    (same role and text as an earlier row) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).
    A row is kept (K), reassigned to the expected role (R) or deleted (D), and empty rows may be
    inserted (I). Blank and duplicate rows are always deleted. Roles are compared by first letter.
    Ties in cost are broken by the lexicographically smallest ``audit`` string of these edit codes.

    Returns one row per conversation chunk, numbered from 0 in ``piece``. ``is_whole`` is true for
    conversations of up to ``piece_rows`` rows. Each row has the repaired ``turns`` (``turn``, null
    if inserted, ``role`` and ``text``), the ``audit``, the ``cost``, and counts of each fault,
    ``gaps`` in the turn numbers and ``illegal`` pairs of adjacent roles. ``piece_rows`` does not
    affect the repair.

    Rows are ordered by turn (nulls first), then role and text. A null role or text becomes a single
    space, and invalid UTF-8 is replaced with U+FFFD. Rows with a null id form one conversation, and
    repeated rows count as duplicates. Texts are never shortened, but a chunk's texts must fit in
    one row. Other columns are dropped, and empty input returns no rows.
    """
    if piece_rows < 2:
        raise ValueError("piece_rows must be at least 2.")
    prepare_tasks(configure(turns.sparkSession))
    rows = turns.select(
        struct("conv_id").alias("key"),
        turns["turn"].cast("long").alias("turn"),
        *(
            make_valid_utf8(coalesce(name, lit(" "))).alias(name)
            for name in ("role", "text")
        ),
    )
    oversized = materialize(
        rows.groupBy("key").count().where(col("count") > piece_rows)
    )
    (max_rows,) = oversized.agg(F.max("count")).first()
    chunks = _as_single_chunks(
        rows.join(oversized, "key", "left_anti") if max_rows else rows
    )
    if max_rows:
        split_chunks = _split_into_chunks(
            rows.join(oversized, "key", "left_semi"), costs, piece_rows, max_rows
        )
        chunks = chunks.unionByName(split_chunks)

    repair = _apply_row_udf(
        partial(_repair_chunk, costs), _REPAIR_SCHEMA, "faults", "start", "goal"
    )
    return chunks.withColumns(
        {"repair": repair, "numbers": expr(_TURN_NUMBERS_SQL)}
    ).selectExpr(
        "key.conv_id",
        "piece",
        "is_whole",
        f"{_REPAIRED_TURNS_SQL} as turns",
        "repair.audit",
        f"coalesce({_GAP_COUNT_SQL}, 0) as gaps",
        *(
            f"aggregate(faults, 0L, (sum, one) -> sum + {count_sql}) as {name}"
            for name, count_sql in _FAULT_COUNTS_SQL.items()
        ),
        f"{_ILLEGAL_COUNT_SQL} as illegal",
        "repair.cost",
    )


def summarize_repairs(chunks: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation.

    Returns the counts, the audit and ``repaired_sha256``, the hash of the newline-joined
    ``role:text`` turns. Partial hashes cannot be merged, so the chunks of a long conversation are
    streamed through one task, which only buffers the audit. Other conversations are hashed without
    a shuffle. Gap counts that overflow a long are null.
    """
    prepare_tasks(chunks.sparkSession)
    lines = expr("transform(turns, turn -> turn.role || ':' || turn.text)")
    formatted = chunks.select(
        "conv_id", *COUNT_COLUMNS, "audit", "piece", lines.alias("lines"), "is_whole"
    )
    digest = sha2(array_join("lines", "\n"), 256).alias("repaired_sha256")
    unsplit_summaries = formatted.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = unsplit_summaries.schema.toNullable()
    split_summaries = (
        formatted.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(partial(_summarize_batches, to_arrow_schema(schema)), schema)
    )
    return unsplit_summaries.union(split_summaries).withColumn(
        "gaps", col("gaps").try_cast("long")
    )


def _as_single_chunks(rows: DataFrame) -> DataFrame:
    """Collect each conversation into a single chunk."""
    annotated = rows.repartition("key").selectExpr(
        "*",
        "0L as piece",
        "1L as copies",
        "false as is_repeat",
        "cast(null as struct<turn: long, role: string>) as before",
    )
    return _collect_chunk_rows(annotated).selectExpr(
        "*", f"{EMPTY} as start", f"{FINISHED} as goal", "true as is_whole"
    )


def _split_into_chunks(
    rows: DataFrame, costs: Costs, chunk_size: int, max_rows: int
) -> DataFrame:
    """Split long conversations into chunks of ``chunk_size`` distinct rows with boundary states."""
    deduplicated = materialize(
        rows.groupBy("key", *_TURN_COLUMNS).agg(count("*").alias("copies"))
    )
    numbered = with_running_aggregates(
        deduplicated,
        ["key"],
        _TURN_COLUMNS,
        number=RunningAggregate("sum", lit(1)),
        before=RunningAggregate("max", struct("turn", "role"), exclusive=True),
    )
    numbered = materialize(numbered.withColumn("said", sha2("text", 256)))
    dedup_keys = ["role", "said"]
    first_occurrences = numbered.groupBy("key", *dedup_keys).agg(
        F.min("number").alias("first")
    )
    annotated = lookup_join(
        numbered, first_occurrences, ["key", *dedup_keys]
    ).selectExpr(
        "key",
        *_TURN_COLUMNS,
        "copies",
        f"(number - 1) div {chunk_size} as piece",
        "number > first as is_repeat",
        f"if((number - 1) % {chunk_size} = 0, before, null) as before",
    )
    chunks = materialize(_collect_chunk_rows(annotated.repartition(*_CHUNK_KEYS)))
    last_chunks = chunks.groupBy("key").agg(F.max("piece").alias("last_piece"))
    transitions = _apply_row_udf(
        partial(_collapse_chunk, costs),
        _TRANSITIONS_SCHEMA,
        "faults",
        expr("piece = last_piece"),
    )
    steps = lookup_join(chunks, last_chunks, ["key"]).select(
        *_CHUNK_KEYS, transitions.alias("moves")
    )
    states = _resolve_boundary_states(steps, chunk_size, -(-max_rows // chunk_size))
    return chunks.join(states, _CHUNK_KEYS).withColumn("is_whole", lit(False))


def _collect_chunk_rows(rows: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``rows``, their ``faults`` and the preceding row (``before``)."""
    last_char = right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    row = struct(*_TURN_COLUMNS, "copies", "is_repeat", last_char.alias("last"))
    return (
        rows.groupBy(*_CHUNK_KEYS)
        .agg(
            sort_array(collect_list(row)).alias("rows"), F.max("before").alias("before")
        )
        .withColumn("faults", expr(_FAULTS_SQL))
    )


def _resolve_boundary_states(
    steps: DataFrame, group_size: int, max_chunks: int
) -> DataFrame:
    """Return each chunk's optimal ``start`` and ``goal``, given at most ``max_chunks`` per key."""
    groups = materialize(
        steps.groupBy("key", expr(f"piece div {group_size}").alias("group"))
        .agg(sort_array(collect_list(struct("piece", "moves")))["moves"].alias("steps"))
        .withColumnRenamed("group", "piece")
    )
    if max_chunks <= group_size:
        groups = groups.withColumns({"start": lit(EMPTY), "goal": lit(FINISHED)})
    else:
        parent_steps = groups.select(
            *_CHUNK_KEYS,
            _apply_row_udf(_collapse_group, _TRANSITIONS_SCHEMA, "steps").alias(
                "moves"
            ),
        )
        groups = groups.join(
            _resolve_boundary_states(
                parent_steps, group_size, -(-max_chunks // group_size)
            ),
            _CHUNK_KEYS,
        )
    route = _apply_row_udf(
        _group_route, "array<struct<start: int, goal: int>>", "steps", "start", "goal"
    )
    return groups.select(
        *_CHUNK_KEYS, posexplode(route).alias("place", "states")
    ).selectExpr("key", f"piece * {group_size} + place as piece", "states.*")


def _apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to each row's values through a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *(array.to_pylist() for array in arrays)), arrow_type)

    return apply_to_batch(*columns)


def _build_steps(costs: Costs, faults: list[dict], is_last: bool) -> tuple[Step, ...]:
    steps = tuple(
        search.row_moves(row["initial"], row["fault"], costs) for row in faults
    )
    return (*steps, search.ending_moves(costs)) if is_last else steps


def _collapse_chunk(costs: Costs, faults: list[dict], is_last: bool) -> Step:
    return search.collapse_steps(_build_steps(costs, faults, is_last))


def _collapse_group(steps: list[list[dict]]) -> Step:
    return search.collapse_steps(_parse_transitions(steps))


def _group_route(
    steps: list[list[dict]], start: int, goal: int
) -> list[tuple[int, int]]:
    states = search.best_route(_parse_transitions(steps), start, goal).states
    return list(zip(states, states[1:]))


def _parse_transitions(steps: list[list[dict]]) -> list[Step]:
    return [[Transition(**transition) for transition in step] for step in steps]


# Cache routes, since most conversations are short and share a few role and fault patterns.
_cached_best_route = lru_cache(maxsize=4096)(search.best_route)


def _repair_chunk(costs: Costs, faults: list[dict], start: int, goal: int) -> dict:
    """Return a chunk's cost, audit and repaired turns as (source row index, new role if any)."""
    route = _cached_best_route(
        _build_steps(costs, faults, goal == FINISHED), start, goal
    )
    audit, turns, state, row_index = [], [], start, 0
    for edit in route.audit:
        if edit == "I":
            state = search.EXPECTED_NEXT_STATE[state]
            audit.append(edit)
            turns.append((None, search.ROLES[state]))
            continue
        state = route.states[row_index + 1]
        audit.append(edit + "D" * (faults[row_index]["copies"] - 1))
        if edit != "D":
            turns.append((row_index, search.ROLES[state] if edit == "R" else None))
        row_index += 1
    extra_copies = sum(row["copies"] - 1 for row in faults)
    cost = route.cost + extra_copies * costs.delete
    return {"cost": cost, "audit": "".join(audit), "turns": turns}


def _summarize_batches(
    fields: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    summaries = (
        _summarize_conversation(group)
        for _, group in groupby(chunks, itemgetter("conv_id"))
    )
    for summary_batch in batched(summaries, 4096):
        yield pa.RecordBatch.from_pylist(summary_batch, fields)


def _summarize_conversation(chunks: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        sha256(),
        b"",
    )
    for chunk in chunks:
        totals = {name: total + chunk[name] for name, total in totals.items()}
        audits.append(chunk["audit"])
        for line in chunk["lines"]:
            digest.update(separator + line.encode())
            separator = b"\n"
    return (
        chunk
        | totals
        | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    )
