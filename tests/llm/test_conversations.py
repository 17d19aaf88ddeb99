"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from shelfwatch.llm.branch_and_bound import (
    EMPTY,
    FINISHED,
    Costs,
    best_route,
    ending_moves,
    row_moves,
)
from shelfwatch.llm.conversations import repair_conversations, summarize_repairs
from shelfwatch.runtime import materialize
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import with_conflicting_columns, with_invalid_bytes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTS = Costs(rerole=2, delete=3, insert=1, truncated=1)
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def brute_force_repair(rows, costs):
    """Return the minimum (cost, audit) over all valid repairs of (role initial, fault) rows."""
    inserts = [
        (costs.insert * len(new), "I" * len(new), new)
        for new in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for initial, fault in rows:
        row_edits, penalty = [(costs.delete, "D", "")], costs.truncated * (
            fault == "truncated"
        )
        if fault not in ("blank", "duplicate"):
            row_edits += [
                (penalty, "K", initial),
                *((penalty + costs.rerole, "R", new) for new in "ua"),
            ]
        choices += [row_edits, inserts]
    repairs = (zip(*edits) for edits in product(*choices))
    return min(
        (sum(edit_costs), "".join(audit))
        for edit_costs, audit, initials in repairs
        if VALID_ROLE_PATTERN.fullmatch("".join(initials))
    )


def reference_repair(rows, faults, costs):
    """Return the minimum (cost, audit, lines) by dynamic programming on the last role's initial."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def extend_prefixes(prefixes, options):
        best = {}
        for last_initial, (cost, audit, lines) in prefixes.items():
            for edit_cost, edit, role, text in options:
                if role is None or role and role[0] in transitions[last_initial]:
                    line = () if role is None else (f"{role}:{text}",)
                    candidate = (cost + edit_cost, audit + edit, lines + line)
                    state = (role or last_initial)[:1]
                    best[state] = min(candidate, best.get(state, candidate))
        return best

    roles = ("user", "assistant")
    inserts = [(0, "", None, None), *((costs.insert, "I", role, "") for role in roles)]
    prefixes = extend_prefixes(extend_prefixes({"": (0, "", ())}, inserts), inserts)
    for (_, role, text), fault in zip(rows, faults):
        options, penalty = [(costs.delete, "D", None, None)], costs.truncated * bool(
            fault
        )
        if fault in (None, "truncated"):
            options.append((penalty, "K", role, text))
            options += [
                (penalty + costs.rerole, "R", new_role, text) for new_role in roles
            ]
        prefixes = extend_prefixes(
            extend_prefixes(extend_prefixes(prefixes, options), inserts), inserts
        )
    return min(prefixes[last_initial] for last_initial in ("", "a"))


def reference_summary(rows, costs=Costs()):
    rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = dict(
            blank=not last_char,
            duplicate=(role, text) in seen,
            truncated=last_char not in ".!?",
        )
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, lines = reference_repair(rows, faults, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_turns(seed, conv_id, count):
    rng = random.Random(seed)
    roles = [*["user", "assistant"] * 4, "system", "tool", "admin", "", None]
    endings = [".", ".", "!", "? \n", "", ". "]
    texts = [None, "", " \t", *(f"{i}{rng.choice(endings)}" for i in range(2 * count))]
    turn_numbers = [None, *range(-2, 2 * count)]
    rows = [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts))) for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 6)


@pytest.mark.parametrize("costs", [Costs(), CHEAP_INSERTS, Costs(1, 1, 1, 0)])
def test_branch_and_bound_matches_brute_force(costs):
    rng = random.Random(0)
    for _ in range(40):
        field_choices = ("suat", [None, None, "truncated", "blank"])
        rows = [tuple(map(rng.choice, field_choices)) for _ in range(rng.randrange(4))]
        steps = [*(row_moves(*row, costs) for row in rows), ending_moves(costs)]
        assert best_route(steps, EMPTY, FINISHED)[:2] == brute_force_repair(rows, costs)


@pytest.mark.parametrize(
    "costs, piece_rows", [(Costs(), 512), (Costs(), 20), (CHEAP_INSERTS, 5)]
)
def test_repairs_match_reference_regardless_of_chunk_size(spark, costs, piece_rows):
    rows = [row for i in range(150) for row in random_turns(i, i, 1 + i % 14)]
    rows += [
        *random_turns(0, None, 90),
        *random_turns(1, -1, 200),
        *[(-2, 0, "user", "Hi.")] * 30,
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_conv[conv_id].append(row)
    chunks = repair_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), costs, piece_rows
    )
    actual = {
        conv_id: tuple(summary)
        for conv_id, *summary in summarize_repairs(chunks).collect()
    }
    assert actual == {
        conv_id: reference_summary(turns, costs)
        for conv_id, turns in turns_by_conv.items()
    }


def test_repair_reassigns_roles_and_drops_faulty_turns(spark):
    long_text = "Very long" * 200_000 + "."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why�?"),
        (1, 2, "user", long_text),
        (1, 3, "user", "And then"),
        (1, 6, "user", "Why�?"),
    ]
    turns = with_invalid_bytes(make_df(spark, TURNS_SCHEMA, rows), "text")
    (chunk,) = repair_conversations(turns).collect()
    assert chunk.turns == [rows[0][1:], rows[1][1:], (2, "assistant", long_text)]
    assert (chunk.audit, chunk.cost, chunk.gaps, chunk.is_whole) == (
        "KKRDD",
        5,
        2,
        True,
    )


def test_large_conversation_is_repaired_in_bounded_chunks(spark):
    turns = spark.range(20_001).selectExpr(
        "7L as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
        "id || '.' as text",
    )
    chunks = collect_tuples(repair_conversations(turns), "piece", "audit")
    assert max(len(audit) for _, audit in chunks) == 512
    assert "".join(audit for _, audit in chunks) == "K" * 20_000 + "D"


def test_short_conversations_are_shuffled_once(spark, capsys):
    turns = materialize(make_df(spark, TURNS_SCHEMA, random_turns(0, 1, 9)))
    summarize_repairs(repair_conversations(turns)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert (
        summarize_repairs(
            repair_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    (summary,) = summarize_repairs(
        repair_conversations(make_df(spark, TURNS_SCHEMA, rows))
    ).collect()
    assert (summary.gaps, summary.audit) == (None, "KK")
