"""Find the minimum-cost edits that make roles alternate, using depth-first branch and bound.

The search walks a list of steps and picks one transition from each. A step represents a
conversation row, the end of a conversation, or a range of rows merged by ``collapse_steps``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# Conversation state after the rows seen so far: no turns, system prompt only, awaiting an answer,
# all questions answered, and finished.
EMPTY, PROMPTED, ASKED, ANSWERED, FINISHED = STATES = range(5)

# The role that transitions into each state, and the state the next row must transition to.
ROLES = {ASKED: "user", ANSWERED: "assistant"}
EXPECTED_NEXT_STATE = {EMPTY: ASKED, PROMPTED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}


@dataclass(frozen=True)
class Costs:
    """Positive edit costs and the penalty for retaining a truncated row. Keeping a row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and truncated rows no less than nothing."
            )


class Transition(NamedTuple):
    """A state transition within a step. ``audit`` strings from the same source are prefix-free."""

    source: int
    target: int
    cost: int
    audit: str


class Route(NamedTuple):
    """A path through all steps, with the state before each step and the final state."""

    cost: float
    audit: str
    states: Sequence[int]


Step = Sequence[Transition]


@cache
def row_moves(role_initial: str, fault: str | None, costs: Costs) -> Step:
    """Return a row's transitions: delete it, or keep or rerole it after an optional insert.

    These cover every optimal repair: two inserts before a row only add cost, and an insert before
    a delete can be moved after it, which gives a lexicographically smaller audit.
    """
    transitions = [
        Transition(state, state, costs.delete, "D") for state in EXPECTED_NEXT_STATE
    ]
    if fault in ("blank", "duplicate"):
        return tuple(transitions)
    penalty = costs.truncated if fault == "truncated" else 0
    if role_initial == "s":
        transitions.append(Transition(EMPTY, PROMPTED, penalty, "K"))
    for state, next_state in EXPECTED_NEXT_STATE.items():
        for target, cost, audit in (
            (next_state, penalty, ""),
            (EXPECTED_NEXT_STATE[next_state], penalty + costs.insert, "I"),
        ):
            if role_initial == ROLES[target][0]:
                transitions.append(Transition(state, target, cost, audit + "K"))
            else:
                transitions.append(
                    Transition(state, target, cost + costs.rerole, audit + "R")
                )
    return tuple(transitions)


@cache
def ending_moves(costs: Costs) -> Step:
    """Return the transitions that insert any turns still missing after the last row."""
    missing_turns = {EMPTY: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
    return tuple(
        Transition(state, FINISHED, n * costs.insert, n * "I")
        for state, n in missing_turns.items()
    )


def best_route(steps: Sequence[Step], start: int, goal: int) -> Route:
    """Return the route between two states that minimizes (cost, audit).

    The cost is infinite if no route exists. The most promising transition is explored first. A
    prefix is pruned if its lower bound cannot beat the incumbent, or if an equal or better prefix
    has reached the same state at the same step. Once the stack is empty, the incumbent is optimal.
    """
    bounds = _suffix_lower_bounds(steps, goal)
    incumbent = Route(math.inf, "", ())
    best_prefixes: list[dict[int, tuple[int, str]]] = [{} for _ in bounds]
    states = [start] * len(bounds)
    stack = [(bounds[0][start == ASKED], "", 0, 0, start)]
    while stack:
        lower_bound, audit, cost, depth, state = stack.pop()
        if (lower_bound, audit) >= incumbent[:2]:
            continue
        if best_prefixes[depth].get(state, (math.inf,)) <= (cost, audit):
            continue
        best_prefixes[depth][state], states[depth] = (cost, audit), state
        if depth < len(steps):
            next_bounds = bounds[depth + 1]
            branches = [
                (
                    cost + step_cost + next_bounds[target == ASKED],
                    audit + edits,
                    cost + step_cost,
                    depth + 1,
                    target,
                )
                for source, target, step_cost, edits in steps[depth]
                if source == state and _can_reach(target, goal)
            ]
            stack += sorted(branches, reverse=True)
        elif state == goal:
            incumbent = Route(cost, audit, tuple(states))
    return incumbent


def collapse_steps(steps: Sequence[Step]) -> Step:
    """Collapse consecutive steps into one that holds the best route between each pair of states.

    Each audit is replaced by a single letter that preserves its sort order.
    """
    state_pairs = [
        (start, goal)
        for start in EXPECTED_NEXT_STATE
        for goal in STATES
        if _can_reach(start, goal)
    ]
    routes = sorted(
        (best_route(steps, *pair) for pair in state_pairs),
        key=lambda route: route.audit,
    )
    return [
        Transition(route.states[0], route.states[-1], route.cost, chr(ord("a") + rank))
        for rank, route in enumerate(routes)
        if route.states
    ]


def _can_reach(state: int, goal: int) -> bool:
    """Check whether ``goal`` is reachable. The only backward transition is ANSWERED to ASKED."""
    return state <= goal or (state, goal) == (ANSWERED, ASKED)


def _suffix_lower_bounds(steps: Sequence[Step], goal: int) -> list[list[float]]:
    """Return lower bounds on the remaining cost at each step, without and with an open question.

    This relaxation ignores the rest of the state, so it allows a system prompt after any answer.
    """
    bounds = [
        [0 if is_open == (goal == ASKED) else math.inf for is_open in (False, True)]
    ]
    for step in reversed(steps):
        next_bounds = bounds[-1]
        min_costs = [math.inf, math.inf]
        for source, target, cost, _ in step:
            min_costs[source == ASKED] = min(
                min_costs[source == ASKED], cost + next_bounds[target == ASKED]
            )
        bounds.append(min_costs)
    return bounds[::-1]
