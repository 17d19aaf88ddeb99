"""Array-backed minimal acyclic acceptors and their composition with the one-edit transducer.

An acceptor has one initial state per partition of its strings. Each arc stores the number of
strings it skips. Summing these offsets along a path gives the index of the accepted string, even
though minimisation merges states across strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfwatch.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    positions_in_lists,
    run_bounds,
)

LABEL_BITS = 21
_PATH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Acceptor:
    """An acceptor whose state ``s`` has the arcs ``bounds[s]:bounds[s + 1]``, sorted by label."""

    is_final: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    initial_states: np.ndarray
    first_numbers: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as parallel arrays of (index into ``states``, arc index)."""
        return _expand_ranges(self.bounds[states], self.bounds[states + 1])

    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each prefix's first string index, grouped by end state, and the group bounds."""
        paths = [(self.initial_states, self.first_numbers)]
        while len(paths[-1][0]):
            states, offsets = paths[-1]
            path_idx, arcs = self.arcs_of(states)
            paths.append((self.targets[arcs], offsets[path_idx] + self.skipped[arcs]))
        states, offsets = map(np.concatenate, zip(*paths))
        return offsets[np.argsort(states)], sizes_to_bounds(np.bincount(states))


def build_minimal_acceptor(partitions: np.ndarray, strings: np.ndarray) -> Acceptor:
    """Build a minimal acceptor from distinct strings, given as zero-padded rows of positive labels.

    Rows must be sorted by partition and then by label. The trie is minimised bottom-up
    (Revuz, 1992): nodes of equal height are merged if they have the same finality and arcs.
    """
    parents, labels, first_rows, is_final, heights = _build_trie(partitions, strings)
    by_parent = np.argsort(parents, kind="stable")
    child_bounds = np.searchsorted(parents[by_parent], np.arange(len(parents) + 1))
    states = np.zeros(len(parents), np.int64)
    representatives = []
    for height in range(heights.max() + 1):
        nodes = np.flatnonzero(heights == height)
        children = by_parent[
            _expand_ranges(child_bounds[nodes], child_bounds[nodes + 1])[1]
        ]
        arcs = (states[children] << LABEL_BITS | labels[children]) << 1 | is_final[
            parents[children]
        ]
        signatures = binary_array(
            arcs, sizes_to_bounds(child_bounds[nodes + 1] - child_bounds[nodes])
        )
        signature_ids = signatures.dictionary_encode().indices.to_numpy()
        states[nodes] = sum(map(len, representatives)) + signature_ids
        representatives.append(nodes[np.unique(signature_ids, return_index=True)[1]])
    nodes = np.concatenate(representatives)
    is_root = parents < 0
    sources, child_idx = _expand_ranges(child_bounds[nodes], child_bounds[nodes + 1])
    children = by_parent[child_idx]
    return Acceptor(
        is_final=is_final[nodes],
        bounds=sizes_to_bounds(child_bounds[nodes + 1] - child_bounds[nodes]),
        sources=sources,
        labels=labels[children],
        targets=states[children],
        skipped=first_rows[children] - first_rows[parents[children]],
        initial_states=states[is_root],
        first_numbers=first_rows[is_root],
    )


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of string index pairs accepted by the acceptor-transducer-acceptor composition.

    The transducer copies labels, makes one edit, and copies at least one more label. The edit
    either substitutes a greater label or deletes the last of a run of equal labels, so each pair
    has a single path and is emitted once. An insertion is a deletion with the sides swapped.

    Before the edit both acceptors are in the same state, so the suffixes after an edit are computed
    once per state and reused for every prefix that reaches it from any initial state.
    """
    prefix_offsets, bounds = acceptor.prefixes()
    for edits in _iter_edits(acceptor):
        states, left_offsets, right_offsets = _accepted_suffixes(acceptor, *edits)
        for suffix_idx, prefix_idx in _expand_ranges_in_batches(
            bounds[states], bounds[states + 1]
        ):
            yield prefix_offsets[prefix_idx] + left_offsets[suffix_idx], prefix_offsets[
                prefix_idx
            ] + right_offsets[suffix_idx]


def _iter_edits(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of edits as (left arc, right state, right offset, forbidden next label)."""
    arcs = np.arange(len(acceptor.labels))
    yield arcs, acceptor.sources, np.zeros_like(arcs), acceptor.labels
    for left_arcs, right_arcs in _expand_ranges_in_batches(
        arcs + 1, acceptor.bounds[acceptor.sources + 1]
    ):
        yield left_arcs, acceptor.targets[right_arcs], acceptor.skipped[
            right_arcs
        ], np.zeros_like(left_arcs)


def _accepted_suffixes(
    acceptor: Acceptor,
    edit_arcs: np.ndarray,
    right_states: np.ndarray,
    initial_right_offsets: np.ndarray,
    forbidden_labels: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return (edit state, left offset, right offset) for each suffix that both sides accept."""
    arc_keys = acceptor.sources << LABEL_BITS | acceptor.labels
    edit_states = acceptor.sources[edit_arcs]
    left_states = acceptor.targets[edit_arcs]
    left_offsets = acceptor.skipped[edit_arcs]
    right_offsets = initial_right_offsets
    accepted = [(edit_states[:0],) * 3]
    while len(edit_states):
        path_idx, left_arcs = acceptor.arcs_of(left_states)
        labels = acceptor.labels[left_arcs]
        lookup_keys = right_states[path_idx] << LABEL_BITS | labels
        right_arcs = np.searchsorted(arc_keys, lookup_keys).clip(max=len(arc_keys) - 1)
        is_match = (arc_keys[right_arcs] == lookup_keys) & (
            labels != forbidden_labels[path_idx]
        )
        path_idx = path_idx[is_match]
        left_arcs = left_arcs[is_match]
        right_arcs = right_arcs[is_match]
        edit_states = edit_states[path_idx]
        forbidden_labels = np.zeros_like(path_idx)
        left_states = acceptor.targets[left_arcs]
        right_states = acceptor.targets[right_arcs]
        left_offsets = left_offsets[path_idx] + acceptor.skipped[left_arcs]
        right_offsets = right_offsets[path_idx] + acceptor.skipped[right_arcs]
        both_final = acceptor.is_final[left_states] & acceptor.is_final[right_states]
        accepted.append(
            (
                edit_states[both_final],
                left_offsets[both_final],
                right_offsets[both_final],
            )
        )
    return tuple(map(np.concatenate, zip(*accepted)))


def _build_trie(partitions: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each trie node's parent (-1 for a root), last label, first row, finality, height."""
    lengths = np.count_nonzero(strings, axis=1)
    is_new_prefix = np.append(True, partitions[1:] != partitions[:-1])
    row_to_node = np.full(len(strings), -1)
    levels = []
    node_count = 0
    for depth, labels in enumerate([np.zeros_like(lengths), *strings.T]):
        is_new_prefix[1:] |= labels[1:] != labels[:-1]
        starts_node = is_new_prefix & (lengths >= depth)
        rows = np.flatnonzero(starts_node)
        heights = np.maximum.reduceat(lengths, rows) - depth
        levels.append(
            (row_to_node[rows], labels[rows], rows, lengths[rows] == depth, heights)
        )
        row_to_node = node_count + np.cumsum(starts_node) - 1
        node_count = node_count + len(rows)
    return tuple(map(np.concatenate, zip(*levels)))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return range_idx, starts[range_idx] + positions_in_lists(
        sizes_to_bounds(ends - starts)
    )


def _expand_ranges_in_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_expand_ranges``, but yield the result in batches of bounded size."""
    for batch_start, batch_end in pairwise(
        run_bounds(sizes_to_bounds(ends - starts)[:-1] // _PATH_BATCH_SIZE)
    ):
        range_idx, values = _expand_ranges(
            starts[batch_start:batch_end], ends[batch_start:batch_end]
        )
        yield batch_start + range_idx, values
