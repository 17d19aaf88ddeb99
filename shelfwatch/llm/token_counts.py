"""Incremental token counts that avoid re-encoding whole documents after edits.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and every node
stores the character and token counts of its subtree. The character counts locate the leaves an edit
affects. Only those are re-encoded and their ancestors updated; the root holds the document's total.
"""

from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.arrays import sizes_to_bounds, map_slices, positions_in_lists
from shelfwatch.llm.encoding import SegmentEncoder, split_segments

TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>, text_hash: long>"
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

_LEAF_SEGMENTS = 16
# A leaf may grow to this many characters before the tree is rebuilt.
_MAX_LEAF_LENGTH = 512

Leaf = tuple[int, int]
Edit = tuple[int, int, str]


def count_tokens(
    docs: DataFrame,
    edits_col: str | None = None,
    tree_col: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the tokens in each ``text``, apply its edits, and update the count incrementally.

    ``edits_col`` names a column of type ``EDITS_SCHEMA``. Each edit replaces ``length`` characters
    from ``start``, a zero-based offset into the input text. Edits apply by start, then in array
    order; any part that is out of bounds or overlaps an earlier edit is ignored. An edit with a
    null start is skipped; a null length or replacement is treated as empty. ``tree_col`` names the
    column of trees from a previous call. A document whose tree is missing, incomplete or built
    from a different text is fully encoded first.

    Returns, for every row: ``doc_id``, the updated ``text`` and ``tree``, ``n_tokens`` of the input
    text, ``n_tokens_edited``, ``n_edits``, and ``chars_reencoded`` for the edits. Store the result
    and pass it back with the next edits. No shuffle is required.

    Null text is treated as empty, text is never truncated, and invalid UTF-8 bytes become U+FFFD.
    Duplicate rows are counted separately. Other columns are dropped; empty input returns no rows.
    """
    input_df = docs.select(
        "doc_id",
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        (col(edits_col) if edits_col else lit(None).cast(EDITS_SCHEMA)).alias("edits"),
        (col(tree_col) if tree_col else lit(None).cast(TREE_SCHEMA)).alias("tree"),
    )
    return map_slices(
        input_df,
        partial(_update_documents, SegmentEncoder(tokenizer)),
        f"doc_id long, text string, tree {TREE_SCHEMA}, n_tokens long, n_tokens_edited long,"
        " n_edits long, chars_reencoded long",
    )


@dataclass
class SegmentTree:
    """Array-backed tree: root at 1, children of ``i`` at ``2i`` and ``2i + 1``, leaves last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree._write(capacity, leaves)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at, or nearest to, a character position."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, changes: list[tuple[int, int, list[Leaf]]]) -> None:
        """Replace ranges of leaves, given as (first, last, leaves) tuples in text order."""
        fitted = [
            _fit_leaves(leaves, last + 1 - first) for first, last, leaves in changes
        ]
        if all(fitted):
            for (first, _, _), leaves in zip(changes, fitted):
                self._write(first, leaves)
            return
        nodes = list(zip(self.chars, self.tokens))
        for first, last, leaves in reversed(changes):
            nodes[first : last + 1] = leaves
        rebuilt = self.over([leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _write(self, first: int, leaves: list[Leaf]) -> None:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = first, first + len(leaves) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _Region:
    """A range of adjacent leaves, with its character span and the edits inside it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _update_documents(encoder: SegmentEncoder, batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    trees = _load_or_build_trees(encoder, texts, batch["tree"].to_pylist())
    original_counts = [tree.tokens[1] for tree in trees]
    edits = [
        _to_disjoint_edits(raw_edits, len(text))
        for raw_edits, text in zip(batch["edits"].to_pylist(), texts)
    ]
    regions = [
        _find_affected_regions(tree, doc_edits) for tree, doc_edits in zip(trees, edits)
    ]
    patches = [
        [
            _apply_edits(text, region.start, region.end, region.edits)
            for region in doc_regions
        ]
        for text, doc_regions in zip(texts, regions)
    ]
    encoded = iter(
        _build_leaves(
            encoder, [patch for doc_patches in patches for patch in doc_patches]
        )
    )
    for tree, doc_regions in zip(trees, regions):
        tree.replace(
            [(region.first, region.last, next(encoded)) for region in doc_regions]
        )
    texts = [
        _apply_edits(text, 0, len(text), doc_edits)
        for text, doc_edits in zip(texts, edits)
    ]
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "tree": [
            (tree.chars, tree.tokens, _text_hash(text))
            for tree, text in zip(trees, texts)
        ],
        "n_tokens": original_counts,
        "n_tokens_edited": [tree.tokens[1] for tree in trees],
        "n_edits": list(map(len, edits)),
        "chars_reencoded": [sum(map(len, doc_patches)) for doc_patches in patches],
    }


def _load_or_build_trees(
    encoder: SegmentEncoder, texts: list[str], stored: list[dict | None]
) -> list[SegmentTree]:
    valid_mask = list(map(_tree_matches_text, texts, stored))
    new_leaves = iter(
        _build_leaves(
            encoder, [text for text, is_valid in zip(texts, valid_mask) if not is_valid]
        )
    )
    return [
        (
            SegmentTree(tree["chars"], tree["tokens"])
            if is_valid
            else SegmentTree.over(next(new_leaves))
        )
        for tree, is_valid in zip(stored, valid_mask)
    ]


def _tree_matches_text(text: str, stored: dict | None) -> bool:
    if stored is None or stored.get("text_hash") != _text_hash(text):
        return False
    chars = stored["chars"] or []
    tokens = stored["tokens"] or []
    is_complete = len(chars) == len(tokens) > 1 and len(chars).bit_count() == 1
    return (
        is_complete
        and None not in chars
        and None not in tokens
        and chars[1] == len(text)
    )


def _text_hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def _build_leaves(encoder: SegmentEncoder, texts: list[str]) -> list[list[Leaf]]:
    """Encode texts and return the character and token counts of each leaf-sized run of segments."""
    segments, bounds = split_segments(pa.array(texts, pa.large_string()))
    _, token_offsets = encoder.encode(segments)
    char_offsets = sizes_to_bounds(
        pc.utf8_length(segments.view(pa.large_string())).to_numpy()
    )
    leaf_bounds = np.append(
        np.flatnonzero(positions_in_lists(bounds) % _LEAF_SEGMENTS == 0), len(segments)
    )
    leaves = list(
        zip(
            np.diff(char_offsets[leaf_bounds]).tolist(),
            np.diff(token_offsets[leaf_bounds]).tolist(),
        )
    )
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(leaf_bounds, bounds).tolist())
    ]


def _fit_leaves(leaves: list[Leaf], slots: int) -> list[Leaf] | None:
    """Pad or merge leaves to fill ``slots``; return None if the merged leaf would be too long."""
    if len(leaves) <= slots:
        return leaves + [(0, 0)] * (slots - len(leaves))
    chars, tokens = map(sum, zip(*leaves[slots - 1 :]))
    return (
        [*leaves[: slots - 1], (chars, tokens)] if chars <= _MAX_LEAF_LENGTH else None
    )


def _to_disjoint_edits(
    raw_edits: list[dict | None] | None, text_length: int
) -> list[Edit]:
    valid_edits = [
        edit for edit in raw_edits or [] if edit and edit["start"] is not None
    ]
    edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        edits.append((start, end, edit["replacement"] or ""))
    return edits


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[_Region]:
    """Find the leaf ranges to re-encode, with one character of context on each side of an edit.

    A leaf boundary stays valid only while the characters on both sides of it are unchanged.
    """
    regions = []
    for start, end, replacement in edits:
        first, first_start = tree.locate(start - 1)
        if not regions or first > regions[-1].last:
            regions.append(_Region(first, first_start))
        region = regions[-1]
        region.last, last_start = tree.locate(end)
        region.end = last_start + tree.chars[region.last]
        region.edits.append((start, end, replacement))
    return regions


def _apply_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])
