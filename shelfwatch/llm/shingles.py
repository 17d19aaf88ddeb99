"""Convert texts to sets of hashed word n-grams and compute pairwise intersection sizes in bulk."""

import numpy as np
import pyarrow as pa

from shelfwatch.llm.arrays import sizes_to_bounds, extended, hash_words, run_bounds

_COLUMN_BATCH_SIZE = 2048


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text."""
    hashes, bounds = hash_words(texts)
    word_counts = np.diff(bounds)
    # Zero-pad each text so that a non-empty text with fewer than n words still yields one n-gram.
    hashes = np.insert(hashes, np.repeat(bounds[1:], n - 1), 0)
    starts = bounds[:-1] + np.arange(len(word_counts)) * (n - 1)
    ends = starts + np.maximum(word_counts - (n - 1), word_counts > 0)
    ngrams = hashes[: len(hashes) - (n - 1)]
    for offset in range(1, n):
        ngrams = extended(ngrams, hashes[offset : offset + len(ngrams)])
    sorted_ngrams = [
        np.sort(ngrams[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return [text_ngrams[run_bounds(text_ngrams)[:-1]] for text_ngrams in sorted_ngrams]


def intersection_sizes(
    sets: list[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets selected by two masks.

    The sizes are products of binary incidence matrices, with a column only for elements that occur
    in more than one set. Columns are sorted by the first set that contains them, so a batch of
    columns touches few sets unless those sets really are similar.
    """
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        sort_order
    ]
    bounds = run_bounds(elements[sort_order])
    shared = np.flatnonzero(np.diff(bounds) > 1)
    shared = shared[np.argsort(set_ids[bounds[shared]], kind="stable")]
    sizes = np.zeros((left_mask.sum(), right_mask.sum()), np.int32)
    left_indices = np.cumsum(left_mask) - 1
    right_indices = np.cumsum(right_mask) - 1
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        batch = shared[start : start + _COLUMN_BATCH_SIZE]
        counts = bounds[batch + 1] - bounds[batch]
        columns = np.repeat(np.arange(len(batch)), counts)
        entry_indices = (
            np.arange(len(columns))
            + (bounds[batch] - sizes_to_bounds(counts)[:-1])[columns]
        )
        batch_set_ids, rows = np.unique_inverse(set_ids[entry_indices])
        matrix = np.zeros((len(batch_set_ids), len(batch)), np.float32)
        matrix[rows, columns] = 1
        is_left = left_mask[batch_set_ids]
        is_right = right_mask[batch_set_ids]
        output_indices = np.ix_(
            left_indices[batch_set_ids[is_left]], right_indices[batch_set_ids[is_right]]
        )
        sizes[output_indices] += (matrix[is_left] @ matrix[is_right].T).astype(np.int32)
    return sizes
