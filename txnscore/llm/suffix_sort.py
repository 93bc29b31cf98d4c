"""Suffix sorting within one bucket, with suffixes stored as the rows of a byte matrix."""

from __future__ import annotations

import numpy as np


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using 8-byte keys (Bentley and Sedgewick, 1997).

    Each group of unsorted rows is three-way partitioned around a random pivot's key, and only rows
    equal to the pivot advance to their next key. All groups are partitioned in one vectorized
    step. A group is identified by its ``rank``, its start position in the sorted output.
    """
    num_rows, row_length = rows.shape
    padded = np.zeros((num_rows, row_length + -row_length % 8), np.uint8)
    padded[:, :row_length] = rows
    keys = padded.view(">u8").astype(np.uint64)

    final_ranks = np.zeros(num_rows, np.int64)
    pivots = np.zeros(num_rows, np.uint64)
    active_rows = np.random.default_rng(0).permutation(num_rows)
    rank = np.zeros(num_rows, np.int64)
    depth = np.zeros(num_rows, np.int64)
    while len(active_rows):
        key = keys[active_rows, depth]
        pivots[rank] = key
        pivot = pivots[rank]
        is_equal, is_greater = key == pivot, key > pivot
        partition_ids = 3 * rank + is_equal + 2 * is_greater
        sizes = np.bincount(partition_ids, minlength=3 * num_rows)
        rank += (is_equal | is_greater) * sizes[3 * rank] + is_greater * sizes[
            3 * rank + 1
        ]
        depth += is_equal
        is_active = (sizes[partition_ids] > 1) & (depth < keys.shape[1])
        final_ranks[active_rows[~is_active]] = rank[~is_active]
        active_rows = active_rows[is_active]
        rank = rank[is_active]
        depth = depth[is_active]
    return np.argsort(final_ranks, kind="stable")


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix with the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)
