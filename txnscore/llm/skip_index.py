"""Inverted index used by one task for a set similarity join against a batch of sets.

Implements both skipping techniques of Wang, Qin, Lin, Zhang and Chang (2017): skipping entries
within posting lists, and reusing results between nearly identical query sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from txnscore.llm.buckets import run_starts


class SkipIndex:
    """Inverted index with posting lists split into blocks by set size, each sorted by token position.

    Each set is represented by its sorted shared tokens and its total size. Its singleton tokens
    are treated as occupying the first positions. The input sets must be sorted by size.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ):
        self._threshold, self._sizes = threshold, sizes
        self._tokens = np.concatenate(sets)
        lengths = np.array([len(tokens) for tokens in sets])
        self._bounds = np.append(0, lengths.cumsum())

        set_ids = np.arange(len(sets)).repeat(lengths)
        positions = np.arange(len(set_ids)) + (sizes - self._bounds[1:])[set_ids]
        order = np.lexsort((positions, sizes[set_ids], self._tokens))
        self._members, sorted_tokens = set_ids[order], self._tokens[order]
        self._list_starts = np.append(run_starts(sorted_tokens), len(sorted_tokens))
        self._vocabulary = sorted_tokens[self._list_starts[:-1]]

        # Prefix each key with its parent list or block id so one search can cover many lists.
        entry_block_keys = _interval_ids(self._list_starts) << 32 | sizes[self._members]
        self._block_starts = np.append(run_starts(entry_block_keys), len(sorted_tokens))
        self._block_keys = entry_block_keys[self._block_starts[:-1]]
        self._entry_keys = _interval_ids(self._block_starts) << 32 | positions[order]

        self._last_tokens = self._tokens[:0]
        self._overlaps = np.zeros(len(sets), np.int64)
        self._is_known = np.zeros(len(sets), bool)

    def similar(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of the sets whose Jaccard similarity to the query meets the threshold."""
        self._carry_overlaps_to(tokens)
        if not self._is_known.all():
            self._measure(
                tokens, (self._candidates(tokens, size) & ~self._is_known).nonzero()[0]
            )
        return (
            self._is_known & (self._overlaps >= self._needed(size, self._sizes))
        ).nonzero()[0]

    def _carry_overlaps_to(self, tokens: np.ndarray) -> None:
        """Update the previous query's cached overlaps, or invalidate them if too many tokens differ."""
        added = tokens[~_isin_sorted(tokens, self._last_tokens)]
        removed = self._last_tokens[~_isin_sorted(self._last_tokens, tokens)]
        if len(added) + len(removed) < len(tokens):
            self._overlaps += self._occurrences(added) - self._occurrences(removed)
        else:
            self._is_known[:] = False
        self._last_tokens = tokens

    def _candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the indexed sets that pass the prefix, length and position filters."""
        num, den = self._threshold.as_integer_ratio()
        min_size = -(-size * num // den)
        prefix = tokens[: len(tokens) - min_size + 1]
        match_positions = _isin_sorted(prefix, self._vocabulary).nonzero()[0]
        list_keys = self._vocabulary.searchsorted(prefix[match_positions]) << 32
        max_sizes = (len(tokens) - match_positions) * (num + den) // num - size
        blocks = _concat_ranges(
            self._block_keys.searchsorted(list_keys + min_size),
            self._block_keys.searchsorted(list_keys + max_sizes, "right"),
        )
        # Blocks are sorted by position, so stop at the first entry that fails the position filter.
        sizes = self._block_keys[blocks] & 0xFFFFFFFF
        max_entry_keys = (blocks << 32) + sizes - self._needed(size, sizes)
        ends = self._entry_keys.searchsorted(max_entry_keys, "right")
        entries = _concat_ranges(self._block_starts[blocks], ends)
        return np.bincount(self._members[entries], minlength=len(self._sizes)) > 0

    def _measure(self, tokens: np.ndarray, set_ids: np.ndarray) -> None:
        starts = self._bounds[set_ids]
        ends = self._bounds[set_ids + 1]
        is_common = _isin_sorted(self._tokens[_concat_ranges(starts, ends)], tokens)
        candidate_indices = np.arange(len(set_ids)).repeat(ends - starts)
        self._overlaps[set_ids] = np.bincount(
            candidate_indices[is_common], minlength=len(set_ids)
        )
        self._is_known[set_ids] = True

    def _occurrences(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        list_ids = self._vocabulary.searchsorted(
            tokens[_isin_sorted(tokens, self._vocabulary)]
        )
        entries = _concat_ranges(
            self._list_starts[list_ids], self._list_starts[list_ids + 1]
        )
        return np.bincount(self._members[entries], minlength=len(self._sizes))

    def _needed(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        num, den = self._threshold.as_integer_ratio()
        return -(-(size + sizes) * num // (num + den))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _interval_ids(bounds: np.ndarray) -> np.ndarray:
    """Map each index below the last bound to the id of the interval that contains it."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    lengths = np.maximum(ends - starts, 0)
    return np.arange(lengths.sum()) + (starts + lengths - lengths.cumsum()).repeat(
        lengths
    )
