"""A suffix array over a sequence of word codes, with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

SENTINEL = 0


class SuffixArray:
    """A suffix array whose ``places`` holds all word positions in sorted suffix order.

    Each suffix ends at the next ``SENTINEL``, and the sequence must end with one.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self.places = _sort_suffixes(codes)

    def search(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for every suffix of the sentinel-terminated ``patterns``, word by word.

        For each match length (1, 2, ...), yields the start positions of the suffixes that match up
        to that length, and each one's range ``low:high`` of matches in ``places``.
        """
        starts = np.flatnonzero(patterns)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.places))
        depth = 0
        while len(starts):
            targets = patterns[starts + depth]
            low = self._first_from(targets, low, high, depth)
            high = self._first_from(targets + 1, low, high, depth)
            has_match = (low < high) & (targets != SENTINEL)
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield starts, low, high

    def _first_from(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each range's lower bound: the first suffix whose word at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._codes[self.places[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(codes)
    # Each sentinel keeps a unique rank below all words, so ties never extend past a sentinel.
    ranks = np.arange(size)
    positions = np.flatnonzero(codes)
    slots = np.arange(len(positions))
    keys = codes[positions]
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        keys = keys[order]
        suffixes = positions[slots[order]]
        positions[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = size + np.maximum.accumulate(
            np.where(is_boundary[:-1], slots, 0)
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * 2 * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return positions
