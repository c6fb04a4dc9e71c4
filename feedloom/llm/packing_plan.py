"""Build a bin-packing plan from a histogram of piece lengths using exact-complement hashing.

Pieces of equal length are interchangeable, so the plan consists of patterns and their repeat counts. Its size
and cost depend only on the sequence length, not on the number of pieces.

Each sequence starts with the longest remaining piece, and its gap (remaining capacity) is looked up among the
sums of one, two or three available lengths. An exact fit is repeated as often as the counts allow. Any residual
pieces are then packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout shared by `n_sequences` sequences. `copies` maps each length to its piece count per sequence."""

    copies: Counter[int]
    n_sequences: int


class SumIndex:
    """A subset-sum index that counts the ways to reach each sum with one, two or three available pieces.

    The lookup tables are arrays indexed directly by sum. They respect the piece counts: a combination can use
    a length twice only while at least two pieces of that length remain.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the piece count for `length` by `delta` and update the subset-sum tables."""
        before = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        after = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        for _ in range(before, after):
            for size in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(after, before):
            for size in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces (at most three) that sum to `gap` and return their lengths, or None if impossible.

        Ties go to the most balanced combination, which saves short pieces for small gaps.
        """
        sizes = np.flatnonzero(self._ways[:, gap])
        if not len(sizes):
            return None
        complement = []
        for size in range(sizes[0], 0, -1):
            lengths = np.arange(gap // size, 0, -1)
            for length in lengths[
                (self.counts[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
            ].tolist():
                self.change(length, -1)
                if self._ways[size - 1, gap - length]:
                    break
                self.change(length, 1)
            complement.append(length)
            gap -= length
        return complement

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to `max_length`, or 0 if there is none."""
        available = np.flatnonzero(self.counts[: max_length + 1])
        return int(available[-1]) if len(available) else 0


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every piece exactly once. `histogram` maps each length to its piece count."""
    if invalid_lengths := [
        length for length in histogram if length is None or not 1 <= length <= capacity
    ]:
        raise ValueError(
            f"Every piece must have from 1 to {capacity} ids, but one has {invalid_lengths[0]}."
        )
    index = SumIndex(histogram, capacity)
    patterns = []
    residuals = {}
    while longest := index.longest(capacity):
        if pattern := _take_exact_pattern(index, longest, capacity):
            patterns.append(pattern)
        else:
            residuals[longest] = int(index.counts[longest])
            index.change(longest, -residuals[longest])
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the smallest gap that fits it. Identical sequences are filled in bulk."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []

    def get_gap(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            pos = bisect_left(patterns_by_gap, length, key=get_gap)
            gap, pattern = (
                patterns_by_gap.pop(pos)
                if pos < len(patterns_by_gap)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(pattern.n_sequences, remaining // per_sequence)
            filled = PackingPattern(
                pattern.copies + Counter({length: per_sequence}), n_filled
            )
            insort(patterns_by_gap, (gap - per_sequence * length, filled), key=get_gap)
            if pattern.copies and n_filled < pattern.n_sequences:
                insort(
                    patterns_by_gap,
                    (
                        gap,
                        PackingPattern(pattern.copies, pattern.n_sequences - n_filled),
                    ),
                    key=get_gap,
                )
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in patterns_by_gap]


def _take_exact_pattern(
    index: SumIndex, length: int, capacity: int
) -> PackingPattern | None:
    """Build an exact-fit pattern starting with `length`, adding best-fit pieces until the gap has a complement."""
    copies, gap = Counter(), capacity
    while length:
        index.change(length, -1)
        copies[length] += 1
        gap -= length
        if (complement := index.take_complement(gap)) is not None:
            copies.update(complement)
            n_repeats = min(
                int(index.counts[length]) // count for length, count in copies.items()
            )
            for length, count in copies.items():
                index.change(length, -count * n_repeats)
            return PackingPattern(copies, 1 + n_repeats)
        length = index.longest(gap)
    for length, count in copies.items():
        index.change(length, count)
    return None
