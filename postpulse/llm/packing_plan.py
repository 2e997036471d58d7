"""Plans the bin packing of chunks into sequences, using only the histogram of chunk lengths.

The number of distinct lengths is bounded by the sequence capacity, so the cost of planning does not depend on
the size of the corpus. Combinations that fill a sequence exactly are consumed first, as often as the counts
allow. The remaining chunks go, longest first, to the fullest sequence they fit in (best-fit decreasing).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """A sequence layout: ``pieces`` holds (chunk length, count) pairs, and ``sequences`` is how often it is used."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold ``counts[length]`` chunks of each length.

    In a small corpus, pairs and triples can use up short chunks that would be better used in other gaps. The
    remainder is therefore packed after each combination size, and the plan with the fewest sequences is returned.
    """
    pool = _ChunkPool(counts, capacity)
    exact_fits, plans = [], []
    for size in range(_MAX_COMPLEMENTS + 1):
        for length in sorted(counts, reverse=True):
            for complement in pool.complements(length, size):
                exact_fits += pool.consume(length, *complement)
        if size:
            plans.append(
                exact_fits
                + best_fit_decreasing(dict(enumerate(pool.counts.tolist())), capacity)
            )
    return min(
        reversed(plans), key=lambda plan: sum(pattern.sequences for pattern in plan)
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing all sequences of a pattern at once."""
    by_free_space: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_free_space, (length,))
            is_new = index == len(by_free_space)
            free_space, (chunks, n_sequences) = (
                (capacity, PackingPattern((), remaining))
                if is_new
                else by_free_space.pop(index)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*chunks, (length, per_sequence)), n_filled),
                ),
            )
            if n_filled < n_sequences and not is_new:
                insort(
                    by_free_space,
                    (free_space, PackingPattern(chunks, n_sequences - n_filled)),
                )
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in by_free_space]


class _ChunkPool:
    """Counts of unassigned chunks, with a hash index from a sum to the pairs of lengths that add up to it."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.array(
            [counts.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self._capacity = capacity
        self._pairs: dict[int, np.ndarray] = {}

    def complements(self, length: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``size`` lengths that fill a sequence with a chunk of ``length``, while any remain."""
        combinations = self._combinations(self._capacity - length, size)
        while (
            self.counts[length]
            and (combination := next(combinations, None)) is not None
        ):
            yield combination

    def consume(self, *lengths: int) -> list[PackingPattern]:
        """Use a combination as many times as the remaining counts allow, which may be zero."""
        required = Counter(lengths)
        n_sequences = min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in required.items()
        )
        for length, per_sequence in required.items():
            self.counts[length] -= per_sequence * n_sequences
        return (
            [PackingPattern(tuple(required.items()), n_sequences)]
            if n_sequences
            else []
        )

    def _combinations(self, total: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield lengths that sum to ``total``, most balanced first, to save short chunks for gaps nothing else fits."""
        if size == 0 and total == 0:
            yield ()
        elif size == 1 and self.counts[total]:
            yield (total,)
        elif size == 2:
            yield from (
                (total - shorter, shorter)
                for shorter in self._shorter_halves(total).tolist()
            )
        elif size == 3:
            for shortest in np.flatnonzero(self.counts[: total // 3 + 1])[
                ::-1
            ].tolist():
                for longest, middle in self._combinations(total - shortest, 2):
                    if middle < shortest or not self.counts[shortest]:
                        break
                    yield longest, middle, shortest

    def _shorter_halves(self, total: int) -> np.ndarray:
        """Return the shorter length of each available pair that sums to ``total``.

        Sums are indexed lazily. Counts only decrease, so exhausted pairs are evicted permanently.
        """
        shorter = (
            self._pairs[total] if total in self._pairs else np.arange(total // 2, 0, -1)
        )
        self._pairs[total] = shorter[
            (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        ]
        return self._pairs[total]
