"""Suffix array construction and search using prefix doubling (based on Manber and Myers, 1993).

Negative symbols are end-of-text sentinels and never match, even each other. Every sequence must end with one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from namesieve.llm.arrays import Ranges, is_run_start


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of non-negative symbols, sorted by their suffixes up to the next sentinel."""
    *_, ranks = _prefix_ranks(symbols)
    (positions,) = np.nonzero(symbols >= 0)
    suffix_array = np.empty_like(positions)
    suffix_array[ranks[positions]] = positions
    return suffix_array


def batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search all ranges at once for the first position where ``predicate(range_indices, positions)`` is true."""
    low, high, active = low.copy(), high.copy(), np.arange(len(low))
    while len(active := active[low[active] < high[active]]):
        middle = (low[active] + high[active]) // 2
        is_satisfied = predicate(active, middle)
        low[active[~is_satisfied]] = middle[~is_satisfied] + 1
        high[active[is_satisfied]] = middle[is_satisfied]
    return low


@dataclass(frozen=True)
class MatchExtender:
    """Extends seed matches between a query and a reference sequence in a logarithmic number of steps.

    Only symbols inside matches are ranked: ``levels[k]`` ranks each suffix by its first 2^k symbols.
    ``asked`` (query) and ``held`` (reference) are suffix positions in those arrays; ``held`` is in suffix order.
    """

    levels: list[np.ndarray]
    asked: np.ndarray
    held: np.ndarray
    held_starts: np.ndarray

    @classmethod
    def of(
        cls,
        query: np.ndarray,
        query_starts: np.ndarray,
        reference: np.ndarray,
        reference_starts: np.ndarray,
        seed_length: int,
    ) -> MatchExtender:
        """Build from two sequences and all positions in each where a shared ``seed_length``-symbol substring starts."""
        symbols = np.concatenate((query, reference))
        starts = np.concatenate((query_starts, len(query) + reference_starts))
        is_matched = Ranges(np.zeros_like(starts), starts, starts + seed_length).mask(
            len(symbols)
        )
        (positions,) = np.nonzero(is_matched | np.roll(is_matched, 1))
        levels = [
            ranks.astype(np.int32)
            for ranks in _prefix_ranks(
                np.where(is_matched[positions], symbols[positions], -1)
            )
        ]
        query_suffixes, reference_suffixes = np.split(
            np.searchsorted(positions, starts), [len(query_starts)]
        )
        order = np.argsort(levels[-1][reference_suffixes])
        return cls(
            levels, query_suffixes, reference_suffixes[order], reference_starts[order]
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The longest match length of each query suffix, found among its reference neighbours in suffix order."""
        predecessors, successors = (
            self.held.take(self._slots + step, mode="clip") for step in (-1, 0)
        )
        return np.maximum(
            self._common(self.asked, predecessors), self._common(self.asked, successors)
        )

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``held_starts`` containing each query suffix's longest matches."""

        def is_longest_match(
            query_indices: np.ndarray, reference_indices: np.ndarray
        ) -> np.ndarray:
            return (
                self._common(self.asked[query_indices], self.held[reference_indices])
                >= self.lengths[query_indices]
            )

        low = np.zeros_like(self._slots)
        high = np.full_like(self._slots, len(self.held))
        return batch_binary_search(
            low, self._slots, is_longest_match
        ), batch_binary_search(
            self._slots, high, lambda *args: ~is_longest_match(*args)
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.searchsorted(self.levels[-1][self.held], self.levels[-1][self.asked])

    def _common(
        self, query_suffixes: np.ndarray, reference_suffixes: np.ndarray
    ) -> np.ndarray:
        lcp_lengths = np.zeros(len(query_suffixes), np.int64)
        for level, ranks in reversed(list(enumerate(self.levels))):
            lcp_lengths += 2**level * (
                ranks[query_suffixes + lcp_lengths]
                == ranks[reference_suffixes + lcp_lengths]
            )
        return lcp_lengths


def _prefix_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rank of every suffix by its first 1, 2, 4, ... symbols until no ties remain.

    Each round updates the same array in place and re-sorts only the groups that are still tied.
    """
    ranks = np.arange(-len(symbols), 0)
    (positions,) = np.nonzero(symbols >= 0)
    slots = np.arange(len(positions))
    keys = symbols[positions]
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        positions = positions[order]
        is_group_start = is_run_start(keys[order])
        ranks[positions] = np.maximum.accumulate(slots * is_group_start)
        yield ranks
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        if not is_tied.any():
            return
        slots = slots[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * (2 * len(symbols)) + ranks[positions + prefix_length]
        prefix_length = 2 * prefix_length
