"""A bidirectional FM-index (Lam et al. 2009) over a sequence of word ids, for patterns of bounded length."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortlens.llm.batches import lengths_to_offsets, concat_ranges

# Patterns never span this symbol. The sequence is treated as cyclic, so it must begin or end with a separator.
SEPARATOR = 0

_LOW_32_BITS_MASK = 2**32 - 1


class Intervals(NamedTuple):
    """Suffix array intervals, one per pattern: `size` rows from `low` in the index and `mirror_low` in its reverse."""

    low: np.ndarray
    mirror_low: np.ndarray
    size: np.ndarray

    def mirrored(self) -> Intervals:
        """Return the intervals of the reversed patterns in the index of the reversed sequence."""
        return Intervals(self.mirror_low, self.low, self.size)


class Extensions(NamedTuple):
    """One-symbol extensions: the parent `pattern` index, the added `symbol` and the resulting interval (`longer`)."""

    pattern: np.ndarray
    symbol: np.ndarray
    longer: Intervals


@dataclass(frozen=True)
class BidirectionalIndex:
    """The Burrows-Wheeler transforms of a sequence and of its reverse."""

    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> BidirectionalIndex:
        """Build an index for patterns of up to `depth` symbols. Symbol ids must be contiguous from 0."""
        return cls(
            _burrows_wheeler_transform(symbols, depth),
            _burrows_wheeler_transform(symbols[::-1], depth),
        )

    def symbols(self) -> Intervals:
        """Return the intervals of all single-symbol patterns except the separator, in symbol order."""
        counts = np.bincount(self.forward)
        low = lengths_to_offsets(counts)[1:-1]
        return Intervals(low, low, counts[1:])

    def extend_left(self, patterns: Intervals) -> Extensions:
        """Extend each pattern with every symbol that precedes it in the sequence."""
        return _extend_backward(self.forward, patterns)

    def extend_right(self, patterns: Intervals) -> Extensions:
        """Extend each pattern with every symbol that follows it in the sequence."""
        extensions = _extend_backward(self.backward, patterns.mirrored())
        return extensions._replace(longer=extensions.longer.mirrored())


def _burrows_wheeler_transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the symbol preceding each rotation, sorting rotations by prefix doubling to at least `depth` symbols."""
    rank, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = rank << 32 | np.roll(rank, -prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return symbols[order - 1]
        rank[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


def _extend_backward(last_column: np.ndarray, patterns: Intervals) -> Extensions:
    """Run one backward-search step for all symbols at once.

    The last-to-first (LF) mapping maps a pattern's rows that share a preceding symbol to consecutive rows.
    In the reverse index, the extensions partition the parent pattern's interval in symbol order.
    """
    all_rows = np.arange(len(last_column))
    by_symbol = np.sort(last_column.astype(np.int64) << 32 | all_rows)
    last_to_first = np.empty(len(all_rows), np.int32)
    last_to_first[by_symbol & _LOW_32_BITS_MASK] = all_rows

    pattern_keys = np.repeat(np.arange(len(patterns.size)) << 32, patterns.size)
    rows = (
        np.sort(
            pattern_keys | last_to_first[concat_ranges(patterns.low, patterns.size)]
        )
        & _LOW_32_BITS_MASK
    )
    extension_keys = pattern_keys | by_symbol[rows] >> 32
    starts = np.flatnonzero(np.diff(extension_keys, prepend=-1))
    size = np.diff(starts, append=len(rows))
    is_word = extension_keys[starts] & _LOW_32_BITS_MASK != SEPARATOR
    starts, parents = starts[is_word], extension_keys[starts[is_word]] >> 32
    mirror_low = (
        starts + (patterns.mirror_low - lengths_to_offsets(patterns.size)[:-1])[parents]
    )
    return Extensions(
        parents,
        extension_keys[starts] & _LOW_32_BITS_MASK,
        Intervals(rows[starts], mirror_low, size[is_word]),
    )
