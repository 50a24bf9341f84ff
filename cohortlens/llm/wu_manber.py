"""Multi-pattern byte string matching with the Wu-Manber algorithm (1994).

A window as long as the shortest pattern slides over the text. Its last block of bytes is looked up in a shift table,
which gives how far the window can advance without skipping a match. When the shift is zero, the block selects a
bucket of patterns. Benchmarks are heavily templated, so a bucket stores only the distinct pattern lengths for each
prefix. For each length whose prefix matches the window, a hash of the text selects the pattern to verify. The search
is vectorized: many windows advance together, each through its own text segment, so each step is one NumPy operation.
"""

from collections.abc import Iterator

import numpy as np
import xxhash

from cohortlens.llm.batches import lengths_to_offsets, iter_slices, concat_ranges

# Patterns are grouped at these length boundaries, so that a few short patterns don't limit every shift.
_LENGTH_GROUPS = [8, 16, 32]
_MAX_WINDOW = 255
_STRETCH_BYTES = 512
_CANDIDATES_PER_STEP = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of non-empty patterns, given as possibly overlapping spans of one byte string."""

    def __init__(self, source: bytes, starts: np.ndarray, lengths: np.ndarray):
        self._source = source
        self._starts = starts
        self._stops = starts + lengths
        group_ids = np.searchsorted(_LENGTH_GROUPS, lengths, "right")
        group_masks = (group_ids == group_id for group_id in np.unique(group_ids))
        self._tables = [
            _Tables(_uint64_windows(source), starts[mask], lengths[mask])
            for mask in group_masks
        ]
        hashes = _span_hashes(source, starts, lengths)
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]

    def find(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (positions, pattern ids) for all matches, including overlapping ones."""
        windows = _uint64_windows(text)
        source = self._source
        for tables in self._tables:
            for positions, lengths in tables.candidates(windows):
                hit_idx, hash_idx = _find_equal_pairs(
                    self._hashes, _span_hashes(text, positions, lengths)
                )
                positions = positions[hit_idx]
                pattern_ids = self._by_hash[hash_idx]
                bounds = [
                    positions,
                    positions + lengths[hit_idx],
                    self._starts[pattern_ids],
                    self._stops[pattern_ids],
                ]
                is_match = np.array(
                    [
                        text[a:b] == source[c:d]
                        for a, b, c, d in np.column_stack(bounds).tolist()
                    ],
                    bool,
                )
                yield positions[is_match], pattern_ids[is_match]


class _Tables:
    """The shift table, suffix buckets and prefixes for the first `window` bytes of a group of patterns."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.window = min(int(lengths.min()), _MAX_WINDOW)
        block_size = min(8, (self.window + 1) // 2)
        self.block_mask = np.uint64(2 ** (8 * block_size) - 1)
        self.last_block = self.window - block_size
        self.hash_bits = min(max((len(starts) * self.window * 4).bit_length(), 10), 25)

        self.shift = np.full(2**self.hash_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shift[self._hash(source[starts + offset])] = self.last_block - offset

        prefixes = (source[starts] & self.block_mask).view(np.int64)
        entries = np.array(
            [self._hash(source[starts + self.last_block]), prefixes, lengths]
        )
        entries = entries[:, np.lexsort(entries[::-1])]
        self.suffixes, self.prefixes, self.lengths = entries.compress(
            np.diff(entries, prepend=-1).any(axis=0), axis=1
        )

    def candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, pattern lengths) for candidate matches."""
        positions = self._stops(text)
        suffixes = self._hash(text[positions + self.last_block])
        offsets = np.searchsorted(self.suffixes, suffixes)
        sizes = np.searchsorted(self.suffixes, suffixes, "right") - offsets
        for batch in iter_slices(lengths_to_offsets(sizes), _CANDIDATES_PER_STEP):
            starts = np.repeat(positions[batch], sizes[batch])
            entries = concat_ranges(offsets[batch], sizes[batch])
            is_candidate = (text[starts] & self.block_mask).view(
                np.int64
            ) == self.prefixes[entries]
            is_candidate &= starts + self.lengths[entries] <= len(text)
            yield starts[is_candidate], self.lengths[entries[is_candidate]]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the window positions where the shift is zero."""
        n_positions = len(text) - self.window + 1
        positions = np.arange(0, n_positions, _STRETCH_BYTES)
        segment_ends = np.minimum(positions + _STRETCH_BYTES, n_positions)
        zero_shift_positions = [positions[:0]]
        while len(positions):
            shifts = self.shift[self._hash(text[positions + self.last_block])]
            zero_shift_positions.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < segment_ends
            positions = positions[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(zero_shift_positions)

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        return (
            (windows & self.block_mask) * _HASH_MULTIPLIER
            >> np.uint64(64 - self.hash_bits)
        ).view(np.int64)


def _span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    spans = (
        data[start:stop]
        for start, stop in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))


def _find_equal_pairs(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `queries` and `sorted_values` of all pairs of equal values."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    return np.repeat(np.arange(len(queries)), counts), concat_ranges(starts, counts)


def _uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
