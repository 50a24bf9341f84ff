"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

import re
from dataclasses import dataclass

import numpy as np

from cohortlens.llm.batches import concat_ranges

SPACE_MARK = "▁".encode()
REPLACEMENT = "�".encode()

# Matches the surrogates that the "surrogateescape" error handler produces for malformed bytes.
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

_SPACE = ord(" ")


class CharacterMap:
    """Compiled rewrite rules: a double-array trie of source patterns, followed by their NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # A trie unit holds either a value, marked by its top bit, or a label, a leaf flag and a child offset.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._has_leaf = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self.results = np.frombuffer(
            compiled[4 + trie_bytes :] + REPLACEMENT + b"\0", np.uint8
        )
        self._result_ends = np.flatnonzero(self.results == 0)

    def rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the rewritten bytes, the source offset of each, and the offset of the first deletion.

        Rules are applied from left to right, using the longest match. Unmatched characters are left unchanged, and
        malformed bytes become U+FFFD.
        """
        data = np.frombuffer(text, np.uint8)
        malformed = _find_malformed_bytes(text)
        is_char_start = data & 0xC0 != 0x80
        is_char_start[malformed] = True
        source_offsets = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if not len(self._label) and not len(malformed):
            return data, source_offsets, len(text)

        match_lengths, result_offsets = np.zeros((2, len(data)), np.int64)
        match_lengths[malformed], result_offsets[malformed] = (
            1,
            len(self.results) - len(REPLACEMENT) - 1,
        )
        self._match_longest(
            data, np.flatnonzero(is_char_start), match_lengths, result_offsets
        )
        starts = _select_leftmost_matches(match_lengths)
        matched_indices = concat_ranges(starts, match_lengths[starts])
        out_lengths = np.ones(len(data), np.int64)
        out_lengths[matched_indices] = 0
        out_lengths[starts] = (
            self._result_ends[
                np.searchsorted(self._result_ends, result_offsets[starts])
            ]
            - result_offsets[starts]
        )
        rewritten = np.repeat(data, out_lengths)
        rewritten[
            concat_ranges(
                (np.cumsum(out_lengths) - out_lengths)[starts], out_lengths[starts]
            )
        ] = self.results[concat_ranges(result_offsets[starts], out_lengths[starts])]
        return (
            rewritten,
            np.repeat(source_offsets, out_lengths),
            int(starts[out_lengths[starts] == 0].min(initial=len(text))),
        )

    def _match_longest(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        match_lengths: np.ndarray,
        result_offsets: np.ndarray,
    ) -> None:
        """Traverse the trie from all `starts` at once, storing each longest match's length and result offset in place."""
        if not len(self._label):
            return
        node = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            unit = node ^ byte
            has_transition = self._label[unit] == byte
            starts = starts[has_transition]
            unit = unit[has_transition]
            node = self._children[unit]
            has_leaf = self._has_leaf[unit]
            depth = depth + 1
            match_lengths[starts[has_leaf]], result_offsets[starts[has_leaf]] = (
                depth,
                self._value[node[has_leaf]],
            )
            in_bounds = starts + depth < len(data)
            starts, node = starts[in_bounds], node[in_bounds]


@dataclass(frozen=True)
class Normalizer:
    """Applies a character map and a model's whitespace rules."""

    rules: CharacterMap
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes, with space marks as plain spaces, and their source offsets plus an end offset.

        Deleted source bytes are therefore attributed to the preceding output.
        """
        data, source_offsets, first_deleted = self.rules.rewrite(text)
        if self.remove_extra_spaces:
            keep_mask = ~_find_redundant_spaces(data, source_offsets)
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if SPACE_MARK in (raw := data.tobytes()):
            continuation_indices = [
                match.start() + offset
                for match in re.finditer(SPACE_MARK, raw)
                for offset in (1, 2)
            ]
            data = np.frombuffer(raw.replace(SPACE_MARK, b" "), np.uint8)
            source_offsets = np.delete(source_offsets, continuation_indices)
        source_offsets = np.append(source_offsets, np.int32(len(text)))
        if self.add_dummy_prefix and text:
            data = np.append(np.uint8(_SPACE), data)
            source_offsets = np.append(
                np.minimum(source_offsets[0], first_deleted), source_offsets
            )
        if self.remove_extra_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            source_offsets = source_offsets[: length + 1]
        return data, source_offsets


def _find_malformed_bytes(text: bytes) -> np.ndarray:
    try:
        text.decode()
    except UnicodeDecodeError:
        sanitized = ESCAPED_BYTE.sub(
            " ", text.decode(errors="surrogateescape")
        ).encode()
        return np.flatnonzero(
            np.frombuffer(sanitized, np.uint8) != np.frombuffer(text, np.uint8)
        )
    return np.empty(0, np.int64)


def _select_leftmost_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts = np.flatnonzero(match_lengths)
    selected = []
    previous_end = 0
    for start, length in zip(starts.tolist(), match_lengths[starts].tolist()):
        if start >= previous_end:
            selected.append(start)
            previous_end = start + length
    return np.array(selected, np.int64)


def _find_redundant_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Flag standalone spaces and a replacement's leading spaces when they start the text or follow another space."""
    last_non_space = np.maximum.accumulate(
        np.where(data != _SPACE, np.arange(len(data)), -2)
    )
    return last_non_space < np.searchsorted(source_offsets, source_offsets) - 1
