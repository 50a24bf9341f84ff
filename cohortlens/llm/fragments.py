"""Fragment-level text encoding with a cache, so that each common word is tokenized only once."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    iter_slices,
    unpack_binary,
)

# Memory limit for cached fragments and their token ids. Fragments that don't fit are encoded once per batch.
REMEMBERED_BYTES = 32 * 2**20

_BYTES_PER_CALL = 2**16

# Returns the flattened token ids of all fragments and each fragment's offset into them.
BatchEncodeFn = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class FragmentEncoder:
    """Encodes texts by concatenating the token ids of their fragments. No token may span a fragment boundary."""

    def __init__(self, batch_encode: BatchEncodeFn):
        self._encode_all = batch_encode
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the texts in `data` and each text's offset into them.

        `split_after` indicates, for every byte except the last, whether a fragment may end at that byte.
        """
        # The previous call's tables had different sizes, so their memory would not be reused.
        pa.default_memory_pool().release_unused()
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pack_binary(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = unpack_binary(
            self._packed_ids(fragments.dictionary).take(fragments.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, fragments: pa.Array) -> pa.Array:
        """Return each distinct fragment's token ids as packed int32 bytes, encoding only the cache misses."""
        positions = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        hits = np.flatnonzero(positions >= 0)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        uncached = fragments.take(misses)
        batches = (
            uncached[rows].to_numpy(zero_copy_only=False).tolist()
            for rows in iter_slices(unpack_binary(uncached)[1], _BYTES_PER_CALL)
        )
        encoded = (
            pack_binary(ids, 4 * offsets)
            for ids, offsets in map(self._encode_all, batches)
        )
        all_ids = pa.concat_arrays([self._known_ids, *encoded])
        if self._known.nbytes + uncached.nbytes + all_ids.nbytes <= REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                all_ids,
            )
        return all_ids.take(cache_indices)


def flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into the (ids, offsets) format that a `BatchEncodeFn` returns."""
    return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
        list(map(len, id_lists))
    )
