"""Binary word codes that let a bounded-size network encode and predict any vocabulary (based on Oda et al. 2017)."""

from functools import cached_property

import numpy as np

from cohortlens.llm.batches import lengths_to_offsets

# Number of high-order bits whose branch probabilities are cached in a lookup table.
TABLED_BITS = 14


class WordCodes:
    """A binary tree over zero-based word ids, where the bits of an id give the path from the root to its leaf.

    Probability masses are run-length encoded over consecutive ids, so nothing is stored per word.
    """

    def __init__(self, run_masses: np.ndarray, run_lengths: np.ndarray):
        self._bounds = lengths_to_offsets(run_lengths).astype(float)
        self._mass_before = np.append(0, np.cumsum(run_masses * run_lengths))
        self.n_bits = max(int(self._bounds[-1]) - 1, 0).bit_length()
        self._n_low_bits = max(self.n_bits - TABLED_BITS, 0)

    def signs(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the bits of each word id as -1 or 1, least significant first."""
        id_bytes = word_ids.astype("<u8").view(np.uint8).reshape(-1, 8)
        return (
            np.unpackbits(id_bytes, axis=1, count=self.n_bits, bitorder="little")
            * np.float32(2)
            - 1
        )

    def branch_shares(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each bit of each word id, given all higher-order bits."""
        n_low_bits = self._n_low_bits
        probs = np.full((len(word_ids), self.n_bits), 0.5, np.float32)
        probs[:, n_low_bits:] = self._upper_shares[word_ids >> n_low_bits]
        # Low-order bits aren't in the lookup table. Their probability is 0.5 in blocks where all words have equal mass.
        nonuniform = np.flatnonzero(self._holds_several_runs[word_ids >> n_low_bits])
        probs[nonuniform, :n_low_bits] = self._shares(
            word_ids[nonuniform], range(n_low_bits + 1)
        )
        return probs

    @cached_property
    def _upper_shares(self) -> np.ndarray:
        return self._shares(
            self._block_starts, range(self._n_low_bits, self.n_bits + 1)
        ).astype(np.float32, order="C")

    @cached_property
    def _holds_several_runs(self) -> np.ndarray:
        first_ids = self._block_starts
        last_ids = self._block_starts + 2**self._n_low_bits - 1
        return np.searchsorted(self._bounds, first_ids, "right") != np.searchsorted(
            self._bounds, last_ids, "right"
        )

    @property
    def _block_starts(self) -> np.ndarray:
        return np.arange(0, int(self._bounds[-1]), 2**self._n_low_bits)

    def _shares(self, word_ids: np.ndarray, levels: range) -> np.ndarray:
        sizes = 1 << np.array(levels)[:, None]
        starts = word_ids & -sizes
        start_mass, end_mass = (
            np.interp(edges, self._bounds, self._mass_before)
            for edges in (starts, starts + sizes)
        )
        subtree_masses = end_mass - start_mass
        return (subtree_masses[:-1] / subtree_masses[1:]).T


NO_CODES = WordCodes(np.zeros(0), np.zeros(0, np.int64))
