"""Locality-sensitive hashing of unit vectors with the E8 lattice (Conway and Sloane 1982; Jégou et al. 2008)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from cohortlens.llm.batches import splitmix64

# Projected distance, per coordinate and in lattice units, between two vectors exactly at the cosine threshold.
_THRESHOLD_SPREAD = 0.19
_MAX_SCALE = 4.0
_TRIAL_PAIRS = 2000
_MIN_COLLISIONS = 200

# Inserting a vector into one hash table costs about as much as this many vector comparisons.
_COMPARISONS_PER_TABLE = 4

# Vectors and projections are quantized to these grids so that their products are exact. A vector then hashes to the
# same cells in every task, regardless of summation order.
_VECTOR_GRID, _PROJECTION_GRID = 2.0**20, 2.0**12
_POINTS_PER_BATCH = 2048


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row: all integers or all half-integers, with an even sum."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer, half_integer)


def e8_root_vectors() -> np.ndarray:
    """Return the 240 shortest vectors of E8, the offsets from a lattice point to its Voronoi neighbours."""
    axes = np.eye(8)
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


_E8_ROOTS = e8_root_vectors()


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `n_tables` random projections, each to `n_blocks` 8-dimensional points decoded to E8.

    Together, the decoded points form a vector's primary cell in that table. The vector also probes the `n_probes`
    nearest cells that differ by one root vector in one block. Two vectors collide if the primary cell of either is
    among the other's cells.
    """

    scale: float
    n_blocks: int
    n_tables: int
    n_probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        cosines: Sequence[float] = (),
    ) -> "LatticeHash":
        """Choose the block count that minimizes indexing and false-positive cost, with enough tables for `recall`.

        `recall` is the collision probability of a pair exactly at the threshold; it is higher for closer pairs.
        `cosines` holds the similarities of randomly sampled pairs, assumed to be 0 by default. Because projections are
        random, collision probability depends only on a pair's angle and is estimated from simulated projections.
        """
        scale = min(
            _THRESHOLD_SPREAD / max(math.sqrt(2 - 2 * threshold), 1e-9), _MAX_SCALE
        )
        rng = np.random.default_rng(0)

        def sample_pairs(
            cosine: np.ndarray | float, shape: tuple[int, int]
        ) -> tuple[np.ndarray, np.ndarray]:
            base, noise = rng.normal(0, scale, (2, *shape))
            return base, cosine * base + np.sqrt(1 - cosine**2) * noise

        # Pairs within twice the threshold's squared distance belong to one cluster, which finer cells cannot separate.
        unrelated_cosines = [
            max(cosine, -1) for cosine in cosines if cosine < 2 * threshold - 1
        ] or [0]
        n_trials = 50 * _TRIAL_PAIRS
        left, right = map(
            nearest_points,
            sample_pairs(np.resize(unrelated_cosines, (n_trials, 1)), (n_trials, 8)),
        )
        block_collision_rate = max((left == right).all(axis=1).mean(), 1 / n_trials)

        def evaluate_block_count(n_blocks: int) -> tuple[float, "LatticeHash"]:
            single_table = cls(scale, n_blocks, n_tables=1)
            n_collisions = n_sampled = 0
            while n_collisions < _MIN_COLLISIONS:
                left, right = map(
                    single_table._decode,
                    sample_pairs(threshold, (_TRIAL_PAIRS, 8 * n_blocks)),
                )
                n_collisions += (
                    ((left[:, :, :1] == right) | (right[:, :, :1] == left))
                    .any(axis=(1, 2))
                    .sum()
                )
                n_sampled += _TRIAL_PAIRS
            n_tables = math.ceil(
                math.log(1 - recall) / math.log(1 - min(n_collisions / n_sampled, 0.99))
            )
            n_false_positives = (
                n_vectors
                * block_collision_rate**n_blocks
                * (1 + 2 * single_table.n_probes)
            )
            return n_tables * (_COMPARISONS_PER_TABLE + n_false_positives), replace(
                single_table, n_tables=n_tables
            )

        cost, best = evaluate_block_count(2)
        while (candidate := evaluate_block_count(best.n_blocks + 1))[0] < cost:
            cost, best = candidate
        return best

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return bigint cell IDs for unit vectors, indexed by (vector, table, probe). Probe 0 is the primary cell."""
        shape = (self.n_tables * self.n_blocks * 8, vectors.shape[1])
        projection = _snap_to_grid(
            np.random.default_rng(self.seed).normal(0, self.scale, shape),
            _PROJECTION_GRID,
        )
        batch_size = max(_POINTS_PER_BATCH // (self.n_tables * self.n_blocks), 1)
        batches = (
            _snap_to_grid(vectors[start : start + batch_size], _VECTOR_GRID)
            for start in range(0, len(vectors), batch_size)
        )
        return (
            np.concatenate([self._decode(batch @ projection.T) for batch in batches])
            ^ vectors.shape[1]
        )

    def _decode(self, projected: np.ndarray) -> np.ndarray:
        """Compute cell IDs as a random linear hash of cell coordinates, so each root shifts the ID by a constant."""
        shape = (len(projected), self.n_tables, self.n_blocks)
        points = projected.reshape(-1, 8)
        nearest = nearest_points(points)
        coefficients = (
            splitmix64(np.arange(1, 1 + self.n_tables * self.n_blocks * 8))
            .view(np.int64)
            .reshape(*shape[1:], 8)
        )
        primary_ids = (
            (2 * nearest + 1).astype(np.int64).reshape(*shape, 8) * coefficients
        ).sum(axis=(2, 3))
        id_deltas = (coefficients @ (2 * _E8_ROOTS.T).astype(np.int64)).reshape(
            self.n_tables, -1
        )

        # All roots have the same norm, so the nearest neighbours lie along those best aligned with the residual.
        alignment = ((points - nearest) @ _E8_ROOTS.T).reshape(*shape[:2], -1)
        cell_ids = [primary_ids]
        for _ in range(self.n_probes):
            best = alignment.argmax(axis=2)
            np.put_along_axis(alignment, best[:, :, None], -np.inf, axis=2)
            cell_ids.append(primary_ids + id_deltas[np.arange(self.n_tables), best])
        return np.stack(cell_ids, axis=2)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        error[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded


def _snap_to_grid(values: np.ndarray, grid: float) -> np.ndarray:
    return np.rint(values * grid) / grid
