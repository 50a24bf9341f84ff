"""The bounds from `distance_bounds`, computed once per block of nearby query points.

With the quadrature nodes and the minimum and maximum distances fixed for a (block, cell) pair, each bound on the square
root is a single quartic in the squared distance. Summing over all cells gives one polynomial in the query point, like
the local expansions of the fast multipole method. Each query evaluates only that polynomial, regardless of the number
of cells. The bounds are as rigorous as the pointwise ones, but somewhat looser.
"""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np

from cohortlens.feature_space.distance_bounds import (
    ROUNDING_TOLERANCE,
    gauss_nodes,
    translate_moments,
    radau_nodes,
)
from cohortlens.spatial.boxes import PointLeaves
from cohortlens.spatial.tasks import iter_row_slices

# The fourth power of a smaller squared distance could underflow.
_MIN_SQUARED_DISTANCE = 1e-60


def block_distance_bounds(
    queries: np.ndarray,
    block_size: int,
    origins: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    moments: np.ndarray,
) -> np.ndarray:
    """Compute `total_distance_bounds` blockwise from packed moments. Rounding error can make bounds loose or NaN."""
    blocks = PointLeaves(queries, block_size).members
    centre = np.median(origins, axis=0)
    n_dims = queries.shape[1]
    bounds = np.empty((3, len(queries)))
    lows = lows - centre
    highs = highs - centre
    with np.errstate(all="ignore"):
        moments = translate_moments(moments, origins - centre)
        terms = [
            moments[:, : len(counts)] * counts
            for counts in _multinomial_coefficients(n_dims + 2)
        ]
        extent = np.maximum(origins - centre - lows, highs - origins + centre)
        max_norms = np.linalg.norm(origins - centre, axis=1) + np.linalg.norm(
            extent, axis=1
        )
        for rows in (
            blocks[batch]
            for batch in iter_row_slices(
                len(blocks), max(2 * len(origins), moments.shape[1])
            )
        ):
            offsets = np.ascontiguousarray((queries[rows] - centre).transpose(2, 0, 1))
            sq_norms = np.square(offsets).sum(axis=0)
            monomials = _monomials(
                np.stack([sq_norms, *(-2 * offsets), np.ones(rows.shape)])
            )
            weights = np.full(rows.shape[1], 1 / rows.shape[1])
            means = [
                (monomial @ weights).T @ term.T / moments[:, 0]
                for monomial, term in zip(monomials[1:], terms[1:])
            ]
            max_term = np.square(np.sqrt(sq_norms.max(axis=1))[:, None] + max_norms)
            quartics = _quartic_coefficients(
                means, *_squared_distance_range(offsets, lows, highs), max_term
            )
            bounds[:, rows] = sum(
                (coefficients @ term).swapaxes(0, 1) @ monomial.swapaxes(0, 1)
                for coefficients, monomial, term in zip(quartics, monomials, terms)
            ).swapaxes(0, 1)
    return bounds


def _multinomial_coefficients(n_variables: int) -> list[np.ndarray]:
    """Return the multinomial coefficients for degrees 0 to 4, in the same order as `_monomials`."""

    def count_permutations(factors: tuple[int, ...]) -> float:
        return math.factorial(len(factors)) / math.prod(
            map(math.factorial, Counter(factors).values())
        )

    return [
        np.array(
            [
                *map(
                    count_permutations,
                    combinations_with_replacement(range(n_variables), degree),
                )
            ]
        )
        for degree in range(5)
    ]


def _monomials(variables: np.ndarray) -> list[np.ndarray]:
    """Return the monomials of degree 0 to 4, in lexicographic order within each degree."""
    monomials = [np.ones((1, *variables.shape[1:]))]
    for degree in range(4):
        next_monomials = np.empty(
            (math.comb(len(variables) + degree, degree + 1), *variables.shape[1:])
        )
        row = 0
        for i, variable in enumerate(variables):
            n_trailing = math.comb(len(variables) - i + degree - 1, degree)
            np.multiply(
                variable,
                monomials[-1][-n_trailing:],
                out=next_monomials[row : row + n_trailing],
            )
            row += n_trailing
        monomials.append(next_monomials)
    return monomials


def _squared_distance_range(
    offsets: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distances between bounding boxes, indexed by (block, cell)."""
    min_sq_dist = max_sq_dist = 0
    for block_low, block_high, low, high in zip(
        offsets.min(axis=2), offsets.max(axis=2), lows.T.copy(), highs.T.copy()
    ):
        low_gap = block_low[:, None] - high
        high_gap = low - block_high[:, None]
        min_sq_dist += np.square(np.maximum(np.maximum(low_gap, high_gap), 0))
        max_sq_dist += np.square(np.minimum(low_gap, high_gap))
    return min_sq_dist, max_sq_dist


def _quartic_coefficients(
    means: list[np.ndarray],
    min_sq_dist: np.ndarray,
    max_sq_dist: np.ndarray,
    max_term: np.ndarray,
) -> np.ndarray:
    """Return the quartic coefficients, indexed by (power, bound, block, cell).

    `means` holds the first four raw moments of the squared distance.
    """
    mean = np.where(means[0] > _MIN_SQUARED_DISTANCE, means[0], np.nan)
    scale = 1 / mean
    t2 = means[1] * scale * scale - 1
    t3 = means[2] * scale * scale * scale - 3 * t2 - 1
    t4 = means[3] * np.square(scale * scale) - 4 * t3 - 6 * t2 - 1
    quartics = np.empty((5, 3, *mean.shape))
    _expand_polynomial(
        quartics[:, :1],
        *radau_nodes(1 - min_sq_dist * scale, t2, t3, t4),
        [np.sqrt(min_sq_dist * scale)]
    )
    _expand_polynomial(
        quartics[:, 1:], *gauss_nodes(0, t2, t3), [np.sqrt(max_sq_dist * scale), 1]
    )
    rescale_factor = np.sqrt(mean)
    magnitude = 0
    power = 1
    for coefficients in quartics:
        coefficients *= rescale_factor
        magnitude += np.abs(coefficients[:2]) * power
        rescale_factor = rescale_factor * scale
        power = power * max_term
    quartics[0, 0] -= ROUNDING_TOLERANCE * magnitude[0]
    quartics[0, 1] += ROUNDING_TOLERANCE * magnitude[1]
    return quartics


def _expand_polynomial(
    out: np.ndarray, a: np.ndarray, b: np.ndarray, distances: list
) -> None:
    """Write the polynomial coefficients of the square-root identity with nodes 1 + a and 1 + b to `out`.

    Produces one polynomial per scaled distance in `distances`, with g fixed at its value for that distance.
    """
    low_node = np.fmax(1 + a, 0.01)
    high_node = np.fmax(1 + b, 1)
    p, q = np.sqrt(low_node), np.sqrt(high_node)
    pq, p_plus_q = p * q, p + q
    slope = 0.5 / p
    cubic = 0.5 / (pq * p_plus_q * p_plus_q * p_plus_q)
    out[0], out[1], out[2], out[3] = p, slope, -slope / (p_plus_q * p_plus_q), cubic
    for leading_coefficient, s in zip(out[4], distances):
        leading_coefficient[:] = (
            -cubic * (np.square(s + p_plus_q) + pq) / np.square((s + p) * (s + q))
        )
    for start, node in zip((3, 2, 1, 0), (high_node, high_node, low_node, low_node)):
        for power in range(start, 4):
            out[power] -= node * out[power + 1]
