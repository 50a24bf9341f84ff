"""Rigorous bounds on the mean distance from a query point to a cell of points, using only the cell's moments.

The squared distance u to a point is linear in z = (1, e, |e|^2), where e is the point's offset from the cell's origin.
The moments of z up to fourth order therefore give those of u exactly, for any query point.

Let H be the cubic Hermite interpolant of the square root at u = p^2 and u = q^2. Then this identity holds:

    sqrt(u) = H(u) - (u - p^2)^2 (u - q^2)^2 g(sqrt(u)) / (2 p q (p + q)^3),
    g(s) = ((s + p + q)^2 + p q) / ((s + p) (s + q))^2.

The means of both polynomials are known and g is decreasing, so the minimum and maximum distances to the cell's bounding
box give lower and upper bounds on the mean distance. This holds for any p and q; quadrature nodes make the bounds
tight. The gap shrinks with the fifth power of the cell's width, so a few hundred cells are enough in six dimensions.
"""

import numpy as np

from cohortlens.spatial.tasks import iter_row_slices

# Tolerance for rounding error in the moments, relative to the largest terms that cancel in them.
ROUNDING_TOLERANCE = 1e-10

_PRODUCTS_PER_BATCH = 2**16
_POINTS_PER_BATCH = 1024


def n_products(n_dims: int) -> int:
    """Return the number of distinct pairwise products of entries of z, the order of a cell's square moment matrix."""
    return (n_dims + 2) * (n_dims + 3) // 2


def moments_of(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sums of all products of four entries of z. These are additive across sets of points."""
    products = _pairwise_products(
        np.vstack([np.ones(len(offsets)), offsets.T, np.square(offsets).sum(axis=1)])
    )
    return (products * weights) @ products.T


def pack_moments(moments: np.ndarray, n_dims: int) -> np.ndarray:
    """Pack each cell's moments into one deduplicated row, ordered lexicographically by their four indices into z."""
    return moments.reshape(len(moments), -1).take(_packing_indices(n_dims)[0], axis=1)


def unpack_moments(moments: np.ndarray, n_dims: int) -> np.ndarray:
    """Restore the square moment matrices. This is the inverse of `pack_moments`."""
    return moments.take(_packing_indices(n_dims)[1], axis=1)


def translate_moments(moments: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Translate each cell's packed moments to the common reference point that `origins` are relative to."""
    n_dims = origins.shape[1]
    transform = np.tile(np.eye(n_dims + 2), (len(origins), 1, 1))
    transform[:, 1:-1, 0], transform[:, -1, 0], transform[:, -1, 1:-1] = (
        origins,
        np.square(origins).sum(axis=1),
        2 * origins,
    )
    i, j = np.triu_indices(n_dims + 2)
    a, b = transform[:, i], transform[:, j]
    products = a.take(i, axis=2) * b.take(j, axis=2) + (i != j) * a.take(
        j, axis=2
    ) * b.take(i, axis=2)
    return pack_moments(
        products @ unpack_moments(moments, n_dims) @ products.swapaxes(1, 2), n_dims
    )


def total_distance_bounds(
    queries: np.ndarray,
    origins: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    moments: np.ndarray,
) -> np.ndarray:
    """Return a lower bound, upper bound and estimate of each query's weighted sum of distances to the cells' points."""
    bounds, moments = np.zeros((3, len(queries))), moments.reshape(
        len(moments), n_products(queries.shape[1]), -1
    )
    n_pairs = max(_PRODUCTS_PER_BATCH // moments.shape[1], 256)
    weights = moments[:, 0, 0]
    batch_size = max(n_pairs // len(queries), 1)
    for cells in (
        slice(cell_start, cell_start + batch_size)
        for cell_start in range(0, len(moments), batch_size)
    ):
        origin, low, high = (
            coords[cells].T[:, :, None] for coords in (origins, lows, highs)
        )
        means = moments[cells] / weights[cells, None, None]
        for rows in (
            slice(start, start + n_pairs) for start in range(0, len(queries), n_pairs)
        ):
            offsets = np.subtract(queries[rows].T[:, None], origin, order="C")
            bounds[:, rows] += weights[cells] @ np.array(
                _mean_distance_bounds(offsets, low - origin, high - origin, means)
            )
    return bounds


def total_distances(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each query's weighted sum of distances to `points` directly, accurate to about twelve digits."""
    origin = np.median(points, axis=0)
    query_offsets = queries - origin
    point_offsets = points - origin
    sq_norms = np.square(query_offsets).sum(axis=1)
    left = np.column_stack([-2 * query_offsets, sq_norms, np.ones(len(query_offsets))])
    right = np.vstack(
        [
            point_offsets.T,
            np.ones(len(point_offsets)),
            np.square(point_offsets).sum(axis=1),
        ]
    )
    totals = np.zeros(len(queries))
    for point_batch in (
        slice(start, start + _POINTS_PER_BATCH)
        for start in range(0, len(points), _POINTS_PER_BATCH)
    ):
        columns = np.ascontiguousarray(right[:, point_batch])
        for query_batch in iter_row_slices(len(queries), columns.shape[1] // 2):
            sq_dists = left[query_batch] @ columns
            # The matrix product loses precision for distances that are small relative to the norms, so recompute those.
            if len(
                close_pairs := np.flatnonzero(
                    sq_dists <= 1e-4 * sq_norms[query_batch, None]
                )
            ):
                row, col = divmod(close_pairs, columns.shape[1])
                sq_dists[row, col] = np.square(
                    queries[query_batch][row] - points[point_batch][col]
                ).sum(axis=1)
            totals[query_batch] += (
                np.sqrt(sq_dists, out=sq_dists) @ weights[point_batch]
            )
    return totals


def _packing_indices(n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct moment's first flat index in the square matrix, and each matrix entry's packed index."""
    i, j = np.triu_indices(n_dims + 2)
    factors = np.sort(np.broadcast_arrays(i[:, None], j[:, None], i, j), axis=0)
    codes = np.ravel_multi_index(tuple(factors), [n_dims + 2] * 4)
    _, pack_indices, unpack_indices = np.unique(
        codes, return_index=True, return_inverse=True
    )
    return pack_indices, unpack_indices.reshape(codes.shape)


def _pairwise_products(z: np.ndarray, off_diagonal: float = 1) -> np.ndarray:
    """Return z[i] * z[j] for i <= j, ordered by i and then j, scaled by `off_diagonal` where i < j."""
    products = np.empty((len(z) * (len(z) + 1) // 2, *z.shape[1:]))
    scaled = off_diagonal * z
    row = 0
    for i, z_i in enumerate(z):
        np.square(z_i, out=products[row])
        np.multiply(z_i, scaled[i + 1 :], out=products[row + 1 : row + len(z) - i])
        row += len(z) - i
    return products


def _mean_distance_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a lower bound, upper bound and estimate of the mean distance for each (cell, query) pair.

    `queries` is indexed by (axis, cell, query). Queries and bounding box corners are relative to the cell origins.
    """
    n_terms = len(queries) + 2
    sq_norms = _dot_products(queries, queries)
    min_dist = _lengths(np.minimum(np.maximum(queries, low), high) - queries)
    max_dist = _lengths(np.maximum(queries - low, high - queries))
    centre = moments[:, 0, 1 : n_terms - 1].T[:, :, None]
    excess = moments[:, 0, n_terms - 1, None] - 2 * _dot_products(centre, queries)
    max_term = np.square(np.sqrt(sq_norms) + _lengths(np.maximum(-low, high)))
    mean_square = sq_norms + excess

    # Jensen's inequality gives coarse bounds that still hold when rounding error makes the higher moments unreliable.
    lower_bound = np.maximum(
        min_dist, _lengths(queries - centre) - ROUNDING_TOLERANCE * np.sqrt(max_term)
    )
    upper_bound = np.minimum(
        max_dist, np.sqrt(mean_square + ROUNDING_TOLERANCE * max_term)
    )

    with np.errstate(all="ignore"):
        # From here on u is normalised by its mean, and t = u - 1 is the dot product of `linear_form` with z.
        linear_form = (
            np.stack([-excess, *(-2 * queries), np.ones(excess.shape)]) / mean_square
        )
        squared_form = _pairwise_products(linear_form, off_diagonal=2)
        weighted = (moments @ squared_form.swapaxes(0, 1)).swapaxes(0, 1)
        t2 = weighted[0]
        t3 = _dot_products(linear_form, weighted[:n_terms])
        t4 = _dot_products(squared_form, weighted)
        rms = np.sqrt(mean_square)
        margin = ROUNDING_TOLERANCE * np.square(np.square(1 + max_term / mean_square))
        (lower,) = _expansion_mean(
            *radau_nodes(1 - np.square(min_dist / rms), t2, t3, t4),
            t2,
            t3,
            t4,
            [min_dist / rms],
        )
        upper, estimate = _expansion_mean(
            *gauss_nodes(0, t2, t3), t2, t3, t4, [max_dist / rms, 1]
        )
        lower_bound, upper_bound = np.fmax(
            lower_bound, rms * (lower - margin)
        ), np.fmin(upper_bound, rms * (upper + margin))
        return (
            lower_bound,
            upper_bound,
            np.fmin(np.fmax(rms * estimate, lower_bound), upper_bound),
        )


def gauss_nodes(
    mean: np.ndarray | float, variance: np.ndarray, third_moment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two Gauss nodes in t for these central moments, clipped to keep the expansion well conditioned."""
    skew_shift = third_moment / (2 * variance)
    half_gap = np.sqrt(skew_shift * skew_shift + variance)
    return (mean + skew_shift - half_gap).clip(-0.99, 100), (
        mean + skew_shift + half_gap
    ).clip(0, 100)


def radau_nodes(
    endpoint_gap: np.ndarray, t2: np.ndarray, t3: np.ndarray, t4: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Radau nodes, which are optimal for the lower bound.

    These are the Gauss nodes with t weighted by its distance from its minimum, `-endpoint_gap`.
    """
    mean = t2 / endpoint_gap
    second_moment = t2 + t3 / endpoint_gap
    third_moment = t3 + t4 / endpoint_gap
    variance = second_moment - mean * mean
    return gauss_nodes(
        mean, variance, third_moment - mean * (3 * variance + mean * mean)
    )


def _expansion_mean(
    a: np.ndarray,
    b: np.ndarray,
    t2: np.ndarray,
    t3: np.ndarray,
    t4: np.ndarray,
    distances: list,
) -> list:
    """Compute the mean of the square-root identity with nodes t = a and t = b.

    Returns one result per scaled distance in `distances`, with g fixed at its value for that distance.
    """
    p, q = np.sqrt(1 + a), np.sqrt(1 + b)
    pq = p * q
    p_plus_q = p + q
    ab = a * b
    a_plus_b = a + b
    cubic = 1 / (2 * pq * p_plus_q * p_plus_q * p_plus_q)
    hermite_mean = (
        p
        - (a + (t2 + a * a) / (p_plus_q * p_plus_q)) / (2 * p)
        + cubic * (t3 - (a + a_plus_b) * t2 - a * ab)
    )
    remainder = cubic * (
        t4 - 2 * a_plus_b * t3 + (a_plus_b * a_plus_b + 2 * ab) * t2 + ab * ab
    )
    return [
        hermite_mean
        - remainder * (np.square(s + p_plus_q) + pq) / np.square((s + p) * (s + q))
        for s in distances
    ]


def _dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", a, b)


def _lengths(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot_products(offsets, offsets))
