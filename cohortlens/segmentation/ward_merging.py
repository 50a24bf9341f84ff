"""Ward merging of reciprocal nearest neighbours within a single tile."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortlens.spatial.tasks import to_numpy_arrays, iter_row_slices

MERGE_RESULT_SCHEMA = """left_id bigint, left_size bigint, size bigint, height double, centre_x double, centre_y double,
                   root bigint, leaf_offset bigint"""

SafeHeightFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Below this many queries, a brute-force search is faster than sorting the clusters into spatial blocks.
_BRUTE_FORCE_MAX_QUERIES = 16


def merge_reciprocal_neighbours(
    clusters: pa.Table, is_halo: np.ndarray, safe_height_fn: SafeHeightFn
) -> pa.Table:
    """Merge reciprocal nearest neighbours until no safe merge remains. `clusters` must be sorted by id.

    Halo clusters, replicated from other tiles, can be nearest neighbours but are never merged.
    `safe_height_fn(x, y, size)` gives a lower bound on the merge height with any cluster not in `clusters`.

    Returns one `MERGE_RESULT_SCHEMA` row per cluster. A merged cluster gets the id of the cluster it was merged into,
    both sizes at that time and the merge height. A remaining cluster gets its final size and centroid and the Ward
    distance to its nearest neighbour. Every row also has its root cluster and its offset in that root's leaf order.
    """
    (ids,) = to_numpy_arrays(clusters, "id")
    x, y, size = (
        values.astype(float) for values in to_numpy_arrays(clusters, "x", "y", "weight")
    )
    index = np.arange(len(ids))
    parent, neighbour = index.copy(), index.copy()
    height = np.full(len(ids), np.inf)
    left_size = np.zeros(len(ids), dtype=np.int64)

    active, queries = index, index[~is_halo]
    while len(active) > 1 and len(queries):
        neighbour[queries], height[queries] = _find_nearest_clusters(
            queries, active, x, y, size
        )
        left = active[
            (neighbour[neighbour[active]] == active) & (active < neighbour[active])
        ]
        pairs = np.array([left, neighbour[left]])
        left, right = pairs[
            :,
            (height[left] < safe_height_fn(x[pairs], y[pairs], size[pairs])).all(
                axis=0
            ),
        ]
        if not len(left):
            # Rounding error can leave a cached neighbour that is not quite the nearest, so recompute them all once.
            local_clusters = active[~is_halo[active]]
            queries = (
                local_clusters
                if len(queries) < len(local_clusters)
                else local_clusters[:0]
            )
            continue
        parent[right], left_size[right] = left, size[left]
        size[left] += size[right]
        x[left] += (x[right] - x[left]) * (size[right] / size[left])
        y[left] += (y[right] - y[left]) * (size[right] / size[left])
        is_merged = np.zeros(len(ids), dtype=bool)
        is_merged[left] = is_merged[right] = True
        active = active[parent[active] == active]
        # A merge never creates a nearer neighbour, so only re-query clusters whose neighbour was merged.
        queries = active[is_merged[neighbour[active]]]

    root, leaf_offset = parent, left_size
    while (root[root] != root).any():
        root, leaf_offset = root[root], leaf_offset + leaf_offset[root]
    return pa.table(
        {
            "left_id": pa.array(ids[parent], mask=parent == index),
            "left_size": left_size,
            "size": size.astype(np.int64),
            "height": height,
            "centre_x": x,
            "centre_y": y,
            "root": ids[root],
            "leaf_offset": leaf_offset,
        }
    )


def _find_nearest_clusters(
    queries: np.ndarray,
    active: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    size: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query cluster's exact nearest neighbour and merge height, breaking ties by lowest index.

    A block is pruned if the lower bound from its bounding box and minimum cluster size exceeds the lowest cost in the
    nearest block.
    """
    blocks = (
        _build_spatial_blocks(active, x, y)
        if len(queries) >= _BRUTE_FORCE_MAX_QUERIES
        else active[None, :]
    )
    block_x = x[blocks]
    block_y = y[blocks]
    block_size = size[blocks]
    x_min = block_x.min(axis=1)
    x_max = block_x.max(axis=1)
    y_min = block_y.min(axis=1)
    y_max = block_y.max(axis=1)
    min_size = block_size.min(axis=1)

    def find_nearest_in_block(
        query: np.ndarray, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        costs = _squared_ward_distance(
            size[query],
            block_size[block],
            x[query] - block_x[block],
            y[query] - block_y[block],
        )
        costs = _round_significant_bits(costs)
        costs[blocks[block] == query] = np.inf
        nearest_idx = costs.argmin(axis=1)
        return blocks[block, nearest_idx], costs[np.arange(len(block)), nearest_idx]

    neighbours = np.empty_like(queries)
    costs = np.empty(len(queries))
    for batch in iter_row_slices(len(queries), max(blocks.shape)):
        query = queries[batch, None]
        dx = x[query].clip(x_min, x_max) - x[query]
        dy = y[query].clip(y_min, y_max) - y[query]
        lower_bound = _squared_ward_distance(size[query], min_size, dx, dy)
        _, upper_bound = find_nearest_in_block(query, lower_bound.argmin(axis=1))
        row, block = np.nonzero(lower_bound <= upper_bound[:, None] * (1 + 1e-11))
        candidates, candidate_costs = find_nearest_in_block(query[row], block)
        order = np.lexsort((candidates, candidate_costs, row))
        best_idx = order[np.flatnonzero(np.diff(row, prepend=-1))]
        neighbours[batch], costs[batch] = (
            candidates[best_idx],
            candidate_costs[best_idx],
        )
    return neighbours, np.sqrt(costs)


def _build_spatial_blocks(
    indices: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Group `indices` into spatial blocks, one sorted row each. Some indices are repeated to pad the rows."""
    blocks_per_axis = math.ceil(len(indices) ** 0.25)
    n_slots = blocks_per_axis**2 * math.ceil(len(indices) / blocks_per_axis**2)
    strips = indices[np.argsort(x[indices])][
        np.arange(n_slots) * len(indices) // n_slots
    ].reshape(blocks_per_axis, -1)
    strips = np.take_along_axis(strips, np.argsort(y[strips], axis=1), axis=1)
    return np.sort(strips.reshape(blocks_per_axis**2, -1), axis=1)


def _round_significant_bits(values: np.ndarray) -> np.ndarray:
    """Round to 40 significant bits (Dekker 1971), so heights that are equal in exact arithmetic compare equal."""
    scaled = values * (2**13 + 1)
    return scaled - (scaled - values)


def _squared_ward_distance(
    size: np.ndarray, other_size: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    return 2 * size * other_size / (size + other_size) * (dx * dx + dy * dy)
