"""Vectorized bounding-box search, both across tiles and within a single tile."""

import math
from collections.abc import Callable, Iterator

import numpy as np

LEAF_SIZE = 32

# Points at or beyond this squared distance are never neighbours.
UNREACHABLE_DISTANCE = 1e190

# Maps point indices, squared point-to-box distances and each box's maximum score to a mask of candidate pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# (point indices, box indices) in batches of bounded size.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# Maps query point indices to (intercept, slope). The squared search radius is intercept + slope * reference score.
SearchBoundsFn = Callable[[np.ndarray], tuple[np.ndarray | float, np.ndarray | float]]

_PAIRS_PER_BATCH = 4096
_N_PROBES = 64

# Underestimate distances by far more than any rounding error, so that rounding never causes a box to be pruned.
_SAFETY_FACTOR = 1 - 1e-10

# Absolute tolerance for squared distances so small that relative error bounds no longer hold.
_UNDERFLOW_TOLERANCE = 1e-150

# Limits for each distance matrix product: the number of output cells, and the number of leaves in the subtree.
_CELLS_PER_PRODUCT = 2**16
_LEAVES_PER_BRANCH = 8


class BoundingBoxTree:
    """A binary tree whose leaves are bounding boxes with scores. Input boxes should be ordered by spatial locality.

    Node 1 is the root. Node i encloses its children 2i and 2i + 1 and stores the maximum of their scores.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, scores: np.ndarray):
        self.depth = (len(low) - 1).bit_length()
        self._first_leaf = 2**self.depth
        self._low, self._high = (
            np.full((2 * self._first_leaf, low.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )
        self._marks = np.full(2 * self._first_leaf, scores.min())
        for nodes, leaves, combine in (
            (self._low, low, np.minimum),
            (self._high, high, np.maximum),
            (self._marks, scores, np.maximum),
        ):
            nodes[self._first_leaf :][: len(leaves)] = leaves
            for start in 2 ** np.arange(self.depth)[::-1]:
                nodes[start : 2 * start] = combine(
                    nodes[2 * start : 4 * start : 2],
                    nodes[2 * start + 1 : 4 * start : 2],
                )

    def search(self, points: np.ndarray, predicate: PairPredicate) -> PairBatches:
        """Yield all (point, box) pairs that satisfy `predicate`.

        The predicate must be monotonic: a pair it accepts must also be accepted at a smaller distance or higher score.
        """
        stack = [(np.arange(len(points)), np.ones(len(points), np.intp))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                continue
            rows, nodes = self._admitted(points, rows, nodes, predicate)
            if len(rows) and nodes[0] >= self._first_leaf:
                yield rows, nodes - self._first_leaf
            elif len(rows):
                stack.append((rows.repeat(2), (2 * nodes[:, None] + [0, 1]).ravel()))

    def branches(
        self, points: np.ndarray, predicate: PairPredicate
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Like `search`, but stop at small subtrees and yield the matching point indices and leaf slice of each."""
        stack = [
            (
                np.arange(len(points)),
                np.ascontiguousarray(points.T),
                1,
                self._first_leaf,
            )
        ]
        while stack:
            rows, coords, node, n_boxes = stack.pop()
            distances = coords.clip(self._low[node, :, None], self._high[node, :, None])
            distances -= coords
            distances = np.einsum("ij,ij->j", distances, distances) * _SAFETY_FACTOR
            matches = np.flatnonzero(
                (distances < UNREACHABLE_DISTANCE)
                & predicate(rows, distances, self._marks[node])
            )
            if len(matches) and n_boxes <= _LEAVES_PER_BRANCH:
                yield rows[matches], slice(
                    node * n_boxes - self._first_leaf,
                    (node + 1) * n_boxes - self._first_leaf,
                )
            elif len(matches):
                rows, coords = rows[matches], coords.take(matches, axis=1)
                stack += [
                    (rows, coords, child, n_boxes // 2)
                    for child in (2 * node + 1, 2 * node)
                ]

    def nearby(self, points: np.ndarray) -> PairBatches:
        """Yield an approximate nearest box for each point by greedily descending to the nearer child."""
        for rows in _iter_index_batches(len(points)):
            yield rows, self._descend(
                points[rows], np.ones(len(rows), np.intp)
            ) - self._first_leaf

    def around(self, points: np.ndarray, predicate: PairPredicate) -> PairBatches:
        """Yield each point's `nearby` box and one from each sibling subtree on its path, filtered by `predicate`."""
        for rows, leaves in self.nearby(points):
            leaves = leaves + self._first_leaf
            for subtree_roots in [
                leaves,
                *(leaves >> level ^ 1 for level in range(self.depth)),
            ]:
                matched_rows, nodes = self._admitted(
                    points, rows, self._descend(points[rows], subtree_roots), predicate
                )
                yield matched_rows, nodes - self._first_leaf

    def _descend(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        while nodes[0] < self._first_leaf:
            nodes = 2 * nodes + (
                self._squared_gaps(points, 2 * nodes + 1)
                < self._squared_gaps(points, 2 * nodes)
            )
        return nodes

    def _admitted(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        predicate: PairPredicate,
    ):
        sq_distances = self._squared_gaps(points.take(rows, axis=0), nodes)
        is_match = (sq_distances < UNREACHABLE_DISTANCE) & predicate(
            rows, sq_distances, self._marks[nodes]
        )
        return rows[is_match], nodes[is_match]

    def _squared_gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        offsets = (
            np.minimum(
                np.maximum(points, self._low.take(nodes, axis=0)),
                self._high.take(nodes, axis=0),
            )
            - points
        )
        return np.einsum("ij,ij->i", offsets, offsets) * _SAFETY_FACTOR


class PointLeaves:
    """Points partitioned into equal-sized k-d tree leaves. `members` holds their indices, padded with duplicates."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        depth = ((len(points) - 1) // leaf_size).bit_length()
        self.members = pad_indices(len(points), depth)
        for _ in range(depth):
            projections = project_on_widest_axes(points, self.members)[1]
            partitioned = np.take_along_axis(
                self.members,
                np.argpartition(projections, projections.shape[1] // 2),
                axis=1,
            )
            self.members = partitioned.reshape(2 * len(partitioned), -1)
        self._coordinates = np.ascontiguousarray(
            points[self.members].transpose(2, 0, 1)
        )

    def boxes(self, scores: np.ndarray | None = None) -> BoundingBoxTree:
        """Build a tree of the leaves' bounding boxes, each with the maximum of its points' `scores`."""
        max_scores = (
            np.zeros(len(self.members))
            if scores is None
            else scores[self.members].max(axis=1)
        )
        return BoundingBoxTree(
            self._coordinates.min(axis=2).T, self._coordinates.max(axis=2).T, max_scores
        )

    def counted_once(self, weights: np.ndarray) -> np.ndarray:
        """Return `weights` aligned with `members`, with 0 for duplicates added as padding."""
        member_weights = np.zeros(self.members.shape, weights.dtype)
        member_weights.ravel()[np.unique(self.members, return_index=True)[1]] = weights
        return member_weights

    def squared_distances(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return squared distances from each point to the members of its paired leaf. Results are bitwise symmetric."""
        sq_distances = np.zeros((len(leaves), self.members.shape[1]))
        for query_coords, ref_coords in zip(points.T, self._coordinates):
            offsets = ref_coords.take(leaves, axis=0)
            offsets -= query_coords[:, None]
            sq_distances += np.square(offsets, out=offsets)
        return sq_distances

    def sift(
        self,
        points: np.ndarray,
        get_bounds: SearchBoundsFn,
        scores: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run a radius search, yielding bounded batches of point indices, member indices and their `squared_distances`.

        Matrix products prune out-of-range members, with a rounding tolerance that allows a few false positives.
        The search radius may shrink between batches.
        """
        is_first = self.counted_once(np.ones(self.members.max() + 1, bool))

        def is_in_range(
            rows: np.ndarray, box_sq_distances: np.ndarray, max_score: np.ndarray
        ) -> np.ndarray:
            intercept, slope = get_bounds(rows)
            return box_sq_distances <= _add_tolerance(
                intercept
            ) + slope * _add_tolerance(max_score)

        for candidates, branch in self.boxes(scores).branches(points, is_in_range):
            members = self.members[branch][is_first[branch]]
            ref_coords = self._coordinates[:, branch][:, is_first[branch]]
            if not len(members):
                continue
            ref_offsets = ref_coords - ref_coords[:, :1]
            ref_scores = np.zeros(len(members)) if scores is None else scores[members]
            right = np.vstack(
                [
                    -2 * ref_offsets,
                    _SAFETY_FACTOR * np.square(ref_offsets).sum(axis=0),
                    -_add_tolerance(ref_scores),
                ]
            )
            for rows in np.array_split(
                candidates,
                math.ceil(len(candidates) * len(members) / _CELLS_PER_PRODUCT),
            ):
                query_coords = points.take(rows, axis=0)
                left = np.ones((len(rows), len(right)))
                left[:, :-2] = query_offsets = query_coords - ref_coords[:, 0]
                intercept, left[:, -1] = get_bounds(rows)
                thresholds = _add_tolerance(intercept) - _SAFETY_FACTOR * np.einsum(
                    "ij,ij->i", query_offsets, query_offsets
                )
                query_idx, ref_idx = divmod(
                    np.flatnonzero(left @ right <= thresholds[:, None]), len(members)
                )
                sq_distances = np.zeros(len(query_idx))
                for offsets in (
                    ref_coords.take(ref_idx, axis=1)
                    - query_coords.take(query_idx, axis=0).T
                ):
                    sq_distances += np.square(offsets)
                is_reachable = sq_distances < UNREACHABLE_DISTANCE
                yield rows[query_idx[is_reachable]], members[
                    ref_idx[is_reachable]
                ], sq_distances[is_reachable]


def _add_tolerance(values: np.ndarray | float) -> np.ndarray:
    return values + (1 - _SAFETY_FACTOR) * np.abs(values) + _UNDERFLOW_TOLERANCE


def pad_indices(n_points: int, depth: int) -> np.ndarray:
    """Return a single row of all point indices, padded with duplicates so that it can be halved `depth` times."""
    padded_size = 2**depth * math.ceil(n_points / 2**depth)
    return np.arange(padded_size)[None] * n_points // padded_size


def project_on_widest_axes(
    points: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row of indices, the axis with the largest trimmed range and the points' coordinates on it.

    Outliers get almost no weight, because median splits would never isolate them and would only produce thin boxes.
    """
    samples = np.sort(
        points[groups[:, :: 1 + groups.shape[1] // _N_PROBES]].transpose(0, 2, 1)
    )
    n_trim = samples.shape[2] // 10
    axes = (
        samples[..., -1 - n_trim]
        - samples[..., n_trim]
        + 1e-9 * (samples[..., -1] - samples[..., 0])
    ).argmax(axis=1)
    return axes, points[groups, axes[:, None]]


def concat_pair_batches(batches: PairBatches) -> np.ndarray:
    """Concatenate search batches into a two-row array of point indices and box indices."""
    return np.hstack([np.empty((2, 0), np.intp), *batches])


def _iter_index_batches(n_rows: int) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + _PAIRS_PER_BATCH, n_rows))
        for start in range(0, n_rows, _PAIRS_PER_BATCH)
    )
