"""Cluster representations for distance queries: cells with their moments, or the raw sites of a small cluster."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.block_bounds import block_distance_bounds
from cohortlens.feature_space.distance_bounds import (
    moments_of,
    n_products,
    pack_moments,
    total_distance_bounds,
    total_distances,
    unpack_moments,
)
from cohortlens.feature_space.vectors import estimate_row_bytes
from cohortlens.operators import joins
from cohortlens.runtime import materialize, shuffle_width
from cohortlens.spatial.meetings import broadcast_or_cogroup_lookup
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    as_lists,
    to_numpy_matrix,
    find_nearest_centres,
    expand_ranges,
    iter_row_slices,
    schema_to_ddl,
    with_arrays,
)
from cohortlens.spatial.tiles import bounding_box

# Each cluster is split into parts of about this many sites, or a number of cells with the same compute cost.
SITES_PER_PART = 16_384

# In low dimensions, bounding the distance to one cell costs about as much as computing distances to this many sites.
SITES_PER_CELL = 100

# Maximum depth of the initial resolution. A cluster that would need more than `MAX_DEPTH` uses exact distances.
MAX_FIRST_DEPTH = 7
MAX_DEPTH = 14

# When computing a mean, this many nearby query points share the per-cell work. This gives no speedup in 2D (too few
# cells) or in high dimensions (too many moments).
PLACES_PER_BLOCK = 16
_DIMS_FOR_BLOCKS = range(3, 11)

# Below this many query points, bounds are computed pointwise. More points are denser, so their blocks can be larger.
_WORTH_BLOCKS = 128
_WANTED_BLOCKS = 2048

# A query point falls back to pointwise bounds if the relative gap between its block bounds exceeds this.
_WIDEST_BLOCK_GAP = 0.05

# Targets with up to this many sites are batched together, as per-call overhead would exceed the distance computation.
_FEW_SITES = 32

# If the total size of the cells exceeds this many bytes, sites are first sorted by cluster, in runs of about this many.
_WORTH_SORTING_BYTES = 2**20
_SITES_PER_RUN = 65_536

_SAMPLED_PER_CELL = 16

# Outliers beyond this many RMS radii would loosen their cell's bounds, so they go into separate concentric rings.
_STRAY_RADII = 3

_CELL_ARRAYS = ("features", "low", "high", "moments")


@dataclass(frozen=True)
class Resolution:
    """Approximation level that splits each cluster into `2 ** depth` cells, unless exact distances are as cheap.

    Query points are evaluated against cells in blocks of `block_size`.
    """

    n_dims: int
    depth: int
    block_size: int = 1

    @classmethod
    def first(cls, n_dims: int) -> "Resolution":
        """Return the initial resolution, which usually bounds a mean silhouette to within a few thousandths."""
        return cls(n_dims, min(n_dims + 3, MAX_FIRST_DEPTH))

    @classmethod
    def for_means(cls, n_dims: int, n_points: int) -> "Resolution":
        """Return the initial resolution, using blocks if faster for `n_points`. Blocks loosen per-point bounds."""
        initial = cls.first(n_dims)
        use_blocks = n_dims in _DIMS_FOR_BLOCKS and n_points > initial._most_plain_sites
        return cls(n_dims, initial.depth, PLACES_PER_BLOCK) if use_blocks else initial

    @classmethod
    def exact(cls, n_dims: int) -> "Resolution":
        """Return a resolution that computes exact per-site distances for every cluster."""
        return cls(n_dims, MAX_DEPTH + 1)

    def finer(self) -> "Resolution":
        """Return a resolution with four times as many cells and blocks."""
        return Resolution(self.n_dims, self.depth + 2, max(self.block_size // 4, 1))

    def mean_distances(
        self, visits: DataFrame, sites: DataFrame, shapes: DataFrame
    ) -> DataFrame:
        """Bound the mean distance from each query row in `visits` to its `target` cluster.

        Returns partial results per part; sum `low`, `high` and `estimate` over a query's rows to get its totals.
        """
        part_col = F.explode(
            F.sequence(F.lit(0), self._n_parts(F.col("n_target_sites")) - 1)
        )
        queries = visits.withColumn("part", part_col).drop("n_target_sites")
        schema = f"{schema_to_ddl(queries.drop('features', 'part'))}, low double, high double, estimate double"
        compute_bounds = partial(_compute_distance_bounds, self.block_size)
        targets, max_bytes = self.parts(sites, shapes)
        if max_bytes <= joins.BROADCAST_BYTES:
            # Queries come from a Python worker and aren't shuffled. Materialize them to avoid two workers per task.
            queries = materialize(queries)
        return broadcast_or_cogroup_lookup(
            queries,
            targets,
            max_bytes,
            ["target", "part"],
            compute_bounds,
            schema,
            together=True,
        )

    def typical_bytes(self, n_sites: Column) -> Column:
        """Estimate the size in bytes of a cluster's `parts`, assuming it has as many rings as cells."""
        total_cell_bytes = 2 * 2**self.depth * self._cell_bytes
        return F.when(n_sites > self._most_plain_sites, total_cell_bytes).otherwise(
            n_sites * estimate_row_bytes(self.n_dims)
        )

    @property
    def _cell_bytes(self) -> int:
        return 8 * math.comb(self.n_dims + 5, 4) + 3 * estimate_row_bytes(self.n_dims)

    @property
    def _most_plain_sites(self) -> float:
        sites_per_cell = (
            SITES_PER_CELL
            * (1 + n_products(self.n_dims) ** 2 / 4096)
            / math.sqrt(self.block_size)
        )
        return sites_per_cell * 2**self.depth if self.depth <= MAX_DEPTH else math.inf

    def _n_parts(self, n_sites: Column) -> Column:
        return F.ceil(F.least(n_sites, F.lit(self._most_plain_sites)) / SITES_PER_PART)

    def parts(self, sites: DataFrame, shapes: DataFrame) -> tuple[DataFrame, int]:
        """Return the sites and cells keyed by `target` and `part`, and an upper bound on their size in bytes."""
        n_sites = F.col("n_sites")
        is_large = F.col("n_sites") > self._most_plain_sites
        n_large, n_raw_sites = shapes.agg(
            F.count_if(is_large), F.sum(F.when(is_large, 0).otherwise(n_sites))
        ).first()
        # A hash of the features, unlike a site's id, doesn't depend on how the table was read.
        weighted_sites = sites.selectExpr(
            "key target",
            "xxhash64(features) id",
            "features",
            "weight / size share",
            "n_sites",
        )
        raw_sites = (
            weighted_sites.filter(~is_large)
            .withColumn("part", F.pmod("id", self._n_parts(n_sites)))
            .drop("id", "n_sites")
        )
        raw_bytes = (n_raw_sites or 0) * estimate_row_bytes(self.n_dims)
        if not n_large:
            return raw_sites, raw_bytes
        cells = materialize(self._cells(weighted_sites.filter(is_large), n_large))
        return (
            raw_sites.unionByName(cells, allowMissingColumns=True),
            raw_bytes + cells.count() * self._cell_bytes,
        )

    def _cells(self, members: DataFrame, n_clusters: int) -> DataFrame:
        """Aggregate all sites into cells with origins chosen from a sample. Sampling affects only bound tightness."""
        n_cells = 2**self.depth
        sample = members.filter(
            F.pmod("id", "n_sites") < _SAMPLED_PER_CELL * n_cells
        ).select("target", "id", "features")
        by_cluster = sample.repartition(
            min(n_clusters, shuffle_width(sample.sparkSession)), "target"
        ).groupBy("target")
        origins = by_cluster.applyInArrow(
            lambda group: _choose_cell_origins(group, n_cells),
            f"{schema_to_ddl(sample)}, radius double",
        )
        schema = ", ".join(
            [
                "target bigint, ring bigint",
                *(f"{name} array<double>" for name in _CELL_ARRAYS),
            ]
        )
        if n_clusters * n_cells * self._cell_bytes > _WORTH_SORTING_BYTES:
            # Each batch of sites emits a partial aggregate for every cell it touches, so keep batches to few clusters.
            salt = F.pmod("id", F.ceil(F.col("n_sites") / _SITES_PER_RUN))
            n_partitions = shuffle_width(sample.sparkSession)
            members = members.repartition(
                n_partitions, "target", salt
            ).sortWithinPartitions("target")
        partial_cells = broadcast_or_cogroup_lookup(
            members,
            origins,
            n_clusters * n_cells * estimate_row_bytes(self.n_dims),
            ["target"],
            _build_cells,
            schema,
        )
        moments = vector_to_array(
            Summarizer.sum(array_to_vector(F.col("moments")))
        ).alias("moments")
        box = bounding_box(self.n_dims, "low", "high")
        cells = partial_cells.groupBy("target", "features", "ring").agg(*box, moments)
        return cells.withColumn(
            "part", F.pmod(F.xxhash64("features"), self._n_parts(F.lit(math.inf)))
        ).drop("ring")


class TargetClusters:
    """Task-local index of target rows by sorted key (`names`). Each key has either sites with a `share`, or cells."""

    def __init__(self, rows: pa.Table, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        is_cell = rows["share"].is_null().to_numpy()
        self.names, first_indices, self._sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._has_cells = is_cell[first_indices]
        cell_ends = np.cumsum(self._sizes * self._has_cells)
        site_ends = np.cumsum(self._sizes * ~self._has_cells)
        self._starts = np.where(self._has_cells, cell_ends, site_ends) - self._sizes
        sites = rows.take(order[~is_cell[order]])
        cells = rows.take(order[is_cell[order]])
        self._points, (self._shares,) = to_numpy_matrix(sites), to_numpy_arrays(
            sites, "share"
        )
        self._cells = (
            [to_numpy_matrix(cells, name) for name in _CELL_ARRAYS]
            if len(cells)
            else []
        )

    def mean_distances(
        self, queries: np.ndarray, keys: np.ndarray, block_size: int = 1
    ) -> np.ndarray:
        """Return a lower bound, upper bound and estimate of each query's mean distance to its target in `keys`."""
        bounds = np.empty((3, len(queries)))
        targets = self.names.searchsorted(keys)
        has_cells = self._has_cells[targets]
        is_small = self._sizes[targets] <= _FEW_SITES
        small_target_rows = np.flatnonzero(is_small & ~has_cells)
        for rows in (
            small_target_rows[batch]
            for batch in iter_row_slices(len(small_target_rows), _FEW_SITES)
        ):
            query_indices, site_indices = expand_ranges(
                self._starts[targets[rows]], self._sizes[targets[rows]]
            )
            distances = np.linalg.norm(
                queries[rows][query_indices] - self._points[site_indices], axis=1
            )
            bounds[:, rows] = np.bincount(
                query_indices, distances * self._shares[site_indices]
            )
        for rows, target_slice in self._by_target(targets, ~is_small & ~has_cells):
            bounds[:, rows] = total_distances(
                queries[rows], self._points[target_slice], self._shares[target_slice]
            )
        for rows, target_slice in self._by_target(targets, has_cells):
            bounds[:, rows] = _compute_cell_bounds(
                queries[rows],
                block_size,
                *(values[target_slice] for values in self._cells),
            )
        return bounds

    def _by_target(
        self, targets: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        sorted_rows = np.flatnonzero(mask)[np.argsort(targets[mask], kind="stable")]
        unique_targets, group_starts = np.unique(
            targets[sorted_rows], return_index=True
        )
        for start, size, rows in zip(
            self._starts[unique_targets],
            self._sizes[unique_targets],
            np.split(sorted_rows, group_starts[1:]),
        ):
            yield rows, slice(start, start + size)


def _compute_cell_bounds(
    queries: np.ndarray, block_size: int, *cells: np.ndarray
) -> np.ndarray:
    unpacked_cells = *cells[:-1], unpack_moments(cells[-1], queries.shape[1])
    if block_size == 1 or len(queries) < _WORTH_BLOCKS:
        return total_distance_bounds(queries, *unpacked_cells)
    max_block_size = (
        max(len(queries) // _WANTED_BLOCKS, 4)
        * max(block_size, PLACES_PER_BLOCK)
        // PLACES_PER_BLOCK
    )
    bounds = block_distance_bounds(queries, min(block_size, max_block_size), *cells)
    is_loose = ~(
        np.isfinite(bounds).all(axis=0)
        & (bounds[0] >= (1 - _WIDEST_BLOCK_GAP) * bounds[1])
    )
    if is_loose.any():
        bounds[:, is_loose] = total_distance_bounds(queries[is_loose], *unpacked_cells)
    bounds[2] = bounds[2].clip(*bounds[:2])
    return bounds


def _build_cells(members: pa.Table, layout: pa.Table) -> pa.Table:
    """Build partial cell aggregates for a batch of one cluster's members, assigning each to its nearest origin."""
    origins = to_numpy_matrix(layout)
    radius = layout["radius"][0].as_py()
    points, (weights,) = to_numpy_matrix(members), to_numpy_arrays(members, "share")
    nearest_origin = find_nearest_centres(points, origins)
    offsets = points - origins[nearest_origin]
    _, ring = np.frexp(
        np.linalg.norm(offsets, axis=1) / (_STRAY_RADII * radius or np.inf)
    )
    cell_ids = nearest_origin + len(origins) * ring.clip(min=0).astype(np.int64)
    order = np.argsort(cell_ids)
    cells, group_starts = np.unique(cell_ids[order], return_index=True)
    rings, origin_indices = divmod(cells, len(origins))
    moments = np.array(
        [
            moments_of(offsets[rows], weights[rows])
            for rows in np.split(order, group_starts[1:])
        ]
    )
    moments = pack_moments(moments, points.shape[1])
    box = [
        ufunc.reduceat(points[order], group_starts)
        for ufunc in (np.minimum, np.maximum)
    ]
    columns = [
        pa.repeat(members["target"][0], len(cells)),
        rings,
        *map(as_lists, [origins[origin_indices], *box, moments]),
    ]
    return pa.table(columns, ["target", "ring", *_CELL_ARRAYS])


def _choose_cell_origins(sample: pa.Table, n_cells: int) -> pa.Table:
    """Split the sample into at most `n_cells` cells and return their centroids and the overall RMS radius.

    Repeatedly bisects the cell with the largest sum of distances to its centroid.
    """
    tiebreaker = count()

    def make_heap_entry(points: np.ndarray) -> tuple[float, int, float, np.ndarray]:
        sq_dists = np.square(points - points.mean(axis=0)).sum(axis=1)
        return -np.sqrt(sq_dists).sum(), next(tiebreaker), sq_dists.sum(), points

    heap = [make_heap_entry(to_numpy_matrix(sample.sort_by("id")))]
    while len(heap) < n_cells:
        points = heap[0][-1]
        values = points[:, points.var(axis=0).argmax()]
        is_above_mean = values > values.mean()
        if is_above_mean.all() or not is_above_mean.any():
            break
        heapq.heapreplace(heap, make_heap_entry(points[is_above_mean]))
        heapq.heappush(heap, make_heap_entry(points[~is_above_mean]))
    means = np.array([entry[-1].mean(axis=0) for entry in heap])
    variance = sum(entry[2] for entry in heap) / len(sample)
    return with_arrays(
        sample[: len(means)],
        features=as_lists(means),
        radius=np.full(len(means), variance**0.5),
    )


def _compute_distance_bounds(
    block_size: int, visits: pa.Table, parts: pa.Table
) -> pa.Table:
    target, part = (
        np.concatenate([*to_numpy_arrays(visits, key), *to_numpy_arrays(parts, key)])
        for key in ("target", "part")
    )
    query_keys, part_keys = np.split(
        np.unique(target, return_inverse=True)[1] * (part.max() + 1) + part,
        [len(visits)],
    )
    # Empty parts contribute nothing to the sum, so drop their queries.
    has_match = np.isin(query_keys, part_keys)
    visits = visits.filter(has_match)
    low, high, estimate = TargetClusters(parts, part_keys).mean_distances(
        to_numpy_matrix(visits), query_keys[has_match], block_size
    )
    return with_arrays(
        visits.drop_columns(["features", "part"]), low=low, high=high, estimate=estimate
    )
