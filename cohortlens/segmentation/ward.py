"""Exact Ward hierarchical clustering, distributed over spatial tiles.

The merge height of clusters of sizes a and b is sqrt(2ab / (a + b)) times the distance between their centroids. This
criterion is reducible: reciprocal nearest neighbours are merged in the final tree regardless of any other merges
(Murtagh 1983). Each pass therefore partitions the plane into tiles, and each tile performs the merges for which no
cluster outside it could be nearer. The remaining clusters, a small fraction, go into the next pass with different tile
boundaries. If no tile can safely merge anything, the pass falls back to a global neighbour search to ensure progress.

A cluster is identified by its smallest point id. Ties in height are broken by the smallest left id, then right id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.ward import WARD_COST
from cohortlens.functions.literals import constant
from cohortlens.functions.numbers import bucket_index
from cohortlens.functions.predicates import first_match
from cohortlens.operators.ranges import descending
from cohortlens.operators.running import rank_within_groups, with_row_index
from cohortlens.runtime import materialize, shuffle_width
from cohortlens.segmentation.points import PointSet
from cohortlens.segmentation.tiling import Tiling
from cohortlens.segmentation.ward_merging import (
    MERGE_RESULT_SCHEMA,
    merge_reciprocal_neighbours,
)
from cohortlens.spatial.partners import find_min_cost_neighbours
from cohortlens.spatial.tasks import to_numpy_arrays

# Bounds on the number of clusters per tile. Small tiles increase parallelism; large ones reduce boundary overhead.
MIN_TILE_CLUSTERS = 2048
MAX_TILE_CLUSTERS = 32768

# Width of the halo (the overlap beyond a tile's boundary) as a multiple of the densest tile's median merge height.
_HORIZON_FACTOR = 16

_MERGE_ORDER = ["height", "left_id", "right_id"]


@dataclass(frozen=True)
class TreeCut:
    """A flat clustering cut from the tree: a `cluster` label expression over `WardTree.leaves`, and cluster sizes."""

    cluster: Column
    sizes: list[int]


@dataclass(frozen=True)
class WardTree:
    """A Ward tree, stored as the merge result of every cluster in each pass."""

    points: PointSet
    passes: list[DataFrame]

    @classmethod
    def fit(cls, points: PointSet) -> WardTree:
        """Build the tree by merging clusters until only one remains."""
        clusters_df = points.sites
        n_clusters = points.n_sites
        halo_width = 0.0
        passes = []
        while True:
            tiling = Tiling.fit(
                clusters_df,
                n_clusters,
                _choose_tile_count(clusters_df, n_clusters),
                variant=len(passes),
            )
            passes.append(
                materialize(_merge_within_tiles(clusters_df, tiling, halo_width))
            )
            if tiling.n_tiles == 1:
                return cls(points, passes)
            remaining_df = passes[-1].filter("left_id IS NULL")
            tile_stats_df = remaining_df.groupBy("tile").agg(
                F.count("*").alias("n"), F.expr("approx_percentile(height, 0.5) h")
            )
            n_remaining, min_median_height = tile_stats_df.agg(
                F.sum("n"), F.min("h")
            ).collect()[0]
            if n_remaining == n_clusters:
                passes[-1] = materialize(_merge_across_tiles(clusters_df, n_clusters))
                remaining_df = passes[-1].filter("left_id IS NULL")
                n_remaining = remaining_df.count()
                if n_remaining == n_clusters:
                    raise ValueError(
                        "The points lie too far apart for their distances to be computed"
                    )
            clusters_df = remaining_df.selectExpr(
                "id", "centre_x AS x", "centre_y AS y", "size AS weight"
            )
            n_clusters = n_remaining
            halo_width = _HORIZON_FACTOR * min_median_height

    def linkage(self) -> DataFrame:
        """Return all merges: zero-based `merge_no`, `left_id`, `right_id`, `height` and merged size `n_points`."""
        merges_df = materialize(self._site_merges().unionByName(self._copy_merges()))
        indexed_df = with_row_index(merges_df, _MERGE_ORDER, "merge_no")
        return indexed_df.selectExpr(
            "merge_no",
            "left_id",
            "right_id",
            "height",
            "left_size + right_size AS n_points",
        )

    def dendrogram(self, n_leaves: int = 30) -> DataFrame:
        """Return the merges of the last `n_leaves` clusters, each with the `n_clusters` remaining after it."""
        merges_df = self._site_merges()
        if n_leaves > self.points.n_sites:
            merges_df = merges_df.unionByName(self._copy_merges())
        top_merges_df = rank_within_groups(
            merges_df, [], [descending(name) for name in _MERGE_ORDER], top=n_leaves - 1
        )
        return top_merges_df.select(
            F.col("place").cast("int").alias("n_clusters"), *merges_df.columns
        )

    def clusters(self, k: int) -> DataFrame:
        """Return every point with its `cluster` and `cluster_size` for `k` clusters, labelled in smallest-id order."""
        cut = self.cuts([k])[k]
        labelled_df = (
            self.points.per_point(self.leaves, "position")
            .withColumn("cluster", cut.cluster)
            .drop("position")
        )
        return labelled_df.withColumn(
            "cluster_size", F.get(constant(cut.sizes, "array<bigint>"), "cluster")
        )

    def cuts(self, ks: Sequence[int]) -> dict[int, TreeCut]:
        """Cut the tree at each cluster count in `ks`. Undoing a merge adds one split point to the leaf order."""
        if min(ks) < 1:
            raise ValueError("A cut has at least one cluster")
        split_ids = [row.right_id for row in sorted(self.dendrogram(max(ks)).collect())]
        start_by_id = dict(
            self.leaves.filter(F.col("id").isin(split_ids))
            .select("id", "position")
            .collect()
        )
        return {k: self._cut(split_ids[: k - 1], start_by_id) for k in ks}

    @cached_property
    def leaves(self) -> DataFrame:
        """The sites with their `position` in leaf order, in which every cluster occupies a contiguous range."""
        positions_df = self.passes[-1].withColumnRenamed("leaf_offset", "position")
        for pass_df in reversed(self.passes[:-1]):
            roots_df = positions_df.selectExpr(
                "id AS root", "position AS root_position"
            )
            positions_df = pass_df.join(roots_df, "root").withColumn(
                "position", F.expr("root_position + leaf_offset")
            )
        return materialize(positions_df.select("id", "x", "y", "weight", "position"))

    def _cut(self, split_ids: list[int], start_by_id: dict[int, int]) -> TreeCut:
        """Build a cut from the ids of all clusters but the first. Ids not in `start_by_id` are duplicate points."""
        label_by_id = {
            split_id: label for label, split_id in enumerate(sorted(split_ids), start=1)
        }
        ranges = sorted(
            (start_by_id[split_id], label_by_id[split_id])
            for split_id in split_ids
            if split_id in start_by_id
        )
        boundaries = [start for start, _ in ranges]
        labels = [0, *(label for _, label in ranges)]
        cluster_expr = F.get(
            constant(labels, "array<int>"), bucket_index("position", boundaries)
        )
        duplicate_cases = [
            (F.col("id") == split_id, label_by_id[split_id])
            for split_id in split_ids
            if split_id not in start_by_id
        ]
        if duplicate_cases:
            cluster_expr = first_match(duplicate_cases, cluster_expr)
            sizes = dict(
                self.points.per_point(self.leaves, "position")
                .groupBy(cluster_expr)
                .count()
                .collect()
            )
        else:
            sizes = dict(
                zip(labels, np.diff([0, *boundaries, self.points.n_points]).tolist())
            )
        return TreeCut(cluster_expr, [sizes[label] for label in sorted(sizes)])

    def _site_merges(self) -> DataFrame:
        merged_df = reduce(DataFrame.unionByName, self.passes).filter(
            "left_id IS NOT NULL"
        )
        return merged_df.selectExpr(
            "left_id", "id AS right_id", "left_size", "size AS right_size", "height"
        )

    def _copy_merges(self) -> DataFrame:
        """Return the zero-height merges that add a site's duplicate points to its first point, one at a time."""
        shared_sites_df = self.points.sites.filter("weight > 1").withColumnRenamed(
            "id", "left_id"
        )
        duplicates_df = materialize(
            self.points.per_point(shared_sites_df, "left_id")
            .filter("id != left_id")
            .drop("x", "y")
        )
        indexed_df = with_row_index(
            duplicates_df, ["id"], "left_size", by=["left_id"], start=1
        )
        return indexed_df.selectExpr(
            "left_id", "id AS right_id", "left_size", "1L AS right_size", "0D AS height"
        )


def _choose_tile_count(clusters_df: DataFrame, n_clusters: int) -> int:
    if n_clusters < 3 * MIN_TILE_CLUSTERS:
        return 1
    parallelism = min(
        clusters_df.sparkSession.sparkContext.defaultParallelism,
        n_clusters // MIN_TILE_CLUSTERS,
    )
    return max(parallelism, math.ceil(n_clusters / MAX_TILE_CLUSTERS))


def _merge_across_tiles(clusters_df: DataFrame, n_clusters: int) -> DataFrame:
    """Merge all reciprocal nearest neighbours in one global pass. The lowest-cost pair is always reciprocal."""
    vectors_df = clusters_df.selectExpr(
        "id", "array(x, y) AS features", "weight", "1D / weight AS mark"
    )
    member = F.expr(
        "struct(id, features[0] AS x, features[1] AS y, weight, sqrt(cost) AS height)"
    )
    neighbours_df = find_min_cost_neighbours(vectors_df, n_clusters, 2, WARD_COST)
    neighbour_id = F.when(F.col("cost") < math.inf, F.col("partner"))
    grouped_pairs = neighbours_df.groupBy(
        F.least("id", neighbour_id), F.greatest("id", neighbour_id)
    )
    pairs_df = grouped_pairs.agg(
        F.min(member).alias("a"),
        F.max(member).alias("b"),
        F.sum("weight").alias("total"),
    )
    return pairs_df.selectExpr(
        "a", "b", "total", "inline(array_distinct(array(a, b)))"
    ).selectExpr(
        "id",
        "x",
        "y",
        "weight",
        "0 AS tile",
        "nullif(a.id, id) AS left_id",
        "if(id = a.id, 0, a.weight) AS left_size",
        "if(id = a.id, total, weight) AS size",
        "height",
        "a.x + (b.x - a.x) * (b.weight / total) AS centre_x",
        "a.y + (b.y - a.y) * (b.weight / total) AS centre_y",
        "a.id AS root",
        "if(id = a.id, 0, a.weight) AS leaf_offset",
    )


def _merge_within_tiles(
    clusters_df: DataFrame, tiling: Tiling, halo_width: float
) -> DataFrame:
    def merge_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        tile, (is_halo,) = table["tile"][0].as_py(), to_numpy_arrays(table, "guest")

        def compute_safe_height(
            x: np.ndarray, y: np.ndarray, size: np.ndarray
        ) -> np.ndarray:
            # Merging with a cluster outside the tile costs at least as much as with a singleton on the boundary. An
            # outside cluster not in the halo is also either smaller, and then beyond the halo width, or at least as
            # large, which raises the merge height accordingly.
            boundary_distance = tiling.clearance(tile, x, y)
            singleton_bound = np.sqrt(2 * size / (size + 1)) * boundary_distance
            return np.maximum(
                singleton_bound,
                np.minimum(halo_width, np.sqrt(size) * boundary_distance),
            )

        result = merge_reciprocal_neighbours(table, is_halo, compute_safe_height)
        inputs = table.drop_columns("guest")
        return pa.table(
            inputs.columns + result.columns, inputs.column_names + result.column_names
        ).filter(~is_halo)

    n_partitions = min(tiling.n_tiles, shuffle_width(clusters_df.sparkSession))
    tiles = (
        tiling.place(clusters_df, halo_width)
        .repartitionById(n_partitions, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        merge_tile,
        f"id bigint, x double, y double, weight bigint, tile int, {MERGE_RESULT_SCHEMA}",
    )
