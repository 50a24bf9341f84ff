"""Exact Ward hierarchical clustering in any number of dimensions.

Two clusters that are mutual nearest neighbours are merged in the final tree, regardless of other merges
(Murtagh 1983). In high dimensions most clusters lie near their tile's boundary, so each pass has two phases. First,
every tile performs the merges that are lower than any possible merge across its boundary. Then the remaining clusters
query the tiles whose bounding boxes could hold a nearer neighbour, and all mutual pairs merge. The globally closest
pair is always mutual, so every pass makes progress; in six dimensions it removes about a sixth of the clusters.

A cluster is identified by its smallest point id. Ties in height are broken by smallest left id, then smallest right id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.vectors import VectorSet
from cohortlens.functions.literals import constant
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.running import with_row_index
from cohortlens.runtime import materialize, materialize_and_reset_stats
from cohortlens.segmentation.points import stack_labellings
from cohortlens.spatial.partners import (
    NEIGHBOUR_SCHEMA,
    Marked,
    CostModel,
    refine_across_tiles,
)
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    as_lists,
    to_numpy_matrix,
    with_arrays,
)
from cohortlens.spatial.tiles import KdPartition

_MERGE_ORDER = ["height", "left_id", "right_id"]

# Low-order bits rounded off squared heights, so that values that are equal in exact arithmetic compare equal.
_NOISY_BITS = 13


def _squared_height(
    squared_distance: np.ndarray, mark: np.ndarray, other_mark: np.ndarray
) -> np.ndarray:
    """Return the rounded squared Ward distance. Each mark is the reciprocal of a cluster's size."""
    bits = (2 * squared_distance / (mark + other_mark)).view(np.int64)
    return (bits + 2 ** (_NOISY_BITS - 1) & -(2**_NOISY_BITS)).view(float)


WARD_COST = CostModel(
    _squared_height, reach=lambda limit, mark: (limit * mark / 2, limit / 2)
)


@dataclass(frozen=True)
class WardTree:
    """A Ward tree. `merges` has a 0-based `merge_no`, `left_id`, `right_id`, `left_size`, `right_size` and `height`."""

    points: VectorSet
    merges: DataFrame

    @classmethod
    def fit(cls, points: VectorSet) -> WardTree:
        """Build the tree by merging clusters until one remains."""
        clusters = points.sites
        n_clusters = points.n_sites
        merges = [_copy_merges(points)]
        while n_clusters > 1:
            partition = KdPartition.fit(
                clusters, n_clusters, points.n_dims, seed=len(merges)
            )
            extra_schema = f"{NEIGHBOUR_SCHEMA}, left_size bigint"
            tiles = materialize(
                partition.per_tile(
                    clusters, partial(_merge_within_tile, partition), extra_schema
                )
            )
            merge_exprs = [
                "partner AS left_id",
                "id AS right_id",
                "left_size",
                "weight AS right_size",
                "cost",
            ]
            merges.append(tiles.filter("left_size > 0").selectExpr(merge_exprs))
            if partition.n_tiles == 1:
                break
            remaining = (
                tiles.filter("left_size = 0")
                .drop("left_size")
                .withColumn("mark", 1 / F.col("weight"))
            )
            with_neighbours = refine_across_tiles(
                remaining, partition.n_tiles, points.n_dims, WARD_COST
            )
            merged = materialize_and_reset_stats(
                _merge_mutual_neighbours(with_neighbours)
            )
            merges.append(merged.filter("merge IS NOT NULL").select("merge.*"))
            clusters = merged.drop("merge")
            n_clusters = merged.count()
        unordered = (
            reduce(DataFrame.unionByName, merges)
            .withColumn("height", F.sqrt("cost"))
            .drop("cost")
        )
        return cls(
            points,
            materialize(
                with_row_index(materialize(unordered), _MERGE_ORDER, "merge_no")
            ),
        )

    def linkage(self) -> DataFrame:
        """Return all merges with `merge_no`, `left_id`, `right_id`, `height` and the merged size `n_points`."""
        return self.merges.selectExpr(
            "merge_no",
            "left_id",
            "right_id",
            "height",
            "left_size + right_size AS n_points",
        )

    def dendrogram(self, n_leaves: int = 30) -> DataFrame:
        """Return the merges of the last `n_leaves` clusters, each with the `n_clusters` remaining after it."""
        n_clusters = self.points.n_points - 1 - F.col("merge_no")
        top_merges = self.merges.filter(n_clusters < n_leaves)
        return top_merges.select(
            n_clusters.cast("int").alias("n_clusters"),
            *top_merges.drop("merge_no").columns,
        )

    def clusters(self, k: int) -> DataFrame:
        """Cut the tree into `k` clusters and return every point with its `cluster`, numbered by smallest id.

        Each point's root is found by pointer jumping, which doubles the distance covered in every iteration.
        """
        if k < 1:
            raise ValueError("A cut has at least one cluster")
        n_points = self.points.n_points
        applied_merges = self.merges.filter(
            F.col("merge_no") < n_points - k
        ).selectExpr("right_id AS id", "left_id")
        parents = self.points.points.select("id").join(applied_merges, "id", "left")
        pointers = materialize(
            parents.selectExpr(
                "id", "coalesce(left_id, id) AS name", "left_id IS NULL AS arrived"
            )
        )
        root_labels = with_row_index(
            pointers.filter("arrived").select("name"), ["name"], "cluster"
        )
        while not pointers.filter("NOT arrived").isEmpty():
            next_pointers = pointers.selectExpr(
                "id AS name", "name AS next_name", "arrived"
            )
            jumped = join_lookup(
                pointers.drop("arrived"),
                next_pointers,
                ["name"],
                ["id"],
                at_most=n_points,
            )
            pointers = materialize_and_reset_stats(
                jumped.selectExpr("id", "next_name AS name", "arrived")
            )
        labels = join_lookup(
            pointers, root_labels, ["name"], ["id"], at_most=k
        ).selectExpr("id", "int(cluster) AS cluster")
        return self.points.points.join(labels, "id")

    def cuts(self, ks: Sequence[int]) -> DataFrame:
        """Return `clusters` for each k, with k as the `labelling`. Coarser cuts are derived from the finest one."""
        parts, clusters = self.nested_cuts(ks)
        return stack_labellings(parts, clusters).drop("part")

    def nested_cuts(self, ks: Sequence[int]) -> tuple[DataFrame, dict[int, Column]]:
        """Return the points with their finest-cut cluster as `part`, and a part-to-cluster expression for each k."""
        if min(ks) < 1:
            raise ValueError("A cut has at least one cluster")
        finest_cut = materialize_and_reset_stats(self.clusters(max(ks)))
        top_merges = self.dendrogram(max(ks)).collect()
        merged_ids = [
            cluster_id
            for merge in top_merges
            for cluster_id in (merge.left_id, merge.right_id)
        ]
        part_by_id = dict(
            finest_cut.filter(F.col("id").isin(merged_ids))
            .select("id", "cluster")
            .collect()
        )

        def build_cluster_expr(k: int) -> Column:
            root_part = np.arange(len(top_merges) + 1)
            for merge in top_merges:
                if merge.n_clusters >= k:
                    roots = root_part[
                        [part_by_id[merge.left_id], part_by_id[merge.right_id]]
                    ]
                    root_part[root_part == roots.max()] = roots.min()
            return F.get(
                constant(
                    np.unique(root_part, return_inverse=True)[1].tolist(), "array<int>"
                ),
                "part",
            )

        return finest_cut.withColumnRenamed("cluster", "part"), {
            k: build_cluster_expr(k) for k in ks
        }


def _copy_merges(points: VectorSet) -> DataFrame:
    """Merge each site's duplicate points into its lowest-id point, one at a time, at height 0."""
    shared_sites = points.sites.filter("weight > 1").withColumnRenamed("id", "left_id")
    duplicates = materialize(
        points.per_point(shared_sites, "left_id")
        .filter("id != left_id")
        .drop("features")
    )
    indexed = with_row_index(duplicates, ["id"], "left_size", by=["left_id"], start=1)
    return indexed.selectExpr(
        "left_id", "id AS right_id", "left_size", "1L AS right_size", "0D AS cost"
    )


def _merge_mutual_neighbours(clusters: DataFrame) -> DataFrame:
    """Merge mutual nearest neighbours. Grouping on the unordered (id, partner) pair gives at most two rows a group."""
    member = F.struct("id", "features", "weight", "cost")
    grouped = clusters.groupBy(F.least("id", "partner"), F.greatest("id", "partner"))
    pairs = grouped.agg(F.min(member).alias("a"), F.max(member).alias("b"))
    merge_fields = "a.id AS left_id, b.id AS right_id, a.weight AS left_size, b.weight AS right_size, a.cost AS cost"
    return pairs.selectExpr(
        "a.id AS id",
        "zip_with(a.features, b.features, (x, y) -> x + (y - x) * (b.weight / (a.weight + b.weight))) AS features",
        "if(a.id = b.id, a.weight, a.weight + b.weight) AS weight",
        f"if(a.id = b.id, NULL, struct({merge_fields})) AS merge",
    )


def _merge_within_tile(partition: KdPartition, clusters: pa.Table) -> pa.Table:
    """Merge clusters within one tile and return each cluster's last state and nearest neighbour (`partner`).

    For a cluster that was merged into its neighbour, `left_size` is the neighbour's size before the merge.
    """
    tile = clusters["tile"][0].as_py()
    centres = to_numpy_matrix(clusters).copy()
    ids, size = (values.copy() for values in to_numpy_arrays(clusters, "id", "weight"))
    active = pending = np.arange(len(ids))
    nearest = active.copy()
    cost = np.full(len(ids), np.inf)
    left_size = np.zeros(len(ids), np.int64)

    def to_marked(rows: np.ndarray) -> Marked:
        return Marked(ids[rows], centres[rows], 1 / size[rows])

    def can_merge_locally(rows: np.ndarray) -> np.ndarray:
        """Check the cost against the lower bound for a cross-tile merge: a single point on the nearest boundary."""
        return cost[rows] < _squared_height(
            np.square(partition.clearance(tile, centres[rows])), 1 / size[rows], 1
        )

    while len(pending):
        best, cost[pending] = WARD_COST.cheapest(to_marked(pending), to_marked(active))
        nearest[pending] = active[best]
        left = active[(nearest[nearest[active]] == active) & (active < nearest[active])]
        left = left[can_merge_locally(left) & can_merge_locally(nearest[left])]
        if not len(left):
            # Rounding error can leave a cached neighbour slightly suboptimal, so run one more full search.
            pending = active if len(pending) < len(active) else active[:0]
            continue
        right = nearest[left]
        left_size[right] = size[left]
        size[left] += size[right]
        centres[left] += (centres[right] - centres[left]) * (size[right] / size[left])[
            :, None
        ]
        changed = np.zeros(len(ids), bool)
        changed[left] = changed[right] = True
        active = active[left_size[active] == 0]
        # A merge never creates a nearer neighbour, so search again only for clusters whose neighbour was merged.
        pending = active[changed[nearest[active]]]
    result_cols = {"partner": ids[nearest], "cost": cost, "left_size": left_size}
    return with_arrays(clusters, features=as_lists(centres), weight=size, **result_cols)
