"""Centroid-based clustering metrics: inertia, Davies-Bouldin and Calinski-Harabasz.

Points whose `cluster` is null or noise are not scored. A score is null unless there are at least two clusters and
more scored points than clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.vectors import estimate_row_bytes, materialize_sites
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize
from cohortlens.segmentation.profiles import filter_segmented
from cohortlens.spatial.partners import (
    CostModel,
    find_min_cost_neighbours,
    add_group_axis,
)
from cohortlens.spatial.tiles import build_axis_array

CLUSTER_KEYS = ["labelling", "cluster"]
SCORABLE_CONDITION = "n_clusters >= 2 AND n_clusters < n_points"


@dataclass(frozen=True)
class Clusters:
    """The clusters of one or more labellings, `n_clusters` in total.

    `sites` holds the deduplicated points, each with a `weight` and a unique `id`. `shapes` holds per-cluster
    statistics: a unique `key`, `size`, `n_sites`, `centre`, `inertia` (sum of squared distances to the centre) and
    `spread` (mean distance to the centre).
    """

    sites: DataFrame
    shapes: DataFrame
    n_clusters: int
    n_dims: int

    @classmethod
    def of(cls, labelled: DataFrame, are_sites: bool = False) -> Clusters:
        """Build clusters from the `features` and `cluster` columns. `labelling` defaults to 0 and `weight` to 1.

        Duplicate rows are merged by summing their weights, unless `are_sites` marks them as already deduplicated.
        """
        defaults = {"labelling": F.lit(0), "weight": F.lit(1).cast("long")}
        points = labelled.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in labelled.columns
            }
        )
        clustered = filter_segmented(points).select(*CLUSTER_KEYS, "features", "weight")
        if not are_sites:
            clustered = clustered.groupBy(*CLUSTER_KEYS, "features").agg(
                F.sum("weight").alias("weight")
            )
        with_ids = clustered.withColumn("id", F.monotonically_increasing_id())
        sites, _, n_dims, n_clusters = materialize_sites(
            with_ids, F.count_distinct(F.struct(*CLUSTER_KEYS))
        )

        # Clamp the mean to [min, max] so the centre of a cluster of identical points is exact despite rounding.
        mean_sql = "greatest(min(features[{i}]), least(sum(weight * features[{i}]) / sum(weight), max(features[{i}])))"
        aggregates = [
            F.sum("weight").alias("size"),
            F.count("*").alias("n_sites"),
            F.min("id").alias("key"),
        ]
        centres = sites.groupBy(CLUSTER_KEYS).agg(
            *aggregates, build_axis_array(mean_sql, n_dims).alias("centre")
        )
        clusters = cls(sites, centres, n_clusters, n_dims)
        members = clusters.members(centres).withColumn(
            "squared", squared_distance("features", "centre", n_dims)
        )
        dispersion_exprs = [
            "sum(weight * squared) AS inertia",
            "sum(weight * sqrt(squared)) / sum(weight) AS spread",
        ]
        return cls(
            sites,
            materialize(
                members.groupBy(centres.columns).agg(*map(F.expr, dispersion_exprs))
            ),
            n_clusters,
            n_dims,
        )

    def members(self, cluster_stats: DataFrame) -> DataFrame:
        """Return the sites of the clusters in `cluster_stats` (rows of `shapes`), joined with its columns."""
        max_bytes = 2 * self.n_clusters * estimate_row_bytes(self.n_dims)
        return join_lookup(
            self.sites,
            cluster_stats,
            CLUSTER_KEYS,
            spread_by=["id"],
            max_bytes=max_bytes,
        )


def cluster_scores(clusters: Clusters) -> DataFrame:
    """Compute clustering metrics for each `labelling`.

    Returns `n_points`, `n_clusters`, `inertia`, `total_ss`, `davies_bouldin` and `calinski_harabasz`.
    """
    return scores_from_cluster_stats(
        clusters.shapes, clusters.n_clusters, clusters.n_dims
    )


def scores_from_cluster_stats(
    cluster_stats: DataFrame, max_clusters: int, n_dims: int
) -> DataFrame:
    """Compute `cluster_scores` from each cluster's `size`, `centre`, `inertia` and `spread`.

    Each cluster's worst Davies-Bouldin ratio is found by branch and bound, so it is compared only with its neighbours.
    """
    global_centre = build_axis_array(
        "sum(size * centre[{i}]) / sum(size)", n_dims
    ).alias("middle")
    # Safe to broadcast: there is only one global centre per labelling.
    centred = cluster_stats.join(
        F.broadcast(cluster_stats.groupBy("labelling").agg(global_centre)), "labelling"
    ).select(
        "labelling",
        "size",
        "inertia",
        (F.col("size") * squared_distance("centre", "middle", n_dims)).alias("between"),
        F.col("cluster").cast("long").alias("id"),
        add_group_axis("centre", "labelling").alias("features"),
        F.col("spread").alias("mark"),
    )
    agg_exprs = [
        "sum(size) AS n_points",
        "int(count(*)) AS n_clusters",
        "sum(inertia) AS within_ss",
        "sum(between) AS between_ss",
        "avg(1 / cost) AS overlap",
    ]
    with_neighbours = find_min_cost_neighbours(
        centred, max_clusters, n_dims + 1, CostModel(_separation, must_differ=True)
    )
    variance_ratio = (
        "between_ss / (n_clusters - 1) / (within_ss / (n_points - n_clusters))"
    )
    scores = {
        "inertia": "within_ss",
        "total_ss": "within_ss + between_ss",
        "davies_bouldin": "overlap",
        "calinski_harabasz": f"if(within_ss = 0, 1D, {variance_ratio})",
    }
    score_exprs = [
        f"if({SCORABLE_CONDITION}, {score}, NULL) AS {name}"
        for name, score in scores.items()
    ]
    totals = with_neighbours.groupBy("labelling").agg(*map(F.expr, agg_exprs))
    return totals.selectExpr("labelling", "n_points", "n_clusters", *score_exprs)


def squared_distance(a: str, b: str, n_dims: int) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    return F.expr(
        _balanced_sum_sql(
            [f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(n_dims)]
        )
    )


def _balanced_sum_sql(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _separation(
    squared: np.ndarray, spread: np.ndarray, other_spread: np.ndarray
) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.sqrt(squared) / (spread + other_spread)
