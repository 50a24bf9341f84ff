"""Silhouette scores with guaranteed error bounds, for any number of points, clusters and dimensions.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the other points of its cluster and b its
lowest mean distance to another cluster. It is 0 if the point is alone in its cluster, or if both are 0.

The computation uses two trees. One indexes the cluster centres and prunes, for each site (distinct feature vector), the
candidate clusters that could determine b. The other splits each cluster into cells, whose moments bound the distances
to all of their points. Bounds that are still too wide are refined with finer cells, and finally with exact distances.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.feature_space.cluster_cells import Resolution
from cohortlens.feature_space.rivals import with_target_clusters
from cohortlens.feature_space.scores import CLUSTER_KEYS, SCORABLE_CONDITION, Clusters
from cohortlens.feature_space.site_bounds import compute_intervals_in_batches
from cohortlens.operators import joins
from cohortlens.runtime import materialize
from cohortlens.sources.records import from_records
from cohortlens.spatial import tiles
from cohortlens.spatial.tasks import schema_to_ddl

_INTERVAL_COLUMNS = ("low", "high", "estimate")
_SUMMARY_SCHEMA = "n_points bigint, n_clusters int, silhouette_low double, silhouette_high double, silhouette double"


def silhouette_bounds(clusters: Clusters, tolerance: float = 0.005) -> DataFrame:
    """Return `n_points`, `n_clusters` and bounds on the mean silhouette for each `labelling`.

    `silhouette_low` and `silhouette_high` are guaranteed to enclose the mean, and are equal or less than `tolerance`
    apart. `silhouette` is an estimate between them. All three are null unless there are at least two clusters and more
    points than clusters.
    """
    search = _Search.of(clusters)
    pending_counts = {
        row.labelling: row.n_points for row in search.labellings if row.is_scorable
    }
    resolution = Resolution.for_means(
        clusters.n_dims, max(pending_counts.values(), default=0)
    )
    sites = search.sites
    converged_sums = {labelling: np.zeros(3) for labelling in pending_counts}
    means = {}
    is_converged = F.expr("high - low") <= tolerance / 2
    while pending_counts:
        intervals = materialize(
            search.intervals(sites, resolution, mean_width=0.95 * tolerance)
        )
        totals = intervals.groupBy("labelling", is_converged).agg(
            *(F.expr(f"sum(weight * {name})") for name in _INTERVAL_COLUMNS)
        )
        unconverged_sums = {labelling: np.zeros(3) for labelling in pending_counts}
        for labelling, converged, *sums in totals.collect():
            (converged_sums if converged else unconverged_sums)[labelling] += sums
        for labelling, sums in unconverged_sums.items():
            low, high, estimate = (converged_sums[labelling] + sums) / pending_counts[
                labelling
            ]
            if high - low < tolerance or not np.ptp(sums):
                means[labelling] = low, high, min(max(estimate, low), high)
                del pending_counts[labelling]
        sites = search.among(
            intervals.filter(
                ~is_converged & F.col("labelling").isin(list(pending_counts))
            )
        )
        resolution = resolution.finer()
    rows = [
        (*row[:3], *means.get(row.labelling, [None] * 3)) for row in search.labellings
    ]
    return from_records(
        sites.sparkSession,
        rows,
        f"{schema_to_ddl(sites.select('labelling'))}, {_SUMMARY_SCHEMA}",
    )


def silhouette_samples(
    labelled_points: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return each scored point of one labelling with `silhouette_low` and `silhouette_high`, at most `tolerance` apart.

    `silhouette` is an estimate between the bounds. A tolerance of 0 gives exact values, in time proportional to the
    number of points times the cluster size, so it is best suited to many small clusters.
    """
    clusters = Clusters.of(labelled_points.select("cluster", "features"))
    resolution = (
        Resolution.first(clusters.n_dims)
        if tolerance
        else Resolution.exact(clusters.n_dims)
    )
    search = _Search.of(clusters)
    exceeds_tolerance = F.expr("high - low") > tolerance
    intervals = materialize(search.intervals(search.sites, resolution))
    while not intervals.filter(exceeds_tolerance).isEmpty():
        resolution = resolution.finer()
        refined = materialize(
            search.intervals(
                search.among(intervals.filter(exceeds_tolerance)), resolution
            )
        )
        intervals = intervals.filter(~exceeds_tolerance).union(refined)
    bounds = intervals.selectExpr(
        "id",
        "low AS silhouette_low",
        "high AS silhouette_high",
        "estimate AS silhouette",
    )
    site_scores = materialize(
        clusters.sites.select("id", "cluster", "features").join(bounds, "id").drop("id")
    )
    return joins.join_lookup(
        labelled_points, site_scores, ["cluster", "features"], spread_by=["id"]
    )


@dataclass(frozen=True)
class _Search:
    """Silhouette search inputs: counts for all `labellings`, and the `shapes` and `sites` of the scorable ones."""

    clusters: Clusters
    labellings: list[Row]
    shapes: DataFrame
    sites: DataFrame

    @classmethod
    def of(cls, clusters: Clusters) -> "_Search":
        counts = clusters.shapes.groupBy("labelling").agg(
            F.expr("sum(size) n_points"), F.expr("count(*) n_clusters")
        )
        labellings = counts.selectExpr(
            "*", f"{SCORABLE_CONDITION} AS is_scorable"
        ).collect()
        shapes = clusters.shapes.filter(
            F.col("labelling").isin([row[0] for row in labellings if row.is_scorable])
        )
        return cls(
            clusters,
            labellings,
            shapes,
            clusters.members(shapes.select(*CLUSTER_KEYS, "key", "size", "n_sites")),
        )

    def among(self, selected: DataFrame) -> DataFrame:
        """Return the sites whose ids appear in `selected`."""
        return self.sites.join(selected.select("id"), "id", "left_semi")

    def intervals(
        self, sites: DataFrame, resolution: Resolution, mean_width: float = 0.0
    ) -> DataFrame:
        """Compute `low` and `high` silhouette bounds for `sites`. `mean_width` is the target width for block bounds."""
        n_bytes = F.sum(resolution.typical_bytes(F.col("n_sites")))
        fits_in_task = (n_bytes <= joins.BROADCAST_BYTES) & (
            F.count("*") <= tiles.TILE_ROWS
        )
        size_checks = (
            self.shapes.groupBy("labelling").agg(fits_in_task.alias("fits")).collect()
        )
        results = []
        is_small = F.col("labelling").isin(
            [row.labelling for row in size_checks if row.fits]
        )
        if any(row.fits for row in size_checks):
            tables = (
                table.filter(is_small) for table in (sites, self.sites, self.shapes)
            )
            results.append(
                compute_intervals_in_batches(*tables, resolution, mean_width)
            )
        if not results or not all(row.fits for row in size_checks):
            large_search = replace(
                self,
                shapes=self.shapes.filter(~is_small),
                sites=self.sites.filter(~is_small),
            )
            results.append(large_search._by_visits(sites.filter(~is_small), resolution))
        return reduce(DataFrame.unionByName, results)

    def _by_visits(self, sites: DataFrame, resolution: Resolution) -> DataFrame:
        """Compute bounds for labellings of any size by pairing each site with its own and every candidate cluster."""
        site_cols = ["id", "labelling", "weight", "size", "key"]
        pairs = with_target_clusters(
            sites, self.shapes, self.clusters.n_clusters, self.clusters.n_dims
        )
        pairs = pairs.select(*site_cols, "features", "target", "n_target_sites")
        # Repartition by id so that both aggregations below share one shuffle.
        partial_means = resolution.mean_distances(
            pairs, self.sites, self.shapes
        ).repartition("id")
        means = partial_means.groupBy(*site_cols, "target").agg(
            *(F.sum(name).alias(name) for name in _INTERVAL_COLUMNS)
        )
        # The mean over the site's own cluster includes the point itself, at distance 0.
        intra_exprs = [
            f"max(if(target = key, {name}, 0)) * size / greatest(size - 1, 1) AS a_{name}"
            for name in _INTERVAL_COLUMNS
        ]
        nearest_exprs = [
            f"min(if(target = key, NULL, {name})) AS b_{name}"
            for name in _INTERVAL_COLUMNS
        ]
        bounds = [
            _silhouette_expr(f"a_{a}", f"b_{b}").alias(b)
            for a, b in zip(("high", "low", "estimate"), _INTERVAL_COLUMNS)
        ]
        return (
            means.groupBy(site_cols)
            .agg(*map(F.expr, intra_exprs + nearest_exprs))
            .select("id", "labelling", "weight", *bounds)
        )


def _silhouette_expr(a: str, b: str) -> Column:
    return F.expr(f"if(size = 1 OR {a} = {b}, 0D, ({b} - {a}) / greatest({a}, {b}))")
