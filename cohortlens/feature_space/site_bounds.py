"""Single-step silhouette bounds, for labellings whose centres, cells and small clusters together fit in one task.

Sites are partitioned into batches of bounded size (the `shift` column), and that summary is replicated to each batch.
Sites are paired with their candidate clusters only inside the task, and each task needs only one Python worker.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.feature_space.cluster_cells import Resolution, TargetClusters
from cohortlens.feature_space.rivals import TooManyCandidatesError, find_candidate_pairs
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize, shuffle_width
from cohortlens.spatial.boxes import UNREACHABLE_DISTANCE
from cohortlens.spatial.partners import Marked
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    to_numpy_matrix,
    apply_cogrouped,
    schema_to_ddl,
    with_arrays,
)

# A cluster too large for a mixed batch gets dedicated batches, which keeps their blocks compact.
SITES_PER_SHIFT = 65_536
SITES_PER_MIXED_SHIFT = 8192

# A batch with more (site, candidate cluster) pairs than this is recursively halved to bound worker memory.
RIVALS_PER_STEP = 2**19

# Blocks in a dense batch hold up to this many times the usual number of sites.
_MAX_BLOCK_GROWTH = 8

_SITES_PER_NARROWING = 512
_CREW = ["labelling", "crew"]


def compute_intervals_in_batches(
    sites: DataFrame,
    members: DataFrame,
    shapes: DataFrame,
    resolution: Resolution,
    mean_width: float,
) -> DataFrame:
    """Compute the silhouette `low`, `high` and `estimate` of `sites` against all `members` of the clusters in `shapes`.

    If a batch's block bounds are more than `mean_width` apart on average, the widest are recomputed site by site.
    """
    batch_group = F.expr(f"if(n_sites > {SITES_PER_MIXED_SHIFT}, key, -1)").alias(
        "crew"
    )
    n_batches = F.expr(
        f"ceil(sum(n_sites) / if(crew < 0, {SITES_PER_MIXED_SHIFT}, {SITES_PER_SHIFT})) AS n_shifts"
    )
    # Safe to broadcast: there are fewer batch groups than summary rows.
    batch_groups = F.broadcast(
        shapes.select("*", batch_group).groupBy("labelling", "crew").agg(n_batches)
    )
    # Hash the features so that batches and blocks do not depend on how the table was read.
    feature_hash = F.xxhash64("features").alias("lot")
    query_sites = sites.select(
        "id",
        "labelling",
        "weight",
        "size",
        "key",
        "features",
        batch_group,
        feature_hash,
    )
    query_sites = query_sites.join(batch_groups, _CREW)
    large_clusters = shapes.filter(F.col("n_sites") > 2 * SITES_PER_SHIFT)
    if resolution.block_size > 1 and not large_clusters.isEmpty():
        query_sites = _assign_batches_by_zone(
            query_sites, large_clusters, resolution.n_dims
        )
    else:
        query_sites = query_sites.selectExpr(
            "* EXCEPT (n_shifts)", "pmod(lot, n_shifts) AS shift", "1D AS crowding"
        )
    centres = shapes.selectExpr(
        "labelling", "key AS target", "centre AS features", "-inertia / size AS mark"
    )
    parts = resolution.parts(members, shapes)[0].join(
        F.broadcast(centres.select("labelling", "target")), "target"
    )
    summaries = centres.unionByName(parts, allowMissingColumns=True).join(
        batch_groups, "labelling"
    )
    batch_summaries = summaries.withColumn(
        "shift", F.expr("explode(sequence(0, n_shifts - 1))")
    ).drop("n_shifts", "part")
    schema = f"{schema_to_ddl(sites.select('id', 'labelling', 'weight'))}, low double, high double, estimate double"
    task = partial(_compute_intervals, resolution.block_size, mean_width)
    n_tasks = shuffle_width(sites.sparkSession)
    return apply_cogrouped(
        query_sites, batch_summaries, [*_CREW, "shift"], task, schema, n_tasks
    )


def _assign_batches_by_zone(
    query_sites: DataFrame, large_clusters: DataFrame, n_dims: int
) -> DataFrame:
    """Assign each site a batch (`shift`), splitting each large cluster into balanced, spatially local batches.

    A site's zone is its orthant around the cluster centre, in Gray code order so that consecutive zones are adjacent.
    `crowding` is the density of its batch within that zone, relative to plain hash partitioning.
    """
    sides = [f"int(features[{axis}] > centre[{axis}])" for axis in range(n_dims)]
    bits = [f"({' + '.join(sides[axis:])}) % 2 * {2**axis}" for axis in range(n_dims)]
    centres = F.broadcast(
        large_clusters.selectExpr("labelling", "key AS crew", "centre")
    )
    zoned_sites = query_sites.join(centres, _CREW, "left").selectExpr(
        *query_sites.columns, f"coalesce({' + '.join(bits)}, 0) AS zone"
    )
    group_window = Window.partitionBy(_CREW)
    window_sums = {
        "n_up_to": F.sum("count").over(group_window.orderBy("zone")),
        "n_all": F.sum("count").over(group_window),
    }
    zone_counts = materialize(
        zoned_sites.groupBy(*_CREW, "zone").count().withColumns(window_sums)
    )
    return join_lookup(
        zoned_sites, zone_counts, [*_CREW, "zone"], spread_by=["lot"]
    ).selectExpr(
        *query_sites.drop("n_shifts").columns,
        "(n_up_to - 1 - pmod(lot, count)) * n_shifts div n_all AS shift",
        "least(n_shifts, n_all / count) AS crowding",
    )


def _compute_intervals(
    block_size: int, mean_width: float, sites: pa.Table, summary: pa.Table
) -> pa.Table:
    sites = sites.sort_by("lot")
    if len(sites):
        # Scaling block size with density keeps blocks about as narrow as in a batch that spans a whole cluster.
        (density,) = to_numpy_arrays(sites, "crowding")
        block_size = int(
            block_size * np.clip(1 / np.mean(1 / density), 1, _MAX_BLOCK_GROWTH)
        )
    low, high, estimate = (
        _bounds(block_size, mean_width, sites, summary)
        if len(sites)
        else np.empty((3, 0))
    )
    return with_arrays(
        sites.select(["id", "labelling", "weight"]),
        low=low,
        high=high,
        estimate=estimate,
    )


def _bounds(
    block_size: int, mean_width: float, sites: pa.Table, summary: pa.Table
) -> np.ndarray:
    features, (own_keys, sizes, weights) = to_numpy_matrix(sites), to_numpy_arrays(
        sites, "key", "size", "weight"
    )
    centres = summary.filter(summary["mark"].is_valid())
    keys, marks = to_numpy_arrays(centres, "target", "mark")
    try:
        max_pairs = max(RIVALS_PER_STEP, len(keys))
        _, site_indices, candidates = find_candidate_pairs(
            features,
            own_keys,
            UNREACHABLE_DISTANCE / 2,
            Marked(keys, to_numpy_matrix(centres), marks),
            max_pairs,
        )
    except TooManyCandidatesError:
        site_indices = candidates = None
    if site_indices is None:
        intervals = np.empty((3, len(sites)))
        for half in np.array_split(
            np.argsort(features[:, features.var(axis=0).argmax()], kind="stable"), 2
        ):
            intervals[:, half] = _bounds(
                block_size, mean_width, sites.take(half), summary
            )
        return intervals
    parts = summary.filter(summary["mark"].is_null())
    targets = TargetClusters(parts, *to_numpy_arrays(parts, "target"))
    query_indices = np.concatenate([np.arange(len(own_keys)), site_indices])
    target_keys = np.concatenate([own_keys, keys[candidates]])
    means = targets.mean_distances(features[query_indices], target_keys, block_size)
    a, b = _own_and_neighbour_means(means, site_indices)
    intervals = _compute_silhouettes(a, b, sizes)
    widest_first = np.argsort((intervals[0] - intervals[1]) * weights, kind="stable")
    for start in range(0, len(own_keys) if block_size > 1 else 0, _SITES_PER_NARROWING):
        if np.average(intervals[1] - intervals[0], weights=weights) <= mean_width:
            break
        may_affect_score = (target_keys == own_keys[query_indices]) | (
            means[0] <= b[1, query_indices]
        )
        refine_mask = may_affect_score & np.isin(
            query_indices, widest_first[start : start + _SITES_PER_NARROWING]
        )
        means[:, refine_mask] = targets.mean_distances(
            features[query_indices[refine_mask]], target_keys[refine_mask]
        )
        a, b = _own_and_neighbour_means(means, site_indices)
        intervals = _compute_silhouettes(a, b, sizes)
    return intervals


def _own_and_neighbour_means(
    means: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each site's mean distances to its own cluster and to the nearest other cluster.

    `means` has one column for each site's own cluster, followed by one candidate column per site index in `rows`.
    """
    intra_means, candidate_means = np.split(means, [means.shape[1] - len(rows)], axis=1)
    nearest_means = np.full(intra_means.shape, np.inf)
    for minima, candidates in zip(nearest_means, candidate_means):
        np.minimum.at(minima, rows, candidates)
    return intra_means, nearest_means


def _compute_silhouettes(
    intra_means: np.ndarray, b: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    # The intra-cluster mean includes the point itself. Its upper bound gives the silhouette's lower bound.
    a = intra_means[[1, 0, 2]] * sizes / np.maximum(sizes - 1, 1)
    return np.divide(
        b - a, np.maximum(a, b), out=np.zeros(a.shape), where=(sizes > 1) & (a != b)
    )
