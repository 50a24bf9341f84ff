"""Branch-and-bound search over cluster centres for candidates that could have the lowest mean distance from a site.

The mean distance to a cluster lies between d and sqrt(d^2 + variance), where d is the distance to the cluster's centre.
Any cluster whose centre is farther away than the smallest such upper bound can therefore be pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.vectors import estimate_row_bytes
from cohortlens.runtime import materialize
from cohortlens.spatial.boxes import (
    UNREACHABLE_DISTANCE,
    BoundingBoxTree,
    PointLeaves,
    PairBatches,
    concat_pair_batches,
)
from cohortlens.spatial.meetings import broadcast_or_cogroup_lookup, cogroup_lookup
from cohortlens.spatial.partners import Marked, CostModel, add_group_axis
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    to_numpy_matrix,
    schema_to_ddl,
    with_arrays,
)
from cohortlens.spatial.tiles import KdPartition, bounding_box, replicate_to_tiles

# A centre's `mark` is the negated variance of its cluster.
_MEAN_SQUARE_COST = CostModel(
    lambda sq_dist, _, mark: sq_dist - mark, reach=lambda limit, _: (limit, 1.0)
)


class TooManyCandidatesError(Exception):
    """Raised when the total number of candidate pairs exceeds the caller's limit."""


def with_target_clusters(
    sites: DataFrame, cluster_stats: DataFrame, max_clusters: int, n_dims: int
) -> DataFrame:
    """Repeat each site for its own cluster (`key`) and each candidate cluster, adding `target` and `n_target_sites`."""
    features = add_group_axis("centre", "labelling").alias("features")
    mark = F.expr("-inertia / size AS mark")
    centres = cluster_stats.select(F.col("key").alias("id"), features, mark, "n_sites")
    initial_columns = {
        "features": add_group_axis("features", "labelling"),
        "limit": F.lit(UNREACHABLE_DISTANCE / 2),
    }
    queries = sites.withColumns(initial_columns).selectExpr(
        "*", "key AS target", "n_sites AS n_target_sites"
    )
    schema = f"{schema_to_ddl(queries)}, tile int"

    partition = KdPartition.fit(centres, max_clusters, n_dims + 1)
    if partition.n_tiles == 1:
        # Generate the single tile id with explode so it stays a join key instead of being constant-folded.
        join_sides = (
            df.selectExpr("*", "explode(array(0)) AS tile") for df in (queries, centres)
        )
        candidates = broadcast_or_cogroup_lookup(
            *join_sides,
            max_clusters * estimate_row_bytes(n_dims),
            ["tile"],
            partial(_find_tile_candidates, True),
            schema,
        )
    else:
        centres = materialize(partition.with_tiles(centres))
        boxes = materialize(
            centres.groupBy("tile").agg(
                *bounding_box(n_dims + 1), F.lit(0).alias("mark")
            )
        )
        initial_queries = replicate_to_tiles(
            queries, boxes, lambda tree, rows: tree.nearby(to_numpy_matrix(rows))
        )
        candidates = materialize(
            cogroup_lookup(
                initial_queries,
                centres,
                "tile",
                partition.n_tiles,
                partial(_find_tile_candidates, True),
                schema,
            )
        )
        replicated_queries = replicate_to_tiles(
            candidates.filter("target = key").withColumnRenamed("tile", "seen"),
            boxes,
            _find_pairs_within_limit,
        )
        remaining_queries = replicated_queries.filter("tile != seen").drop("seen")
        candidates = candidates.union(
            cogroup_lookup(
                remaining_queries,
                centres,
                "tile",
                partition.n_tiles,
                partial(_find_tile_candidates, False),
                schema,
            )
        )
    return candidates.drop("tile", "limit").withColumn(
        "features", F.slice("features", 1, n_dims)
    )


def find_candidate_pairs(
    points: np.ndarray,
    cluster_keys: np.ndarray,
    limits: np.ndarray | float,
    centres: Marked,
    max_pairs: float = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the limits tightened by `centres`, and each candidate pair's point and centre indices, sorted by point."""
    _, limits = _MEAN_SQUARE_COST.cheapest(
        Marked(cluster_keys, points, np.zeros(len(cluster_keys))), centres, limits
    )

    def iter_candidate_batches() -> PairBatches:
        n_pairs = 0
        for rows, centre_indices, sq_dists in PointLeaves(centres.points).sift(
            points, lambda rows: (limits[rows], 0.0)
        ):
            is_candidate = (sq_dists <= limits[rows]) & (
                centres.ids[centre_indices] != cluster_keys[rows]
            )
            if (n_pairs := n_pairs + is_candidate.sum()) > max_pairs:
                raise TooManyCandidatesError
            yield rows[is_candidate], centre_indices[is_candidate]

    pairs = concat_pair_batches(iter_candidate_batches())
    return limits, *pairs[:, np.argsort(pairs[0], kind="stable")]


def _find_pairs_within_limit(
    boxes: BoundingBoxTree, askers: pa.Table | pa.RecordBatch
) -> PairBatches:
    (limits,) = to_numpy_arrays(askers, "limit")
    return boxes.search(
        to_numpy_matrix(askers), lambda rows, sq_dists, marks: sq_dists <= limits[rows]
    )


def _find_tile_candidates(
    keep_askers: bool, askers: pa.Table, centres: pa.Table
) -> pa.Table:
    """Tighten each query's limit using one tile's centres, and emit a row for every other cluster within that limit.

    If `keep_askers` is set, the query rows themselves are also returned, with their updated limits.
    """
    limits, rows, centre_indices = find_candidate_pairs(
        to_numpy_matrix(askers),
        *to_numpy_arrays(askers, "key", "limit"),
        Marked.of(centres),
    )
    askers = with_arrays(askers, limit=limits)
    targets = centres.select(["id", "n_sites"]).take(centre_indices)
    candidates = with_arrays(
        askers.take(rows), target=targets["id"], n_target_sites=targets["n_sites"]
    )
    return pa.concat_tables([askers, candidates]) if keep_askers else candidates
