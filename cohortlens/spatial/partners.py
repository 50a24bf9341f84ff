"""Minimum-cost neighbour search by branch and bound. The cost depends on each row's `mark`, a weight such as a size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import materialize
from cohortlens.spatial.boxes import (
    LEAF_SIZE,
    UNREACHABLE_DISTANCE,
    PairPredicate,
    BoundingBoxTree,
    PointLeaves,
    PairBatches,
)
from cohortlens.spatial.meetings import cogroup_lookup
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    to_numpy_matrix,
    schema_to_ddl,
    with_arrays,
)
from cohortlens.spatial.tiles import KdPartition, bounding_box, replicate_to_tiles

NEIGHBOUR_SCHEMA = "partner bigint, cost double"

# Below this many queries, a brute-force scan is faster than indexing the reference points into leaves.
_BRUTE_FORCE_MAX_QUERIES = 32

_FLOAT_MAX = np.finfo(float).max

# Larger than the cost of any reachable neighbour, but small enough to avoid overflow.
_UNBOUNDED_LIMIT = 1e30 * UNREACHABLE_DISTANCE


class Marked(NamedTuple):
    """The `id`, `features` and `mark` columns of a batch, as NumPy arrays."""

    ids: np.ndarray
    points: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Marked":
        """Build from an Arrow table or record batch."""
        ids, marks = to_numpy_arrays(batch, "id", "mark")
        return cls(ids, to_numpy_matrix(batch), marks)


@dataclass(frozen=True)
class CostModel:
    """Pairwise `cost(squared_distance, own_mark, other_mark)`: non-decreasing in distance, non-increasing in `other_mark`.

    Self-matches are excluded. With `must_differ`, so are rows with identical coordinates.

    The optional `reach(limit, own_mark)` makes the search much faster. It returns `base` and `slope` such that any
    neighbour costing at most `limit` lies within the squared distance base + slope * other_mark.
    """

    cost: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    must_differ: bool = False
    reach: (
        Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | float]] | None
    ) = None

    def within(self, queries: Marked, limits: np.ndarray) -> PairPredicate:
        """Return a predicate selecting the boxes that could contain a neighbour within each query's cost limit."""
        return lambda query_idx, sq_dists, marks: self.cost(
            sq_dists, queries.marks[query_idx], marks
        ) <= limits[query_idx].clip(max=_FLOAT_MAX)

    def cheapest(
        self, queries: Marked, references: Marked, limits: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and cost of each query's minimum-cost reference point.

        Ties go to the lowest index. A query with no match within its limit gets -1 and the limit.
        """
        n_references = len(references.ids)
        use_brute_force = len(queries.ids) < _BRUTE_FORCE_MAX_QUERIES
        leaves = PointLeaves(
            references.points, n_references if use_brute_force else LEAF_SIZE
        )
        boxes = leaves.boxes(references.marks)
        best_idx = np.full(len(queries.ids), n_references)
        best_costs = np.full(len(queries.ids), limits, float)

        def score_leaf_pairs(pairs: PairBatches) -> Iterator[tuple[np.ndarray, ...]]:
            for query_idx, leaf in pairs:
                ref_idx = leaves.members[leaf]
                sq_dists = leaves.squared_distances(queries.points[query_idx], leaf)
                costs = self.cost(
                    sq_dists, queries.marks[query_idx, None], references.marks[ref_idx]
                )
                pair, slot = np.nonzero(
                    costs <= best_costs[query_idx, None].clip(max=_FLOAT_MAX)
                )
                yield query_idx[pair], ref_idx[pair, slot], sq_dists[pair, slot], costs[
                    pair, slot
                ]

        def score_within_radius() -> Iterator[tuple[np.ndarray, ...]]:
            def get_radius_bound(
                query_idx: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray | float]:
                return self.reach(
                    np.minimum(best_costs[query_idx], _UNBOUNDED_LIMIT),
                    queries.marks[query_idx],
                )

            for query_idx, ref_idx, sq_dists in leaves.sift(
                queries.points, get_radius_bound, references.marks
            ):
                costs = self.cost(
                    sq_dists, queries.marks[query_idx], references.marks[ref_idx]
                )
                within_limit = costs <= best_costs[query_idx]
                yield query_idx[within_limit], ref_idx[within_limit], sq_dists[
                    within_limit
                ], costs[within_limit]

        if use_brute_force:
            candidates = score_leaf_pairs(boxes.nearby(queries.points))
        elif self.reach:
            candidates = chain(
                score_leaf_pairs(boxes.nearby(queries.points)), score_within_radius()
            )
        else:
            candidates = score_leaf_pairs(
                chain(
                    boxes.nearby(queries.points),
                    boxes.search(queries.points, self.within(queries, best_costs)),
                )
            )
        for query_idx, ref_idx, sq_dists, costs in candidates:
            is_valid = (references.ids[ref_idx] != queries.ids[query_idx]) & (
                sq_dists < UNREACHABLE_DISTANCE
            )
            is_valid &= (sq_dists > 0) | (not self.must_differ)
            query_idx, ref_idx, costs = (
                query_idx[is_valid],
                ref_idx[is_valid],
                costs[is_valid],
            )
            best_idx[query_idx[costs < best_costs[query_idx]]] = n_references
            np.minimum.at(best_costs, query_idx, costs)
            np.minimum.at(
                best_idx,
                query_idx,
                np.where(costs == best_costs[query_idx], ref_idx, n_references),
            )
        return np.where(best_idx < n_references, best_idx, -1), best_costs


def add_group_axis(features: Column | str, group: Column | str) -> Column:
    """Append an axis to `features` that places groups too far apart to match, so they can share one index."""
    return F.array_append(features, F.xxhash64(group) * 1e100)


def find_min_cost_neighbours(
    df: DataFrame, n_rows: int, n_dims: int, cost_model: CostModel
) -> DataFrame:
    """Add each row's minimum-cost neighbour as `partner`, along with its `cost`.

    Ties go to the smallest id. The cost is infinite for rows with no neighbour.
    """

    def search_within_tile(tile: pa.Table) -> pa.Table:
        references = Marked.of(tile)
        best_idx, costs = cost_model.cheapest(references, references)
        return with_arrays(tile, partner=references.ids[best_idx], cost=costs)

    partition = KdPartition.fit(df, n_rows, n_dims)
    tiled_df = partition.per_tile(df, search_within_tile, NEIGHBOUR_SCHEMA)
    return (
        refine_across_tiles(
            materialize(tiled_df), partition.n_tiles, n_dims, cost_model
        )
        if partition.depth
        else tiled_df
    )


def refine_across_tiles(
    tiled_df: DataFrame, n_tiles: int, n_dims: int, cost_model: CostModel
) -> DataFrame:
    """Refine the tile-local `partner` and `cost` of each row in the materialized `tiled_df` to the global minimum."""

    def find_candidate_tiles(
        tree: BoundingBoxTree, batch: pa.RecordBatch
    ) -> PairBatches:
        queries = Marked.of(batch)
        return tree.search(
            queries.points, cost_model.within(queries, *to_numpy_arrays(batch, "cost"))
        )

    def search_tile(query_table: pa.Table, reference_table: pa.Table) -> pa.Table:
        references = Marked.of(reference_table.sort_by("id"))
        best_idx, costs = cost_model.cheapest(
            Marked.of(query_table), references, *to_numpy_arrays(query_table, "cost")
        )
        return with_arrays(
            query_table, partner=references.ids[best_idx], cost=costs
        ).filter(best_idx >= 0)

    boxes_df = tiled_df.groupBy("tile").agg(
        *bounding_box(n_dims), F.max("mark").alias("mark")
    )
    replicated_df = replicate_to_tiles(
        tiled_df.withColumnRenamed("tile", "home"), boxes_df, find_candidate_tiles
    )
    query_df = replicated_df.filter("tile != home").drop("home")
    candidates_df = cogroup_lookup(
        query_df,
        tiled_df.select("tile", "id", "features", "mark"),
        "tile",
        n_tiles,
        search_tile,
        schema_to_ddl(query_df),
    )
    input_columns = tiled_df.drop("tile", "partner", "cost").columns
    best_df = (
        tiled_df.unionByName(candidates_df)
        .groupBy(input_columns)
        .agg(F.min(F.struct("cost", "partner")).alias("best"))
    )
    return best_df.select(*input_columns, "best.partner", "best.cost")
