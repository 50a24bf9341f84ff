"""Compute nested coarse and fine segments in a few scans, without shuffling the points.

The Ward tree of a `GridSummary` is cut at both levels. Cells are then reassigned while that reduces the combined
inertia of the two levels. The grid is refined until the within-cell sum of squares is small relative to the inertia.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize
from cohortlens.segmentation.grid_summary import GridSummary
from cohortlens.segmentation.points import PointSet
from cohortlens.segmentation.ward import WardTree
from cohortlens.spatial.tasks import to_numpy_arrays

# Maximum within-cell sum of squares, as a fraction of the fine segments' inertia.
HIDDEN_SHARE = 0.02

# Stop reassigning cells once an iteration reduces the inertias by less than this fraction.
_TOLERANCE = 0.001

_CELL_COLUMNS = ["cell", "id", "x", "y", "weight"]
_CANDIDATE_COLUMNS = {
    "fine": "int",
    "coarse": "int",
    **dict.fromkeys(["near_x", "near_y", "coarse_x", "coarse_y"], "double"),
}


def ward_clusters_approx(
    points: DataFrame, n_coarse: int = 3, n_fine: int = 12
) -> DataFrame:
    """Return each point's `id`, `coarse_cluster` and `fine_cluster`, with clusters numbered in order of minimum id."""
    if not 1 <= n_coarse <= n_fine:
        raise ValueError(
            "There must be at least one coarse cluster, and no fewer fine ones"
        )
    summary = GridSummary.of(
        points.withColumn("weight", F.lit(1)), min_cells=max(256, 8 * n_fine)
    )
    if not len(summary.cells):
        return points.selectExpr("id", "0 AS coarse_cluster", "0 AS fine_cluster")
    segments = _fit_segments(summary, n_coarse, n_fine)
    while summary.hidden_squares().sum() > HIDDEN_SHARE * segments.inertias[1]:
        while summary.hidden_squares().sum() > HIDDEN_SHARE * segments.inertias[1] / 2:
            summary = summary.refined()
        segments = _fit_segments(summary, n_coarse, n_fine)
    labelled = join_lookup(
        summary.located,
        segments.numbered(),
        ["cell"],
        ["id"],
        at_most=len(summary.cells),
    )
    return labelled.select("id", "coarse_cluster", "fine_cluster")


@dataclass(frozen=True)
class _Segments:
    """Cells assigned to `fine` segments. `inertias` is [coarse, fine]; other arrays have one row per fine segment."""

    cells: DataFrame
    coarse_of: np.ndarray
    first_ids: np.ndarray
    fine_centres: np.ndarray
    coarse_centres: np.ndarray
    inertias: np.ndarray

    @classmethod
    def measure(cls, cells: DataFrame) -> _Segments:
        """Compute the centroids and inertias of both levels.

        Each cell needs its `fine` and `coarse` segment, and a reference point (`near_x`, `near_y`) near the fine one.
        """
        agg_exprs = [
            *(
                f"sum(weight * ({axis} - near_{axis})) / sum(weight) AS d{axis}"
                for axis in "xy"
            ),
            "sum(weight * (pow(x - near_x, 2) + pow(y - near_y, 2))) AS squares",
            "sum(weight) AS weight",
            "min(id) AS id",
        ]
        stats = (
            cells.groupBy("fine", "coarse", "near_x", "near_y")
            .agg(*map(F.expr, agg_exprs))
            .toArrow()
            .sort_by("fine")
        )
        coarse_of, first_ids, weight, sum_squares = to_numpy_arrays(
            stats, "coarse", "id", "weight", "squares"
        )
        offsets = np.column_stack(to_numpy_arrays(stats, "dx", "dy"))
        fine_centres = (
            np.column_stack(to_numpy_arrays(stats, "near_x", "near_y")) + offsets
        )
        sibling_weights = (coarse_of[:, None] == coarse_of) * weight
        coarse_centres = (
            sibling_weights @ fine_centres / sibling_weights.sum(axis=1, keepdims=True)
        )
        within_ss = (
            (sum_squares - weight * np.square(offsets).sum(axis=1)).clip(min=0).sum()
        )
        between_ss = weight @ np.square(fine_centres - coarse_centres).sum(axis=1)
        return cls(
            cells,
            coarse_of,
            first_ids,
            fine_centres,
            coarse_centres,
            np.array([within_ss + between_ss, within_ss]),
        )

    def moved(self, level_weights: np.ndarray) -> _Segments:
        """Run one iteration of Lloyd's algorithm on the weighted sum of the coarse and fine inertias."""
        rows = zip(
            range(len(self.coarse_of)),
            self.coarse_of.tolist(),
            *self.fine_centres.T,
            *self.coarse_centres.T,
        )
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in _CANDIDATE_COLUMNS.items()
        )
        candidates = constant(
            [dict(zip(_CANDIDATE_COLUMNS, row)) for row in rows],
            f"array<struct<{fields}>>",
        )

        def with_cost(candidate: Column) -> Column:
            terms = zip(level_weights.tolist(), ("coarse", "near"))
            cost = sum(
                weight * (F.col(axis) - candidate[f"{prefix}_{axis}"]) ** 2
                for weight, prefix in terms
                for axis in "xy"
            )
            return F.struct(cost.alias("cost"), candidate.alias("option"))

        assigned = self.cells.select(
            *_CELL_COLUMNS,
            F.array_min(F.transform(candidates, with_cost)).alias("best"),
        )
        return _Segments.measure(assigned.select(*_CELL_COLUMNS, "best.option.*"))

    def numbered(self) -> DataFrame:
        """Return each `cell` with its coarse and fine cluster, both numbered in order of minimum id."""
        coarse_min_ids = [
            self.first_ids[self.coarse_of == coarse].min() for coarse in self.coarse_of
        ]
        level_labels = (
            np.unique(min_ids, return_inverse=True)[1].tolist()
            for min_ids in (coarse_min_ids, self.first_ids)
        )
        coarse, fine = (
            F.get(constant(labels, "array<int>"), "fine") for labels in level_labels
        )
        return self.cells.select(
            "cell", coarse.alias("coarse_cluster"), fine.alias("fine_cluster")
        )


def _fit_segments(summary: GridSummary, n_coarse: int, n_fine: int) -> _Segments:
    spark = summary.located.sparkSession
    n_cells = len(summary.cells)
    cells = materialize(spark.createDataFrame(summary.cells.select(_CELL_COLUMNS)))
    tree = WardTree.fit(
        PointSet(
            cells,
            cells,
            int(to_numpy_arrays(summary.cells, "weight")[0].sum()),
            n_cells,
        )
    )
    ks = [min(n_coarse, n_cells), min(n_fine, n_cells)]
    cuts = tree.cuts(ks)
    labelled = tree.leaves.withColumns(
        {"coarse": cuts[ks[0]].cluster, "fine": cuts[ks[1]].cluster}
    )
    ref_points = labelled.groupBy("fine").agg(
        F.min("x").alias("near_x"), F.min("y").alias("near_y")
    )
    # `ref_points` is safe to broadcast: it has one row per fine segment.
    segments = _Segments.measure(
        materialize(
            labelled.join(F.broadcast(ref_points), "fine").join(
                cells["id", "cell"], "id"
            )
        )
    )
    if not segments.inertias.all():
        return segments
    level_weights = 0.5 / segments.inertias
    while len((updated := segments.moved(level_weights)).coarse_of) == ks[1]:
        improvement = level_weights @ (segments.inertias - updated.inertias)
        segments = updated
        if improvement < _TOLERANCE:
            break
    return segments
