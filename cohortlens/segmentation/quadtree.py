"""An adaptive quadtree over sites, stored in DataFrames, with a grid of Chebyshev nodes in each cell.

A cell is a struct of its `level` and its grid coordinates `cx`, `cy` at that level. A cell with more than
`MAX_LEAF_SITES` sites is an internal cell (flagged `crowded`) and is split into four; all other cells are leaves.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize

MAX_LEAF_SITES = 512
CELL_TYPE = "struct<level: int, cx: bigint, cy: bigint>"

# Sixteen nodes per axis give about twelve digits of accuracy when interpolating distances to points a cell width away.
NODES_PER_AXIS = 16
_NODES = chebyshev.chebpts1(NODES_PER_AXIS)
_NODE_POLYNOMIALS = np.linalg.inv(chebyshev.chebvander(_NODES, NODES_PER_AXIS - 1))

# Maximum tree depths to try, in order. The last one exceeds the resolution of double precision.
_DEPTHS = (8, 12, 18, 27, 40, 60)


@dataclass(frozen=True)
class BoundingSquare:
    """The bounds of the quadtree's root cell."""

    left: float
    bottom: float
    side: float

    @classmethod
    def around(cls, sites_df: DataFrame) -> BoundingSquare:
        """Compute a bounding square that contains all sites."""
        extent_expr = "greatest(max(x) - min(x), max(y) - min(y))"
        left, bottom, side = sites_df.selectExpr(
            "min(x)", "min(y)", extent_expr
        ).collect()[0]
        return cls(left, bottom, 1.001 * side or 1.0)

    def cell_at(self, level: int) -> Column:
        """Return an expression for the cell that contains a site at the given level."""
        width = self.side / 2**level
        cx = F.floor((F.col("x") - self.left) / width)
        cy = F.floor((F.col("y") - self.bottom) / width)
        return F.struct(F.lit(level).alias("level"), cx.alias("cx"), cy.alias("cy"))

    def nodes(self, cell: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the x and y coordinates of a cell's Chebyshev nodes."""
        width = self.side / 2 ** cell["level"]
        offsets = (_NODES + 1) / 2
        x = self.left + width * (cell["cx"] + offsets)
        y = self.bottom + width * (cell["cy"] + offsets)
        return np.repeat(x, NODES_PER_AXIS), np.tile(y, NODES_PER_AXIS)

    def node_weights(
        self, cell: Mapping[str, int], x: np.ndarray, y: np.ndarray
    ) -> list[np.ndarray]:
        """Return one matrix per axis with each node's interpolation weight at the given points in the cell."""
        width = self.side / 2 ** cell["level"]
        offsets = [
            (x - self.left) / width - cell["cx"],
            (y - self.bottom) / width - cell["cy"],
        ]
        return [
            chebyshev.chebvander(2 * offset - 1, NODES_PER_AXIS - 1) @ _NODE_POLYNOMIALS
            for offset in offsets
        ]


@dataclass(frozen=True)
class Quadtree:
    """A quadtree: `cells` holds `n_sites` and the `crowded` flag per `cell`; `leaves` holds the `sites` per `leaf`."""

    square: BoundingSquare
    cells: DataFrame
    n_cells: int
    leaves: DataFrame

    @classmethod
    def build(cls, sites_df: DataFrame) -> Quadtree:
        """Build the tree from a materialized DataFrame with `x` and `y`, collecting its rows into an array per leaf."""
        square = BoundingSquare.around(sites_df)
        for depth in _DEPTHS:
            finest_cells_df = materialize(
                sites_df.groupBy(square.cell_at(depth).alias("leaf")).count()
            )
            if finest_cells_df.filter(F.col("count") > MAX_LEAF_SITES).isEmpty():
                break

        counts_df = (
            explode_ancestor_cells(finest_cells_df)
            .groupBy("cell")
            .agg(F.sum("count").alias("n_sites"))
        )
        parent_window = Window.partitionBy(
            "cell.level", F.shiftright("cell.cx", 1), F.shiftright("cell.cy", 1)
        )
        cells_df = materialize(
            counts_df.withColumn("in_parent", F.sum("n_sites").over(parent_window))
            .filter(f"cell.level = 0 OR in_parent > {MAX_LEAF_SITES}")
            .selectExpr(
                "cell",
                "n_sites",
                f"n_sites > {MAX_LEAF_SITES} AND cell.level < {depth} AS crowded",
            )
        )

        exploded_df = explode_ancestor_cells(
            sites_df.withColumn("leaf", square.cell_at(depth))
        ).drop("leaf")
        leaf_sites_df = join_lookup(
            exploded_df,
            cells_df.filter("NOT crowded").select("cell"),
            ["cell"],
            ["x", "y"],
        )
        sites_agg = F.collect_list(F.struct(*sites_df.columns)).alias("sites")
        leaves_df = materialize(
            leaf_sites_df.groupBy(F.col("cell").alias("leaf")).agg(sites_agg)
        )
        return cls(square, cells_df, cells_df.count(), leaves_df)

    def meetings(self) -> DataFrame:
        """Return the interaction list: `target` and `source` cell pairs that cover every pair of sites exactly once.

        Two cells at the same level interact if their parents are equal or adjacent, so each has at most 36
        interactions. If the cells are also equal or adjacent and both are internal, their children interact instead.
        `to_nodes` and `from_nodes` indicate that the target or source is internal and well separated from the other
        cell, so it can be approximated by its Chebyshev nodes.
        """
        cx, cy = (
            f"2 * shiftright(cell.c{axis}, 1) + d{axis} AS c{axis}" for axis in "xy"
        )
        candidates_df = (
            self.cells.selectExpr("*", "explode(sequence(-2, 3)) AS dx")
            .selectExpr("*", "explode(sequence(-2, 3)) AS dy")
            .selectExpr(
                "cell AS target",
                "crowded AS crowded_target",
                f"struct(cell.level, {cx}, {cy}) AS source",
            )
        )
        pairs_df = candidates_df.join(
            self.cells.withColumnRenamed("cell", "source"), "source"
        )
        return (
            pairs_df.selectExpr(
                "*",
                "greatest(abs(target.cx - source.cx), abs(target.cy - source.cy)) > 1 AS apart",
            )
            .filter("apart OR NOT (crowded AND crowded_target)")
            .selectExpr(
                "target",
                "source",
                "apart AND crowded_target AS to_nodes",
                "apart AND crowded AS from_nodes",
                "n_sites AS n_source_sites",
            )
        )


def explode_ancestor_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `cell` on the path from the root to its `leaf`."""
    cx, cy = (
        f"shiftright(leaf.c{axis}, leaf.level - level) AS c{axis}" for axis in "xy"
    )
    levels_df = df.selectExpr("*", "explode(sequence(0, leaf.level)) AS level")
    return levels_df.withColumn("cell", F.expr(f"struct(level, {cx}, {cy})")).drop(
        "level"
    )
