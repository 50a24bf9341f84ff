"""K-d partitioning of a table into tiles, and the bounding-box index over those tiles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import shuffle_width
from cohortlens.spatial.boxes import (
    BoundingBoxTree,
    PairBatches,
    project_on_widest_axes,
    pad_indices,
)
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    to_numpy_matrix,
    schema_to_ddl,
    with_arrays,
)

# Approximate maximum rows per tile. Tiles shrink to as little as a quarter of this only to keep all cores busy.
TILE_ROWS = 8192

# Maximum index size in tiles times dimensions, which caps the index at 32 MB and its sample at 128 MB.
# Beyond that (about a billion rows in six dimensions), the tiles grow instead.
MAX_INDEX_CELLS = 2**20

_SAMPLED_PER_TILE = 16
_MIN_SAMPLE = 4096


@dataclass(frozen=True)
class KdPartition:
    """A k-d tree with `depth` levels. Node i routes rows with (axis value, id) >= (`cuts[i]`, `cut_ids[i]`) to 2i + 1.

    Ids break ties, so splits stay balanced even when many rows share a value. Split points come from a sample, which
    affects only the balance, never the results.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    cut_ids: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, n_rows: int, n_dims: int, seed: int = 0
    ) -> KdPartition:
        """Fit a partitioning to a table of at most `n_rows` rows."""
        if n_rows <= TILE_ROWS:
            return cls.of_sample(np.zeros((1, n_dims)), np.zeros(1, np.int64), 0)
        min_tiles = min(
            rows.sparkSession.sparkContext.defaultParallelism, 2 * n_rows / TILE_ROWS
        )
        target_depth = math.ceil(math.log2(max(n_rows / TILE_ROWS, min_tiles)))
        depth = min(target_depth, (MAX_INDEX_CELLS // n_dims).bit_length() - 1)
        fraction = min(1.0, max(_SAMPLED_PER_TILE << depth, _MIN_SAMPLE) / n_rows)
        sample = (
            rows.select("id", "features").sample(fraction=fraction, seed=seed).toArrow()
        )
        return cls.of_sample(
            to_numpy_matrix(sample),
            *to_numpy_arrays(sample, "id"),
            depth if len(sample) else 0,
        )

    @classmethod
    def of_sample(cls, points: np.ndarray, ids: np.ndarray, depth: int) -> KdPartition:
        """Build the tree by repeatedly splitting the points at the median of their widest axis."""
        axes, cuts, cut_ids = (
            np.zeros(2**depth, dtype) for dtype in (np.intp, float, np.int64)
        )
        groups = pad_indices(len(points), depth)
        for level in range(depth):
            nodes = slice(2**level, 2 ** (level + 1))
            axes[nodes], values = project_on_widest_axes(points, groups)
            groups = np.take_along_axis(
                groups, np.lexsort((ids[groups], values)), axis=1
            ).reshape(2 * len(groups), -1)
            median_idx = groups[1::2, 0]
            cuts[nodes], cut_ids[nodes] = (
                points[median_idx, axes[nodes]],
                ids[median_idx],
            )
        return cls(depth, axes, cuts, cut_ids)

    @property
    def n_tiles(self) -> int:
        """The number of tiles. Tile ids start at 0."""
        return 2**self.depth

    def tile_of(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the tile id of each point."""
        nodes = np.ones(len(points), np.intp)
        row_idx = np.arange(len(points))
        for _ in range(self.depth):
            values = points[row_idx, self.axes[nodes]]
            cuts = self.cuts[nodes]
            nodes = 2 * nodes + np.where(
                values == cuts, ids >= self.cut_ids[nodes], values > cuts
            )
        return (nodes - self.n_tiles).astype(np.int32)

    def clearance(self, tile: int, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each given point in `tile` to any row in another tile."""
        ancestors = self.n_tiles + tile >> np.arange(1, self.depth + 1)
        return np.abs(points[:, self.axes[ancestors]] - self.cuts[ancestors]).min(
            axis=1, initial=np.inf
        )

    def with_tiles(self, rows: DataFrame) -> DataFrame:
        """Add a `tile` column with each row's tile id."""

        def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield with_arrays(
                    batch,
                    tile=self.tile_of(
                        to_numpy_matrix(batch), *to_numpy_arrays(batch, "id")
                    ),
                )

        return (
            rows.mapInArrow(assign_tiles, f"{schema_to_ddl(rows)}, tile int")
            if self.depth
            else rows.selectExpr("*", "0 tile")
        )

    def per_tile(
        self, rows: DataFrame, func: Callable[[pa.Table], pa.Table], added_schema: str
    ) -> DataFrame:
        """Add `tile`, then apply `func` to each tile's rows, sorted by id, to append the `added_schema` columns."""
        tiled_df = self.with_tiles(rows)
        tiles = tiled_df.repartitionById(
            min(self.n_tiles, shuffle_width(rows.sparkSession)), "tile"
        ).groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: func(tile.sort_by("id")),
            f"{schema_to_ddl(tiled_df)}, {added_schema}",
        )


def bounding_box(
    n_dims: int, low: str = "features", high: str = "features"
) -> list[Column]:
    """Return aggregates for the `low` and `high` corners of the bounding box around points or boxes."""
    return [
        build_axis_array(f"min({low}[{{i}}])", n_dims).alias("low"),
        build_axis_array(f"max({high}[{{i}}])", n_dims).alias("high"),
    ]


def build_axis_array(template: str, n_dims: int) -> Column:
    """Build an array by expanding a SQL template for each axis `{i}`. Unlike higher-order functions, this uses codegen."""
    return F.expr(
        f"array({', '.join(template.format(i=axis) for axis in range(n_dims))})"
    )


def replicate_to_tiles(
    query_df: DataFrame,
    boxes_df: DataFrame,
    select_boxes: Callable[[BoundingBoxTree, pa.RecordBatch], PairBatches],
) -> DataFrame:
    """Replicate each query row once per distinct `tile` among the boxes selected for it.

    `boxes_df` has at most a few rows per `tile`, with `low`, `high` and `mark`, so it is small enough to broadcast.
    """
    index = boxes_df.select("tile", "low", "high", "mark").toArrow().sort_by("tile")
    if not len(index):
        return query_df.withColumn("tile", F.lit(0)).limit(0)
    tiles, marks = to_numpy_arrays(index, "tile", "mark")
    tree = BoundingBoxTree(
        to_numpy_matrix(index, "low"), to_numpy_matrix(index, "high"), marks
    )

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, box_idx in select_boxes(tree, batch):
                row_idx, tile_ids = divmod(
                    np.unique(row_idx << 32 | tiles[box_idx]), 2**32
                )
                yield batch.take(row_idx).append_column(
                    "tile", pa.array(tile_ids, pa.int32())
                )

    return query_df.mapInArrow(replicate_rows, f"{schema_to_ddl(query_df)}, tile int")
