"""Helpers for running NumPy on bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.runtime import shuffle_width

# Matrices with this many cells fit in the CPU cache and are cheap to allocate repeatedly.
_CELLS_PER_BATCH = 16_000


def to_numpy_arrays(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def to_numpy_matrix(
    rows: pa.Table | pa.RecordBatch, name: str = "features"
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def as_lists(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `to_numpy_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def with_arrays(
    rows: pa.Table | pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.Table | pa.RecordBatch:
    """Return `rows` with the given columns replaced or appended."""
    return type(rows).from_pydict(dict(zip(rows.column_names, rows.columns)) | columns)


def schema_to_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string, for UDFs that pass its columns through."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices for processing a large matrix in batches."""
    batch_size = max(1, _CELLS_PER_BATCH // max(n_columns, 1))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given ranges, returning the range index and the value of every element."""
    range_idx = np.arange(len(sizes)).repeat(sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + sizes - np.cumsum(sizes))[range_idx],
    )


def squared_distances(
    x: np.ndarray, y: np.ndarray, other_x: np.ndarray, other_y: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances, with one row per (x, y) and one column per (other_x, other_y)."""
    dx = x[:, None] - other_x
    dy = y[:, None] - other_y
    return np.add(np.square(dx, out=dx), np.square(dy, out=dy), out=dx)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, up to rounding error."""
    origin = np.median(centres, axis=0)
    points, centres, nearest = (
        points - origin,
        centres - origin,
        np.empty(len(points), np.intp),
    )
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    for row_slice in iter_row_slices(len(points), len(centres) // 4):
        nearest[row_slice] = (points[row_slice] @ centres.T - half_sq_norms).argmax(
            axis=1
        )
    return nearest


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_keys: int,
) -> DataFrame:
    """Cogroup both DataFrames by `keys` and apply `func` to each of the roughly `n_keys` groups.

    The partition count is fixed because Spark would otherwise coalesce partitions that are small but slow to compute.
    """
    n_partitions = min(shuffle_width(left.sparkSession), 2 * n_keys + 1)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    sides = (side.toDF(*side.columns) for side in (left, right))
    left_groups, right_groups = (
        side.repartition(n_partitions, *keys).groupBy(*keys) for side in sides
    )
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)
