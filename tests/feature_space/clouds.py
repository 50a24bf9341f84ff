"""Generators for multidimensional point clouds, each covering one clustering edge case."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlens.feature_space.vectors import VectorSet
from cohortlens.sources.records import from_records
from tests.shapes import make_ids


def blobs(n: int, n_dims: int = 6, seed: int = 0) -> np.ndarray:
    """Generate four diffuse, heavy-tailed clusters of unequal size."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1.2, (4, n_dims))[
        rng.choice(4, n, p=[0.5, 0.3, 0.15, 0.05])
    ]
    return centres + rng.normal(size=(n, n_dims)) * np.where(
        rng.random((n, 1)) < 0.02, 3, 0.45
    )


def crowded(n: int, n_dims: int = 6) -> np.ndarray:
    """Generate points of which a third are near-duplicates and another sixth are exact duplicates."""
    rng = np.random.default_rng(1)
    points = blobs(n, n_dims, seed=1)
    points[: n // 3] = points[-1] + rng.normal(0, 1e-3, (n // 3, n_dims))
    points[n // 3 : n // 2] = points[-2]
    return rng.permutation(points)


def lattice(n: int, n_dims: int = 6) -> np.ndarray:
    """Generate integer grid points with duplicates, so that many distances tie exactly."""
    return (
        np.random.default_rng(2)
        .integers(0, round((4 * n) ** (1 / n_dims)), (n, n_dims))
        .astype(float)
    )


def threads(n: int, n_dims: int = 6) -> np.ndarray:
    """Generate two long parallel curves whose endpoints are connected only through many tiles."""
    positions = np.random.default_rng(3).uniform(0, n / 25, (n, 1))
    return np.hstack(
        [
            positions,
            np.sin(positions / np.arange(1, n_dims - 1)),
            0.71 * (np.arange(n)[:, None] % 2),
        ]
    )


def far_outliers(n: int, n_dims: int = 6) -> np.ndarray:
    """Generate blobs plus four outliers at roughly ten to a million times the width of the blobs."""
    directions = np.random.default_rng(4).normal(size=(4, n_dims))
    return np.vstack([blobs(n - 4, n_dims), directions * [[30], [300], [1e4], [1e6]]])


def make_vector_df(
    spark: SparkSession, points: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    """Build a DataFrame of the points in random order, with a `cluster` column if `labels` is given."""
    order = np.random.default_rng(0).permutation(len(points))
    data = {
        "id": make_ids(points)[order],
        "features": list(np.array(points, float)[order]),
    }
    if labels is None:
        return from_records(spark, data, "id bigint, features array<double>")
    clusters = np.array(labels)[order].tolist()
    return from_records(
        spark,
        data | {"cluster": clusters},
        "id bigint, features array<double>, cluster int",
    )


def make_vector_set(spark: SparkSession, points: np.ndarray) -> VectorSet:
    return VectorSet.of(make_vector_df(spark, points))
