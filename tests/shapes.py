"""Synthetic point clouds, each covering a different clustering edge case."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.records import from_records


def blobs(n: int, seed: int = 0) -> np.ndarray:
    """Generate three Gaussian clusters of unequal size with a few distant outliers."""
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [4, 1], [1, 5]])[rng.choice(3, n, p=[0.6, 0.3, 0.1])]
    return centres + rng.normal(size=(n, 2)) * np.where(
        rng.random((n, 1)) < 0.02, 4, 0.6
    )


def hot_spot(n: int, seed: int = 1) -> np.ndarray:
    """Generate skewed data where a third of the points are identical and another sixth are nearly identical."""
    rng = np.random.default_rng(seed)
    xy = blobs(n, seed)
    xy[: n // 3] = [0.25, -0.5]
    xy[n // 3 : n // 2] = [4, 1] + rng.normal(size=(n // 2 - n // 3, 2)) * 1e-6
    return rng.permutation(xy)


def lattice(n: int, seed: int = 2) -> np.ndarray:
    """Generate integer coordinates with duplicates, so that many distances tie exactly."""
    return (
        np.random.default_rng(seed)
        .integers(-int(n**0.5) // 2, int(n**0.5) // 2, size=(n, 2))
        .astype(float)
    )


def line(n: int, seed: int = 3) -> np.ndarray:
    """Generate points along one axis to simulate data where only one feature varies."""
    return np.column_stack([np.random.default_rng(seed).standard_t(2, n), np.zeros(n)])


def rings(n: int, seed: int = 4) -> np.ndarray:
    """Generate two concentric circles with a gap just above 1, narrowing to just below 1 at a single point."""
    angle = np.random.default_rng(seed).uniform(0, 2 * np.pi, n)
    radius = np.where(np.arange(n) % 2, 0.5, 1.502)
    angle[:2], radius[0] = 0.3, 1.4999
    return np.column_stack([radius * np.cos(angle), radius * np.sin(angle)])


def far_outliers(n: int, seed: int = 5) -> np.ndarray:
    """Generate `blobs` plus five outliers at distances of ten to thousands of times the cluster width."""
    return np.vstack(
        [
            blobs(n - 5, seed),
            [[40, -30], [45, -35], [-150, 90], [300, 310], [-2000, -1500]],
        ]
    )


ALL_SHAPES = [blobs, hot_spot, lattice, line, rings]


def make_ids(xy: np.ndarray) -> np.ndarray:
    """Return increasing, non-contiguous IDs that start negative and exceed the 32-bit range."""
    return (np.arange(len(xy)) - 3) * 2**31


def make_points_df(
    spark: SparkSession, xy: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    """Build a DataFrame of the points in random order, with `labels` as the `cluster` column if given."""
    xy = np.array(xy, dtype=float).reshape(-1, 2)
    order = np.random.default_rng(0).permutation(len(xy))
    data = {"id": make_ids(xy)[order], "x": xy[order, 0], "y": xy[order, 1]}
    if labels is None:
        return from_records(spark, data, "id bigint, x double, y double")
    clusters = np.array(labels)[order].tolist()
    return from_records(
        spark,
        data | {"cluster": clusters},
        "id bigint, x double, y double, cluster int",
    )
