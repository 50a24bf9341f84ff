"""Tests for cluster scores and silhouette bounds on feature vectors, checked against brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.feature_space import cluster_cells, distance_bounds
from cohortlens.feature_space.silhouette import silhouette_samples
from tests import brute_force
from tests.feature_space import clouds

SCORE_NAMES = ("inertia", "davies_bouldin", "calinski_harabasz")


def make_noisy_labels(points, k):
    """Label points by the nearest of `k` seed points, then add random reassignments, noise and a singleton cluster."""
    rng = np.random.default_rng(5)
    labels = 3 * brute_force.pairwise_distances(
        points, np.unique(points[: 4 * k], axis=0)[::2][:k]
    ).argmin(axis=1)
    is_reassigned = rng.random(len(points)) < 0.1
    labels[is_reassigned] = rng.choice([-1, 0, 3], is_reassigned.sum())
    labels[0] = 10_000
    return labels


@pytest.fixture
def coarse_cells(monkeypatch):
    monkeypatch.setattr(cluster_cells, "SITES_PER_CELL", 0.25)
    monkeypatch.setattr(cluster_cells, "SITES_PER_PART", 100)
    monkeypatch.setattr(cluster_cells, "MAX_FIRST_DEPTH", 3)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 7),
    st.integers(1, 40),
    st.integers(-8, 8),
    st.sampled_from([0, 1, 1e4]),
    st.integers(0, 999),
)
def test_cell_moment_bounds_contain_exact_distance_sums(
    n_dims, n_points, exponent, origin_offset, seed
):
    rng = np.random.default_rng(seed)
    points = (
        rng.standard_t(1 + seed % 4, (n_points, n_dims)).round(seed % 3)
        * 10.0**exponent
    )
    weights = rng.integers(1, 1000, n_points) ** 2.0
    origin = points[0] + origin_offset * 10.0**exponent
    queries = np.vstack(
        [points, rng.normal(size=(40, n_dims)) * 10.0 ** rng.integers(-9, 12, (40, 1))]
    )
    cell_stats = [
        origin,
        points.min(axis=0),
        points.max(axis=0),
        distance_bounds.moments_of(points - origin, weights),
    ]
    low, high, _ = distance_bounds.total_distance_bounds(
        queries, *(stat[None] for stat in cell_stats)
    )
    exact = brute_force.pairwise_distances(queries, points) @ weights
    abs_tol = 1e-11 * 10.0**exponent * weights.sum()
    assert (low <= exact * (1 + 1e-11) + abs_tol).all() and (
        exact <= high * (1 + 1e-11) + abs_tol
    ).all()
    assert distance_bounds.total_distances(queries, points, weights) == pytest.approx(
        exact, rel=1e-10, abs=0
    )


def test_per_point_silhouette_bounds_are_tight_without_broadcast(
    spark, coarse_cells, nothing_fits
):
    points = clouds.crowded(1500, n_dims=3)
    labels = make_noisy_labels(points, k=3)
    bounds = (
        silhouette_samples(clouds.make_vector_df(spark, points, labels), 0.03)
        .toPandas()
        .sort_values("id")
    )
    low = bounds.silhouette_low
    high = bounds.silhouette_high
    exact = brute_force.silhouettes(points, labels)
    assert (
        (low <= exact + 1e-10).all()
        and (exact <= high + 1e-10).all()
        and 0 < (high - low).max() <= 0.03
    )
