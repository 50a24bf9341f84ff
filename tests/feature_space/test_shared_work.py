"""Tests for computation shared across query points: block-to-cell bounds, label batches and small target clusters."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.feature_space import cluster_cells, distance_bounds, site_bounds
from cohortlens.feature_space.block_bounds import block_distance_bounds
from cohortlens.feature_space.scores import Clusters
from cohortlens.feature_space.silhouette import silhouette_bounds
from tests import brute_force
from tests.feature_space import clouds


def track_location_counts(spark, monkeypatch, func_name):
    n_queries = spark.sparkContext.accumulator(0)
    original = getattr(cluster_cells, func_name)
    monkeypatch.setattr(
        cluster_cells,
        func_name,
        lambda queries, *args: n_queries.add(len(queries)) or original(queries, *args),
    )
    return n_queries


@settings(deadline=None, max_examples=200)
@given(
    st.integers(3, 7),
    st.integers(1, 30),
    st.integers(-60, 60),
    st.sampled_from([0, 1, 1e4]),
    st.integers(0, 999),
)
def test_block_bounds_contain_exact_distance_sums(
    n_dims, n_points, exponent, origin_offset, seed
):
    rng = np.random.default_rng(seed)
    scale = 10.0**exponent
    cells = (
        rng.standard_t(1 + seed % 4, (3, n_points, n_dims)).round(seed % 3)
        + [[[0]], [[2]], [[9]]]
    ) * scale
    weights = rng.integers(1, 1000, (3, n_points)) ** 2.0
    origins = cells[:, 0] + origin_offset * scale
    moments = np.array(
        [*map(distance_bounds.moments_of, cells - origins[:, None], weights)]
    )
    points = cells.reshape(-1, n_dims)
    queries = np.vstack(
        [
            points,
            rng.normal(size=(40, n_dims))
            * scale
            * 10.0 ** rng.integers(-9, 9, (40, 1)),
        ]
    )
    cell_stats = (
        origins,
        cells.min(axis=1),
        cells.max(axis=1),
        distance_bounds.pack_moments(moments, n_dims),
    )
    low, high, _ = block_distance_bounds(queries, 1 + seed % 16, *cell_stats)
    exact = brute_force.pairwise_distances(queries, points) @ weights.ravel()
    assert not (
        np.isfinite([low, high]).all(axis=0) & ((low > exact) | (high < exact))
    ).any()


def test_large_clusters_need_few_pointwise_bounds(spark, monkeypatch):
    monkeypatch.setattr(cluster_cells, "SITES_PER_CELL", 4)
    n_pointwise = track_location_counts(spark, monkeypatch, "total_distance_bounds")
    labels = np.arange(4000) % 2
    points = np.random.default_rng(0).normal(size=(4000, 4)) + 2 * labels[:, None]
    bounds = silhouette_bounds(
        Clusters.of(clouds.make_vector_df(spark, points, labels))
    ).first()
    assert (
        bounds.silhouette_low
        < brute_force.silhouettes(points, labels).mean()
        < bounds.silhouette_high
    )
    assert (
        bounds.silhouette_high - bounds.silhouette_low < 0.005
        and n_pointwise.value < len(points) / 4
    )


def test_batches_distances_for_tiny_clusters_around_large_cluster(
    spark, small_tiles, nothing_fits, monkeypatch
):
    monkeypatch.setattr(cluster_cells, "SITES_PER_CELL", 4)
    n_unbatched = track_location_counts(spark, monkeypatch, "total_distances")
    points = clouds.blobs(3000, n_dims=4)
    labels = np.minimum(np.arange(3000) // 4, 150)
    bounds = silhouette_bounds(
        Clusters.of(clouds.make_vector_df(spark, points, labels))
    ).first()
    exact = brute_force.silhouettes(points, labels).mean()
    assert (
        bounds.silhouette_low
        < exact
        < bounds.silhouette_high
        < bounds.silhouette_low + 0.005
    )
    assert (
        bounds.silhouette == pytest.approx(exact, abs=5e-4) and n_unbatched.value == 0
    )


def test_overlapping_clusters_have_tight_bounds_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_cells, "SITES_PER_CELL", 4)
    n_pointwise = track_location_counts(spark, monkeypatch, "total_distance_bounds")
    points = clouds.blobs(4500, n_dims=4)
    labels = np.arange(4500) % 3
    df = clouds.make_vector_df(spark, points, labels)
    bounds, other_bounds = (
        silhouette_bounds(Clusters.of(df.repartition(n), are_sites=True)).first()
        for n in (2, 5)
    )
    assert (
        bounds.silhouette_low
        < brute_force.silhouettes(points, labels).mean()
        < bounds.silhouette_high
    )
    assert bounds.silhouette_high - bounds.silhouette_low < 0.005
    assert tuple(other_bounds) == pytest.approx(tuple(bounds), abs=1e-9)
    # Without blocks, every point would need pointwise bounds for all three clusters in both runs.
    assert n_pointwise.value < 3 * len(points)


def test_uses_larger_blocks_when_clusters_exceed_batch_size(spark, monkeypatch):
    monkeypatch.setattr(cluster_cells, "SITES_PER_CELL", 4)
    monkeypatch.setattr(site_bounds, "SITES_PER_SHIFT", 300)
    monkeypatch.setattr(site_bounds, "SITES_PER_MIXED_SHIFT", 100)
    n_in_large_blocks = spark.sparkContext.accumulator(0)

    def spy_block_bounds(queries, block_size, *cell_stats):
        n_in_large_blocks.add(
            len(queries) if block_size >= 12 and len(queries) <= 400 else 0
        )
        return block_distance_bounds(queries, block_size, *cell_stats)

    monkeypatch.setattr(cluster_cells, "block_distance_bounds", spy_block_bounds)
    points = np.random.default_rng(0).normal(size=(4800, 4))
    labels = np.arange(4800) % 2
    labels[:20] = 2
    bounds = silhouette_bounds(
        Clusters.of(clouds.make_vector_df(spark, points, labels))
    ).first()
    assert (
        bounds.silhouette_low
        < brute_force.silhouettes(points, labels).mean()
        < bounds.silhouette_high
    )
    assert (
        bounds.silhouette_high - bounds.silhouette_low < 0.005
        and n_in_large_blocks.value == 2 * (len(points) - 20)
    )
