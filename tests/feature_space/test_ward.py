"""Tests for the Ward tree on feature vectors, checked against brute-force greedy Ward linkage."""

import numpy as np
import pytest

from cohortlens.feature_space.ward import WardTree
from cohortlens.spatial import tiles
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.feature_space import clouds
from tests.shapes import make_ids


def assert_matches_brute_force(spark, points):
    tree = WardTree.fit(clouds.make_vector_set(spark, points))
    merges = brute_force.ward_merges(points)
    ids = make_ids(points)
    expected = [
        (step, int(ids[left]), int(ids[right]), height, n_left + n_right)
        for step, (left, right, n_left, n_right, height) in enumerate(merges)
    ]
    assert_same_rows(tree.linkage(), expected)
    return tree, merges


@pytest.mark.parametrize("cloud", [clouds.crowded, clouds.lattice, clouds.threads])
def test_tree_matches_brute_force_across_multiple_tiles(
    spark, small_tiles, monkeypatch, cloud
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 200)
    assert_matches_brute_force(spark, cloud(700))


def test_cuts_and_truncated_dendrogram_match_brute_force(spark):
    tree, merges = assert_matches_brute_force(
        spark,
        np.vstack([clouds.far_outliers(300, n_dims=3), clouds.lattice(40, n_dims=3)]),
    )
    for k in (7, 339):
        actual = tree.clusters(k).toPandas().sort_values("id")
        assert actual.cluster.tolist() == brute_force.ward_labels(merges, k).tolist()
    dendrogram_df = tree.dendrogram(4).select(
        "n_clusters", "left_size", "right_size", "height"
    )
    assert_same_rows(dendrogram_df, [(n, *merges[-n][2:]) for n in (1, 2, 3)])


@pytest.mark.parametrize(
    "points",
    [np.zeros((0, 2)), np.ones((1, 4)), np.ones((4, 4))],
    ids=["none", "one", "equal"],
)
def test_handles_fewer_than_two_distinct_points(spark, points):
    assert_matches_brute_force(spark, points)
