"""Tests that driver-side plan size estimates stay bounded when a Ward tree takes many passes to fit."""

import pytest

from cohortlens.feature_space.ward import WardTree
from cohortlens.spatial import tiles
from tests import brute_force
from tests.feature_space import clouds

POINTS = clouds.blobs(240)


@pytest.fixture(scope="module")
def tree(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "TILE_ROWS", 60)
        return WardTree.fit(clouds.make_vector_set(spark, POINTS))


def count_size_estimate_digits(df):
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def assert_valid_cut(labels_df, k):
    expected = brute_force.ward_labels(brute_force.ward_merges(POINTS), k)
    assert labels_df.toPandas().sort_values("id").cluster.tolist() == expected.tolist()
    assert count_size_estimate_digits(labels_df) < 60


def test_coarse_cut_has_bounded_size_estimate(tree):
    assert_valid_cut(tree.clusters(3), 3)


def test_linkage_has_bounded_size_estimate(tree):
    heights = [row.height for row in sorted(tree.linkage().collect())]
    assert heights == pytest.approx(
        [merge[-1] for merge in brute_force.ward_merges(POINTS)]
    )
    assert count_size_estimate_digits(tree.linkage()) < 60


def test_multiple_cuts_have_bounded_size_estimate(tree):
    assert_valid_cut(tree.cuts([2, 5, 12]).where("labelling = 5"), 5)


def test_fine_cut_has_bounded_size_estimate(tree):
    assert_valid_cut(tree.clusters(24), 24)
