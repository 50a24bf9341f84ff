import numpy as np
import pytest

from cohortlens.segmentation import ward
from cohortlens.segmentation.nested import ward_clusters_approx
from cohortlens.segmentation.points import PointSet
from tests import brute_force, shapes
from tests.comparing import assert_same_rows


def fit(spark, xy):
    return ward.WardTree.fit(PointSet.of(shapes.make_points_df(spark, xy)))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(ward, "MIN_TILE_CLUSTERS", 16)
    monkeypatch.setattr(ward, "MAX_TILE_CLUSTERS", 64)


def test_linkage_of_four_collinear_points(spark):
    xy = np.array([[0, 0], [1, 0], [5, 0], [7, 0]])
    a, b, c, d = shapes.make_ids(xy).tolist()
    assert_same_rows(
        fit(spark, xy).linkage(),
        [(0, a, b, 1.0, 2), (1, c, d, 2.0, 2), (2, a, c, 5.5 * 2**0.5, 4)],
    )


@pytest.mark.parametrize("shape", shapes.ALL_SHAPES)
def test_tiled_tree_matches_greedy_reference(spark, small_tiles, shape):
    xy = shape(700)
    ids = shapes.make_ids(xy).tolist()
    merges = brute_force.ward_merges(xy)
    tree = fit(spark, xy)
    assert len(tree.passes) > 2

    linkage = tree.linkage().toPandas().sort_values("merge_no")
    expected = [
        (ids[left], ids[right], height, n_left + n_right)
        for left, right, n_left, n_right, height in merges
    ]
    assert_same_rows(linkage.drop(columns="merge_no").itertuples(index=False), expected)
    assert linkage.merge_no.tolist() == list(range(len(xy) - 1))
    assert linkage.height.is_monotonic_increasing

    clusters = tree.clusters(7).toPandas().sort_values("id")
    labels = brute_force.ward_labels(merges, 7)
    assert clusters.cluster.tolist() == labels.tolist()
    assert clusters.cluster_size.tolist() == np.bincount(labels)[labels].tolist()


@pytest.mark.parametrize(
    "xy",
    [
        [],
        [[1, 1]],
        [[1, 1], [2, 2]],
        [[0, 0]] * 4,
        [[0, 0], [3, 3], [0, 0], [3, 3], [0, 0]],
    ],
)
def test_tree_cut_splits_duplicate_points_only_when_required(spark, xy):
    xy = np.array(xy, dtype=float).reshape(-1, 2)
    merges = brute_force.ward_merges(xy)
    ids = shapes.make_ids(xy).tolist()
    labels = brute_force.ward_labels(merges, 3)[: len(xy)].tolist()
    tree = fit(spark, xy)
    clusters = tree.clusters(3).select("id", "cluster", "cluster_size")
    assert_same_rows(
        clusters, [(id_, label, labels.count(label)) for id_, label in zip(ids, labels)]
    )
    top_merges = [
        (len(merges) - step, ids[left], ids[right], *rest)
        for step, (left, right, *rest) in enumerate(merges)
    ]
    assert_same_rows(tree.dendrogram(), top_merges)


def test_linkage_is_complete_at_floating_point_precision_limit(spark, small_tiles):
    xy = np.column_stack([np.full(80, 2.0**60), np.random.default_rng(0).random(80)])
    ids = shapes.make_ids(xy).tolist()
    merges = brute_force.ward_merges(xy)
    expected = [
        (step, ids[left], ids[right], height, n_left + n_right)
        for step, (left, right, n_left, n_right, height) in enumerate(merges)
    ]
    assert_same_rows(fit(spark, xy).linkage(), expected)


def test_fit_rejects_non_finite_points(spark):
    with pytest.raises(ValueError, match="finite"):
        fit(spark, [[0, 0], [np.inf, 1]])


@pytest.mark.parametrize("shape", shapes.ALL_SHAPES)
def test_approx_ward_inertia_is_close_to_exact(spark, shape):
    xy = shape(900)
    result = (
        ward_clusters_approx(shapes.make_points_df(spark, xy))
        .toPandas()
        .sort_values("id")
    )
    merges = brute_force.ward_merges(xy)
    for labels, k in (
        (result.coarse_cluster.to_numpy(), 3),
        (result.fine_cluster.to_numpy(), 12),
    ):
        assert labels.max() == k - 1 and (labels == brute_force.numbered(labels)).all()
        assert brute_force.inertia(xy, labels) <= 1.1 * brute_force.inertia(
            xy, brute_force.ward_labels(merges, k)
        )
    assert (result.groupby("fine_cluster").coarse_cluster.nunique() == 1).all()
    assert (result.groupby([xy[:, 0], xy[:, 1]]).fine_cluster.nunique() == 1).all()


def test_approx_ward_with_far_more_points_than_summary_cells(spark):
    xy = shapes.far_outliers(100_000)
    result = (
        ward_clusters_approx(shapes.make_points_df(spark, xy))
        .toPandas()
        .sort_values("id")
    )
    tree = fit(spark, xy)
    for labels, k in (
        (result.coarse_cluster.to_numpy(), 3),
        (result.fine_cluster.to_numpy(), 12),
    ):
        exact_labels = tree.clusters(k).toPandas().sort_values("id").cluster.to_numpy()
        assert labels.max() == k - 1 and brute_force.inertia(
            xy, labels
        ) <= 1.1 * brute_force.inertia(xy, exact_labels)


@pytest.mark.parametrize("n_sites", [0, 1, 2, 5])
def test_approx_ward_with_fewer_distinct_points_than_clusters(spark, n_sites):
    xy = np.repeat([[site**3, 0.0] for site in range(n_sites)], 3, axis=0)
    result = ward_clusters_approx(shapes.make_points_df(spark, xy)).toPandas()
    assert result.nunique().tolist() == [len(xy), min(n_sites, 3), n_sites]
