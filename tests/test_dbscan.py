import numpy as np
import pytest
from cohortlens.segmentation.points import PointSet
from cohortlens.segmentation.tuning import select_best_dbscan_trial, dbscan_grid
from tests import brute_force, shapes


def test_silhouette_is_accurate_for_clusters_much_smaller_than_eps(spark):
    xy = np.vstack(
        [
            shapes.hot_spot(1000) / 100,
            shapes.blobs(1000) / 20 + [2, 0],
            shapes.line(1000) / 500 + [0, 2],
        ]
    )
    (trial,) = dbscan_grid(
        PointSet.of(shapes.make_points_df(spark, xy)), [1.0], [3]
    ).trials.collect()
    expected = brute_force.silhouettes(
        xy, brute_force.dbscan_labels(xy, 1.0, 3)[0]
    ).mean()
    assert trial.silhouette == pytest.approx(expected, abs=1e-3)


def test_silhouette_of_tight_clusters_is_independent_of_row_count(spark):
    xy = np.repeat(
        [[0, 0], [0.006, 0], [0.112, 0], [0.118, 0]], [90, 10, 90, 10], axis=0
    )
    expected = brute_force.silhouettes(xy, np.arange(200) // 100).mean()
    for n_points in (200, 600_000):
        x_expr = "if(id % 200 < 100, 0, 0.112) + if(id % 100 < 90, 0, 0.006) + id * 1e-14D AS x"
        points = PointSet.of(spark.range(n_points).selectExpr("id", x_expr, "0D AS y"))
        (trial,) = dbscan_grid(points, [0.1], [3]).trials.collect()
        assert points.n_sites == n_points and trial.silhouette == pytest.approx(
            expected, abs=5e-4
        )


def test_noise_limit_is_ignored_only_if_no_scored_trial_meets_it():
    high_noise = {"noise_pct": 30.0, "silhouette": 0.9}
    low_noise = {"noise_pct": 29.9, "silhouette": -0.2}
    unscored = {"noise_pct": 0.0, "silhouette": None}
    assert select_best_dbscan_trial([high_noise, low_noise, unscored]) is low_noise
    assert select_best_dbscan_trial([unscored, high_noise]) is high_noise
    assert select_best_dbscan_trial([unscored]) is None
