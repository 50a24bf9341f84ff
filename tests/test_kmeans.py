import numpy as np
import pytest
from cohortlens.segmentation.points import PointSet
from cohortlens.segmentation.tuning import kmeans_sweep
from tests import brute_force, shapes


def make_point_set(spark, xy):
    return PointSet.of(shapes.make_points_df(spark, xy))


def test_silhouette_is_computed_when_sample_misses_small_cluster(spark):
    xy = np.vstack([shapes.blobs(999), [[1e4, 0]]])
    (trial,) = kmeans_sweep(
        make_point_set(spark, xy), ks=[2], sample_size=20
    ).trials.collect()
    assert trial.silhouette == pytest.approx(
        brute_force.silhouettes(xy, np.arange(1000) // 999).mean(), abs=1e-4
    )
