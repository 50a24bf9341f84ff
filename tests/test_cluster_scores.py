import numpy as np
import pytest
from cohortlens.queries.segments import noise_summary
from cohortlens.segmentation import mean_distances
from tests import brute_force, shapes
from tests.awkward_tables import write_tables
from tests.comparing import assert_same_rows

FOUR_POINTS = np.array([[0, 0], [1, 0], [5, 0], [7, 0]])


def make_noisy_labels(xy, k=4):
    """Label points by nearest random centre, then add random reassignments, noise labels and a singleton cluster."""
    rng = np.random.default_rng(5)
    labels = (
        brute_force.pairwise_distances(
            xy, xy[rng.choice(len(xy), k)] + rng.normal(size=(k, 2))
        ).argmin(axis=1)
        * 3
    )
    relabel_mask = rng.random(len(xy)) < 0.1
    labels[relabel_mask] = rng.choice([-1, 0, 3], relabel_mask.sum())
    labels[0] = 1000
    return labels


def test_noise_summary_includes_customers_with_null_features(spark, tmp_path):
    customers = [
        (n, *[None if n == 1 else 1.0 * n] * 6, None, None) for n in range(1, 5)
    ]
    labels = [(1, -1, 0, None), (2, -1, 1, None), (3, 5, -1, None), (99, -1, -1, 3)]
    data_dir = write_tables({"shoppers": customers, "shopper_labels": labels}, tmp_path)
    expected = [
        ("crm_segment", 3, 2, 1, 66.7),
        ("agency_segment", 3, 1, 2, 33.3),
        ("branch_segment", 0, 0, 0, None),
    ]
    assert_same_rows(noise_summary(spark, data_dir), expected)
