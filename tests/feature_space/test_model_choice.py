"""Tests for model selection on feature vectors, checked against brute-force results."""

import numpy as np
import pytest
from cohortlens.feature_space.ward import WardTree
from tests import brute_force
from tests.feature_space import clouds


def test_multiple_cuts_match_brute_force(spark):
    points = clouds.lattice(90, n_dims=3)
    k_values = [1, 2, 5, 12, 60, 200]
    cuts_df = WardTree.fit(clouds.make_vector_set(spark, points)).cuts(k_values)
    merges = brute_force.ward_merges(points)
    actual = (
        cuts_df.toPandas()
        .sort_values("id")
        .groupby("labelling")
        .cluster.agg(list)
        .to_dict()
    )
    assert actual == {k: brute_force.ward_labels(merges, k).tolist() for k in k_values}
