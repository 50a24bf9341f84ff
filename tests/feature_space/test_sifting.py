"""Tests that searches which prune candidate pairs using matrix products exactly match an all-pairs search."""

from dataclasses import replace

import numpy as np
import pytest
from cohortlens.feature_space.rivals import find_candidate_pairs
from cohortlens.feature_space.ward import WARD_COST
from cohortlens.spatial.boxes import LEAF_SIZE, UNREACHABLE_DISTANCE, PointLeaves
from cohortlens.spatial.partners import Marked
from tests.feature_space import clouds

POINT_GENERATORS = [clouds.crowded, clouds.lattice, clouds.threads, clouds.far_outliers]


def pairwise_squared_distances(queries, points):
    return sum(
        np.square(query_coords[:, None] - coords)
        for query_coords, coords in zip(queries.T, points.T)
    )


@pytest.fixture
def leaf_visits(monkeypatch):
    visits = []
    original = PointLeaves.squared_distances
    monkeypatch.setattr(
        PointLeaves,
        "squared_distances",
        lambda *args: visits.append(len(args[1])) or original(*args),
    )
    return visits


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
@pytest.mark.parametrize("unit, offset", [(1, 0), (1, 1e12), (1e-160, 0), (1e80, 0)])
def test_rounding_error_does_not_drop_pairs_within_radius(cloud, unit, offset):
    points = cloud(700) * unit + offset
    sq_distances = pairwise_squared_distances(points, points)
    sq_radii = np.sort(sq_distances)[:, 5]
    pair_counts = np.zeros(sq_distances.shape, int)
    for rows, neighbours, actual in PointLeaves(points).sift(
        points, lambda rows: (sq_radii[rows], 0.0)
    ):
        assert (actual == sq_distances[rows, neighbours]).all()
        np.add.at(pair_counts, (rows, neighbours), 1)
    assert (pair_counts[sq_distances <= sq_radii[:, None]] == 1).all()


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
def test_ward_nearest_neighbours_are_exact_with_few_cost_evaluations(cloud):
    points = np.unique(cloud(2000), axis=0)
    eval_counts = []
    inverse_sizes = 1 / np.random.default_rng(0).integers(1, 9, len(points))
    cost_spy = replace(
        WARD_COST,
        cost=lambda sq_distances, *args: eval_counts.append(sq_distances.size)
        or WARD_COST.cost(sq_distances, *args),
    )
    clusters = Marked(np.arange(len(points)), points, inverse_sizes)
    nearest, costs = cost_spy.cheapest(clusters, clusters)
    cost_matrix = WARD_COST.cost(
        pairwise_squared_distances(points, points),
        inverse_sizes[:, None],
        inverse_sizes,
    )
    np.fill_diagonal(cost_matrix, np.inf)
    assert (nearest == cost_matrix.argmin(axis=1)).all() and (
        costs == cost_matrix.min(axis=1)
    ).all()
    assert sum(eval_counts) < 1.5 * LEAF_SIZE * len(points)


def test_candidate_search_over_many_small_clusters_visits_one_leaf_per_point(
    leaf_visits,
):
    points = clouds.blobs(3000)
    centres = clouds.blobs(1000)
    labels = np.arange(3000) % 1000
    variances = np.random.default_rng(0).uniform(0, 0.3, len(centres))
    _, rows, candidates = find_candidate_pairs(
        points,
        labels,
        UNREACHABLE_DISTANCE / 2,
        Marked(np.arange(1000), centres, -variances),
    )
    sq_distances = pairwise_squared_distances(points, centres)
    sq_distances[np.arange(len(points)), labels] = np.inf
    expected = np.nonzero(
        sq_distances <= (sq_distances + variances).min(axis=1)[:, None]
    )
    assert sorted(zip(rows, candidates)) == list(zip(*expected))
    assert sum(leaf_visits) == len(points)
