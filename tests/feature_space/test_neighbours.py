"""Tests for the nearest-neighbour join and operations built on it, checked against pairwise distances."""

import numpy as np
import pytest
from cohortlens.segmentation.assignment import SegmentModel
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table
from tests import brute_force
from tests.feature_space import clouds
from tests.shapes import make_ids


@pytest.fixture(params=["in_place", "by_tile"])
def either_plan(request):
    if request.param == "by_tile":
        request.getfixturevalue("small_tiles")
        request.getfixturevalue("nothing_fits")


def brute_force_nearest_sites(queries, points, k, offset=0):
    sites, first_indices, counts = np.unique(
        points, axis=0, return_index=True, return_counts=True
    )
    site_ids = make_ids(points)[first_indices]
    for query_id, distances in zip(
        make_ids(queries).tolist(), brute_force.pairwise_distances(queries, sites)
    ):
        for rank, site_idx in enumerate(
            np.lexsort((site_ids, distances))[offset : offset + k], start=1
        ):
            yield query_id, rank, int(site_ids[site_idx]), int(counts[site_idx]), float(
                distances[site_idx]
            )


def test_assigns_rows_to_nearest_of_many_segments(spark, either_plan):
    train_points = clouds.blobs(400, n_dims=2)
    new_points = clouds.blobs(200, n_dims=2, seed=5)
    train_points[300:] = train_points[:100]
    schema = "`the.key` string, a double, b double"
    customers_df = from_records(
        spark,
        [(i, *row) for i, row in enumerate(train_points)],
        "n bigint, a double, b double",
    )
    model = SegmentModel.fit(
        customers_df, customers_df.selectExpr("n", "n + 1 AS cluster"), "n", ["a", "b"]
    )
    rows = [(str(i), *row) for i, row in enumerate(new_points)] + [
        ("gap", None, 1.0),
        ("remote", 1e200, 0.0),
    ]
    actual = {
        key: values
        for key, *values in model.assign(
            from_records(spark, rows, schema), ["the.key"]
        ).collect()
    }
    assert actual.pop("gap") == [None, None]
    assert actual.pop("remote") == [1, pytest.approx(1e200 / train_points[:, 0].std())]
    distances = brute_force.pairwise_distances(
        new_points / train_points.std(axis=0), train_points / train_points.std(axis=0)
    )
    assert actual == {
        str(i): [row.argmin() + 1, pytest.approx(row.min())]
        for i, row in enumerate(distances)
    }
