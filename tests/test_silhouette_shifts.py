"""Mean silhouette computation uses one Python worker per task and passes it a bounded number of sites."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.feature_space import site_bounds
from cohortlens.spatial.tasks import as_lists
from tests import brute_force, shapes

XY = shapes.blobs(1500)
SKEWED_LABELS = np.minimum(np.arange(len(XY)) // 5, 40)


def test_peak_memory_is_bounded_with_many_candidate_clusters(monkeypatch):
    monkeypatch.setattr(site_bounds, "RIVALS_PER_STEP", 20_000, raising=False)
    # Each cluster is two opposite points, so all centroids coincide and no candidate cluster can be pruned for any site.
    endpoints = XY[:750] + 100
    labels = np.arange(1500) % 750
    xy = np.vstack([endpoints, -endpoints])
    sites = pa.table(
        {
            "features": as_lists(xy),
            "key": labels,
            "size": np.full(1500, 2),
            "weight": np.ones(1500, int),
        }
    )
    centroids = pa.table(
        {
            "target": labels[:750],
            "features": as_lists(0 * endpoints),
            "mark": -np.square(endpoints).sum(axis=1),
        }
    )
    members = pa.table(
        {"target": labels, "features": as_lists(xy), "share": np.full(1500, 0.5)}
    )
    tracemalloc.start()
    bounds = site_bounds._bounds(
        1, 0.0, sites, pa.concat_tables([centroids, members], promote_options="default")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bounds[2] == pytest.approx(brute_force.silhouettes(xy, labels), abs=1e-9)
    assert peak_bytes < 20e6
