"""Input validation tests for DBSCAN on feature vectors."""

import numpy as np
import pytest
from cohortlens.feature_space.vectors import VectorSet
from cohortlens.sources.records import from_records


@pytest.mark.parametrize("features", [[1.0], [1.0, float("inf")], [1.0, None], None])
def test_rejects_ragged_infinite_or_null_features(spark, features):
    with pytest.raises(ValueError):
        VectorSet.of(
            from_records(
                spark,
                [(1, [0.0, 1.0]), (2, features)],
                "id bigint, features array<double>",
            )
        )
