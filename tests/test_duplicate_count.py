"""Test duplicate counting with bounded partition sizes."""

from collections import Counter

import pytest

from cohortlens.operators import quality
from cohortlens.sources.records import from_records


@pytest.mark.parametrize("n_copies", [0, 1500])
def test_repartitions_before_aggregating(spark, monkeypatch, n_copies):
    monkeypatch.setattr(quality, "ROWS_PER_COUNT", 400)
    rows = [(n % 1700, [None, "", " ?"][n % 1700 % 3], 0.5) for n in range(2000)]
    rows += [(None, None, None), (1, "a", 0.0), (1, "a", -0.0)] * n_copies
    counts = Counter(rows).values()
    actual = quality.duplicate_count(
        from_records(spark, rows, "count int, common string, source double")
    )
    plan = actual._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") > plan.rindex("Aggregate")
    assert tuple(actual.first()) == (
        len(rows),
        len(counts),
        len(rows) - len(counts),
        sum(n > 1 for n in counts),
    )
