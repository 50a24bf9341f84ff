"""Compare selection-based exact quantiles with the results of a full sort."""

import numpy as np
import pytest

from cohortlens.operators import order_statistics
from cohortlens.operators.order_statistics import exact_quantiles
from cohortlens.sources.records import from_records

N_VALUES = 20_001


def test_quantiles_match_full_sort_across_distributions(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "FEW_VALUES", 8)
    rng = np.random.default_rng(0)
    columns = {
        "plain": rng.normal(size=N_VALUES),
        "every_scale": rng.choice([-1, 1], N_VALUES)
        * 10.0 ** rng.uniform(-323, 308, N_VALUES),
        "neighbours": 1.7e9 + rng.integers(0, 5000, N_VALUES) * np.spacing(1.7e9),
        "nested": 1 + 0.5 ** rng.uniform(7, 50, N_VALUES),
        "mostly_zero": np.where(
            rng.random(N_VALUES) < 0.9, rng.choice([0.0, -0.0], N_VALUES), 7
        ),
    }
    df = from_records(spark, columns, ", ".join(f"{name} double" for name in columns))
    ranks = [0, 1, 7, *range(200, N_VALUES, 1400), N_VALUES - 1]
    actual = exact_quantiles(
        df, list(columns), [rank / (N_VALUES - 1) for rank in ranks]
    )
    assert actual == [
        (N_VALUES, np.sort(values)[ranks].tolist()) for values in columns.values()
    ]


def test_interpolation_missing_values_and_extreme_probabilities(spark):
    rows = [(0, -1.5e308, None), (10**7, 1.5e308, np.inf), (None, np.nan, None)]
    df = from_records(spark, rows, "`a.b` bigint, huge double, none double")
    assert exact_quantiles(df, df.columns, [0.9999999, 0.5]) == [
        (2, [9_999_999, 5_000_000]),
        (2, [pytest.approx(1.4999997e308), 0]),
        (0, [None, None]),
    ]
    with pytest.raises(ValueError):
        exact_quantiles(df, ["huge"], [1.01])


def test_bin_and_scan_counts_are_bounded_for_high_cardinality_input(spark, monkeypatch):
    count_bins, scans = order_statistics._counted, []
    monkeypatch.setattr(
        order_statistics,
        "_counted",
        lambda *args: scans.append(list(count_bins(*args))) or scans[-1],
    )
    df = spark.range(4_000_001).selectExpr("sqrt(id * 1999 % 4000001) AS value")
    assert exact_quantiles(df, ["value"], [0.25, 0.64]) == [(4_000_001, [1000, 1600])]
    assert len(scans) == 3 and sum(map(len, scans)) < 4000
