"""Compare raking weights on a small table with hand-computed values."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import raking
from cohortlens.plans.census import reweight_complete_cases
from cohortlens.sources.records import from_records
from cohortlens.sources.tables import table_path
from tests.comparing import assert_same_rows

KEPT_ROWS = [(1, "f", 1, True), (2, "m", 1, True), (3, "m", 2, True), (4, "m", 2, True)]
DROPPED_ROWS = [
    (5, "f", 1, False),
    (6, "f", 3, False),
    (7, None, 1, False),
    (8, "x", None, False),
]


@pytest.mark.parametrize("bytes_for_one_task", [2**20, -1])
def test_single_iteration_matches_expected_weights(
    spark, monkeypatch, bytes_for_one_task
):
    monkeypatch.setattr(raking, "BYTES_FOR_ONE_TASK", bytes_for_one_task)
    df = from_records(
        spark,
        KEPT_ROWS + DROPPED_ROWS,
        "id bigint, `the.sex` string, region int, kept boolean",
    )
    model = raking.Raking.fit(df, ["the.sex", "region"], F.col("kept"), n_rounds=1)
    # Sex targets of 2 and 2 give weights of 2 and 2/3. The region marginals then match their targets, 8/3 and 4/3.
    assert_same_rows(
        model.weigh(df.where("kept"), "id")["id", "weight"],
        enumerate([2.0, *[2 / 3] * 3], start=1),
    )
    shares = model.shares().where("col_name = 'the.sex'")[
        "category", "share_before", "share_after", "share_weighted"
    ]
    assert_same_rows(
        shares,
        [("f", 3 / 7, 0.25, 0.5), ("m", 3 / 7, 0.75, 0.5), ("x", 1 / 7, 0.0, 0.0)],
    )


def test_reweighting_reports_lost_categories_and_largest_residual_gap(
    spark, tmp_path, awkward_dir
):
    outputs = reweight_complete_cases(
        spark, table_path(awkward_dir, "census_people"), str(tmp_path)
    )
    weights = outputs["weighted_records"].toPandas().weight
    shares = outputs["category_shares"].toPandas()
    assert weights.min() > 0 and weights.sum() == pytest.approx(len(weights))
    assert outputs["lost_categories"].count() == (shares.share_weighted == 0).sum() > 0
    assert abs(outputs["largest_gap"].first().gap) == shares.gap.abs().max()
