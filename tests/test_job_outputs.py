"""Test the auxiliary output tables of end-to-end jobs against pandas."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import census, shoppers, two_way
from cohortlens.sources.inputs import CsvFiles
from cohortlens.sources.tables import (
    CENSUS_COLUMNS,
    CENSUS_CATEGORICAL_COLUMNS,
    CENSUS_NUMERIC_COLUMNS,
    SHOPPER_CATEGORICAL_COLUMNS,
    SHOPPER_FEATURES,
    table_path,
)
from tests import brute_force
from tests.comparing import assert_same_rows


def read(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def assert_wide_table_equal(actual, expected):
    """Assert that labels and values match, ignoring underscores appended to column names that differ only in case."""
    assert [name.rstrip("_") for name in actual.columns[1:]] == list(expected.columns)
    assert_same_rows([tuple(row) for row in actual.collect()], expected.itertuples())


def shares(pdf, column):
    counts = pdf[column].value_counts()
    return [
        (column, value, count, count / int(counts.sum()))
        for value, count in counts.items()
    ]


def test_income_gap_report_outputs(spark, tmp_path, tiny_dir):
    outputs = census.income_gap_report(
        spark, table_path(tiny_dir, "census_people"), str(tmp_path)
    )
    people = read(tiny_dir, "census_people").replace({"?": None})
    people["income"] = people.income.str.strip()
    means_and_medians = [
        (name, float(people[name].mean()), float(people[name].median()))
        for name in ("age", "hours_per_week")
    ]
    assert_same_rows(outputs["means_and_medians"], means_and_medians)
    assert_same_rows(outputs["age_skewness"], [("age", float(people.age.skew()))])
    assert_same_rows(outputs["income_counts"].drop("pct"), shares(people, "income"))
    percents = 100 * pd.crosstab(people.sex, people.income, normalize="index").stack()
    assert_same_rows(
        outputs["income_by_sex"].drop("n_rows"),
        [(*pair, percent) for pair, percent in percents.items()],
    )


def test_quality_audit_outputs(spark, tmp_path, tiny_dir):
    outputs = census.quality_audit(
        spark, table_path(tiny_dir, "census_csv_lines"), str(tmp_path)
    )
    records = pd.read_parquet(tmp_path / "records")
    expected_summary = {
        name: [*records[name].describe(), records[name].skew()]
        for name in CENSUS_NUMERIC_COLUMNS
    }
    assert {
        row[0]: pytest.approx(row[1:]) for row in outputs["numeric_summary"].collect()
    } == expected_summary
    assert (
        dict(outputs["unknown_counts"].collect())
        == (records[CENSUS_CATEGORICAL_COLUMNS] == " ?").sum().to_dict()
    )
    top_values = outputs["commonest_values"].toPandas().sort_values("place")
    for name in CENSUS_CATEGORICAL_COLUMNS:
        counts, actual = (
            records[name].value_counts(dropna=False),
            top_values[top_values.col_name == name],
        )
        assert (
            actual.n_rows.tolist()
            == counts.tolist()[:15]
            == [counts.to_dict()[value] for value in actual.category]
        )


def test_profile_report_outputs(spark, tmp_path, small_dir):
    outputs = shoppers.profile_report(
        spark, table_path(small_dir, "shoppers"), str(tmp_path)
    )
    customers = read(small_dir, "shoppers")
    expected = [
        (*row, round(100 * row[-1], 1))
        for name in SHOPPER_CATEGORICAL_COLUMNS
        for row in shares(customers, name)
    ]
    assert_same_rows(outputs["category_shares"], expected)
    correlations = customers[SHOPPER_FEATURES].corr().stack()
    assert_same_rows(
        outputs["correlations"].drop("n_pairs"),
        [(*pair, r) for pair, r in correlations.items()],
    )


def test_education_by_district_matches_crosstab(spark, tmp_path, tiny_dir):
    outputs = census.education_by_district(
        spark, table_path(tiny_dir, "census_people"), str(tmp_path)
    )
    people = (
        read(tiny_dir, "census_people")
        .dropna(subset="district_id")
        .query("education != ' ?'")
    )
    assert_wide_table_equal(
        outputs["wide"], pd.crosstab(people.district_id.astype(int), people.education)
    )


def test_percent_tables_match_normalized_crosstabs(spark, tmp_path, small_dir):
    table_names = ("census_people", "shoppers", "shopper_labels")
    outputs = two_way.percent_tables(
        spark, *(table_path(small_dir, name) for name in table_names), str(tmp_path)
    )
    people, customers, labels = (read(small_dir, name) for name in table_names)
    people = people[CENSUS_COLUMNS].replace({" ?": None}).dropna()
    members = customers.merge(labels.query("crm_segment >= 0"))
    segment = members.crm_segment.astype(int).astype(str)
    crosstab_axes = {
        "income_by_sex": (people.sex, people.income),
        "income_by_race": (people.race, people.income),
        "gender_by_segment": (segment, members.gender),
        "category_by_segment": (segment, members.preferred_category),
    }
    for name, axes in crosstab_axes.items():
        assert_wide_table_equal(
            outputs[name], 100 * pd.crosstab(*axes, normalize="index")
        )


def test_segmenting_csv_input_writes_pca_projection_and_truncated_dendrogram(
    spark, tmp_path, tiny_dir
):
    customers = read(tiny_dir, "shoppers")
    # Synthetic category with an embedded newline.
    customers.loc[0, "preferred_category"] = "Home,\nand garden"
    customers.to_csv(tmp_path / "shoppers.csv", index=False)
    outputs = shoppers.segment_shoppers(
        spark, CsvFiles(str(tmp_path / "shoppers.csv")), str(tmp_path / "out")
    )

    projection = brute_force.PcaProjection(tiny_dir)
    segmented = outputs["segmented"].toPandas().sort_values("shopper_id")
    assert len(segmented) == len(customers) and "Home,\nand garden" in set(
        segmented.preferred_category
    )
    points = segmented[segmented.is_point]
    assert points[["pc1", "pc2"]].to_numpy() == pytest.approx(projection.xy, abs=1e-9)
    centroids = (
        points.query("cluster >= 0")
        .groupby("cluster")[["pc1", "pc2"]]
        .mean()
        .to_numpy()
    )
    assert np.array(sorted(outputs["segment_centroids"].collect()))[
        :, 2:
    ] == pytest.approx(centroids)
    heights = [
        row.height for row in sorted(outputs["dendrogram"].collect(), reverse=True)
    ]
    assert heights == pytest.approx(
        [merge[-1] for merge in brute_force.ward_merges(projection.xy)[-29:]]
    )
