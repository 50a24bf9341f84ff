"""Tests that the trained models outperform an education-only baseline on holdout data."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.models import income, occupation
from cohortlens.models.features import is_holdout
from cohortlens.operators import joins
from cohortlens.plans.learning import classify_incomes, impute_occupations
from cohortlens.queries import learning
from cohortlens.sources.tables import load_table, table_path
from cohortlens.spatial import meetings
from tests.comparing import assert_same_rows


def read_people(data_dir):
    return pd.read_parquet(table_path(data_dir, "census_people"))


def area_under_roc(label, score):
    n_positive = label.sum()
    n_negative = (1 - label).sum()
    return (score.rank()[label == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir"])
def test_income_model(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    outputs = classify_incomes(
        spark, table_path(data_dir, "census_people"), str(tmp_path)
    )
    people = read_people(data_dir).merge(
        outputs["scores"].toPandas(), how="left", validate="1:1"
    )
    assert people.probability.between(0, 1).all()

    labelled = people.dropna(subset="label")
    training = labelled[~labelled.is_holdout]
    holdout = labelled[labelled.is_holdout]
    baseline = holdout.education.map(training.groupby("education").label.mean()).fillna(
        training.label.mean()
    )
    metrics = outputs["holdout_quality"].first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(holdout.label, holdout.probability)
    )
    assert metrics.area_under_roc > area_under_roc(holdout.label, baseline) + 0.02
    assert metrics.accuracy == pytest.approx(
        (holdout.label == holdout.predicted).mean()
    )
    assert metrics.accuracy >= (holdout.label == 0).mean()
    assert training.probability.mean() == pytest.approx(
        training.label.mean(), abs=0.005
    )

    reloaded = income.IncomeModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        reloaded.score(load_table(spark, data_dir, "census_people")), outputs["scores"]
    )


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir):
    people = load_table(spark, tiny_dir, "census_people")
    # Overwrite the holdout labels with synthetic values.
    overrides = {"income": " >50K", "occupation": " Lighthouse-keeper"}
    altered = people.withColumns(
        {
            name: F.when(is_holdout(), value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert_same_rows(
        *(income.IncomeModel.fit(df).score(people) for df in (people, altered))
    )
    assert_same_rows(
        *(
            occupation.fit_occupation_model(df).predict(people)
            for df in (people, altered)
        )
    )


def make_high_cardinality_census(spark, data_dir, n_education_levels):
    """Return census data with synthetic education levels that fully determine occupation and income."""
    level = F.pmod(F.xxhash64("row_id"), F.lit(n_education_levels))
    features = {
        "education": F.format_string(" School %d", level),
        "occupation": F.format_string(" Trade %d", level),
    }
    income_label = F.when(level % 3 == 0, " >50K").otherwise(" <=50K")
    return load_table(spark, data_dir, "census_people").withColumns(
        {**features, "income": income_label}
    )


@pytest.mark.parametrize("n_occupations", [200, 2000])
def test_occupation_model_handles_high_cardinality_labels(
    spark, monkeypatch, tmp_path, small_dir, n_occupations
):
    if n_occupations == 2000:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    outputs = impute_occupations(
        spark,
        make_high_cardinality_census(spark, small_dir, n_occupations),
        str(tmp_path),
    )
    assert outputs["holdout_accuracy"].first().accuracy == 1


@pytest.mark.parametrize("in_pieces", [False, True])
def test_predicts_occupation_determined_jointly_by_two_features(
    spark, monkeypatch, tiny_dir, in_pieces
):
    if in_pieces:
        monkeypatch.setattr(meetings, "ASKERS_PER_SHIFT", 2)
        monkeypatch.setattr(occupation, "PAIRS_PER_SHARD", 1)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    # Synthetic data: Pilot is only the third most frequent occupation for both its education and its workclass.
    cohorts = [
        ("Academy", "Hangar", "Mechanic", 60),
        ("Academy", "Tower", "Controller", 60),
        ("College", "Airline", "Steward", 60),
        ("School", "Airline", "Loader", 60),
        ("Academy", "Airline", "Pilot", 40),
    ]
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(
            cohort[:3] for cohort in cohorts for _ in range(cohort[3])
        )
    ]
    base_df = spark.createDataFrame(
        rows, "row_id bigint, education string, workclass string, occupation string"
    )
    other_fields = (
        load_table(spark, tiny_dir, "census_people").drop(*base_df.columns).schema
    )
    people = base_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in other_fields}
    )
    predictions = occupation.fit_occupation_model(people).predict(
        people.withColumn("race", F.lit("Never seen"))
    )
    assert_same_rows(
        predictions.select("row_id", "predicted_occupation"),
        [(row[0], row[3]) for row in rows],
    )


def test_income_model_handles_high_cardinality_features(spark, tmp_path, small_dir):
    outputs = classify_incomes(
        spark, make_high_cardinality_census(spark, small_dir, 600), str(tmp_path)
    )
    assert outputs["holdout_quality"].first().area_under_roc == 1


def test_group_gap_totals_reconcile_across_sex_and_race(spark, tiny_dir):
    gaps = learning.income_model_group_gaps(spark, tiny_dir).toPandas()
    totals = gaps.groupby("attribute")[
        ["n_rows", "n_high", "n_predicted", "n_correct_high"]
    ].sum()
    holdout_labels = read_people(tiny_dir).query("row_id % 5 == 0").income.str.strip()
    assert totals.loc["sex"].tolist() == totals.loc["race"].tolist()
    n_rows, n_high, n_predicted, n_correct_high = totals.loc["sex"]
    assert (n_rows, n_high) == (
        holdout_labels.isin([">50K", "<=50K"]).sum(),
        (holdout_labels == ">50K").sum(),
    )
    assert n_correct_high / n_high > (n_predicted - n_correct_high) / (n_rows - n_high)
    assert gaps.category.notna().all()


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir"])
def test_occupation_model(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    outputs = impute_occupations(
        spark, table_path(data_dir, "census_people"), str(tmp_path)
    )
    people = read_people(data_dir).merge(
        outputs["predictions"].toPandas(), how="left", validate="1:1"
    )
    training = people[people.row_role.isna()]
    holdout = people[people.row_role == "holdout"]
    baseline = holdout.education.map(
        training.groupby("education").occupation.agg(lambda labels: labels.mode()[0])
    )
    accuracy = outputs["holdout_accuracy"].first().accuracy
    assert accuracy == pytest.approx(
        (holdout.predicted_occupation == holdout.occupation).mean()
    )
    assert accuracy > (baseline == holdout.occupation).mean() + 0.05

    imputed = (
        outputs["filled_census"]
        .toPandas()
        .set_index("row_id")
        .loc[people.row_id]
        .reset_index()
    )
    is_missing = people.row_role == "missing"
    assert (imputed.is_imputed == is_missing).all()
    assert (
        imputed.occupation
        == people.occupation.mask(is_missing, people.predicted_occupation)
    ).all()
    assert imputed.occupation[is_missing].isin(training.occupation).all()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = learning.income_classifier(spark, data_dir).toPandas()
    assert (
        len(scores) == len(read_people(data_dir))
        and scores.probability.between(0, 1).all()
    )
    assert (
        learning.impute_by_model(spark, data_dir)
        .where("predicted_occupation IS NULL")
        .isEmpty()
    )


def test_models_handle_empty_training_set(spark, awkward_dir):
    holdout = load_table(spark, awkward_dir, "census_people").where(is_holdout())
    probabilities = (
        income.IncomeModel.fit(holdout).score(holdout).select("probability").distinct()
    )
    assert_same_rows(probabilities, [(0.5,)])
    assert (
        occupation.fit_occupation_model(holdout)
        .predict(holdout)
        .where("predicted_occupation IS NOT NULL")
        .isEmpty()
    )


def test_only_high_cardinality_features_use_shuffle_joins(
    spark, tiny_dir, monkeypatch, capsys
):
    people = make_high_cardinality_census(spark, tiny_dir, 2000)
    model = income.IncomeModel.fit(people)
    expected = model.score(people)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 12_000)
    scored = model.score(people)
    scored.explain()
    # Of the twelve features, only education and occupation have high cardinality.
    assert capsys.readouterr().out.count("SortMergeJoin") == 2
    assert_same_rows(scored, expected)
