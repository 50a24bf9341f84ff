"""Queries that train and apply ML models on the census data."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import learning
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import table_path


def income_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of a high income from the other census features."""
    output_dir = new_run_dir(spark, "income-model")
    return learning.classify_incomes(
        spark, table_path(data_dir, "census_people"), output_dir
    )["scores"]


def income_model_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the income model's predictions and errors by sex and race on the holdout set."""
    output_dir = new_run_dir(spark, "income-model-audit")
    return learning.audit_income_model(
        spark, table_path(data_dir, "census_people"), output_dir
    )["group_gaps"]


def impute_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict occupations for rows where the value is missing and for a labelled holdout set."""
    output_dir = new_run_dir(spark, "occupation-model")
    return learning.impute_occupations(
        spark, table_path(data_dir, "census_people"), output_dir
    )["predictions"]
