"""Jobs that train models on census data and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import income, occupation
from cohortlens.models.features import is_holdout
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables
from cohortlens.sources.tables import CENSUS_RECORD_SCHEMA

_PEOPLE_SCHEMA = f"row_id bigint, {CENSUS_RECORD_SCHEMA}"
_AUDITED_ATTRIBUTES = ["sex", "race"]


def classify_incomes(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Train a high-income classifier and write the `model`, `scores` for all records and `holdout_quality` metrics."""
    census_df = read_source(spark, people, _PEOPLE_SCHEMA)
    model = income.IncomeModel.fit(census_df)
    model.save(spark, f"{output}/model")
    published = publish_tables(spark, output, {"scores": model.score(census_df)})
    metrics = income.evaluate_predictions(published["scores"].filter("is_holdout"))
    return published | publish_tables(spark, output, {"holdout_quality": metrics})


def audit_income_model(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Train an income model and write its holdout prediction and error metrics by sex and race to `group_gaps`."""
    census_df = read_source(spark, people, _PEOPLE_SCHEMA)
    scored = income.IncomeModel.fit(census_df).score(
        census_df.filter(is_holdout()), keep=_AUDITED_ATTRIBUTES
    )
    return publish_tables(
        spark, output, {"group_gaps": income.group_gaps(scored, _AUDITED_ATTRIBUTES)}
    )


def impute_occupations(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Impute missing occupations with model predictions, flag the imputed rows, and evaluate on a holdout set.

    Writes the `filled_census`, the `predictions` for missing and holdout rows, and the `holdout_accuracy`.
    """
    census_df = read_source(spark, people, _PEOPLE_SCHEMA).withColumn(
        "row_role", occupation.row_role()
    )
    model = occupation.fit_occupation_model(census_df)
    is_missing = F.col("row_role") == "missing"
    predictions = model.predict(census_df.filter("row_role != 'training'"))
    imputed = (
        predictions.filter(is_missing)
        .withColumn("occupation", F.col("predicted_occupation"))
        .select(census_df.columns)
    )
    combined = census_df.filter(~is_missing).unionByName(imputed)
    actual = F.when(~is_missing, F.col("occupation")).alias("actual_occupation")
    tables = {
        "predictions": predictions.select(
            "row_id", "row_role", actual, "predicted_occupation"
        ),
        "filled_census": combined.withColumn(
            "is_imputed", is_missing & F.isnotnull("occupation")
        ).drop("row_role"),
    }
    published = publish_tables(spark, output, tables)
    holdout = published["predictions"].filter("row_role = 'holdout'")
    is_correct = F.expr("int(actual_occupation = predicted_occupation)")
    accuracy = holdout.agg(
        F.count("*").alias("n_rows"), F.avg(is_correct).alias("accuracy")
    )
    return published | publish_tables(spark, output, {"holdout_accuracy": accuracy})
