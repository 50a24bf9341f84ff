"""Predict high income from the other census columns and evaluate fairness across groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.models.features import answer_value, is_holdout, hash_feature_value
from cohortlens.operators import joins
from cohortlens.operators.census import UNKNOWN, income_label
from cohortlens.operators.reshape import unpivot_categories
from cohortlens.operators.running import RunningSum, with_running_sums
from cohortlens.runtime import materialize
from cohortlens.sources.parameters import load_parameters, save_parameters
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table, write_table
from cohortlens.sources.tables import CENSUS_COLUMNS

PREDICTORS = [name for name in CENSUS_COLUMNS if name != "income"]

# Smooth each value with this pseudo-count, split by the overall class distribution, to shrink rare values' weights.
_PRIOR_COUNT = 20

_SCORECARD_SCHEMA = "answer string, value string, points double"
_BYTES_PER_VALUE = 24
_POINTS_COLUMNS = [f"_{name}_points" for name in PREDICTORS]


@dataclass(frozen=True)
class IncomeModel:
    """A scorecard model: the log odds of high income are `base_points` plus the points for each feature value.

    `scorecard` is a table of `n_values` rows with the `points` for each (`answer`, `value`) pair seen in training.
    Each feature's contribution is explicit, which makes the model auditable. Unseen values score zero points.
    """

    scorecard: DataFrame
    n_values: int
    base_points: float = 0.0

    @classmethod
    def fit(cls, people: DataFrame) -> IncomeModel:
        """Fit the model on labelled rows outside the holdout set, in a single scan of `people`.

        Each feature is first encoded as its weight of evidence (WoE). A logistic regression on these twelve features
        then downweights redundant ones, and converges in far fewer iterations than with one-hot encoding. Rows with
        the same label and feature values are aggregated into one weighted example.
        """
        features = [answer_value(name).alias(name) for name in PREDICTORS]
        labelled = (
            people.filter(~is_holdout())
            .select(income_label().alias("label"), *features)
            .dropna(subset="label")
        )
        examples = materialize(
            labelled.groupBy(labelled.columns).agg(F.count("*").alias("n_rows"))
        )
        unscaled = cls(*_weights_of_evidence(examples))
        encoded = unscaled._with_points(examples, F.col, PREDICTORS).select(
            "label", "n_rows", F.array(_POINTS_COLUMNS)
        )
        # Laplace smoothing: one all-zero pseudo-observation per class keeps the fit defined if a class is empty.
        pseudo_rows = [(label, 1, np.zeros(len(PREDICTORS))) for label in (0, 1)]
        prior = from_records(
            people.sparkSession,
            pseudo_rows,
            "label int, n_rows bigint, weights array<double>",
        )
        training = materialize(prior.union(encoded)).withColumn(
            "features", array_to_vector(F.col("weights"))
        )
        lr_model = LogisticRegression(regParam=0.001, tol=1e-5, weightCol="n_rows").fit(
            training
        )
        # Round for reproducibility: the last digits depend on task completion order.
        base_points, *coefficients = np.round(
            [lr_model.intercept, *lr_model.coefficients.toArray()], 5
        ).tolist()
        scale = constant(dict(zip(PREDICTORS, coefficients)), "map<string, double>")[
            F.col("answer")
        ]
        return cls(
            unscaled.scorecard.withColumn("points", scale * F.col("points")),
            unscaled.n_values,
            base_points,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IncomeModel:
        """Load a model that `save` wrote to `path`."""
        return cls(
            read_table(spark, f"{path}/scorecard", _SCORECARD_SCHEMA),
            **load_parameters(spark, f"{path}/parameters"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard as a Parquet table, along with the model's scalar parameters."""
        write_table(self.scorecard, f"{path}/scorecard")
        save_parameters(
            spark,
            {"n_values": self.n_values, "base_points": self.base_points},
            f"{path}/parameters",
        )

    def score(self, people: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return `is_holdout`, the true `label`, the high-income `probability` and the `predicted` label per row."""
        log_odds = sum(map(F.col, _POINTS_COLUMNS), F.lit(self.base_points))
        scored = self._with_points(people, answer_value, ["row_id"]).select(
            "row_id",
            *keep,
            is_holdout().alias("is_holdout"),
            income_label().alias("label"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )
        return scored.withColumn("predicted", F.expr("int(probability >= 0.5)"))

    def _with_points(
        self, df: DataFrame, value_fn: Callable[[str], Column], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add a points column for each feature by joining the scorecard.

        A small scorecard is broadcast once and reused. A large one is filtered, sized and joined per feature.
        """
        max_bytes = self.n_values * _BYTES_PER_VALUE
        df = df.withColumns(
            {
                f"_{name}_code": hash_feature_value(F.lit(name), value_fn(name))
                for name in PREDICTORS
            }
        )
        for name, points_col in zip(PREDICTORS, _POINTS_COLUMNS):
            key = f"_{name}_code"
            predicate = (
                F.lit(True)
                if max_bytes <= joins.BROADCAST_BYTES
                else F.col("answer") == name
            )
            lookup = self.scorecard.filter(predicate).select(
                hash_feature_value(F.col("answer"), F.col("value")), "points"
            )
            df = joins.join_lookup(
                df,
                lookup.toDF(key, points_col),
                [key],
                spread_by,
                "left",
                max_bytes=max_bytes,
            )
        return df.fillna(0.0, _POINTS_COLUMNS)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, `accuracy` and the exact `area_under_roc` for the labelled predictions.

    The AUC is the probability that a high-income row scores above a low-income row, with ties counting as half.
    """
    counts = (
        predictions.filter("label IS NOT NULL")
        .groupBy("probability")
        .agg(
            F.sum("label").alias("n_high"),
            F.expr("count_if(label = 0)").alias("n_low"),
            F.expr("count_if(label = predicted)").alias("n_correct"),
        )
    )
    cumulative = with_running_sums(
        materialize(counts), RunningSum("n_low_so_far", F.col("n_low"), ["probability"])
    )
    return cumulative.selectExpr(
        "coalesce(sum(n_high + n_low), 0) AS n_rows",
        "try_divide(sum(n_correct), sum(n_high + n_low)) AS accuracy",
        "try_divide(sum(n_high * (n_low_so_far - n_low / 2)), double(sum(n_high)) * sum(n_low)) AS area_under_roc",
    )


def group_gaps(predictions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute selection, true positive and false positive rates per attribute category, over labelled rows."""
    unpivoted = unpivot_categories(
        predictions.filter("label IS NOT NULL"), attributes, keep=["label", "predicted"]
    )
    groups = unpivoted.fillna({"category": UNKNOWN}).groupBy(
        F.col("col_name").alias("attribute"), "category"
    )
    counts = groups.agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_high"),
        F.sum("predicted").alias("n_predicted"),
        F.expr("sum(label * predicted)").alias("n_correct_high"),
    )
    return counts.selectExpr(
        "*",
        "n_predicted / n_rows AS predicted_rate",
        "try_divide(n_correct_high, n_high) AS true_positive_rate",
        "try_divide(n_predicted - n_correct_high, n_rows - n_high) AS false_positive_rate",
    )


def _weights_of_evidence(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return a table of each feature value's smoothed effect on the log odds of high income, and its row count."""
    unpivoted = examples.unpivot(["label", "n_rows"], PREDICTORS, "answer", "value")
    agg_exprs = [
        F.expr("sum(label * n_rows) AS n_high"),
        F.expr("sum((1 - label) * n_rows) AS n_low"),
    ]
    counts = materialize(unpivoted.groupBy("answer", "value").agg(*agg_exprs))
    n_values, *totals = counts.agg(
        F.count("*"), F.sum("n_high"), F.sum("n_low")
    ).first()
    n_high, n_low = ((total or 0) / len(PREDICTORS) + 1 for total in totals)
    prior_high, prior_low = (
        _PRIOR_COUNT * class_count / (n_high + n_low) for class_count in (n_high, n_low)
    )
    points = F.log1p(F.col("n_high") / prior_high) - F.log1p(F.col("n_low") / prior_low)
    return counts.select("answer", "value", points.alias("points")), n_values
