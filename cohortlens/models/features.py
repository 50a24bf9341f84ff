"""Feature encoding for census answers. Answers are free text, so models store per-value parameters in tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binning numeric features lets an additive model fit nonlinear effects and limits the impact of data entry errors.
_BIN_EXPRESSIONS = {
    "age": "floor(age / 5)",
    "fnlwgt": "floor(log2(fnlwgt))",
    "capital_gain": "floor(log1p(capital_gain))",
    "hours_per_week": "floor(hours_per_week / 8)",
}


def is_holdout() -> Column:
    """Return true for the 20% of rows held out from training for evaluation."""
    return F.col("row_id") % 5 == 0


def answer_value(answer: str) -> Column:
    """Return the `answer` column, or its bin if numeric, as a string. Nulls get their own category."""
    return F.expr(
        f"coalesce(string({_BIN_EXPRESSIONS.get(answer, answer)}), '(missing)')"
    )


def hash_feature_value(answer: Column, value: Column) -> Column:
    """Hash a feature name and a value of any length into a 64-bit key."""
    return F.xxhash64(answer, value)
