"""Census-specific operators and encodings for unknown values and income classes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.predicates import null_as_false
from cohortlens.functions.text import strip
from cohortlens.operators.cleaning import (
    drop_missing,
    fill_missing,
    replace_sentinel,
    strip_strings,
)
from cohortlens.operators.ordering import sample_n
from cohortlens.operators.summary import with_bin_numbers
from cohortlens.sources.tables import CENSUS_COLUMNS, CENSUS_CATEGORICAL_COLUMNS

# Raw values have a leading space, including the unknown sentinel. The two income constants omit that padding.
UNKNOWN = " ?"
HIGH_INCOME = ">50K"
LOW_INCOME = "<=50K"

# Columns monitored for distribution shift when incomplete records are dropped.
SENSITIVE_ATTRIBUTES = ["sex", "race", "native_country", "occupation"]


def has_high_income() -> Column:
    """Return true for high income and false otherwise, including when income is missing."""
    return null_as_false(strip(F.col("income")) == HIGH_INCOME)


def income_label() -> Column:
    """Encode income as 1 for high, 0 for low and null for anything else."""
    income = strip(F.col("income"))
    return F.when(income == HIGH_INCOME, 1).when(income == LOW_INCOME, 0)


def unknown_as_null(people: DataFrame) -> DataFrame:
    """Replace the unknown sentinel with null in the categorical census columns."""
    return replace_sentinel(people, UNKNOWN, CENSUS_CATEGORICAL_COLUMNS)


def cleaned(people: DataFrame) -> DataFrame:
    """Replace unknown census values with null, strip whitespace and fill missing capital gain with 0."""
    census = unknown_as_null(people.select("row_id", *CENSUS_COLUMNS))
    return fill_missing(strip_strings(census), {"capital_gain": 0})


def complete_case_income_rates(people: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_high` and the high-income `rate` by sex and race, using complete records only."""
    complete = drop_missing(unknown_as_null(people), CENSUS_COLUMNS)
    # Pre-aggregate on the raw values to strip only a few hundred strings instead of three per row.
    counts = strip_strings(complete.groupBy("sex", "race", "income").count())
    n_high = F.sum(F.when(F.col("income") == HIGH_INCOME, F.col("count")).otherwise(0))
    totals = counts.groupBy("sex", "race").agg(
        F.sum("count").alias("n_rows"), n_high.alias("n_high")
    )
    return totals.withColumn("rate", F.expr("n_high / n_rows"))


def age_hours_histogram(people: DataFrame, bins: int = 30) -> DataFrame:
    """Compute the row count, high-income rate and mean capital gain per sex and non-empty (age, weekly hours) bin.

    This is a binned scatter plot of the full census. Rows with missing age, hours or sex are excluded.
    """
    axes = {"age": "age", "hours_per_week": "hours"}
    complete = drop_missing(people, [*axes, "sex"])
    binned, edges = with_bin_numbers(
        complete, list(axes), bins, keep=["sex", "income", "capital_gain"]
    )
    bin_stats = binned.groupBy("sex", *axes).agg(
        F.count("*").alias("n_rows"),
        F.avg(has_high_income().cast("int")).alias("high_rate"),
        F.avg(F.coalesce("capital_gain", F.lit(0))).alias("mean_capital_gain"),
    )
    # Each window partition has at most `bins ** 2` rows.
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("sex"))
    return bin_stats.select(
        "sex",
        *(F.col(name).alias(f"{prefix}_bin") for name, prefix in axes.items()),
        *(
            F.get(constant(edges[name], "array<double>"), name).alias(f"{prefix}_low")
            for name, prefix in axes.items()
        ),
        "n_rows",
        share.alias("share_of_sex"),
        "high_rate",
        "mean_capital_gain",
    )


def scatter_sample(people: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Return a reproducible sample for plotting age against hours, coloured by sex and sized by capital gain."""
    plot_data = people.select("row_id", "age", "hours_per_week", "sex", "capital_gain")
    return fill_missing(sample_n(plot_data, n, "row_id", seed), {"capital_gain": 0})
