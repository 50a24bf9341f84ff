"""Selection bias from dropping incomplete records, and outcome disparities between groups.

A row is complete if it has a value in every `required` column. Replace "unknown" sentinels with nulls first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null
from cohortlens.functions.names import column, columns
from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.operators.imputation import mode_from_counts
from cohortlens.operators.ranges import descending
from cohortlens.operators.reshape import unpivot_categories
from cohortlens.operators.running import rank_within_groups
from cohortlens.runtime import materialize


def group_rate(df: DataFrame, by: Sequence[str], outcome: Column) -> DataFrame:
    """Compute `n_rows`, `n_positive` (rows where `outcome` is true) and the positive `rate` per group.

    Rows with a null in `by` are excluded.
    """
    grouped = df.filter(~any_null(columns(by))).groupBy(columns(by))
    counts = grouped.agg(
        F.count("*").alias("n_rows"), F.count_if(outcome).alias("n_positive")
    )
    return counts.withColumn("rate", F.expr("try_divide(n_positive, n_rows)"))


def ranked_rates(
    df: DataFrame, attributes: Sequence[str], outcome: Column
) -> DataFrame:
    """Compute `group_rate` per `category` of each attribute in one scan, ranked by descending rate in `place`."""
    unpivoted = unpivot_categories(
        df.withColumn("_positive", outcome), attributes, keep=["_positive"]
    )
    rates = materialize(
        group_rate(unpivoted, ["col_name", "category"], F.col("_positive"))
    )
    return rank_within_groups(
        rates, ["col_name"], [descending("rate"), "category"]
    ).withColumnRenamed("col_name", "attribute")


def subgroup_rates(
    df: DataFrame, by: Sequence[str], outcome: Column, subgroups: Mapping[str, Column]
) -> DataFrame:
    """Compute each group's `n_rows`, outcome `rate` and per-subgroup rates, ranked by descending rate in `place`."""
    subgroup_aggs = [
        F.try_divide(F.count_if(is_member & outcome), F.count_if(is_member)).alias(name)
        for name, is_member in subgroups.items()
    ]
    grouped = df.filter(~any_null(columns(by))).groupBy(columns(by))
    rates = grouped.agg(
        F.count("*").alias("n_rows"),
        (F.count_if(outcome) / F.count("*")).alias("rate"),
        *subgroup_aggs
    )
    return rank_within_groups(materialize(rates), [], [descending("rate"), *by])


def cleaning_distribution_shift(
    df: DataFrame,
    cols: Sequence[str],
    required: Sequence[str] | None = None,
    top: int = 10,
) -> DataFrame:
    """Compare the count and share of each column's `top` categories before and after dropping incomplete rows."""
    unpivoted = unpivot_categories(
        _with_complete_flag(df, required), cols, keep=["_complete"]
    )
    counts = materialize(
        unpivoted.filter("category IS NOT NULL")
        .groupBy("col_name", "category")
        .agg(F.count("*").alias("n_before"), F.count_if("_complete").alias("n_after"))
    )
    totals = counts.groupBy("col_name").agg(
        F.sum("n_before").alias("_before"), F.sum("n_after").alias("_after")
    )
    top_categories = rank_within_groups(
        counts, ["col_name"], [descending("n_before"), "category"], top
    )
    # Safe to broadcast: `totals` has at most one row per column.
    shares = top_categories.join(F.broadcast(totals), "col_name").selectExpr(
        "col_name",
        "category",
        "place",
        "n_before",
        "n_after",
        "n_before / _before AS share_before",
        "try_divide(n_after, _after) AS share_after",
    )
    return shares.withColumn("share_change", F.expr("share_after - share_before"))


def cleaning_loss(
    df: DataFrame, by: Sequence[str], required: Sequence[str] | None = None
) -> DataFrame:
    """Compute `n_rows`, `n_lost` (incomplete rows) and `loss_rate` per group, including null keys.

    `relative_loss` is the group's rate divided by the overall rate, so values above 1 indicate disproportionate loss.
    """
    grouped = _with_complete_flag(df, required).groupBy(columns(by))
    losses = grouped.agg(
        F.count("*").alias("n_rows"), F.count_if(~F.col("_complete")).alias("n_lost")
    )
    overall_rate = losses.selectExpr("sum(n_lost) / sum(n_rows)").scalar()
    loss_rates = losses.withColumn("loss_rate", F.expr("n_lost / n_rows"))
    return loss_rates.withColumn(
        "relative_loss", F.try_divide("loss_rate", overall_rate)
    )


def compare_missing_strategies(
    df: DataFrame,
    col: str,
    outcome: Column,
    missing_label: str,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each category's `n_rows`, `row_share` and outcome `rate` under three missing-value strategies.

    The `strategy` 'drop' keeps complete rows only, 'flag' replaces a missing `col` with `missing_label`, and 'impute'
    fills it with the mode. All three are computed in one scan.
    """
    grouped = _with_complete_flag(df, required).groupBy(
        column(col).alias("_value"), "_complete"
    )
    counts = materialize(
        grouped.agg(F.count("*").alias("_n"), F.count_if(outcome).alias("_n_positive"))
    )
    value = F.col("_value")
    label = F.lit(missing_label)
    mode = (
        counts.filter(value.isNotNull())
        .select(mode_from_counts(value, F.col("_n")))
        .scalar()
    )
    strategies = {
        "drop": F.when(F.col("_complete"), value),
        "flag": F.coalesce(value, label),
        "impute": F.coalesce(value, mode, label),
    }
    categories = (
        counts.withColumns(strategies)
        .unpivot(["_n", "_n_positive"], list(strategies), "strategy", "_category")
        .filter("_category IS NOT NULL")
        .groupBy("strategy", "_category")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.expr("sum(_n_positive) / sum(_n)").alias("rate"),
        )
    )
    totals = categories.groupBy("strategy").agg(F.sum("n_rows").alias("_total"))
    # Safe to broadcast: `totals` has one row per strategy.
    return categories.join(F.broadcast(totals), "strategy").select(
        "strategy",
        F.col("_category").alias(col),
        "n_rows",
        F.expr("n_rows / _total").alias("row_share"),
        "rate",
    )


def _with_complete_flag(df: DataFrame, required: Sequence[str] | None) -> DataFrame:
    return nans_to_nulls(df).withColumn(
        "_complete", ~any_null(columns(df.columns if required is None else required))
    )
