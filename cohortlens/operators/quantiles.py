"""Quantiles and IQR-based outlier detection.

Spark's exact `percentile` collects all values of a group into one buffer, which is safe only for groups known to be
small. Ungrouped quantiles use a selection algorithm instead. For large groups, value frequencies are computed first
and accumulated by key range, so only the values at the target ranks reach the final aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from cohortlens.functions.names import column, columns
from cohortlens.functions.numbers import to_sql_literal
from cohortlens.operators.groups import mark_large_groups, group_small_groups
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.order_statistics import exact_quantiles
from cohortlens.operators.reshape import (
    select_finite_numbers,
    aggregate_per_column,
    unpivot_numbers,
)
from cohortlens.operators.running import RunningSum, with_running_sums
from cohortlens.runtime import materialize
from cohortlens.sources.records import from_records

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

_IS_OUTLIER = "value < low_fence OR value > high_fence"


def value_frequencies(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a materialized frequency table of finite values: the `by` columns, `col_name`, `value` and `frequency`."""
    values_df = unpivot_numbers(df, cols, keep=by).filter("value IS NOT NULL")
    return materialize(
        values_df.groupBy(*columns(by), "col_name", "value").agg(
            F.count("*").alias("frequency")
        )
    )


def quantiles_from_frequencies(
    frequencies_df: DataFrame, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quantiles from the output of `value_frequencies`.

    Returns the `by` columns, `col_name`, `prob`, `n_values` and `quantile_value`. Quantiles are linearly interpolated
    at position `prob * (n_values - 1)` of the sorted values. Every value is paired with every probability, so use
    this only for a few probabilities, such as the quartiles.
    """
    keys = [*by, "col_name"]
    cumulative_df = with_running_sums(
        frequencies_df,
        RunningSum("_upto", F.col("frequency"), ["value"], keys, total_name="n_values"),
    )
    exploded_df = cumulative_df.selectExpr(
        "*",
        f"explode(array({', '.join(to_sql_literal(float(p)) for p in probs)})) AS prob",
    )
    ranks_df = exploded_df.selectExpr(
        "*", "floor((n_values - 1) * prob) _rank", "(n_values - 1) * prob % 1 _fraction"
    )
    # A value covers the ranks from `_upto - frequency` to `_upto - 1`.
    neighbors_df = ranks_df.filter(
        "_upto > _rank AND _upto - frequency <= _rank + ceil(_fraction)"
    )
    interpolated = F.expr("min(value) + max(_fraction) * (max(value) - min(value))")
    return neighbors_df.groupBy(*columns(keys), "prob", "n_values").agg(
        interpolated.alias("quantile_value")
    )


def quartiles_from_frequencies(
    frequencies_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_values`, `q1`, `median_value` and `q3` per `by` group and `col_name` from `value_frequencies`."""
    return (
        quantiles_from_frequencies(frequencies_df, list(QUARTILES.values()), by)
        .groupBy(*columns(by), "col_name", "n_values")
        .agg(
            *[
                F.max(F.when(F.col("prob") == p, F.col("quantile_value"))).alias(name)
                for name, p in QUARTILES.items()
            ]
        )
    )


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Return exact quantiles of finite values as `col_name`, `prob` and `quantile_value` (null for empty columns)."""
    results = zip(cols, exact_quantiles(df, cols, probs))
    rows = [
        (name, float(prob), value)
        for name, (_, values) in results
        for prob, value in zip(probs, values)
    ]
    return from_records(
        df.sparkSession, rows, "col_name string, prob double, quantile_value double"
    )


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `col_name`, `n_values` and the exact `q1`, `median_value` and `q3` for each column with finite values."""
    results = zip(cols, exact_quantiles(df, cols, list(QUARTILES.values())))
    schema = ", ".join(
        ["col_name string, n_values bigint", *(f"{name} double" for name in QUARTILES)]
    )
    return from_records(
        df.sparkSession,
        [(name, n, *values) for name, (n, values) in results if n],
        schema,
    )


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in a single scan, returning `col_name`, `prob`, `n_values` and `estimate`.

    Each estimate is a value from the column whose normalized rank is within `rank_error` of `prob`.
    """
    probs_array = F.lit([float(prob) for prob in probs])
    accuracy = math.ceil(2 / rank_error)
    estimates_df = aggregate_per_column(
        select_finite_numbers(df, cols),
        cols,
        lambda name: {
            "n_values": F.count(column(name)),
            "estimates": F.percentile_approx(column(name), probs_array, accuracy),
        },
    )
    return estimates_df.select(
        "*", F.posexplode(probs_array).alias("_index", "prob")
    ).select(
        "col_name", "prob", "n_values", F.get("estimates", "_index").alias("estimate")
    )


def iqr_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the quartiles, Tukey fences and `n_outliers` for each group and column with finite values.

    The fences lie `k` interquartile ranges outside the quartiles, and outliers lie strictly beyond them.
    """
    if not by:
        # `fences_df` has at most one row per column, so it is safe to broadcast.
        fences_df = _with_fences(quartiles(df, cols), k)
        joined_df = unpivot_numbers(df, cols).join(F.broadcast(fences_df), "col_name")
        return joined_df.groupBy(fences_df.columns).agg(
            F.expr(f"count_if({_IS_OUTLIER}) AS n_outliers")
        )
    flagged_df = mark_large_groups(
        select_finite_numbers(df, cols, keep=by), by, spread_by=cols
    )
    large_group_stats_df = _outliers_from_frequencies(
        flagged_df.filter("_large"), cols, k, by
    )
    return large_group_stats_df.unionByName(
        _outliers_by_sorting(group_small_groups(flagged_df, by), cols, k, by)
    )


def _with_fences(quartiles_df: DataFrame, k: float) -> DataFrame:
    margin = k * (F.col("q3") - F.col("q1"))
    return quartiles_df.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def _outliers_from_frequencies(
    df: DataFrame, cols: Sequence[str], k: float, by: Sequence[str]
) -> DataFrame:
    frequencies_df = value_frequencies(df, cols, by)
    fences_df = materialize(
        _with_fences(quartiles_from_frequencies(frequencies_df, by), k)
    )
    joined_df = join_lookup(
        frequencies_df, fences_df, [*by, "col_name"], spread_by=["value"]
    )
    return joined_df.groupBy(columns(fences_df.columns)).agg(
        F.expr(f"sum(if({_IS_OUTLIER}, frequency, 0)) AS n_outliers")
    )


def _outliers_by_sorting(
    groups: GroupedData, cols: Sequence[str], k: float, by: Sequence[str]
) -> DataFrame:
    """Count outliers in groups small enough to fit in one array per column, using one shuffle for all columns."""

    def interpolate_quantile(prob: float) -> Column:
        position = prob * (F.col("n_values") - 1)
        low, high = (
            F.get("_values", rank.cast("int"))
            for rank in (F.floor(position), F.ceil(position))
        )
        return low + position % 1 * (high - low)

    def collect_sorted_values(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("col_name"),
            F.sort_array(F.collect_list(column(name))).alias("_values"),
        )

    arrays_df = (
        groups.agg(F.array(*map(collect_sorted_values, cols)).alias("_columns"))
        .select(*columns(by), F.inline("_columns"))
        .withColumn("n_values", F.array_size("_values").cast("long"))
        .filter("n_values > 0")
    )
    fences_df = _with_fences(
        arrays_df.withColumns(
            {name: interpolate_quantile(p) for name, p in QUARTILES.items()}
        ),
        k,
    )
    return fences_df.selectExpr(
        "* EXCEPT (_values)",
        f"bigint(size(filter(_values, value -> {_IS_OUTLIER}))) n_outliers",
    )
