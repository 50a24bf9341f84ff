"""Summary statistics for numeric columns. Non-finite values are ignored; a statistic with too few values is null."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from cohortlens.functions.missing import any_null
from cohortlens.functions.names import column, columns, column_names_of_type, quoted
from cohortlens.functions.numbers import bucket_index
from cohortlens.operators.quantiles import quartiles
from cohortlens.operators.reshape import select_finite_numbers, aggregate_per_column
from cohortlens.sources.records import from_records

SUMMARY_STAT_COLUMNS = [
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
    "skewness",
]


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and bias-corrected skewness in a single scan."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name)
        return {
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "skewness": F.skewness(value),
        }

    skewness_sql = """CASE WHEN n_values < 3 THEN NULL WHEN min_value = max_value THEN 0D
                        ELSE skewness * sqrt(double(n_values) * (n_values - 1)) / (n_values - 2) END"""
    return aggregate_per_column(
        select_finite_numbers(df, cols), cols, build_aggregates
    ).withColumn("skewness", F.expr(skewness_sql))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute `moments` and exact quartiles for each of `cols` (default: all numeric columns)."""
    cols = column_names_of_type(df, NumericType) if cols is None else cols
    # Safe to broadcast: there is at most one row of quartiles per column.
    quartiles_df = F.broadcast(quartiles(df, cols).drop("n_values"))
    return (
        moments(df, cols)
        .join(quartiles_df, "col_name", "left")
        .select("col_name", *SUMMARY_STAT_COLUMNS)
    )


def mean_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the mean and exact median of each column."""
    return describe(df, cols).select("col_name", "mean_value", "median_value")


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's bias-corrected sample skewness: null for fewer than three values, 0 if constant."""
    return moments(df, cols).select("col_name", "skewness")


def column_extrema(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's `min_value`, `max_value` and maximum absolute value, `max_abs_value`."""
    extrema = aggregate_per_column(
        select_finite_numbers(df, cols),
        cols,
        lambda name: {
            "min_value": F.min(column(name)),
            "max_value": F.max(column(name)),
        },
    )
    return extrema.withColumn(
        "max_abs_value", F.greatest(F.abs("min_value"), F.abs("max_value"))
    )


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Compute the mean of each of `cols` per group, excluding rows with a null group key."""
    grouped = select_finite_numbers(
        df.filter(~any_null(columns(by))), cols, keep=by
    ).groupBy(columns(by))
    return grouped.agg(*[F.avg(column(name)).alias(name) for name in cols])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered pair (`feature_a`, `feature_b`) over its `n_pairs` complete rows."""
    pairs = list(combinations_with_replacement(cols, 2))
    stack_args = ", ".join(
        f"{i}, {quoted(a)}, {quoted(b)}" for i, (a, b) in enumerate(pairs)
    )
    observations = (
        select_finite_numbers(df, cols)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .dropna()
    )
    # `corr` fails on a constant column in ANSI mode, and rounding error can mask zero variance.
    pearson = F.expr(
        """CASE WHEN min(x) < max(x) AND min(y) < max(y)
                THEN try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y))) END"""
    )
    correlations = observations.groupBy("pair").agg(
        F.count("*").alias("n_pairs"), pearson.alias("r")
    )
    ordered_pairs = {
        (i, *names) for i, (a, b) in enumerate(pairs) for names in ((a, b), (b, a))
    }
    matrix = from_records(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair int, feature_a string, feature_b string",
    )
    # Safe to broadcast: `correlations` has at most one row per column pair.
    return (
        matrix.join(F.broadcast(correlations), "pair", "left")
        .fillna({"n_pairs": 0})
        .drop("pair")
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    `n_values` counts the values in [`low_edge`, `high_edge`); the last bin also includes the maximum.
    The range of a constant column is padded by 0.5 on each side, and a column without values has no bins.
    """
    binned, edges = with_bin_numbers(df, cols, bins)
    all_bins = [
        (name, i, *bounds)
        for name in cols
        for i, bounds in enumerate(pairwise(edges[name]))
    ]
    counts = (
        binned.unpivot([], columns(cols), "col_name", "bin_no")
        .groupBy("col_name", "bin_no")
        .agg(F.count("*").alias("n_values"))
    )
    bins_df = from_records(
        df.sparkSession,
        all_bins,
        "col_name string, bin_no int, low_edge double, high_edge double",
    )
    # Safe to broadcast: `counts` has at most `bins + 1` rows per column.
    return bins_df.join(F.broadcast(counts), ["col_name", "bin_no"], "left").fillna(
        {"n_values": 0}
    )


def with_bin_numbers(
    df: DataFrame, cols: Sequence[str], bins: int, keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Return the `keep` columns with the `histogram` bin index of each of `cols`, and the bin edges per column."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    int_cols = [name for name in cols if name in column_names_of_type(df, IntegralType)]
    values = select_finite_numbers(
        df, [name for name in cols if name not in int_cols], keep=[*keep, *int_cols]
    )
    extrema = values.agg(
        *[F.array(F.min(value), F.max(value)) for value in columns(cols)]
    ).collect()[0]

    edges_by_col, bin_exprs = {}, []
    for name, (min_value, max_value) in zip(cols, extrema):
        edges = [] if min_value is None else _bin_edges(min_value, max_value, bins)
        edges_by_col[name] = [float(edge) for edge in edges]
        splits = [
            math.ceil(edge) if name in int_cols else float(edge)
            for edge in edges[1:-1]
            if edge <= max_value
        ]
        bin_exprs.append(bucket_index(name, splits).alias(name))
    return values.select(*columns(keep), *bin_exprs), edges_by_col


def _bin_edges(min_value: float, max_value: float, bins: int) -> list[Fraction]:
    margin = Fraction(1, 2) if min_value == max_value else 0
    low = Fraction(min_value) - margin
    high = Fraction(max_value) + margin
    return [low + (high - low) * i / bins for i in range(bins + 1)]
