"""Missing-value imputation using per-group or global statistics."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null, count_true, finite
from cohortlens.functions.names import column, columns
from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.operators.groups import mark_large_groups, group_small_groups
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.quantiles import quantiles_from_frequencies
from cohortlens.operators.reshape import unpivot_numbers
from cohortlens.runtime import materialize

_BUILT_IN_AGGREGATES = {
    "mean": lambda value: F.avg(finite(value.cast("double"))),
    "median": lambda value: F.median(finite(value.cast("double"))),
    "mode": lambda value: F.mode(value, deterministic=True),
}
STRATEGIES = tuple(_BUILT_IN_AGGREGATES)


def impute(
    df: DataFrame, strategies: Mapping[str, str], id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Impute each named column with its 'mean', 'median' or 'mode', and add a per-row `n_imputed` count.

    Uses the statistic of the row's group, falling back to the global one if the row has no group or its group has no
    values. Mean and median imputation convert the column to double; mode ties resolve to the smallest value.
    """
    if not strategies or not set(strategies.values()) <= set(STRATEGIES):
        raise ValueError(f"Give each column one of the strategies {STRATEGIES}")
    rows = nans_to_nulls(df)
    fill_values = materialize(_compute_fill_values(rows, strategies, id_col, by))
    overall = fill_values.filter("_overall").first()
    fallbacks = {
        name: [
            F.lit(overall[name] if overall else None).cast(
                fill_values.schema[name].dataType
            )
        ]
        for name in strategies
    }
    if by:
        per_group = fill_values.filter("NOT _overall").select(
            *columns(by), F.struct(*columns(strategies)).alias("_fills")
        )
        rows = join_lookup(rows, per_group, by, spread_by=[id_col], how="left")
        fallbacks = {
            name: [F.col("_fills")[name], *defaults]
            for name, defaults in fallbacks.items()
        }

    def count_missing() -> Column:
        return count_true(map(F.isnull, columns(strategies)))

    imputed = rows.withColumns(
        {
            "_n_missing": count_missing(),
            **{
                name: F.coalesce(column(name), *values)
                for name, values in fallbacks.items()
            },
        }
    )
    return imputed.select(
        *columns(df.columns), (F.col("_n_missing") - count_missing()).alias("n_imputed")
    )


def mode_from_counts(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, choosing the smallest on a tie."""
    return F.min(
        F.when(
            F.isnotnull(value), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]


def _compute_fill_values(
    df: DataFrame, strategies: Mapping[str, str], id_col: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per group plus an `_overall` row, with each statistic named after its source column.

    Spark's built-in median and mode buffer a group's values in memory, so they are used only for small groups.
    Large-group and global statistics are computed from value frequencies.
    """
    if not by:
        return _fill_values_from_frequencies(
            _count_frequencies(df, list(strategies), by), strategies, ["_overall"]
        )
    flagged = mark_large_groups(df, by, spread_by=[id_col])
    only_large_keys = flagged.withColumns(
        {name: F.when(F.col("_large"), column(name)) for name in by}
    )
    frequency_stats = _fill_values_from_frequencies(
        _count_frequencies(only_large_keys, list(strategies), by),
        strategies,
        ["_overall", *by],
    )
    built_in_aggs = [
        _BUILT_IN_AGGREGATES[strategy](column(name)).alias(name)
        for name, strategy in strategies.items()
    ]
    return frequency_stats.unionByName(
        group_small_groups(flagged, by).agg(
            F.lit(False).alias("_overall"), *built_in_aggs
        )
    )


def _count_frequencies(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count each value's `frequency` per group and `_overall`. At most one of `cols` is non-null per output row."""
    keys = columns([*by, *cols])
    counts = df.groupingSets([columns([*by, name]) for name in cols], *keys).agg(
        F.count("*").alias("frequency")
    )
    if not by:
        return materialize(counts.withColumn("_overall", F.lit(True)))
    overall = counts.groupBy(columns(cols)).agg(
        F.sum("frequency").alias("frequency"), F.lit(True).alias("_overall")
    )
    combined = materialize(
        counts.withColumn("_overall", F.lit(False)).unionByName(
            overall, allowMissingColumns=True
        )
    )
    return combined.filter(F.col("_overall") | ~any_null(columns(by)))


def _fill_values_from_frequencies(
    frequencies: DataFrame, strategies: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    mean_cols, median_cols, mode_cols = (
        [name for name in strategies if strategies[name] == strategy]
        for strategy in STRATEGIES
    )
    frequency = F.col("frequency")

    def weighted_mean(name: str) -> Column:
        value = finite(column(name).cast("double"))
        return (
            F.sum(value * frequency) / F.sum(F.when(F.isnotnull(value), frequency))
        ).alias(name)

    stat_dfs = []
    if mean_cols or mode_cols:
        aggs = [
            *map(weighted_mean, mean_cols),
            *(
                mode_from_counts(column(name), frequency).alias(name)
                for name in mode_cols
            ),
        ]
        stat_dfs.append(frequencies.groupBy(columns(keys)).agg(*aggs))
    if median_cols:
        values = unpivot_numbers(
            frequencies, median_cols, keep=[*keys, "frequency"]
        ).filter("value IS NOT NULL")
        pivot_exprs = [
            F.when(F.col("col_name") == name, F.col("quantile_value")).alias(name)
            for name in median_cols
        ]
        stat_dfs.append(
            quantiles_from_frequencies(values, [0.5], keys).select(
                *columns(keys), *pivot_exprs
            )
        )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stat_dfs
    )
    return combined.groupBy(columns(keys)).agg(
        *[F.max(column(name)).alias(name) for name in strategies]
    )
