"""Process many columns in one scan, either by aggregating in wide format or by unpivoting and then grouping."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import finite
from cohortlens.functions.names import column, columns
from cohortlens.operators.cleaning import nans_to_nulls


def aggregate_per_column(
    df: DataFrame,
    cols: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with its `col_name` and the aggregates from `build_aggs`, even if `df` is empty."""
    if not cols:
        raise ValueError("There are no columns to report on")
    structs = [
        F.struct(
            F.lit(name).alias("col_name"),
            *[expr.alias(alias) for alias, expr in build_aggs(name).items()]
        )
        for name in cols
    ]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def select_finite_numbers(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, plus `cols` cast to double with NaN and infinities replaced by null."""
    return df.select(
        *columns(keep),
        *[finite(column(name).cast("double")).alias(name) for name in cols]
    )


def unpivot_numbers(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` into `col_name` and `value` (finite or null), retaining the `keep` columns."""
    return select_finite_numbers(df, cols, keep).unpivot(
        columns(keep), columns(cols), "col_name", "value"
    )


def unpivot_categories(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` into `col_name` and `category` (cast to string), retaining the `keep` columns."""
    strings_df = nans_to_nulls(df).select(
        *columns(keep), *[column(name).cast("string").alias(name) for name in cols]
    )
    return strings_df.unpivot(columns(keep), columns(cols), "col_name", "category")
