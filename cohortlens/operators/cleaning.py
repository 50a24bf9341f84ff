"""Row-level cleaning: sentinels, whitespace, missing values, casts and rounding. None of it triggers a shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from cohortlens.functions import numbers, text
from cohortlens.functions.missing import any_null, finite, nan_to_null
from cohortlens.functions.names import column, columns, column_names_of_type


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every float column, since Spark treats NaN as greater than any other number."""
    return _transform_columns(
        df, column_names_of_type(df, DoubleType, FloatType), nan_to_null
    )


def comparable_columns(df: DataFrame, sentinel: str | float) -> list[str]:
    """Return the names of the columns whose type is compatible with `sentinel`."""
    return column_names_of_type(
        df, StringType if isinstance(sentinel, str) else NumericType
    )


def replace_sentinel(
    df: DataFrame, sentinel: str | float, cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of `sentinel` with null. Columns of an incompatible type are unchanged."""
    names = [
        name
        for name in comparable_columns(df, sentinel)
        if cols is None or name in cols
    ]
    sentinel_lit = F.lit(sentinel)
    return _transform_columns(df, names, lambda value: F.nullif(value, sentinel_lit))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of `subset` (all columns by default)."""
    return nans_to_nulls(df).filter(
        ~any_null(columns(df.columns if subset is None else subset))
    )


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values in each named column with a constant."""
    return nans_to_nulls(df).withColumns(
        {name: F.coalesce(column(name), F.lit(fill)) for name, fill in values.items()}
    )


def strip_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from `cols` (all string columns by default)."""
    return _transform_columns(
        df, column_names_of_type(df, StringType) if cols is None else cols, text.strip
    )


def round_columns(
    df: DataFrame, cols: Sequence[str], digits: int, scale: float = 1
) -> DataFrame:
    """Multiply by `scale`, then round half to even. Non-finite values become null."""
    return _transform_columns(
        df,
        cols,
        lambda value: numbers.round_half_even(
            finite(value.cast("double")) * scale, digits
        ),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Float-to-integer casts truncate, and failed casts return null."""

    def cast_column(name: str, type_name: str) -> Column:
        value = column(name)
        source_type = df.schema[name].dataType
        if isinstance(DataType.fromDDL(type_name), IntegralType):
            if isinstance(source_type, StringType):
                value = text.parse_integer(text.strip(value))
            elif isinstance(source_type, (DoubleType, FloatType)):
                value = numbers.truncate(value)
        return value.try_cast(type_name)

    return df.withColumns(
        {name: cast_column(name, type_name) for name, type_name in types.items()}
    )


def _transform_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(column(name)) for name in names})
