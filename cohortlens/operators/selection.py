"""Row filters, column selection and derived columns. NaN is treated as missing and converted to null."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortlens.functions import numbers
from cohortlens.functions.names import column, columns
from cohortlens.functions.predicates import (
    compare,
    first_match,
    null_as_false,
    is_member,
)
from cohortlens.operators.cleaning import nans_to_nulls

_COMPARISON_COLUMNS = {
    "is_eq": "==",
    "is_ne": "!=",
    "is_lt": "<",
    "is_le": "<=",
    "is_gt": ">",
    "is_ge": ">=",
}

# SQL constructs that can distinguish null from a number: IS, CASE, null-safe equality, casts and function calls.
_NULL_SENSITIVE_PATTERN = re.compile(
    r"\b(is|case)\b|<=>|::|/\*|--|(\b(?!(and|or|not|in)\b)\w+|`)\s*\(", re.IGNORECASE
)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(columns(cols))


def select_by_position(df: DataFrame, start: int | None, stop: int | None) -> DataFrame:
    """Select columns from position `start` (inclusive) to `stop` (exclusive)."""
    return select_columns(df, df.columns[start:stop])


def derive_columns(df: DataFrame, exprs: Mapping[str, Any]) -> DataFrame:
    """Add a column for each literal or expression."""
    return nans_to_nulls(df).withColumns(
        {name: F.lit(value) for name, value in exprs.items()}
    )


def flag(df: DataFrame, name: str, cond: Column, as_int: bool = False) -> DataFrame:
    """Add `cond` as a non-null boolean column, or as 1/0 if `as_int` is set."""
    return derive_columns(
        df, {name: null_as_false(cond).cast("int" if as_int else "boolean")}
    )


def case_when(
    df: DataFrame,
    name: str,
    branches: Sequence[tuple[Column, Any]],
    default: Any = None,
) -> DataFrame:
    """Add a column with the result of the first matching (condition, result) branch."""
    return derive_columns(df, {name: first_match(branches, default)})


def predicate_columns(
    df: DataFrame, a: str, b: str, members: Sequence[Any]
) -> DataFrame:
    """Add boolean columns for the six comparisons of `a` with `b`, plus membership and null checks on `b`."""
    left, right = column(a), column(b)
    in_members = is_member(right, members)
    comparisons = {
        name: compare(left, op, right) for name, op in _COMPARISON_COLUMNS.items()
    }
    return derive_columns(
        df,
        {
            **comparisons,
            "is_member": in_members,
            "not_member": ~in_members,
            "b_is_null": right.isNull(),
        },
    )


def arithmetic(df: DataFrame, a: str, b: str, exponent: int = 2) -> DataFrame:
    """Add columns for basic arithmetic on `a` and `b`, and `a` raised to `exponent`. Integer results stay exact."""
    left, right = column(a), column(b)
    remainder = numbers.floor_mod(left, right)
    if all(isinstance(df.schema[name].dataType, IntegralType) for name in (a, b)):
        power = numbers.integer_power(left, exponent)
        floor_quotient = numbers.floor_divide(left, right)
    else:
        power = F.pow(left, exponent)
        floor_quotient = F.rint(F.try_divide(left - remainder, right))
    results = {
        "total": F.try_add(left, right),
        "difference": F.try_subtract(left, right),
        "product": F.try_multiply(left, right),
        "power": power,
        "quotient": F.try_divide(left, right),
        "floor_quotient": floor_quotient,
        "remainder": remainder,
    }
    return derive_columns(df, results)


def filter_compare(df: DataFrame, col: str, op: str, value: Any) -> DataFrame:
    """Filter to rows where `col op value` is true. Missing values match only `!=`."""
    condition = compare(column(col), op, value)
    # Also filter on the raw values to enable predicate pushdown.
    return filter_compound(df.filter(condition), all_of=[condition])


def filter_compound(
    df: DataFrame,
    all_of: Sequence[Column] = (),
    any_of: Sequence[Column] = (),
    none_of: Sequence[Column] = (),
) -> DataFrame:
    """Filter to rows matching all of `all_of`, at least one of `any_of` (if given), and none of `none_of`.

    A condition that evaluates to null is treated as false.
    """
    predicates = [*all_of, *(~null_as_false(condition) for condition in none_of)]
    if any_of:
        predicates.append(reduce(operator.or_, any_of))
    return nans_to_nulls(df).filter(reduce(operator.and_, predicates, F.lit(True)))


def filter_select(df: DataFrame, cond: Column, cols: Sequence[str]) -> DataFrame:
    """Filter rows by `cond` and select `cols`."""
    return select_columns(filter_compound(df, all_of=[cond]), cols)


def filter_expr(
    df: DataFrame, sql_expr: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Filter rows by the Spark SQL predicate `sql_expr`, optionally selecting only `cols`."""
    # A simple predicate that is true for null is also true for NaN, so it is safe to push down to the scan as well.
    prefiltered = (
        df if _NULL_SENSITIVE_PATTERN.search(sql_expr) else df.filter(sql_expr)
    )
    return filter_select(
        prefiltered, F.expr(sql_expr), df.columns if cols is None else cols
    )


def enumerate_elements(
    df: DataFrame, array_col: Column, position_name: str, element_name: str
) -> DataFrame:
    """Explode an array into one row per element, adding the element and its 0-based position."""
    return df.select("*", F.posexplode(array_col).alias(position_name, element_name))
