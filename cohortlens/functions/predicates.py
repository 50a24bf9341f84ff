"""Predicates with two-valued logic: a comparison with null is false, except for `!=`, which is true."""

import operator
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def null_as_false(condition: Column) -> Column:
    """Coalesce a null `condition` to false, so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def compare(left: Column, op: str, right: Any) -> Column:
    """Compare a column with a column or a literal. The result is never null and supports predicate pushdown."""
    if op == "!=":
        return ~compare(left, "==", right)
    if op not in _COMPARISONS:
        raise ValueError(
            f"Unknown comparison {op!r}; use one of {[*_COMPARISONS, '!=']}"
        )
    right_col = F.lit(right)
    return left.isNotNull() & right_col.isNotNull() & _COMPARISONS[op](left, right_col)


def is_member(value: Column, members: Iterable[Any]) -> Column:
    """Return true if `value` is one of `members`, otherwise false."""
    return null_as_false(value.isin(list(members)))


def first_match(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching (condition, result) branch, or `default` if none matches."""
    if not branches:
        return F.lit(default)
    case_expr = F.when(*branches[0])
    for condition, result in branches[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)
