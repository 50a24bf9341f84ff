"""Arithmetic with Python semantics. Overflow and division by zero return null instead of failing the job."""

from collections.abc import Sequence
from functools import reduce
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted

LONG_MIN = -(2**63)


def floor_mod(a: Column, b: Column) -> Column:
    """Return the remainder of `a / b` with the sign of `b`."""
    remainder = F.try_mod(a, b)
    return F.when(_have_opposite_signs(remainder, b), remainder + b).otherwise(
        remainder
    )


def floor_divide(a: Column, b: Column) -> Column:
    """Divide two integers, rounding toward negative infinity."""
    is_defined = (b != 0) & ~((a == LONG_MIN) & (b == -1))
    return F.when(
        is_defined,
        truncating_divide(a, b) - _have_opposite_signs(F.try_mod(a, b), b).cast("long"),
    )


def truncating_divide(a: Column, b: Column | int) -> Column:
    """Divide two integers, truncating toward zero. The result is exact over the full 64-bit range."""
    return F.call_function("div", a, F.lit(b))


def integer_power(base: Column, exponent: int) -> Column:
    """Raise an integer to a non-negative integer power using exact arithmetic."""
    if exponent < 0:
        raise ValueError("exponent must not be negative")
    return reduce(
        F.try_multiply, [base] * exponent, F.when(base.isNotNull(), 1).cast("long")
    )


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to `digits` decimal places: scale by a power of ten, round half to even, and scale back."""
    scale = 10.0 ** abs(digits)
    return (
        F.rint(value * scale) / scale if digits >= 0 else F.rint(value / scale) * scale
    )


def rounded_percent(count: Column, total: Column, digits: int = 1) -> Column:
    """Return `100 * count / total`, rounded half to even in integer arithmetic so that ties are exact."""
    scaled = count * (100 * 10**digits)
    quotient = truncating_divide(scaled, total)
    twice_remainder = 2 * (scaled % total)
    rounds_up = (twice_remainder > total) | (
        (twice_remainder == total) & (quotient % 2 == 1)
    )
    return F.when(total > 0, (quotient + rounds_up.cast("long")) / 10**digits)


def truncate(value: Column) -> Column:
    """Truncate a float to a 64-bit integer, returning null if it is out of range."""
    return F.when(
        (value >= float(LONG_MIN)) & (value < -float(LONG_MIN)), value.cast("long")
    )


def to_sql_literal(value: float) -> str:
    """Format a finite number as an SQL literal without loss of precision."""
    return f"({int(value)}L)" if isinstance(value, Integral) else f"({float(value)!r}D)"


def bucket_index(col_name: str, thresholds: Sequence[float]) -> Column:
    """Count the ascending `thresholds` at or below the column's value using binary search. Null input returns null."""
    value = quoted(col_name)

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"if({value} < {to_sql_literal(thresholds[middle])}, {build_search_expr(low, middle)}, {build_search_expr(middle + 1, high)})"

    return F.expr(f"if({value} IS NULL, NULL, {build_search_expr(0, len(thresholds))})")


def _have_opposite_signs(a: Column, b: Column) -> Column:
    return (a != 0) & ((a < 0) != (b < 0))
