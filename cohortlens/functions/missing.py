"""Missing-value expressions. The library treats only null as missing, so other representations are mapped to null."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(F.isnan(value), None).otherwise(value)


def is_finite(value: Column) -> Column:
    """Test whether `value` is finite: false for infinities and NaN (which Spark orders above them), null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def any_null(values: Iterable[Column]) -> Column:
    """Return true if any of `values` is null."""
    return reduce(operator.or_, (F.isnull(value) for value in values), F.lit(False))


def count_true(flags: Iterable[Column]) -> Column:
    """Count the `flags` that are true. The flags must be non-null."""
    return reduce(operator.add, (flag.cast("int") for flag in flags), F.lit(0))
