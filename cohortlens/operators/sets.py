"""Set operations on DataFrames. Columns are matched by name and compared with null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import columns

_MEMBERSHIP_CONDITIONS = {
    "union": "_in_a OR _in_b",
    "intersection": "_in_a AND _in_b",
    "difference": "_in_a AND NOT _in_b",
}


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows present in either DataFrame."""
    return a.unionByName(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames."""
    return (
        _flag_membership(a, b)
        .filter(_MEMBERSHIP_CONDITIONS["intersection"])
        .select(columns(a.columns))
    )


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows of `a` that are not in `b`."""
    return (
        _flag_membership(a, b)
        .filter(_MEMBERSHIP_CONDITIONS["difference"])
        .select(columns(a.columns))
    )


def set_operations(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute the union, intersection and difference in a single shuffle, labeled by the `operation` column."""
    operations = F.array_compact(
        F.array(
            *[
                F.when(F.expr(cond), name)
                for name, cond in _MEMBERSHIP_CONDITIONS.items()
            ]
        )
    )
    return _flag_membership(a, b).select(
        F.explode(operations).alias("operation"), *columns(a.columns)
    )


def _flag_membership(a: DataFrame, b: DataFrame) -> DataFrame:
    """Flag which inputs contain each distinct row. Unlike a join, aggregation deduplicates before the shuffle."""
    combined = a.withColumn("_from_a", F.lit(True)).unionByName(
        b.withColumn("_from_a", F.lit(False))
    )
    return combined.groupBy(columns(a.columns)).agg(
        F.bool_or("_from_a").alias("_in_a"), F.bool_or(~F.col("_from_a")).alias("_in_b")
    )
