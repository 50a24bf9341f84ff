"""Skew handling: separate the few very large groups from those that fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from cohortlens.functions.missing import any_null
from cohortlens.functions.names import columns
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize

SMALL_GROUP_ROWS = 10_000


def mark_large_groups(
    df: DataFrame, by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add a `_large` flag for groups with more than `SMALL_GROUP_ROWS` rows. See `join_lookup` for `spread_by`."""
    group_flags = df.groupBy(columns(by)).agg(
        (F.count("*") > SMALL_GROUP_ROWS).alias("_large")
    )
    flagged = join_lookup(
        df, materialize(group_flags.filter("_large")), by, spread_by, how="left"
    )
    return flagged.fillna({"_large": False})


def group_small_groups(flagged: DataFrame, by: Sequence[str]) -> GroupedData:
    """Return the groups small enough for aggregates that buffer all values, such as `median` or `collect_list`.

    Rows are repartitioned first, because these aggregates gain nothing from map-side partial aggregation.
    """
    keys = columns(by)
    return (
        flagged.filter(~F.col("_large") & ~any_null(keys))
        .repartition(*keys)
        .groupBy(keys)
    )
