"""Min-max normalization and percentages of group totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null, finite
from cohortlens.functions.names import column, columns
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.summary import column_extrema
from cohortlens.runtime import materialize


def minmax_normalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rescale each of `cols` to [0, 1]. Non-finite values and constant columns become null."""

    def rescale(name: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.lit(None).cast("double")
        return (finite(column(name).cast("double")) - low) / (high - low)

    extrema = (
        column_extrema(df, cols).select("col_name", "min_value", "max_value").collect()
    )
    return df.withColumns(
        {name: rescale(name, low, high) for name, low, high in extrema}
    )


def share_within_group(
    df: DataFrame, by: Sequence[str], col: str, id_col: str
) -> DataFrame:
    """Add `group_total`, the group's sum of finite `col` values, and `pct`, each row's percentage of that total.

    Rows with a null grouping key are dropped. The totals are aggregated and joined back because a window would
    shuffle each entire group into a single task.
    """
    value = finite(column(col).cast("double"))
    valid_df = df.filter(~any_null(columns(by)))
    totals_df = materialize(
        valid_df.groupBy(columns(by)).agg(F.sum(value).alias("group_total"))
    )
    joined_df = join_lookup(valid_df, totals_df, by, spread_by=[id_col])
    return joined_df.select(
        *columns(df.columns),
        "group_total",
        F.try_divide(100 * value, "group_total").alias("pct")
    )
