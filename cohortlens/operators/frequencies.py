"""Category counts and shares. Values are compared exactly, and ties are broken by ascending code point order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column
from cohortlens.functions.numbers import rounded_percent
from cohortlens.operators.ranges import descending
from cohortlens.operators.reshape import unpivot_categories
from cohortlens.operators.running import rank_within_groups
from cohortlens.runtime import materialize

_FREQUENCY_DESC_ORDER = [descending("n_rows"), "category"]


def category_counts(
    df: DataFrame, cols: Sequence[str], dropna: bool = True
) -> DataFrame:
    """Compute `n_rows` per `col_name` and `category`. With `dropna=False`, null counts as a category."""
    unpivoted = unpivot_categories(df, cols)
    if dropna:
        unpivoted = unpivoted.filter("category IS NOT NULL")
    return unpivoted.groupBy("col_name", "category").agg(F.count("*").alias("n_rows"))


def value_counts(
    df: DataFrame, cols: Sequence[str], dropna: bool = True, top: int | None = None
) -> DataFrame:
    """Return `category_counts` with a per-column rank (`place`), optionally limited to the `top` most frequent."""
    counts = category_counts(df, cols, dropna)
    ranked = rank_within_groups(
        materialize(counts) if top is None else counts,
        ["col_name"],
        _FREQUENCY_DESC_ORDER,
        top,
    )
    return ranked.select("col_name", "place", "category", "n_rows")


def value_shares(
    df: DataFrame, cols: Sequence[str], top: int | None = None
) -> DataFrame:
    """Return `category_counts` with each category's `share` of its column, and `pct` rounded to one decimal place."""
    counts = category_counts(df, cols)
    totals = counts.groupBy("col_name").agg(F.sum("n_rows").alias("_total"))
    if top is not None:
        counts = rank_within_groups(counts, ["col_name"], _FREQUENCY_DESC_ORDER, top)
    count, total = F.col("n_rows"), F.col("_total")
    # Safe to broadcast: `totals` has at most one row per column.
    return counts.join(F.broadcast(totals), "col_name").select(
        "col_name",
        "category",
        "n_rows",
        (count / total).alias("share"),
        rounded_percent(count, total).alias("pct"),
    )


def distinct_values(df: DataFrame, cols: Sequence[str], order_by: str) -> DataFrame:
    """Return each column's distinct values, including null, ranked (`place`) by minimum `order_by` (`first_seen`)."""
    unpivoted = unpivot_categories(
        df.withColumn("_order", column(order_by)), cols, keep=["_order"]
    )
    first_seen = materialize(
        unpivoted.groupBy("col_name", "category").agg(
            F.min("_order").alias("first_seen")
        )
    )
    return rank_within_groups(first_seen, ["col_name"], ["first_seen"]).select(
        "col_name", "place", "category", "first_seen"
    )
