"""Sorting, positional slicing, top-k selection and fixed-size sampling. NaN is treated as null; nulls sort last."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.names import column, columns
from cohortlens.operators.cleaning import drop_missing, nans_to_nulls
from cohortlens.operators.ranges import (
    RANGE,
    KeyRanges,
    Order,
    SortKey,
    descending,
    to_sort_columns,
)
from cohortlens.operators.running import rank_within_groups

# Slices ending within this many rows use a sort and limit; later slices are located from per-range row counts.
SHALLOW_ROWS = 500


def sort_by(
    df: DataFrame, col: str, ascending: bool = True, tie_break: Order = ()
) -> DataFrame:
    """Sort all rows by `col`, then by `tie_break`."""
    return nans_to_nulls(df).orderBy(
        to_sort_columns([SortKey(col, not ascending), *tie_break])
    )


def head(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first `n` rows in sort order."""
    return nans_to_nulls(df).orderBy(to_sort_columns(order_by)).limit(n)


def tail(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the last `n` rows, sorted by `order_by`."""
    tail_df = (
        nans_to_nulls(df).orderBy(to_sort_columns(order_by, backwards=True)).limit(n)
    )
    return tail_df.orderBy(to_sort_columns(order_by))


def slice_rows(
    df: DataFrame,
    order_by: Order,
    start: int,
    stop: int | None = None,
    col_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the rows from position `start` (inclusive) to `stop` (exclusive), with their `row_position`.

    Negative bounds count from the end. `col_range` keeps only the columns in that half-open range of positions.
    """
    if start >= 0 and stop is not None and 0 <= stop <= SHALLOW_ROWS:
        row_num = (
            F.row_number().over(Window.orderBy(*to_sort_columns(order_by))).cast("long")
        )
        slice_df = (
            head(df, order_by, stop)
            .withColumn("row_position", row_num - 1)
            .filter(f"row_position >= {start:d}")
        )
    else:
        slice_df = named_slices(df, order_by, {"": (start, stop)})
    selected_cols = df.columns[slice(*col_range)] if col_range else df.columns
    return slice_df.select("row_position", *columns(selected_cols))


def named_slices(
    df: DataFrame,
    order_by: Order,
    bounds: Mapping[str, tuple[int, int | None]],
    n_rows: int | None = None,
) -> DataFrame:
    """Extract several slices in one pass, labeling each row with its `slice_name` and `row_position`.

    Rows are counted per key range, and only the ranges that overlap a slice are shuffled and numbered.
    Pass `n_rows` to skip counting the table.
    """
    cleaned_df, n_rows = nans_to_nulls(df), n_rows or df.count()
    spans = {name: range(n_rows)[start:stop] for name, (start, stop) in bounds.items()}
    ranges = KeyRanges.fit(cleaned_df, order_by, n_rows)
    ranged_df = ranges.assign(cleaned_df)
    offsets = ranges.sums_before(ranged_df.groupBy(RANGE).count())
    overlaps = [
        any(span.start < hi and lo < span.stop for span in spans.values())
        for lo, hi in pairwise(offsets)
    ]
    pruned_df = ranged_df.filter(F.get(constant(overlaps, "array<boolean>"), RANGE))
    row_num = F.row_number().over(
        Window.partitionBy(RANGE).orderBy(*to_sort_columns(order_by))
    )
    indexed_df = pruned_df.withColumn(
        "row_position", F.get(constant(offsets, "array<bigint>"), RANGE) + row_num - 1
    )
    labels = [
        F.when(F.col("row_position").between(span.start, span.stop - 1), name)
        for name, span in spans.items()
    ]
    labeled_df = indexed_df.select(
        F.explode(F.array(labels)).alias("slice_name"),
        "row_position",
        *columns(df.columns),
    )
    return labeled_df.filter("slice_name IS NOT NULL")


def top_k(df: DataFrame, col: str, k: int, tie_break: Order) -> DataFrame:
    """Return the top `k` rows by `col`, with their 1-based rank in `place`. Rows missing `col` are excluded."""
    return rank_within_groups(
        drop_missing(df, [col]), [], [descending(col), *tie_break], top=k
    )


def arg_best(
    df: DataFrame, col: str, tie_break: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest `col`, overall or per group. On a tie, take the first by `tie_break`."""
    return rank_within_groups(
        drop_missing(df, [col, *by]), by, [descending(col), *tie_break], top=1
    ).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping one row with the highest `version`. Null versions are treated as oldest."""
    return rank_within_groups(
        df, keys, [descending(name) for name in version], top=1
    ).drop("place")


def sample_n(
    df: DataFrame, n: int, id_col: str, seed: int = 42, n_rows: int | None = None
) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded hash of their unique id, so the result is independent of file layout.
    Pass `n_rows` to skip counting the table.
    """
    id_hash = F.xxhash64(F.lit(seed), column(id_col))
    # Prefilter on a hash threshold; otherwise every task in a large scan would return `n` candidates.
    fraction = (n + 8 * math.sqrt(n) + 32) / max(n_rows or df.count(), 1)
    if fraction < 1:
        candidates_df = df.filter(id_hash < int(fraction * 2**64) - 2**63)
        if candidates_df.count() >= n:
            df = candidates_df
    return df.orderBy(id_hash, column(id_col)).limit(n)
