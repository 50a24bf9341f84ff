"""Running sums, row indexes and ranks that avoid processing a large table or group in a single task.

A regular window sorts each group in one task. Here, rows are range-partitioned by the group keys and `order_by`,
the window runs within each range, and the group's sum over the preceding ranges is added as an offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.missing import any_null, is_finite
from cohortlens.functions.names import column, columns
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ranges import (
    RANGE,
    KeyRanges,
    Order,
    to_sort_columns,
    to_sort_keys,
)
from cohortlens.runtime import materialize

# Up to this row count, range partitioning costs more than a regular window.
PLAIN_WINDOW_ROWS = 4096

# Up to this rank, Spark applies a per-group limit in each task before the shuffle for a ranking window.
_PRUNED_RANK_LIMIT = 999


@dataclass(frozen=True)
class RunningSum:
    """Specification of a column `name` that sums `value` within a group, up to and including the current row.

    Null values are skipped and yield null for their row. If set, `total_name` adds a column with the group total.
    """

    name: str
    value: Column
    order_by: Order
    by: Sequence[str] = ()
    initial: int = 0
    total_name: str | None = None


def row_position(
    name: str, order_by: Order, by: Sequence[str] = (), start: int = 0
) -> RunningSum:
    """Build a `RunningSum` that numbers rows consecutively from `start`."""
    return RunningSum(name, F.lit(1), order_by, by, initial=start - 1)


def cumulative_sum(
    name: str, col: str, order_by: Order, by: Sequence[str] = ()
) -> RunningSum:
    """Build a `RunningSum` over the finite values of `col`. Rows with a null group key get null."""
    return RunningSum(
        name,
        F.when(is_finite(column(col)) & ~any_null(columns(by)), column(col)),
        order_by,
        by,
    )


def with_running_sums(df: DataFrame, *specs: RunningSum) -> DataFrame:
    """Add running sum columns, shuffling the rows once per sum.

    `df` is counted, sampled, aggregated by range and read once for all sums; materialize it if it is expensive.
    """
    n_rows, result = df.count(), df
    if n_rows <= PLAIN_WINDOW_ROWS:
        for spec in specs:
            result = _add_running_sum(result, spec, spec.by, F.lit(None), F.lit(None))
        return result
    all_ranges = KeyRanges.fit_all(
        df, [[*spec.by, *spec.order_by] for spec in specs], n_rows
    )
    for spec, ranges, partial_sums in zip(
        specs, all_ranges, _sums_by_range(df, specs, all_ranges)
    ):
        add_offsets = (
            partial(_add_group_offsets, spec) if spec.by else _add_global_offsets
        )
        with_offsets = add_offsets(ranges.assign(result), partial_sums, ranges)
        result = _add_running_sum(
            with_offsets, spec, [*spec.by, RANGE], F.col("_earlier"), F.col("_total")
        )
        result = result.drop(RANGE, "_earlier", "_total")
    return result


def with_row_index(
    df: DataFrame,
    order_by: Order,
    name: str = "row_position",
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add a consecutive row index beginning at `start`, globally or per group."""
    return with_running_sums(df, row_position(name, order_by, by, start))


def running_sum(
    df: DataFrame,
    col: str,
    order_by: Order,
    by: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Add the cumulative sum of `col`, globally or per group."""
    return with_running_sums(df, cumulative_sum(name, col, order_by, by))


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order_by: Order, top: int | None = None
) -> DataFrame:
    """Add a 1-based row number per group as `place`, keeping only the first `top` rows if given."""
    if top is not None and top <= _PRUNED_RANK_LIMIT:
        window = Window.partitionBy(*columns(by)).orderBy(*to_sort_columns(order_by))
        ranked = df.withColumn("place", F.row_number().over(window))
    else:
        ranked = with_row_index(df, order_by, "place", by, start=1)
    return ranked if top is None else ranked.filter(F.col("place") <= top)


def _sums_by_range(
    df: DataFrame, specs: Sequence[RunningSum], all_ranges: Sequence[KeyRanges]
) -> list[DataFrame]:
    """Compute each spec's partial `_sum` by group and `RANGE` in a single scan."""
    range_cols = [f"{RANGE}_{i}" for i in range(len(specs))]
    for name, ranges in zip(range_cols, all_ranges):
        df = ranges.assign(df, name)
    grouping_sets = [columns([*spec.by, name]) for spec, name in zip(specs, range_cols)]
    keys = columns(
        dict.fromkeys([*(key for spec in specs for key in spec.by), *range_cols])
    )
    sum_exprs = [
        F.sum(spec.value).alias(f"{name}_sum") for spec, name in zip(specs, range_cols)
    ]
    if len(specs) == 1:
        return [df.groupBy(keys).agg(*sum_exprs).toDF(*specs[0].by, RANGE, "_sum")]
    partial_sums = materialize(df.groupingSets(grouping_sets, *keys).agg(*sum_exprs))
    return [
        partial_sums.filter(F.isnotnull(name))
        .select(*group_keys, f"{name}_sum")
        .toDF(*spec.by, RANGE, "_sum")
        for spec, name, group_keys in zip(specs, range_cols, grouping_sets)
    ]


def _add_global_offsets(
    rows: DataFrame, parts: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Repartition by range and add `_earlier` (the sum over preceding ranges) and `_total` (the grand total)."""
    offsets = constant(ranges.sums_before(parts), f"array<{parts.dtypes[-1][1]}>")
    rows = rows.repartitionById(ranges.count, RANGE)
    return rows.withColumns(
        {"_earlier": F.get(offsets, RANGE), "_total": F.get(offsets, ranges.count)}
    )


def _add_group_offsets(
    running: RunningSum, rows: DataFrame, parts: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Repartition by range and add per-group `_earlier` and `_total`, both null for groups within a single range.

    Each range boundary splits at most one group and contains its key, so the boundaries bound the lookup table size.
    """
    window = Window.partitionBy(*columns(running.by))
    # A struct join key also matches null group keys.
    join_key = F.struct(*columns(running.by), RANGE)
    offsets = parts.select(
        join_key.alias("_part"),
        F.sum("_sum")
        .over(window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
        F.sum("_sum").over(window).alias("_total"),
        F.count("*").over(window).alias("_n_parts"),
    )
    lookup = offsets.filter("_n_parts > 1").drop("_n_parts")
    sort_cols = [key.name for key in to_sort_keys(running.order_by)]
    max_bytes = 2 * (ranges.cuts.n_bytes + 64 * ranges.count)
    joined = join_lookup(
        rows.withColumn("_part", join_key),
        lookup,
        ["_part"],
        sort_cols,
        "left",
        max_bytes=max_bytes,
    )
    return joined.drop("_part").repartitionById(ranges.count, RANGE)


def _add_running_sum(
    rows: DataFrame,
    running: RunningSum,
    keys: Sequence[str],
    offset: Column,
    total: Column,
) -> DataFrame:
    window = Window.partitionBy(*columns(keys)).orderBy(
        *to_sort_columns(running.order_by)
    )
    local_sum = F.sum(running.value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {
        running.name: F.when(
            running.value.isNotNull(),
            F.coalesce(offset, F.lit(0)) + local_sum + running.initial,
        )
    }
    if running.total_name:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols[running.total_name] = F.coalesce(
            total, F.sum(running.value).over(full_window)
        )
    return rows.withColumns(new_cols)
