"""Sort orders, and their division into ranges of about equal size that tasks can work on independently."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column, columns
from cohortlens.functions.predicates import first_match
from cohortlens.operators.cut_points import CutPoints
from cohortlens.runtime import materialize, shuffle_width

RANGE = "_range"
MAX_RANGES = 2**15
MIN_RANGE_ROWS = 2048

_SAMPLED_KEYS_PER_RANGE = 128
_MAX_SAMPLED_KEYS = 2**19


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Nulls come last in both directions."""

    name: str
    descending: bool = False


Order = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Sort by this column from high to low."""
    return SortKey(name, descending=True)


def to_sort_keys(order_by: Order) -> list[SortKey]:
    """`order_by` with plain names read as rising keys."""
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def to_sort_columns(order_by: Order, backwards: bool = False) -> list[Column]:
    """`order_by`, or its exact reverse, as arguments for `orderBy`."""
    rising, falling = (
        (F.desc_nulls_first, F.asc_nulls_first)
        if backwards
        else (F.asc_nulls_last, F.desc_nulls_last)
    )
    return [
        (falling if key.descending else rising)(column(key.name))
        for key in to_sort_keys(order_by)
    ]


@dataclass(frozen=True)
class KeyRanges:
    """Fixed cut points that divide a sort order into a power of two of ranges.

    Unlike the partitions of `repartitionByRange`, a row's range is a function of its keys alone. Separate passes
    over a table therefore agree on it without the table being stored in between, and so does a retried task.
    The cut points come from a sample, which affects only how even the ranges are, never a result.
    """

    keys: list[SortKey]
    cuts: CutPoints

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        order_by: Order,
        n_rows: int,
        n_ranges: int | None = None,
        size_col: str | None = None,
    ) -> KeyRanges:
        """Choose `n_ranges` or a few more, by default about one per task, for `df`, which has `n_rows` rows.

        No range gets much more than twice its share of the rows, or of the bytes. These are given in `size_col`, or
        else are those of the text keys.
        """
        return cls.fit_all(df, [order_by], n_rows, n_ranges, size_col)[0]

    @classmethod
    def fit_all(
        cls,
        df: DataFrame,
        orders: Sequence[Order],
        n_rows: int,
        n_ranges: int | None = None,
        size_col: str | None = None,
    ) -> list[KeyRanges]:
        """`fit` for several orders, from one sample."""
        n_ranges = n_ranges or min(
            shuffle_width(df.sparkSession), 1 + n_rows // MIN_RANGE_ROWS
        )
        depth, orders = math.ceil(math.log2(min(MAX_RANGES, n_ranges))), [
            to_sort_keys(order_by) for order_by in orders
        ]
        fraction = min(_SAMPLED_KEYS_PER_RANGE << depth, _MAX_SAMPLED_KEYS) / max(
            n_rows, 1
        )
        names = [key.name for keys in orders for key in keys] + (
            [size_col] if size_col else []
        )
        sample = df.select(columns(dict.fromkeys(names))).sample(
            fraction=min(1.0, fraction), seed=0
        )
        if len(orders) > 1:
            sample = materialize(sample)
        return [
            cls(
                keys,
                CutPoints.of(
                    sample,
                    [key.name for key in keys],
                    to_sort_columns(keys),
                    depth,
                    size_col,
                ),
            )
            for keys in orders
        ]

    @property
    def count(self) -> int:
        """How many ranges there are; they are numbered from 0."""
        return 2 ** len(self.cuts.steps)

    def assign(self, df: DataFrame, name: str = RANGE) -> DataFrame:
        """Add the number of each row's range, which never falls along the sort order.

        It is found by bisection: step i has one cut point for each of the `2 ** i` ranges so far, and halves it.
        """
        rows = df.withColumn("_half", F.lit(0))
        halved = 2 * F.col("_half") + self._at_or_after(F.col("_cut")).cast("int")
        for step in self.cuts.steps:
            rows = rows.withColumn("_cut", F.get(step, "_half")).withColumn(
                "_half", halved
            )
        # Coming out of a generator, the number is computed once instead of being spelled out in every filter on it.
        return rows.withColumn(name, F.explode(F.array("_half"))).drop("_cut", "_half")

    def sums_before(self, per_range: DataFrame) -> list:
        """From a table of (range, sum): for each range the sum over all earlier ones, and last the sum over all."""
        sums = dict(per_range.collect())
        return list(
            accumulate(
                (sums.get(number) or 0 for number in range(self.count)), initial=0
            )
        )

    def _at_or_after(self, cut: Column) -> Column:
        """The first key in which the row differs from the cut point decides."""
        branches = []
        for key, (own, other) in zip(self.keys, self.cuts.comparable(cut)):
            is_later = own < other if key.descending else own > other
            branches.append(
                (~own.eqNullSafe(other), F.coalesce(is_later, own.isNull()))
            )
        return first_match(branches, default=True)
