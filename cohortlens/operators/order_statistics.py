"""Exact quantiles of whole columns by selection, without sorting or shuffling their values.

Each scan counts the values in bins. The counts tell in which bin every wanted rank lies, and the next scan divides
only those bins. A task hands in one row per bin, whatever it read, so the shuffle doesn't depend on the values being
few. A million values take three scans and a trillion about five.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.missing import finite
from cohortlens.functions.names import column

# The first bins are logarithmic, so that neither the range of the values nor far outliers need be known.
BINS_PER_DOUBLING = 64

# Later scans share this many bins among their brackets. In a bracket of few values, each value is a bin.
BINS_PER_SCAN = 2**16
FEW_VALUES = 256


class _Bracket(NamedTuple):
    """The `count` values of one column from `low` to `high`, which both occur. The lowest has the rank `first_rank`."""

    column: int
    first_rank: int
    count: int
    low: float
    high: float


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float]
) -> list[tuple[int, list[float | None]]]:
    """For each column, its number n of finite values, and those at the positions p (n - 1), interpolated linearly.

    `df` is read several times and must give the same rows each time; materialize a costly or a random one.
    """
    if not probs or not all(0 <= prob <= 1 for prob in probs):
        raise ValueError("Give at least one probability, each from 0 to 1")
    cells = F.array(*(finite(column(name).cast("double")) for name in cols))
    values = df.select(F.posexplode(cells).alias("column", "value")).filter(
        "value IS NOT NULL"
    )
    # The constant makes the logarithm of every double positive.
    magnitude = F.expr(
        f"signum(value) * floor({BINS_PER_DOUBLING} * (coalesce(log2(abs(value)), 0) + 1076))"
    )
    whole_columns = [
        _Bracket(number, 0, 0, -math.inf, math.inf) for number in range(len(cols))
    ]
    bins, sizes = list(_counted(values, F.col("column"), magnitude, whole_columns)), [
        0
    ] * len(cols)
    for own in bins:
        sizes[own.column] += own.count

    # Reading a probability by its decimal digits makes the rank of 0.07 among 101 values exactly 7.
    positions = [[Fraction(str(prob)) * (size - 1) for prob in probs] for size in sizes]
    ranks = [
        sorted({end(position) for position in own for end in (math.floor, math.ceil)})
        for own in positions
    ]
    found: dict[tuple[int, int], float] = {}
    while brackets := [
        own for own in bins if _resolve_bracket_ranks(own, ranks[own.column], found)
    ]:
        bins = _split_brackets(values, brackets, len(cols))

    def interpolated(number: int, position: Fraction) -> float:
        low, high = (
            Fraction(found[number, end(position)]) for end in (math.floor, math.ceil)
        )
        return float(low + position % 1 * (high - low))

    return [
        (n, [interpolated(i, at) if n else None for at in positions[i]])
        for i, n in enumerate(sizes)
    ]


def _resolve_bracket_ranks(
    bracket: _Bracket, ranks: list[int], found: dict[tuple[int, int], float]
) -> bool:
    """Note the value of each rank that the bracket's ends give away, and say whether it holds any other."""
    first = bracket.first_rank
    last = bracket.first_rank + bracket.count - 1
    is_open = False
    for rank in ranks[bisect_left(ranks, first) : bisect_left(ranks, last + 1)]:
        if rank in (first, last) or bracket.low == bracket.high:
            found[bracket.column, rank] = bracket.low if rank == first else bracket.high
        else:
            is_open = True
    return is_open


def _split_brackets(
    values: DataFrame, brackets: list[_Bracket], n_columns: int
) -> Iterator[_Bracket]:
    """The bins of brackets that are in order. A value finds its own by bisection, in data rather than in code."""
    firsts = [bisect_left(brackets, (number,)) for number in range(n_columns + 1)]
    lows = [
        [bracket.low for bracket in brackets[begin:end]]
        for begin, end in zip(firsts, firsts[1:])
    ]
    own_lows = F.get(constant(lows, "array<array<double>>"), "column")
    placed = values.withColumn("passed", F.lit(0))
    for power in reversed(range(max(map(len, lows)).bit_length())):
        reaches = F.col("value") >= F.get(own_lows, F.col("passed") + (2**power - 1))
        placed = placed.withColumn(
            "passed", F.col("passed") + F.when(reaches, 2**power).otherwise(0)
        )

    most_bins = max(BINS_PER_SCAN // len(brackets), 2)
    listed = [
        {
            "number": number,
            "low": own.low,
            "high": own.high,
            "n_bins": _n_bins(own.count, most_bins),
        }
        for number, own in enumerate(brackets)
    ]
    table = constant(
        listed, "array<struct<number: int, low: double, high: double, n_bins: int>>"
    )
    number = F.get(constant(firsts, "array<int>"), "column") + F.expr(
        "nullif(passed, 0) - 1"
    )
    # Coming out of a generator, the bracket is searched for once instead of again in the filter.
    inside = placed.select("value", F.inline(F.array(F.get(table, number)))).filter(
        "value <= high"
    )
    place = F.expr(
        "if(n_bins = 0, value, floor((value - low) / (high - low) * n_bins))"
    )
    return _counted(inside, F.col("number"), place, brackets)


def _n_bins(count: int, most_bins: int) -> int:
    return 0 if count <= FEW_VALUES else min(max(4 * count // FEW_VALUES, 2), most_bins)


def _counted(
    values: DataFrame, bracket: Column, place: Column, brackets: list[_Bracket]
) -> Iterator[_Bracket]:
    """The occupied bins in order. Within a bracket, a value's bin `place` never falls as the value rises."""
    figures = [
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    bins = (
        values.groupBy(bracket.alias("bracket"), place.alias("place"))
        .agg(*figures)
        .drop("place")
        .toArrow()
    )
    next_ranks = [own.first_rank for own in brackets]
    in_order = bins.sort_by([("bracket", "ascending"), ("low", "ascending")])
    for number, count, low, high in zip(*in_order.to_pydict().values()):
        yield _Bracket(brackets[number].column, next_ranks[number], count, low, high)
        next_ranks[number] += count
