"""Range boundaries for binary search over a sort order, compressed to stay small regardless of key length.

As in a prefix B-tree (Bayer and Unterauer 1977), string keys are shortened at both ends. Suffix truncation keeps only
the characters that distinguish a key from its neighbours. Prefix compression relies on a row reaching a cut point
only if it lies between two earlier ones, so their common prefix is neither stored nor compared again.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cohortlens.functions.names import column, columns

# One entry per key column: strings are stored as is, and other values are JSON-encoded.
_Key = list[str | None]

_ROW_OVERHEAD_BYTES = 32

# Shorter prefixes are cheaper to compare again than to strip.
_MIN_SHARED_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class CutPoints:
    """A constant array of `2 ** i` cut points for each binary search step i. `n_bytes` is their uncompressed size."""

    fields: list[StructField]
    steps: list[Column]
    n_bytes: int

    @classmethod
    def of(
        cls,
        sample: DataFrame,
        names: Sequence[str],
        order: list[Column],
        depth: int,
        size_col: str | None,
    ) -> CutPoints:
        """Bisect a sample `depth` times. The sample is sorted on an executor, and only the cut points are collected."""
        fields = sample.select(columns(names)).schema.fields
        keys = (
            [None, *_quantile_keys(sample, fields, order, 2**depth, size_col), None]
            if depth
            else []
        )
        cut_type = StructType()
        for i, field in enumerate(fields):
            cut_type.add(f"skip_{i}", IntegerType()).add(f"rest_{i}", field.dataType)
        steps = []
        for half_width in (2**power for power in reversed(range(depth))):
            cuts = []
            for mid in range(half_width, 2**depth, 2 * half_width):
                keys[mid], cut = _compress_cut_point(
                    keys[mid], keys[mid - half_width], keys[mid + half_width], fields
                )
                cuts.append(cut)
            steps.append(F.from_json(F.lit(f"[{','.join(cuts)}]"), ArrayType(cut_type)))
        return cls(
            fields,
            steps,
            sum(8 + 4 * len(value or "") for key in keys[1:-1] for value in key),
        )

    def comparable(self, cut: Column) -> Iterator[tuple[Column, Column]]:
        """Yield (row value, cut point value) for each key column, with their known common prefix removed."""
        for i, field in enumerate(self.fields):
            row_value = column(field.name)
            prefix_length = cut[f"skip_{i}"]
            if _is_string_field(field):
                row_value = F.when(
                    prefix_length > 0, F.substr(row_value, prefix_length + 1)
                ).otherwise(row_value)
            yield row_value, cut[f"rest_{i}"]


def _quantile_keys(
    sample: DataFrame,
    fields: list[StructField],
    order: list[Column],
    n_ranges: int,
    size_col: str | None,
) -> list[_Key]:
    """Return the start key of every range except the first, weighting row count and byte size equally."""
    window = Window.orderBy(*order)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    string_cols = {
        i: column(field.name)
        for i, field in enumerate(fields)
        if _is_string_field(field)
    }
    sizes = (
        [column(size_col)] if size_col else map(F.octet_length, string_cols.values())
    )
    row_size = sum(
        (F.coalesce(size, F.lit(0)) for size in sizes),
        F.lit(_ROW_OVERHEAD_BYTES).cast("long"),
    )
    cumulative_shares = sum(
        F.sum(weight).over(preceding_rows) / F.sum(weight).over(all_rows)
        for weight in (F.lit(1), row_size)
    )
    bucketed = sample.withColumn(
        "_number", F.coalesce(F.floor(cumulative_shares / 2 * n_ranges), F.lit(0))
    )
    neighbours = {
        f"_{shift.__name__}_{i}": shift(string_cols[i]).over(window)
        for i in string_cols
        for shift in (F.lag, F.lead)
    }
    boundaries = bucketed.withColumns(
        {"_before": F.lag("_number").over(window), **neighbours}
    ).filter("_number > _before")

    # Front-code each string against the previous cut point before collecting to the driver.
    encoded_cols = [F.to_json(F.array(column(field.name))) for field in fields]
    for i, string_col in string_cols.items():
        required_length = 1 + F.greatest(
            *(
                _common_prefix_length(string_col, F.col(f"_{side}_{i}"))
                for side in ("lag", "lead")
            )
        )
        boundaries = boundaries.withColumn(
            f"_cut_{i}", F.left(string_col, required_length)
        )
        boundaries = boundaries.withColumn(f"_lag_{i}", F.lag(f"_cut_{i}").over(window))
        prefix_length = _common_prefix_length(F.col(f"_cut_{i}"), F.col(f"_lag_{i}"))
        encoded_cols[i] = F.struct(
            prefix_length, F.substr(f"_cut_{i}", prefix_length + 1)
        )
    range_ids = [0]
    keys = [[None if _is_string_field(field) else "null" for field in fields]]
    for range_id, *encoded_key in sorted(
        boundaries.select("_number", *encoded_cols).collect()
    ):
        range_ids.append(range_id)
        keys.append(
            [
                _decode_prefix(encoded, previous)
                for encoded, previous in zip(encoded_key, keys[-1])
            ]
        )
    return [
        keys[min(bisect_left(range_ids, range_id), len(keys) - 1)]
        for range_id in range(1, n_ranges)
    ]


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Find the common prefix length of two strings by binary search. Returns 0 if either is null."""

    def extend_prefix(length: Column, step: Column) -> Column:
        prefix_matches = (length + step <= F.length(a)) & (
            F.left(a, length + step) == F.left(b, length + step)
        )
        return F.when(prefix_matches, length + step).otherwise(length)

    return F.aggregate(
        F.expr("transform(sequence(30, 0), power -> shiftleft(1, power))"),
        F.lit(0),
        extend_prefix,
    )


def _decode_prefix(
    encoded: str | tuple[int, str | None], previous: str | None
) -> str | None:
    if isinstance(encoded, str):
        return encoded[1:-1]
    prefix_length, suffix = encoded
    return None if suffix is None else (previous or "")[:prefix_length] + suffix


def _compress_cut_point(
    key: _Key, low: _Key | None, high: _Key | None, fields: list[StructField]
) -> tuple[_Key, str]:
    """Prefix-compress a cut point between `low` and `high`, returning its effective key and JSON encoding."""
    effective_key = []
    entries = []
    is_bounded = bool(low and high)
    for i, (value, field) in enumerate(zip(key, fields)):
        prefix = ""
        if (
            _is_string_field(field)
            and is_bounded
            and None not in (low[i], value, high[i])
        ):
            prefix = commonprefix([low[i], high[i]])
        prefix = prefix if len(prefix) >= _MIN_SHARED_PREFIX_LENGTH else ""
        suffix = value and value[len(prefix) :]
        effective_key.append(prefix + suffix if prefix else suffix)
        suffix_json = (
            json.dumps(suffix, ensure_ascii=False)
            if _is_string_field(field)
            else suffix
        )
        entries.append(f'"skip_{i}":{len(prefix)},"rest_{i}":{suffix_json}')
        is_bounded = is_bounded and low[i] == high[i]
    return effective_key, f"{{{','.join(entries)}}}"


def _is_string_field(field: StructField) -> bool:
    return field.dataType == StringType()
