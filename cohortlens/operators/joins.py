"""Label joins on a unique id, and skew-aware lookup joins for attaching per-group aggregates to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cohortlens.functions.names import column, columns, quoted
from cohortlens.runtime import materialize

BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 500_000

# Salt at most this many of the most frequent keys. Any other key accounts for less than 0.01% of the rows.
_MAX_SPLIT_KEYS = 10_000

# Skewed keys are detected by sampling, which affects only task balance, never the results.
_SAMPLED_ROWS_PER_SALT = 200


def attach_labels(df: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Left join `labels` on a unique id; unmatched rows get nulls."""
    return df.join(labels, id_col, "left")


def filter_by_labels(
    df: DataFrame, labels: DataFrame, id_col: str, condition: Column, keep: bool = True
) -> DataFrame:
    """Keep the rows whose label row satisfies `condition`, or drop them if `keep=False`."""
    return df.join(
        labels.filter(condition).select(column(id_col)),
        id_col,
        "left_semi" if keep else "left_anti",
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Inner or left join `rows`, whose join keys may be skewed, to a `lookup` with few rows per key.

    The lookup is scanned first to estimate its size, so it should be cheap to read. A small lookup is broadcast.
    Otherwise skewed keys are salted with the hash of `spread_by`, which should name columns that vary within a key.
    A known upper bound may avoid the size scan: either `at_most`, on the row count of a lookup with only numeric or
    boolean columns, or `max_bytes`, on the size of any lookup.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    is_fixed_width = all(
        isinstance(field.dataType, (NumericType, BooleanType))
        for field in lookup.schema
    )
    if at_most is not None and is_fixed_width:
        max_bytes = at_most * 8 * (1 + len(lookup.columns))
    if (max_bytes is not None and max_bytes <= BROADCAST_BYTES) or measured_bytes(
        lookup
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, list(keys), spread_by, how)


def measured_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` in bytes, including strings and arrays."""
    return measure_size(df)[1]


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Compute the row count and `measured_bytes` in a single pass."""
    row_size_sql = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return tuple(
        df.selectExpr("count(*)", f"coalesce(sum(8L + {row_size_sql}), 0L)").collect()[
            0
        ]
    )


def _size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _size_sql("_item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (_bytes, _item) -> _bytes + {item_size_sql}), 8L)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({value})", ArrayType(entry_type))
    return "8L"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join with skewed keys salted, skipping `join_lookup`'s size check for a lookup known to grow with the data."""
    fraction = min(_SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT, 1.0)
    sample = rows.select(columns(keys)).sample(fraction=fraction, seed=0)
    salt_counts = sample.groupBy(columns(keys)).agg(
        F.ceil(F.count("*") / (ROWS_PER_SALT * fraction)).alias("_n_salts")
    )
    # Struct equality matches null fields, so skewed null keys are salted too.
    join_key = F.struct(*columns(keys))
    skewed_keys = (
        salt_counts.filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(_MAX_SPLIT_KEYS)
    )
    salt_lookup = F.broadcast(
        materialize(skewed_keys.select(join_key.alias("_key"), "_n_salts"))
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", join_key).join(
            salt_lookup, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_n_salts")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*columns(spread_by)), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
