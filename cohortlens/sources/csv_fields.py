"""Schema inference and type casting for raw CSV records stored in the string array column `fields`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cohortlens.functions.names import deduplicate_column_names
from cohortlens.functions.predicates import first_match
from cohortlens.functions.text import parse_decimal, parse_integer

# Field values treated as null. Matching is exact: ' NA' and ' ?' remain strings.
DEFAULT_NA_VALUES = ("", "NA", "N/A", "NaN", "null")

_NON_FINITE_PATTERN = r"(?i)\A(?:[+-]?inf(?:inity)?|nan)\z"

# Bit flags for integer, floating-point, boolean and string fields, combined per column with a bitwise OR.
_WHOLE, _FRACTIONAL, _TRUTH, _TEXT = 1, 2, 4, 8


@dataclass(frozen=True)
class InferredColumn:
    """A CSV column's original header, the narrowest type that fits all its values, and its non-null count."""

    heading: str
    data_type: DataType
    n_present: int


def infer_columns(
    records_df: DataFrame,
    headers: Sequence[str],
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    non_finite: bool = False,
    booleans: bool = False,
) -> list[InferredColumn]:
    """Infer each column's type and non-null count in one full scan, using `type_inference_aggregates`."""
    fields_df = records_df.select(F.posexplode("fields").alias("position", "field"))
    stats = (
        fields_df.groupBy("position")
        .agg(*type_inference_aggregates(na_values, non_finite, booleans))
        .collect()
    )
    stats_by_position = {
        position: (DataType.fromDDL(data_type), count)
        for position, data_type, count in stats
    }
    return [
        InferredColumn(header, *stats_by_position.get(i, (DoubleType(), 0)))
        for i, header in enumerate(headers)
    ]


def type_inference_aggregates(
    na_values: Sequence[str], non_finite: bool, booleans: bool
) -> list[Column]:
    """Build aggregates over `field` for its narrowest type (`data_type`) and non-null count (`n_present`).

    Spaces around numbers are allowed, dates are never inferred, and an all-null column is a double. With
    `non_finite`, values such as 'inf', '-Infinity' and 'NaN' also count as doubles. With `booleans`, a column
    containing only 'true' and 'false' (case-insensitive) is boolean.
    """
    field = _nullify_na_values(F.col("field"), na_values)
    trimmed = F.trim("field")
    flag_cases = [
        (field.isNull(), None),
        (parse_integer(trimmed).isNotNull(), _WHOLE),
        (
            parse_decimal(trimmed).isNotNull()
            | (F.lit(non_finite) & trimmed.rlike(_NON_FINITE_PATTERN)),
            _FRACTIONAL,
        ),
        (F.lit(booleans) & F.col("field").rlike(r"(?i)\A(?:true|false)\z"), _TRUTH),
    ]
    type_mask = F.coalesce(
        F.bit_or(first_match(flag_cases, default=_TEXT)), F.lit(_FRACTIONAL)
    )
    type_cases = [
        (type_mask == _WHOLE, "bigint"),
        (type_mask < _TRUTH, "double"),
        (type_mask == _TRUTH, "boolean"),
    ]
    return [
        first_match(type_cases, default="string").alias("data_type"),
        F.count(field).alias("n_present"),
    ]


def build_inferred_schema(columns: Sequence[InferredColumn]) -> StructType:
    """Build a schema from the inferred columns, deduplicating their names."""
    names = deduplicate_column_names(col.heading for col in columns)
    return StructType(
        [StructField(name, col.data_type) for name, col in zip(names, columns)]
    )


def with_typed_record(
    records_df: DataFrame,
    schema: StructType,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    verbatim_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `record` struct with the fields cast to `schema`, and a `problem` column with the first error, if any.

    In `verbatim_cols`, only empty fields become null. Use this for columns where, for example, 'NA' is a valid code.
    """
    verbatim_idx = [schema.names.index(name) for name in verbatim_cols]

    def normalize_nulls(field: Column, position: Column) -> Column:
        normalized = _nullify_na_values(field, na_values)
        return (
            F.when(
                position.isin(verbatim_idx), _nullify_na_values(field, [""])
            ).otherwise(normalized)
            if verbatim_idx
            else normalized
        )

    normalized_df = records_df.withColumn(
        "fields", F.transform("fields", normalize_nulls)
    )
    values = [F.get("fields", position) for position in range(len(schema))]
    record = F.struct(
        *[
            _cast_field(value, field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        ]
    )
    n_fields = F.array_size("fields")
    error_cases = [
        (F.isnull("fields"), "malformed line"),
        (
            n_fields != len(schema),
            F.format_string(f"%d fields instead of {len(schema)}", n_fields),
        ),
    ]
    for value, field in zip(values, schema):
        if not isinstance(field.dataType, StringType):
            cast_failed = value.isNotNull() & F.col("record")[field.name].isNull()
            error_cases.append(
                (cast_failed, f"{field.name} is not a {field.dataType.simpleString()}")
            )
    return normalized_df.withColumn("record", record).withColumn(
        "problem", first_match(error_cases)
    )


def pad_fields(fields: Column, length: Column | int) -> Column:
    """Right-pad the `fields` array with nulls if it has fewer than `length` elements."""
    return F.concat(
        fields,
        F.array_repeat(F.lit(None).cast("string"), length - F.array_size(fields)),
    )


def _nullify_na_values(field: Column, na_values: Sequence[str]) -> Column:
    return F.when(~field.isin(list(na_values)), field)


def _cast_field(value: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, validating numbers first because a plain cast reads '5d' and '0x5p0' as 5."""
    trimmed = F.trim(value)
    if isinstance(data_type, DoubleType):
        return F.coalesce(
            parse_decimal(trimmed),
            F.when(trimmed.rlike(_NON_FINITE_PATTERN), trimmed.try_cast(data_type)),
        )
    return (
        parse_integer(trimmed) if isinstance(data_type, IntegralType) else value
    ).try_cast(data_type)
