"""Parse CSV from a DataFrame of lines with columns `line_id`, `file_name`, `line_no` and `raw_line`.

A line may be delivered more than once, always as an exact duplicate. Quoting is validated strictly, because Spark's
`from_csv` would silently repair a line with a stray quote instead of rejecting it.
"""

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.runtime import materialize
from cohortlens.sources.csv_fields import (
    InferredColumn,
    infer_columns,
    build_inferred_schema,
    with_typed_record,
)
from cohortlens.sources.records import to_struct_type

# Possessive quantifiers prevent a regex stack overflow on very long lines.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_STRICT_FIELD_PATTERN = rf'{QUOTED_FIELD_PATTERN}|[^",]*+'

# Like most CSV readers, treat a quote inside an unquoted field as a literal character.
LENIENT_FIELD_PATTERN = rf'{QUOTED_FIELD_PATTERN}|(?!")[^,\r\n]*+'

_STATUSES = ("accepted", "rejected", "skipped")


def split_fields(line: Column, pattern: str = _STRICT_FIELD_PATTERN) -> Column:
    """Split a line into unquoted fields, or return null if any field does not match `pattern`.

    By default, double quotes may only enclose a field or appear doubled inside a quoted field.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({pattern})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:{pattern})(?:,(?:{pattern}))*+\z"),
        F.transform(raw_fields, unquote),
    )


def parse_lines(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each line and add a `status`: 'skipped' (header or empty), 'rejected' (with a `problem`), or 'accepted'.

    Accepted lines have a typed `record`. Only rejected lines retain `raw_line`.
    """
    parsed_df = with_typed_record(
        lines_df.withColumn("fields", split_fields(F.col("raw_line"))),
        to_struct_type(schema),
    )
    status_expr = """CASE WHEN line_no = 1 OR coalesce(raw_line, '') = '' THEN 'skipped'
                     WHEN problem IS NULL THEN 'accepted' ELSE 'rejected' END"""
    validated_df = parsed_df.withColumn("status", F.expr(status_expr)).drop("fields")
    return validated_df.withColumn(
        "raw_line", F.expr("if(status = 'rejected', raw_line, NULL)")
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted, typed records from `parse_lines` output, with their source line and file."""
    return parsed_df.filter("status = 'accepted'").select(
        "line_id", "file_name", "record.*"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine from `parse_lines` output, with their source position and rejection `reason`."""
    rejected_df = parsed_df.filter("status = 'rejected'")
    return rejected_df.select(
        "line_id", "file_name", "line_no", F.col("problem").alias("reason"), "raw_line"
    )


def file_tally(parsed_df: DataFrame) -> DataFrame:
    """Count the lines per file in `parse_lines` output, in total (`n_lines`) and by status."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in _STATUSES
    ]
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *status_counts
    )


def infer_table(lines_df: DataFrame) -> tuple[list[InferredColumn], DataFrame | None]:
    """Return the inferred columns and typed records, taking names from the earliest header and types from all records.

    Records are the well-formed lines after each file's first line that match the header's field count and don't
    repeat the header. Returns `([], None)` if there is no header.
    """
    headers = (
        lines_df.filter("line_no = 1 AND raw_line != ''")
        .orderBy("line_id")
        .select("raw_line")
        .take(1)
    )
    if not headers:
        return [], None
    header = headers[0].raw_line
    headings = next(csv.reader([header]))
    data_lines_df = lines_df.filter(
        (F.col("line_no") > 1) & (F.col("raw_line") != header)
    ).select("line_id", "raw_line")
    fields_df = materialize(
        data_lines_df.distinct().select(split_fields(F.col("raw_line")).alias("fields"))
    )
    records_df = fields_df.filter(F.array_size("fields") == len(headings))
    inferred_columns = infer_columns(records_df, headings)
    return inferred_columns, with_typed_record(
        records_df, build_inferred_schema(inferred_columns)
    ).select("record.*")
