"""Read CSV files with a header row."""

import itertools
import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions.names import deduplicate_column_names
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.running import with_row_index
from cohortlens.runtime import materialize
from cohortlens.sources.csv_fields import (
    DEFAULT_NA_VALUES,
    infer_columns,
    build_inferred_schema,
    with_typed_record,
)
from cohortlens.sources.csv_lines import LENIENT_FIELD_PATTERN, split_fields
from cohortlens.sources.records import to_struct_type
from cohortlens.sources.sinks import find_committed_files, write_table

# Missing-value markers commonly written by spreadsheets and data tools.
COMMON_NA_VALUES = (
    *DEFAULT_NA_VALUES,
    *("n/a", "nan", "NULL", "None", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("-nan", "-NaN", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

NAME_SEPARATOR_PATTERN = "[-. ]"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}

_BOM_PATTERN = r'\A\ufeff(?:"(.*)"\z)?'

_log = logging.getLogger(__name__)


def read_csv_header(
    spark: SparkSession, path: str, multi_line: bool = False
) -> list[str]:
    """Return the unnormalized header fields of the CSV files at `path`."""
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(
        find_committed_files(spark, path) or path
    )
    header_row = (
        raw_df.select(_clean_header(F.array(*raw_df.columns))).first()
        if raw_df.columns
        else None
    )
    return header_row[0] if header_row else []


def column_names(headings: Sequence[str]) -> list[str]:
    """Build pandas-style column names: 'Unnamed: 3' for a blank fourth heading, and 'a.1' for a second 'a'.

    Spark column names are case-insensitive, so a name that differs from an earlier one only in case gets an underscore.
    """
    names = []
    for position, heading in enumerate(headings):
        base_name = name = heading or f"Unnamed: {position}"
        suffixes = itertools.count(1)
        while name in names or (name != heading and name in headings):
            name = f"{base_name}.{next(suffixes)}"
        names.append(name)
    return deduplicate_column_names(names)


def plain_name(heading: str) -> str:
    """Normalize a heading to a column name, e.g. 'Hours-per-week' to `hours_per_week`."""
    return re.sub(NAME_SEPARATOR_PATTERN, "_", heading.strip().lower())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    na_values: Sequence[str] = COMMON_NA_VALUES,
    multi_line: bool = False,
    position_col: str | None = None,
    quarantine: str | None = None,
    pad_short_records: bool = False,
    infer_booleans: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, preserving whitespace in strings and converting `na_values` to null.

    Without `schema`, types are inferred from all records, treating infinities as numeric. With it, columns are matched
    by `plain_name` and the rest are dropped. `multi_line` allows quoted line breaks but uses one task per file; in this
    mode, Spark converts quoted line breaks that match the file's line ending to LF. `position_col` adds a row index in
    file order. A line with the wrong field count or a value of the wrong type fails the job, unless `quarantine` gives
    a directory to write such lines to. A file with a mismatched header always fails the job.

    Headings may be blank or duplicated; see `column_names`. As in pandas, `pad_short_records` treats missing trailing
    fields as null, and `infer_booleans` infers columns of 'True' and 'False' as boolean.
    """
    headings = read_csv_header(spark, path, multi_line)
    names = column_names(headings)
    indices = (
        range(len(names))
        if schema is None
        else _resolve_column_indices(to_struct_type(schema).names, names)
    )
    records_df = _read_raw_records(spark, path, headings, multi_line)
    is_parseable = F.isnull("_malformed")
    if pad_short_records:
        is_parseable |= F.array_size(
            split_fields(F.rtrim("_malformed", F.lit("\r\n")), LENIENT_FIELD_PATTERN)
        ) < len(names)
    records_df = records_df.withColumn(
        "fields", F.when(is_parseable, F.array([F.get("cells", i) for i in indices]))
    )

    if schema is None:
        schema = build_inferred_schema(
            infer_columns(
                records_df, names, na_values, non_finite=True, booleans=infer_booleans
            )
        )
    typed_df = with_typed_record(records_df, to_struct_type(schema), na_values)
    invalid_df = typed_df.where("problem IS NOT NULL").selectExpr(
        "file_name",
        "problem AS reason",
        "coalesce(_malformed, array_join(cells, ',', '')) AS raw_line",
    )
    if quarantine:
        if n_invalid := write_table(invalid_df, quarantine).count():
            _log.warning(
                "%d malformed lines of %s were set aside in %s",
                n_invalid,
                path,
                quarantine,
            )
    elif invalid_row := invalid_df.first():
        raise ValueError(
            f"{invalid_row.file_name}: {invalid_row.reason}: {invalid_row.raw_line[:200]!r}"
        )

    valid_df = typed_df.where("problem IS NULL").select(
        "file_name", "_block", "_sequence", "record"
    )
    if position_col is None:
        return valid_df.select("record.*")
    indexed_df = with_row_index(
        valid_df, ["file_name", "_block", "_sequence"], "_position"
    )
    return indexed_df.select(F.col("_position").alias(position_col), "record.*")


def _read_raw_records(
    spark: SparkSession, path: str, headings: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read each record's string `cells` and source position.

    Parsing once, with all columns selected, also makes Spark validate the field count. Spark's own header validation
    rejects blank and duplicate headings, so headers are read as records and validated here.
    """
    cell_cols = [f"_cell_{position}" for position in range(len(headings))]
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*cell_cols, "_malformed"]]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(
        find_committed_files(spark, path) or path, string_schema
    )
    records_df = raw_df.select(
        F.array(cell_cols).alias("cells"),
        "_malformed",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_sequence"),
    )
    records_df = materialize(records_df)
    header_ids_df = materialize(
        records_df.where("_block = 0")
        .groupBy("file_name")
        .agg(F.min("_sequence").alias("_first"))
    )
    joined_df = join_lookup(
        records_df, header_ids_df, ["file_name"], spread_by=["_sequence"], how="left"
    )
    is_mismatch = F.isnotnull("_malformed") | (
        _clean_header(F.col("cells")) != F.lit(list(headings))
    )
    if (
        mismatched_header := joined_df.where("_sequence = _first")
        .where(is_mismatch)
        .first()
    ):
        raise ValueError(
            f"The header of {mismatched_header.file_name} is not {list(headings)}"
        )
    return joined_df.where("_sequence IS DISTINCT FROM _first")


def _clean_header(cells: Column) -> Column:
    """Replace null header fields with empty strings, and strip the byte-order mark and any quotes it left unparsed."""
    return F.transform(
        cells,
        lambda cell: F.coalesce(F.regexp_replace(cell, _BOM_PATTERN, "$1"), F.lit("")),
    )


def _resolve_column_indices(
    required_names: Sequence[str], names: Sequence[str]
) -> list[int]:
    """Return each required column's index, matching by exact name and falling back to the first normalized match."""
    normalized_names = [plain_name(name) for name in names]
    if missing_names := [
        name for name in required_names if plain_name(name) not in normalized_names
    ]:
        raise ValueError(
            f"The CSV header {list(names)} lacks the columns {missing_names}"
        )
    return [
        names.index(name) if name in names else normalized_names.index(plain_name(name))
        for name in required_names
    ]
