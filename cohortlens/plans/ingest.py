"""Jobs for raw CSV ingestion, schema inference and table export."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime import run_concurrently, materialize
from cohortlens.sources import csv_lines, csv_texts
from cohortlens.sources.csv_fields import InferredColumn
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import publish_tables, write_table
from cohortlens.sources.tables import (
    CENSUS_RECORD_SCHEMA,
    SALES_COLUMN_RENAMES,
    SALES_FILE_SCHEMA,
    SCHEMAS,
    SHOPPER_FILE_SCHEMA,
)


def ingest_census(
    spark: SparkSession, lines: Source, output: str
) -> dict[str, DataFrame]:
    """Load census CSV lines into the typed `records` table, quarantining malformed lines in `rejected_lines`."""
    raw_df = read_source(spark, lines, SCHEMAS["census_csv_lines"])
    parsed = materialize(csv_lines.parse_lines(raw_df.distinct(), CENSUS_RECORD_SCHEMA))
    tables = {
        "records": csv_lines.get_accepted_records(parsed),
        "rejected_lines": csv_lines.rejected_lines(parsed),
    }
    return publish_tables(spark, output, tables)


def infer_csv_schema(
    spark: SparkSession, lines: Source, output: str
) -> dict[str, DataFrame]:
    """Infer a schema from all CSV lines, write it to `columns`, and load `records` with that schema."""
    inferred_cols, records = csv_lines.infer_table(
        read_source(spark, lines, SCHEMAS["census_csv_lines"])
    )
    schema_df = _build_schema_table(spark, inferred_cols)
    return publish_tables(
        spark,
        output,
        (
            {"columns": schema_df}
            if records is None
            else {"columns": schema_df, "records": records}
        ),
    )


def ingest_shoppers(
    spark: SparkSession, files: Source, output: str
) -> dict[str, DataFrame]:
    """Load customer CSV files (one per input row) into the typed `records` table for segmentation.

    Malformed records and records from files missing a column go to `rejected_records`; `file_tally` has the counts.
    """
    raw_df = read_source(spark, files, SCHEMAS["shopper_csv_files"])
    return _publish_parsed(
        raw_df, csv_texts.parse_files(raw_df, SHOPPER_FILE_SCHEMA), {}, output
    )


def ingest_sales(
    spark: SparkSession, files: Source, output: str
) -> dict[str, DataFrame]:
    """Load sales CSV exports (one file per input row) into `records`, handling blank and duplicate column headers.

    Short records are padded, and the store code 'NA' is not parsed as null. Other malformed records and records from
    files without a header go to `rejected_records`; `file_tally` has the counts.
    """
    raw_df = read_source(spark, files, SCHEMAS["sales_csv_files"])
    parsed = csv_texts.parse_files(
        raw_df, SALES_FILE_SCHEMA, verbatim=["tienda"], pad_short_records=True
    )
    return _publish_parsed(raw_df, parsed, SALES_COLUMN_RENAMES, output)


def infer_file_schema(
    spark: SparkSession, files: Source, output: str
) -> dict[str, DataFrame]:
    """Infer the `columns` of CSV files (one per input row) from all records, using each file's own header."""
    schema_df = csv_texts.infer_file_columns(
        read_source(spark, files, SCHEMAS["shopper_csv_files"])
    )
    return publish_tables(spark, output, {"columns": schema_df})


def export_census(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Export the census as `csv` and `parquet`. Both formats round-trip losslessly."""
    census_df = read_source(spark, people, SCHEMAS["census_people"])
    writers = {
        "csv": lambda: write_table(census_df, f"{output}/csv", "csv"),
        "parquet": lambda: write_table(census_df, f"{output}/parquet", "parquet"),
    }
    return run_concurrently(spark, writers)


def _publish_parsed(
    files: DataFrame, parsed: DataFrame, renames: dict[str, str], output: str
) -> dict[str, DataFrame]:
    parsed = materialize(parsed)
    tables = {
        "records": parsed.filter("problem IS NULL")
        .select("file_id", "record_no", "record.*")
        .withColumnsRenamed(renames),
        "rejected_records": parsed.filter("problem IS NOT NULL")
        .drop("record")
        .withColumnRenamed("problem", "reason"),
        "file_tally": csv_texts.file_tally(files, parsed),
    }
    return publish_tables(files.sparkSession, output, tables)


def _build_schema_table(
    spark: SparkSession, inferred_cols: list[InferredColumn]
) -> DataFrame:
    rows = [
        (position, c.heading, c.data_type.simpleString(), c.n_present)
        for position, c in enumerate(inferred_cols)
    ]
    return from_records(
        spark,
        rows,
        "col_position int, col_name string, data_type string, n_present bigint",
    )
