"""Queries that ingest, export and generate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numbers import integer_power
from cohortlens.plans import code_books, ingest
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources import csv_texts, records
from cohortlens.sources.tables import load_table, table_path


def census_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the census CSV lines into a typed table, quarantining malformed lines."""
    output_dir = new_run_dir(spark, "census-ingest")
    return ingest.ingest_census(
        spark, table_path(data_dir, "census_csv_lines"), output_dir
    )["records"]


CENSUS_CSV_INGEST_SQL = f"SELECT * FROM {sql.ACCEPTED_RECORDS}"


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all census CSV records and return each column's name, narrowest type and non-null count."""
    output_dir = new_run_dir(spark, "schema-inference")
    return ingest.infer_csv_schema(
        spark, table_path(data_dir, "census_csv_lines"), output_dir
    )["columns"]


CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH lines AS {sql.SPLIT_LINES},
header AS (SELECT * FROM lines WHERE line_no = 1 AND raw_line <> '' ORDER BY line_id LIMIT 1),
names AS (SELECT unnest(fields) AS col_name, generate_subscripts(fields, 1) AS i FROM header),
cells AS (SELECT unnest(l.fields) AS f, generate_subscripts(l.fields, 1) AS i FROM lines l, header h
          WHERE l.line_no > 1 AND l.raw_line <> h.raw_line AND len(l.fields) = len(h.fields))
SELECT (i - 1)::INT AS col_position, col_name,
       CASE WHEN count(f) = 0 THEN 'double' WHEN bool_and({sql.is_integer('f')}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(f) AS n_present
FROM names LEFT JOIN (SELECT * FROM cells WHERE f IS NOT NULL) USING (i) GROUP BY i, col_name
"""


def shopper_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer CSV files into a typed table, quarantining malformed records."""
    output_dir = new_run_dir(spark, "shopper-ingest")
    return ingest.ingest_shoppers(
        spark, table_path(data_dir, "shopper_csv_files"), output_dir
    )["records"]


def shopper_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the customer CSV schema and return each column's name, narrowest type and non-null count."""
    output_dir = new_run_dir(spark, "file-schema")
    return ingest.infer_file_schema(
        spark, table_path(data_dir, "shopper_csv_files"), output_dir
    )["columns"]


def sales_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sales export into a typed table, tolerating blank or duplicate headers and short records."""
    output_dir = new_run_dir(spark, "sales-ingest")
    return ingest.ingest_sales(
        spark, table_path(data_dir, "sales_csv_files"), output_dir
    )["records"]


def sales_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales export column (header, narrowest type, values and files), padding short records."""
    return csv_texts.infer_file_columns(
        load_table(spark, data_dir, "sales_csv_files"), pad_short_records=True
    )


def write_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the census table as Parquet and CSV, then read it back from the CSV files."""
    output_dir = new_run_dir(spark, "census-export")
    return ingest.export_census(
        spark, table_path(data_dir, "census_people"), output_dir
    )["csv"]


WRITE_TABLE_ROUND_TRIP_SQL = "SELECT * FROM census_people"


def range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the odd numbers below the sales row count, with their positions and squares."""
    odd_numbers = records.range_table(
        spark, 1, load_table(spark, data_dir, "store_sales").count(), step=2
    )
    return odd_numbers.withColumn("square", integer_power(F.col("i"), 2))


RANGE_TABLE_SQL = """
SELECT i, (i - 1) // 2 AS seq_position, i * i AS square
FROM (SELECT unnest(range(1, n, 2)) AS i FROM (SELECT count(*) AS n FROM store_sales))
"""


def code_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's upserts and deletes to the code books and return the merged entries."""
    books_path = table_path(data_dir, "code_books")
    changes_path = table_path(data_dir, "code_changes")
    return code_books.merge_code_changes(
        spark, books_path, changes_path, new_run_dir(spark, "code-books")
    )["entries"]


CODE_BOOK_UPSERT_SQL = """
WITH entries AS (SELECT book_id, unnest(map_keys(codes)) AS user_name, unnest(map_values(codes)) AS code
                 FROM code_books),
latest AS (SELECT * FROM code_changes WHERE op IN ('put', 'delete') AND book_id IS NOT NULL AND user_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY book_id, user_name ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT book_id, user_name, code, change_id AS last_change_id FROM latest WHERE op = 'put'
UNION ALL SELECT book_id, user_name, code, NULL FROM entries ANTI JOIN latest USING (book_id, user_name)
"""
