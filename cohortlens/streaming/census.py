"""Streaming ingestion and monitoring of census data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null
from cohortlens.functions.names import columns
from cohortlens.operators.census import UNKNOWN, has_high_income, unknown_as_null
from cohortlens.operators.ordering import latest_per_key
from cohortlens.sources import csv_lines
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import CENSUS_COLUMNS, CENSUS_RECORD_SCHEMA, SCHEMAS
from cohortlens.streaming.feed import FileStreamSource, deduplicate_stream

_REJECTED_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, reason string, raw_line string"
)
_LINE_COUNTS_SCHEMA = "file_name string, n_lines bigint, n_accepted bigint, n_rejected bigint, n_skipped bigint"
_DAILY_METRICS_SCHEMA = """interview_date date, sex string, n_rows bigint, n_incomplete bigint, n_high bigint,
                    loss_rate double, high_rate double"""


def ingest_census_stream(
    spark: SparkSession, lines: FileStreamSource, output: str
) -> dict[str, DataFrame]:
    """Ingest a stream of census CSV lines exactly once, maintaining per-file line counts in `file_tally`.

    Accepted lines are appended to the typed table `records`, and malformed ones to `rejected_lines`.
    """
    tables = get_ingest_tables(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = csv_lines.parse_lines(batch_df, CENSUS_RECORD_SCHEMA).persist()
        try:
            # Spark only adds line ids to its deduplication state when the batch is evaluated, so force evaluation
            # even if the batch was already committed before a restart.
            parsed_df.count()
            tables["records"].commit(
                csv_lines.get_accepted_records(parsed_df), batch_id
            )
            tables["rejected_lines"].commit(
                csv_lines.rejected_lines(parsed_df), batch_id
            )
            tables["file_tally"].commit(csv_lines.file_tally(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    deduplicated_df = deduplicate_stream(
        lines.read(spark, SCHEMAS["census_csv_lines"]), "line_id"
    )
    lines.run(deduplicated_df.writeStream.foreachBatch(write_batch), output)
    return {name: table.read() for name, table in tables.items()}


def monitor_bias(
    spark: SparkSession, people: FileStreamSource, output: str
) -> dict[str, DataFrame]:
    """Maintain `daily_figures` by interview date and sex, counting high earners and records that cleaning would drop."""
    metrics_table = get_daily_metrics_table(spark, output)
    interviews_df = unknown_as_null(
        people.read(spark, SCHEMAS["census_people"])
    ).filter("interviewed_at IS NOT NULL")
    interview_date = F.col("interviewed_at").cast("date")
    sex = F.coalesce("sex", F.lit(UNKNOWN))
    counts_df = interviews_df.groupBy(
        interview_date.alias("interview_date"), sex.alias("sex")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(any_null(columns(CENSUS_COLUMNS))).alias("n_incomplete"),
        F.count_if(has_high_income()).alias("n_high"),
    )
    rates_df = counts_df.selectExpr(
        "*", "n_incomplete / n_rows AS loss_rate", "n_high / n_rows AS high_rate"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not metrics_table.commit(batch_df, batch_id):
            # Already committed before a restart, but Spark only updates its aggregation state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    people.run(
        rates_df.writeStream.outputMode("update").foreachBatch(write_batch), output
    )
    return {"daily_figures": metrics_table.read()}


def get_ingest_tables(spark: SparkSession, output: str) -> dict[str, StoredTable]:
    """Return the output tables of `ingest_census_stream`, which can be read while the job runs."""
    return {
        "records": StoredTable(
            spark,
            f"{output}/records",
            f"line_id bigint, file_name string, {CENSUS_RECORD_SCHEMA}",
        ),
        "rejected_lines": StoredTable(
            spark, f"{output}/rejected_lines", _REJECTED_LINES_SCHEMA
        ),
        "file_tally": StoredTable(
            spark, f"{output}/file_tally", _LINE_COUNTS_SCHEMA, merge=_sum_line_counts
        ),
    }


def get_daily_metrics_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of `monitor_bias`, which can be read while the job runs."""
    get_latest_metrics = partial(
        latest_per_key, keys=["interview_date", "sex"], version=["n_rows"]
    )
    return StoredTable(
        spark,
        f"{output}/daily_figures",
        _DAILY_METRICS_SCHEMA,
        merge=get_latest_metrics,
    )


def _sum_line_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").sum().toDF(*tallies.columns)
