"""Queries that run the streaming jobs until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import SHOPPER_FEATURES, table_path
from cohortlens.streaming import census, shoppers
from cohortlens.streaming.feed import FileStreamSource


def stream_census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted, rejected and skipped line counts per census CSV file, counting each line exactly once."""
    lines = FileStreamSource(table_path(data_dir, "census_csv_lines"))
    return census.ingest_census_stream(
        spark, lines, new_run_dir(spark, "census-stream")
    )["file_tally"]


STREAM_CENSUS_INGEST_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       {sql.each("count(*) FILTER (status = '{c}') AS n_{c}", ['accepted', 'rejected', 'skipped'])}
FROM {sql.VALIDATED_LINES} GROUP BY file_name
"""


def stream_bias_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of records that cleaning would drop and the high-income rate, by interview date and sex."""
    people = FileStreamSource(table_path(data_dir, "census_people"))
    return census.monitor_bias(spark, people, new_run_dir(spark, "bias-monitor"))[
        "daily_figures"
    ]


STREAM_BIAS_MONITOR_SQL = f"""
SELECT interviewed_at::DATE AS interview_date, coalesce(sex, ' ?') AS sex, count(*) AS n_rows,
       count(*) FILTER (NOT {sql.IS_COMPLETE}) AS n_incomplete, count(*) FILTER ({sql.HIGH_INCOME}) AS n_high,
       n_incomplete / n_rows AS loss_rate, n_high / n_rows AS high_rate
FROM {sql.PEOPLE_WITH_NULLS} WHERE interviewed_at IS NOT NULL GROUP BY 1, 2
"""


def stream_shopper_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer updates and return the latest record for each customer."""
    updates = FileStreamSource(table_path(data_dir, "shopper_updates"))
    output_dir = new_run_dir(spark, "shopper-upsert")
    return shoppers.upsert_shoppers(
        spark, table_path(data_dir, "shoppers"), updates, output_dir
    )["shoppers"]


STREAM_SHOPPER_UPSERT_SQL = f"""
SELECT shopper_id, {sql.each(sql.not_nan('{c}') + ' AS {c}', SHOPPER_FEATURES)}, gender, preferred_category,
       update_id AS last_update_id
FROM (FROM shoppers UNION ALL BY NAME FROM shopper_updates)
QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest CRM segment and the distance to it for each customer update."""
    shoppers_path = table_path(data_dir, "shoppers")
    labels_path = table_path(data_dir, "shopper_labels")
    updates = FileStreamSource(table_path(data_dir, "shopper_updates"))
    output_dir = new_run_dir(spark, "segment-scoring")
    return shoppers.score_updates(
        spark, shoppers_path, labels_path, updates, output_dir
    )["assignments"]
