"""Data profiling queries: table shape, duplicates, missing values and category frequencies."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import frequencies, quality
from cohortlens.operators.census import UNKNOWN, unknown_as_null
from cohortlens.queries import sql_parts as sql
from cohortlens.sources.tables import (
    CENSUS_COLUMNS,
    CENSUS_CATEGORICAL_COLUMNS,
    SHOPPER_CATEGORICAL_COLUMNS,
    load_table,
)

_CENSUS_COLUMNS = ["row_id", "district_id", "interviewed_at", *CENSUS_COLUMNS]
_CATEGORY_CELLS = sql.union_all(
    "SELECT row_id, '{c}' AS col_name, {c} AS category FROM census_people",
    CENSUS_CATEGORICAL_COLUMNS,
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the sales table."""
    return quality.table_shape(load_table(spark, data_dir, "store_sales"))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 6 AS n_columns FROM store_sales"


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the census table with each column's position, data type and non-null count."""
    return quality.table_info(load_table(spark, data_dir, "census_people"))


TABLE_INFO_SQL = sql.union_all(
    """SELECT '{c}' AS col_name, {i} AS col_position,
              CASE typeof(min({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                                    ELSE 'timestamp_ntz' END AS data_type,
              count({c}) AS n_non_null, count(*) AS n_rows, 16 AS n_columns FROM census_people""",
    _CENSUS_COLUMNS,
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each census column to distinguish categorical columns from measures and IDs."""
    return quality.approx_distinct_counts(load_table(spark, data_dir, "census_people"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count census records that duplicate an earlier record on all `CENSUS_COLUMNS`."""
    return quality.duplicate_count(
        load_table(spark, data_dir, "census_people"), CENSUS_COLUMNS
    )


DUPLICATE_COUNT_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct, coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates,
       count(*) FILTER (n > 1) AS n_repeated
FROM (SELECT count(*) AS n FROM census_people GROUP BY {', '.join(CENSUS_COLUMNS)})
"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and `UNKNOWN` sentinels per census column, ranked by descending missing count."""
    return quality.missing_report(
        load_table(spark, data_dir, "census_people").select(CENSUS_COLUMNS), UNKNOWN
    )


_MISSING_COUNTS = sql.union_all(
    """SELECT '{c}' AS col_name, {i} AS i, count(*) AS n, count(*) - count({c}) AS n_null,
              count(*) FILTER ({c}::VARCHAR = ' ?') AS n_sentinel FROM census_people""",
    CENSUS_COLUMNS,
)
MISSING_REPORT_SQL = f"""
SELECT col_name, n_null, n_sentinel, n_null + n_sentinel AS n_missing, 100 * n_missing / nullif(n, 0) AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, i)::INT AS place, sum(n_missing) OVER ()::BIGINT AS total_missing
FROM ({_MISSING_COUNTS})
"""


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the `UNKNOWN` sentinel in each census column."""
    return quality.sentinel_counts(
        load_table(spark, data_dir, "census_people").select(CENSUS_COLUMNS), UNKNOWN
    )


SENTINEL_COUNTS_SQL = f"SELECT col_name, n_sentinel FROM ({_MISSING_COUNTS})"


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean mask of missing census values, to locate incomplete records without dropping them."""
    people = unknown_as_null(load_table(spark, data_dir, "census_people"))
    return quality.null_mask(people, "row_id", CENSUS_COLUMNS)


NULL_MASK_SQL = f"""
SELECT row_id, {sql.each('{c} IS NULL AS {c}_missing', CENSUS_COLUMNS)},
       {sql.each('({c} IS NULL)::INT', CENSUS_COLUMNS, ' + ')} AS n_missing
FROM {sql.PEOPLE_WITH_NULLS}
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent values of each categorical census column, counting null as a value."""
    people = load_table(spark, data_dir, "census_people")
    return frequencies.value_counts(
        people, CENSUS_CATEGORICAL_COLUMNS, dropna=False, top=15
    )


VALUE_COUNTS_SQL = f"""
SELECT col_name, row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, category NULLS LAST)::INT AS place,
       category, count(*) AS n_rows
FROM ({_CATEGORY_CELLS}) GROUP BY col_name, category QUALIFY place <= 15
"""


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of customers per gender and per preferred category, to check for group imbalance."""
    return frequencies.value_shares(
        load_table(spark, data_dir, "shoppers"), SHOPPER_CATEGORICAL_COLUMNS
    ).drop("share")


VALUE_SHARES_SQL = sql.union_all(
    """SELECT '{c}' AS col_name, {c} AS category, count(*) AS n_rows,
              round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct
       FROM shoppers WHERE {c} IS NOT NULL GROUP BY {c}""",
    SHOPPER_CATEGORICAL_COLUMNS,
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical census column's distinct values in first-seen order, to expose inconsistent spellings."""
    values = frequencies.distinct_values(
        load_table(spark, data_dir, "census_people"),
        CENSUS_CATEGORICAL_COLUMNS,
        "row_id",
    )
    return values.withColumnRenamed("first_seen", "first_row_id")


DISTINCT_VALUES_SQL = f"""
SELECT col_name, row_number() OVER (PARTITION BY col_name ORDER BY min(row_id)) AS place, category,
       min(row_id) AS first_row_id
FROM ({_CATEGORY_CELLS}) GROUP BY col_name, category
"""
