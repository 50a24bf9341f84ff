"""Queries that handle missing values by marking them as null, dropping them or imputing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, imputation
from cohortlens.operators.census import unknown_as_null
from cohortlens.plans import census
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.segmentation.points import NOISE
from cohortlens.sources.tables import (
    CENSUS_COLUMNS,
    CENSUS_CATEGORICAL_COLUMNS,
    LABEL_SCHEMES,
    load_table,
    table_path,
)

_DISTRICT_STRATEGIES = {
    "age": "median",
    "hours_per_week": "mean",
    "workclass": "mode",
    "occupation": "mode",
    "native_country": "mode",
}


def clean_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the census: replace unknown values with null, trim strings and fill missing capital gains with 0."""
    output = new_run_dir(spark, "clean-census")
    return census.clean_census(spark, table_path(data_dir, "census_people"), output)[
        "cleaned"
    ]


CLEAN_CENSUS_SQL = f"""
SELECT * EXCLUDE (district_id, interviewed_at)
         REPLACE ({sql.each(sql.strip_whitespace('{c}') + ' AS {c}', CENSUS_CATEGORICAL_COLUMNS)},
                  coalesce(capital_gain, 0) AS capital_gain)
FROM {sql.PEOPLE_WITH_NULLS}
"""


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the noise sentinel, which marks unassigned customers, with null in every label column."""
    return cleaning.replace_sentinel(
        load_table(spark, data_dir, "shopper_labels"), NOISE, LABEL_SCHEMES
    )


REPLACE_SENTINEL_SQL = f"SELECT shopper_id, {sql.each('nullif({c}, -1) AS {c}', LABEL_SCHEMES)} FROM shopper_labels"


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales records that have any missing value."""
    return cleaning.drop_missing(load_table(spark, data_dir, "store_sales"))


DROP_MISSING_SQL = f"SELECT * FROM {sql.SALES} WHERE COLUMNS(*) IS NOT NULL"


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing sales amounts and units with 0."""
    return cleaning.fill_missing(
        load_table(spark, data_dir, "store_sales"), {"ventas": 0, "unidades": 0}
    )


FILL_MISSING_SQL = f"""
SELECT * REPLACE (coalesce(ventas, 0) AS ventas, coalesce(unidades, 0) AS unidades) FROM {sql.SALES}
"""


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from student surnames and card numbers."""
    return cleaning.strip_strings(
        load_table(spark, data_dir, "students").drop("student")
    )


STRIP_STRINGS_SQL = f"""
SELECT student_id, {sql.strip_whitespace('apellido')} AS apellido, {sql.strip_whitespace('card_no')} AS card_no FROM students
"""


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which census columns pass the 0% and 5% missing-value thresholds and how many complete records remain."""
    output = new_run_dir(spark, "sparse-answers")
    report = census.drop_sparse_answers(
        spark, table_path(data_dir, "census_people"), output
    )["report"]
    return report.withColumn("max_missing_pct", F.col("max_missing_pct").cast("int"))


DROP_SPARSE_COLUMNS_SQL = f"""
WITH people AS {sql.PEOPLE_WITH_NULLS},
gaps AS ({sql.union_all("SELECT row_id, '{c}' AS col_name FROM people WHERE {c} IS NULL", CENSUS_COLUMNS)}),
counts AS (SELECT col_name, count(row_id) AS n_missing
           FROM unnest({CENSUS_COLUMNS}) c(col_name) LEFT JOIN gaps USING (col_name) GROUP BY col_name),
verdicts AS (SELECT *, 100 * n_missing <= max_missing_pct * (SELECT count(*) FROM people) AS kept
             FROM unnest([0, 5]) l(max_missing_pct), counts),
spoiled AS (SELECT max_missing_pct, count(DISTINCT row_id) AS n FROM verdicts JOIN gaps USING (col_name)
            WHERE kept GROUP BY ALL)
SELECT verdicts.*, (SELECT count(*) FROM people) - coalesce(n, 0) AS n_complete
FROM verdicts LEFT JOIN spoiled USING (max_missing_pct)
"""


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales values using the median for amount, the mean for units and the mode for category."""
    strategies = {"ventas": "median", "unidades": "mean", "categoria": "mode"}
    return imputation.impute(
        load_table(spark, data_dir, "store_sales"), strategies, "row_id"
    )


IMPUTE_SQL = f"""
WITH fills AS (
    SELECT median({sql.finite('ventas')}) AS v, avg({sql.finite('unidades')}) AS u,
           (SELECT categoria FROM store_sales WHERE categoria IS NOT NULL
            GROUP BY ALL ORDER BY count(*) DESC, categoria LIMIT 1) AS c
    FROM store_sales)
SELECT row_id, tienda, mes, coalesce(s.ventas, v) AS ventas, coalesce(s.unidades, u) AS unidades,
       coalesce(s.categoria, c) AS categoria,
       (s.ventas IS NULL AND v IS NOT NULL)::INT + (s.unidades IS NULL AND u IS NOT NULL)::INT
           + (s.categoria IS NULL AND c IS NOT NULL)::INT AS n_imputed
FROM {sql.SALES} s, fills
"""


def impute_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in five census columns using the district's median, mean or mode."""
    people = unknown_as_null(load_table(spark, data_dir, "census_people"))
    imputation_input = people.select("row_id", "district_id", *_DISTRICT_STRATEGIES)
    return imputation.impute(
        imputation_input, _DISTRICT_STRATEGIES, "row_id", by=["district_id"]
    ).drop("district_id")


_FILL_WITH_DISTRICT_MODE = """coalesce(
    p.{c}, (SELECT {c} FROM people q WHERE q.district_id = p.district_id AND {c} IS NOT NULL
            GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),
    (SELECT {c} FROM people WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"""
IMPUTE_BY_DISTRICT_SQL = f"""
WITH people AS {sql.PEOPLE_WITH_NULLS},
districts AS (SELECT district_id, median(age) AS age, avg(hours_per_week) AS hours FROM people GROUP BY ALL),
filled AS (
    SELECT row_id, coalesce(p.age, d.age, (SELECT median(age) FROM people)) AS age,
           coalesce(p.hours_per_week, d.hours, (SELECT avg(hours_per_week) FROM people)) AS hours_per_week,
           {sql.each(_FILL_WITH_DISTRICT_MODE, ['workclass', 'occupation', 'native_country'])}
    FROM people p LEFT JOIN districts d ON p.district_id = d.district_id)
SELECT f.*, {sql.each('(p.{c} IS NULL AND f.{c} IS NOT NULL)::INT', _DISTRICT_STRATEGIES, ' + ')} AS n_imputed
FROM filled f JOIN people p USING (row_id)
"""
