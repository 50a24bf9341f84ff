"""Queries for distributions, correlations and crosstabs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import census, rescaling, summary, two_way
from cohortlens.operators import quantiles as ranks
from cohortlens.plans.census import education_by_district
from cohortlens.plans.sales import monthly_means
from cohortlens.plans.shoppers import profile_report
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import (
    CENSUS_NUMERIC_COLUMNS,
    SHOPPER_FEATURES,
    load_table,
    table_path,
)

_SALES_MEASURES = ["ventas", "unidades"]

_FINITE_CELL = "SELECT '{c}' AS col_name, " + sql.finite("{c}") + " AS x FROM "
_SALES_CELLS = sql.union_all(_FINITE_CELL + "store_sales", _SALES_MEASURES)
_SHOPPER_CELLS = sql.union_all(_FINITE_CELL + "shoppers", SHOPPER_FEATURES)
_CENSUS_CELLS = sql.union_all(
    "SELECT district_id, '{c}' AS col_name, {c}::DOUBLE AS x FROM census_people",
    CENSUS_NUMERIC_COLUMNS,
)
_PER_FEATURE = f"unnest({SHOPPER_FEATURES}) c(col_name) LEFT JOIN ({_SHOPPER_CELLS}) USING (col_name) GROUP BY col_name"
_SUMMARY_STATS = f"""avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value, {sql.skewness('x')} AS skewness"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max, exact quartiles and skewness of each numeric census column."""
    return summary.describe(
        load_table(spark, data_dir, "census_people"), CENSUS_NUMERIC_COLUMNS
    )


DESCRIBE_COLUMNS_SQL = f"""
SELECT col_name, count(x) AS n_values, {_SUMMARY_STATS}
FROM unnest({CENSUS_NUMERIC_COLUMNS}) c(col_name) LEFT JOIN ({_CENSUS_CELLS}) USING (col_name) GROUP BY col_name
"""


def shopper_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer table and return each feature's missing count, distribution and outlier count."""
    return profile_report(
        spark, table_path(data_dir, "shoppers"), new_run_dir(spark, "shopper-profile")
    )["profile"]


SHOPPER_PROFILE_REPORT_SQL = f"""
WITH described AS (SELECT col_name AS feature, count(x) AS n_values,
                          (SELECT count(*) FROM shoppers) - count(x) AS n_missing, {_SUMMARY_STATS} FROM {_PER_FEATURE}),
records AS (SELECT DISTINCT {sql.each(sql.not_nan('{c}'), SHOPPER_FEATURES)}, gender, preferred_category FROM shoppers)
SELECT *, (SELECT count(*) FROM ({_SHOPPER_CELLS})
           WHERE col_name = feature AND x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers,
       (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM records) AS n_duplicates
FROM described
"""


def mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median of each customer feature. A gap between them suggests a long tail."""
    return summary.mean_median(
        load_table(spark, data_dir, "shoppers"), SHOPPER_FEATURES
    )


MEAN_MEDIAN_SQL = f"SELECT col_name, avg(x) AS mean_value, median(x) AS median_value FROM {_PER_FEATURE}"


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer feature's skewness, which shows whether it needs transforming before segmentation."""
    return summary.skewness(load_table(spark, data_dir, "shoppers"), SHOPPER_FEATURES)


SKEWNESS_SQL = f"SELECT col_name, {sql.skewness('x')} AS skewness FROM {_PER_FEATURE}"


def column_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and max absolute value of sales amounts and units, including product returns."""
    return summary.column_extrema(
        load_table(spark, data_dir, "store_sales"), _SALES_MEASURES
    )


COLUMN_EXTREMA_SQL = f"""
SELECT col_name, min(x) AS min_value, max(x) AS max_value, max(abs(x)) AS max_abs_value
FROM unnest({_SALES_MEASURES}) c(col_name) LEFT JOIN ({_SALES_CELLS}) USING (col_name) GROUP BY col_name
"""


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sales amount and units by store and category."""
    return summary.group_means(
        load_table(spark, data_dir, "store_sales"),
        ["tienda", "categoria"],
        _SALES_MEASURES,
    )


GROUP_MEANS_SQL = f"""
SELECT tienda, categoria, avg({sql.finite('ventas')}) AS ventas, avg({sql.finite('unidades')}) AS unidades
FROM store_sales WHERE tienda IS NOT NULL AND categoria IS NOT NULL GROUP BY tienda, categoria
"""


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles 0 to 100 of sales amounts and units."""
    sales = load_table(spark, data_dir, "store_sales")
    percentiles = ranks.quantiles(
        sales, _SALES_MEASURES, [pct / 100 for pct in range(101)]
    )
    return percentiles.selectExpr(
        "col_name", "int(rint(100 * prob)) AS pct", "quantile_value"
    )


QUANTILES_SQL = f"""
SELECT col_name, pct::INT AS pct, found[pct + 1] AS quantile_value
FROM (SELECT col_name, quantile_cont(x, {[pct / 100 for pct in range(101)]}) AS found
      FROM unnest({_SALES_MEASURES}) c(col_name) LEFT JOIN ({_SALES_CELLS}) USING (col_name) GROUP BY col_name),
     range(101) p(pct)
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the numeric census columns in one scan, within 0.1% rank error."""
    people = load_table(spark, data_dir, "census_people")
    estimates = ranks.approx_quantiles(
        people, CENSUS_NUMERIC_COLUMNS, [0.01, 0.25, 0.5, 0.75, 0.99], rank_error=0.001
    )
    return estimates.selectExpr(
        "col_name", "int(rint(100 * prob)) AS pct", "n_values", "estimate"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, IQR fences and outlier counts for sales amounts and units."""
    return ranks.iqr_outliers(
        load_table(spark, data_dir, "store_sales"), _SALES_MEASURES
    ).drop("median_value")


_OUTLIERS_TEMPLATE = """
WITH cells AS (SELECT * FROM ({cells}) WHERE COLUMNS(*) IS NOT NULL),
fences AS (SELECT {keys}, count(*) AS n_values, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
                  q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM cells GROUP BY {keys})
SELECT fences.*, count(*) FILTER (x < low_fence OR x > high_fence) AS n_outliers
FROM fences JOIN cells USING ({keys}) GROUP BY ALL
"""
IQR_OUTLIERS_SQL = _OUTLIERS_TEMPLATE.format(cells=_SALES_CELLS, keys="col_name")


def iqr_outliers_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for each numeric census column by district."""
    people = load_table(spark, data_dir, "census_people")
    return ranks.iqr_outliers(people, CENSUS_NUMERIC_COLUMNS, by=["district_id"]).drop(
        "median_value"
    )


IQR_OUTLIERS_BY_DISTRICT_SQL = _OUTLIERS_TEMPLATE.format(
    cells=_CENSUS_CELLS, keys="district_id, col_name"
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every pair of customer features."""
    return summary.correlation_matrix(
        load_table(spark, data_dir, "shoppers"), SHOPPER_FEATURES
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_pairs,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
        FROM shoppers WHERE isfinite({a}) AND isfinite({b})"""
    for a in SHOPPER_FEATURES
    for b in SHOPPER_FEATURES
)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of age and weekly hours, each with 30 equal-width bins."""
    return summary.histogram(
        load_table(spark, data_dir, "census_people"), ["age", "hours_per_week"], bins=30
    )


HISTOGRAM_SQL = f"""
WITH cells AS (SELECT * FROM ({_CENSUS_CELLS}) WHERE col_name IN ('age', 'hours_per_week') AND x IS NOT NULL),
spans AS (SELECT col_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, greatest(max(x) - min(x), 1) AS width
          FROM cells GROUP BY col_name),
counts AS (SELECT col_name, least(floor((x - lo) * 30 / width), 29)::BIGINT AS bin_no, count(*) AS n
           FROM cells JOIN spans USING (col_name) GROUP BY ALL)
SELECT col_name, bin_no::INT AS bin_no, lo + bin_no * width / 30 AS low_edge,
       lo + (bin_no + 1) * width / 30 AS high_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) LEFT JOIN counts USING (col_name, bin_no)
"""


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate people by district and education as counts and row percentages, including empty cells."""
    output_dir = new_run_dir(spark, "education-by-district")
    return education_by_district(
        spark, table_path(data_dir, "census_people"), output_dir
    )["long"]


_CROSSTAB_TEMPLATE = """
WITH counts AS (SELECT {row}, {col}, count(*) AS n FROM {table}
                WHERE {row} IS NOT NULL AND {col} IS NOT NULL GROUP BY ALL),
frame AS (SELECT * FROM (SELECT DISTINCT {row} FROM counts), (SELECT DISTINCT {col} FROM counts))
SELECT {row}, {col}, coalesce(n, 0) AS n_rows, 100 * n_rows / sum(n) OVER (PARTITION BY {row}) AS row_pct
FROM frame LEFT JOIN counts USING ({row}, {col})
"""
CROSSTAB_COUNTS_SQL = _CROSSTAB_TEMPLATE.format(
    table=sql.PEOPLE_WITH_NULLS, row="district_id", col="education"
)


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate people by race and income, with percentages within each race."""
    return two_way.crosstab(
        census.unknown_as_null(load_table(spark, data_dir, "census_people")),
        "race",
        "income",
    )


CROSSTAB_PERCENT_SQL = _CROSSTAB_TEMPLATE.format(
    table=sql.PEOPLE_WITH_NULLS, row="race", col="income"
)


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sales amount by store and month, with null for combinations that have no data."""
    return monthly_means(
        spark, table_path(data_dir, "store_sales"), new_run_dir(spark, "monthly-means")
    )["long"]


PIVOT_MEAN_SQL = """
WITH means AS (SELECT tienda, mes, avg(ventas) AS mean_ventas FROM store_sales
               WHERE tienda IS NOT NULL AND mes IS NOT NULL AND isfinite(ventas) GROUP BY ALL),
frame AS (SELECT * FROM (SELECT DISTINCT tienda FROM means), (SELECT DISTINCT mes FROM means))
SELECT * FROM frame LEFT JOIN means USING (tienda, mes)
"""


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the customer features to [0, 1]."""
    features = load_table(spark, data_dir, "shoppers").select(
        "shopper_id", *SHOPPER_FEATURES
    )
    return rescaling.minmax_normalize(features, SHOPPER_FEATURES)


_MINMAX_TEMPLATE = (
    "({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0) AS {c}"
)
MINMAX_NORMALIZE_SQL = f"""
SELECT shopper_id, {sql.each(_MINMAX_TEMPLATE, SHOPPER_FEATURES)}
FROM (SELECT shopper_id, {sql.each(sql.finite('{c}') + ' AS {c}', SHOPPER_FEATURES)} FROM shoppers)
"""


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales amount as a percentage of its store's total."""
    shares = rescaling.share_within_group(
        load_table(spark, data_dir, "store_sales"), ["tienda"], "ventas", "row_id"
    )
    return shares.select(
        "row_id", "tienda", F.col("group_total").alias("store_total"), "pct"
    )


SHARE_WITHIN_GROUP_SQL = f"""
SELECT row_id, tienda, sum(amount) OVER (PARTITION BY tienda) AS store_total,
       100 * amount / nullif(store_total, 0) AS pct
FROM (SELECT *, {sql.finite('ventas')} AS amount FROM store_sales WHERE tienda IS NOT NULL)
"""
