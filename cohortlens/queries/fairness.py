"""Fairness queries: selection bias introduced by cleaning, and income disparities between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import strip
from cohortlens.operators import bias, census
from cohortlens.plans import census as census_jobs
from cohortlens.plans.two_way import percent_tables
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import CENSUS_COLUMNS, load_table, table_path


def _load_people_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.unknown_as_null(load_table(spark, data_dir, "census_people"))


def complete_case_income_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-income rate by sex and race after dropping incomplete records."""
    return census.complete_case_income_rates(
        load_table(spark, data_dir, "census_people")
    )


COMPLETE_CASE_INCOME_RATES_SQL = f"""
SELECT {sql.strip_whitespace('sex')} AS sex, {sql.strip_whitespace('race')} AS race, count(*) AS n_rows,
       count(*) FILTER ({sql.HIGH_INCOME}) AS n_high, n_high / n_rows AS rate
FROM {sql.PEOPLE_WITH_NULLS} WHERE {sql.IS_COMPLETE} GROUP BY 1, 2
"""


def census_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality audit on the raw census CSV lines and return its findings, one metric per row."""
    output = new_run_dir(spark, "census-audit")
    return census_jobs.quality_audit(
        spark, table_path(data_dir, "census_csv_lines"), output
    )["findings"]


_SENSITIVE_CELLS = sql.union_all(
    "SELECT '{c}' AS col_name, {c} AS category, income, complete FROM records WHERE {c} IS NOT NULL",
    census.SENSITIVE_ATTRIBUTES,
)
_MISSING_PCT = (
    "SELECT 'missing_pct', '{c}', '', '', 100 * avg(({c} IS NULL)::INT) FROM records"
)
CENSUS_QUALITY_AUDIT_SQL = f"""
WITH records AS (SELECT *, {sql.IS_COMPLETE} AS complete FROM (SELECT {sql.UNKNOWN_AS_NULL} FROM {sql.ACCEPTED_RECORDS})),
cells AS ({_SENSITIVE_CELLS}),
stages AS (SELECT 'share_before' AS stage, * FROM cells UNION ALL SELECT 'share_after', * FROM cells WHERE complete)
SELECT 'rows' AS section, '' AS col_name, 'all' AS category, '' AS income, count(*)::DOUBLE AS figure FROM records
UNION ALL SELECT 'rows', '', 'complete', '', count(*) FILTER (complete) FROM records
UNION ALL {sql.union_all(_MISSING_PCT, CENSUS_COLUMNS)}
UNION ALL SELECT stage, col_name, category, '', count(*) / sum(count(*)) OVER (PARTITION BY stage, col_name)
          FROM stages GROUP BY stage, col_name, category
          QUALIFY row_number() OVER (PARTITION BY stage, col_name ORDER BY count(*) DESC, category) <= 10
UNION ALL SELECT 'income_pct', col_name, category, found.income, 100 * avg((cells.income = found.income)::INT)
          FROM cells, (SELECT DISTINCT income FROM records WHERE complete) found
          WHERE complete AND col_name IN ('sex', 'race') GROUP BY ALL
"""


def census_income_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the income gap job and return the categories of sex, race and education, each ranked by high-income rate."""
    output = new_run_dir(spark, "income-gaps")
    return census_jobs.income_gap_report(
        spark, table_path(data_dir, "census_people"), output
    )["rates"]


CENSUS_INCOME_GAP_REPORT_SQL = sql.union_all(
    f"""SELECT '{{c}}' AS attribute, {{c}} AS category, count(*) AS n_rows,
               count(*) FILTER ({sql.HIGH_INCOME}) AS n_high, n_high / n_rows AS rate,
               row_number() OVER (ORDER BY rate DESC, {{c}})::INT AS place
        FROM census_people WHERE {{c}} <> '?' GROUP BY {{c}}""",
    ["sex", "race", "education"],
)


def group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-income rate for each known `workclass`, sorted by descending rate."""
    rates = bias.group_rate(
        _load_people_with_nulls(spark, data_dir),
        ["workclass"],
        census.has_high_income(),
    )
    return rates.orderBy(F.desc("rate"), "workclass")


GROUP_RATE_SQL = f"""
SELECT workclass, count(*) AS n_rows, count(*) FILTER ({sql.HIGH_INCOME}) AS n_positive, n_positive / n_rows AS rate
FROM census_people WHERE workclass <> ' ?' GROUP BY workclass
"""


def cleaning_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping incomplete records shifts the shares of the top sex, race, country and occupation values."""
    return bias.cleaning_distribution_shift(
        _load_people_with_nulls(spark, data_dir),
        census.SENSITIVE_ATTRIBUTES,
        required=CENSUS_COLUMNS,
    )


CLEANING_SHIFT_SQL = (
    f"WITH people AS (SELECT *, {sql.IS_COMPLETE} AS complete FROM {sql.PEOPLE_WITH_NULLS}) "
    + sql.union_all(
        """SELECT '{c}' AS col_name, {c} AS category, row_number() OVER (ORDER BY count(*) DESC, {c})::INT AS place,
              count(*) AS n_before, count(*) FILTER (complete) AS n_after,
              n_before / sum(n_before) OVER () AS share_before,
              n_after / nullif(sum(n_after) OVER (), 0) AS share_after,
              share_after - share_before AS share_change
       FROM people WHERE {c} IS NOT NULL GROUP BY {c} QUALIFY place <= 10""",
        census.SENSITIVE_ATTRIBUTES,
    )
)


def cleaning_loss_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of records dropped as incomplete for each combination of sex, race and country."""
    group_cols = ["sex", "race", "native_country"]
    loss_rates = bias.cleaning_loss(
        _load_people_with_nulls(spark, data_dir), group_cols, required=CENSUS_COLUMNS
    )
    return loss_rates.fillna(census.UNKNOWN, group_cols)


CLEANING_LOSS_BY_GROUP_SQL = f"""
SELECT {sql.each("coalesce({c}, ' ?') AS {c}", ['sex', 'race', 'native_country'])}, count(*) AS n_rows,
       count(*) FILTER (NOT {sql.IS_COMPLETE}) AS n_lost, n_lost / n_rows AS loss_rate,
       loss_rate / nullif(sum(n_lost) OVER () / sum(n_rows) OVER (), 0) AS relative_loss
FROM {sql.PEOPLE_WITH_NULLS} GROUP BY 1, 2, 3
"""


def missing_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each occupation's share and high-income rate when missing values are dropped, flagged or imputed."""
    comparison = bias.compare_missing_strategies(
        _load_people_with_nulls(spark, data_dir),
        "occupation",
        census.has_high_income(),
        census.UNKNOWN,
        CENSUS_COLUMNS,
    )
    return comparison.withColumnRenamed("rate", "high_rate")


MISSING_STRATEGY_COMPARISON_SQL = f"""
WITH people AS (SELECT occupation, {sql.IS_COMPLETE} AS complete, {sql.HIGH_INCOME} AS high FROM {sql.PEOPLE_WITH_NULLS}),
commonest AS (SELECT occupation FROM people WHERE occupation IS NOT NULL
              GROUP BY ALL ORDER BY count(*) DESC, occupation LIMIT 1),
treated AS (SELECT 'drop' AS strategy, occupation, high FROM people WHERE complete
            UNION ALL SELECT 'flag', coalesce(occupation, ' ?'), high FROM people
            UNION ALL SELECT 'impute', coalesce(occupation, (FROM commonest), ' ?'), high FROM people)
SELECT strategy, occupation, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY strategy) AS row_share,
       avg(high::INT) AS high_rate
FROM treated GROUP BY strategy, occupation
"""


def district_income_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by high-income rate and compute the gap between the male and female rates in each."""
    sex = strip(F.col("sex"))
    subgroup_filters = {"female_rate": sex == "Female", "male_rate": sex == "Male"}
    people = load_table(spark, data_dir, "census_people")
    rates = bias.subgroup_rates(
        people, ["district_id"], census.has_high_income(), subgroup_filters
    )
    return rates.selectExpr(
        "district_id",
        "n_rows",
        "rate",
        *subgroup_filters,
        "male_rate - female_rate AS gap",
        "place",
    )


DISTRICT_INCOME_GAPS_SQL = f"""
SELECT district_id, count(*) AS n_rows, sum(high) / n_rows AS rate, avg(high) FILTER (sex = 'Female') AS female_rate,
       avg(high) FILTER (sex = 'Male') AS male_rate, male_rate - female_rate AS gap,
       row_number() OVER (ORDER BY rate DESC, district_id) AS place
FROM (SELECT district_id, {sql.strip_whitespace('sex')} AS sex, {sql.HIGH_INCOME}::INT AS high FROM census_people)
WHERE district_id IS NOT NULL GROUP BY district_id
"""


def wide_percent_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row percentages of the income-by-sex, income-by-race and segment composition crosstabs as arrays."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("census_people", "shoppers", "shopper_labels")
    )
    return percent_tables(spark, *input_paths, new_run_dir(spark, "percent-tables"))[
        "rows"
    ]


WIDE_PERCENT_TABLES_SQL = f"""
WITH people AS (SELECT * FROM {sql.PEOPLE_WITH_NULLS} WHERE {sql.IS_COMPLETE}),
members AS (SELECT * FROM shoppers JOIN shopper_labels USING (shopper_id) WHERE crm_segment <> -1),
covered AS (SELECT 'income_by_sex' AS table_name, sex AS row_label, income AS heading FROM people
            UNION ALL SELECT 'income_by_race', race, income FROM people
            UNION ALL SELECT 'gender_by_segment', crm_segment::VARCHAR, gender FROM members
            UNION ALL SELECT 'category_by_segment', crm_segment::VARCHAR, preferred_category FROM members),
counts AS (SELECT *, count(*) AS n FROM covered WHERE heading IS NOT NULL GROUP BY ALL),
totals AS (SELECT table_name, row_label, sum(n)::BIGINT AS n_rows FROM counts GROUP BY ALL)
SELECT table_name, row_label, n_rows, list(heading ORDER BY heading) AS headings,
       list(100 * coalesce(n, 0) / n_rows ORDER BY heading) AS percents
FROM totals JOIN (SELECT DISTINCT table_name, heading FROM counts) USING (table_name)
     LEFT JOIN counts USING (table_name, row_label, heading)
GROUP BY table_name, row_label, n_rows
"""


def age_hours_income_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of age and weekly hours by sex, with the high-income rate and mean capital gain per bin."""
    return census.age_hours_histogram(load_table(spark, data_dir, "census_people"))


_AXIS_RANGE_TEMPLATE = """min({c}) OVER () - if(min({c}) OVER () = max({c}) OVER (), 0.5, 0) AS {c}_from,
           greatest(max({c}) OVER () - min({c}) OVER (), 1) AS {c}_span"""
_BIN_TEMPLATE = (
    "least((30 * ({c} - {c}_from))::HUGEINT // {c}_span, 29)::INT AS {c}_bin"
)
AGE_HOURS_INCOME_MAP_SQL = f"""
WITH people AS (SELECT sex, age::HUGEINT AS age, hours_per_week::HUGEINT AS hours, income, capital_gain
                FROM census_people WHERE age IS NOT NULL AND hours_per_week IS NOT NULL AND sex IS NOT NULL),
spanned AS (SELECT *, {sql.each(_AXIS_RANGE_TEMPLATE, ['age', 'hours'])} FROM people),
binned AS (SELECT *, {sql.each(_BIN_TEMPLATE, ['age', 'hours'])} FROM spanned)
SELECT sex, age_bin, hours_bin, {sql.each('min({c}_from + {c}_bin * {c}_span / 30) AS {c}_low', ['age', 'hours'])},
       count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY sex) AS share_of_sex,
       avg({sql.HIGH_INCOME}::INT) AS high_rate, avg(coalesce(capital_gain, 0)) AS mean_capital_gain
FROM binned GROUP BY sex, age_bin, hours_bin
"""


def reweight_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete census records with raking weights that correct cleaning bias in the four sensitive attributes."""
    output = new_run_dir(spark, "reweighting")
    saved_tables = census_jobs.reweight_complete_cases(
        spark, table_path(data_dir, "census_people"), output
    )
    return saved_tables["weighted_records"].select(
        "row_id", *census.SENSITIVE_ATTRIBUTES, "weight"
    )


_RAKING_COLUMNS = ", ".join(census.SENSITIVE_ATTRIBUTES)
_TARGET_JOIN_TEMPLATE = """JOIN (SELECT {c}, count(*) * sum(count_if(is_kept)) OVER () / sum(count(*)) OVER () AS {c}_target
                    FROM people GROUP BY {c} HAVING bool_or(is_kept)) USING ({c})"""
_RAKING_STEPS = "".join(f""", step_{step + 1} AS (
        SELECT * REPLACE (weight * {col_name}_target / sum(weight) OVER (PARTITION BY {col_name}) AS weight) FROM step_{step}
    )""" for step, col_name in enumerate(10 * census.SENSITIVE_ATTRIBUTES))
REWEIGHT_COMPLETE_CASES_SQL = f"""
WITH people AS (
    SELECT *, coalesce({sql.each("{c}::VARCHAR <> ' ?'", CENSUS_COLUMNS, " AND ")}, false) AS is_kept FROM census_people
), step_0 AS (
    SELECT * FROM (SELECT row_id, {_RAKING_COLUMNS}, 1::DOUBLE AS weight FROM people WHERE is_kept)
    {sql.each(_TARGET_JOIN_TEMPLATE, census.SENSITIVE_ATTRIBUTES, " ")}
){_RAKING_STEPS}
SELECT row_id, {_RAKING_COLUMNS}, weight FROM step_{10 * len(census.SENSITIVE_ATTRIBUTES)}
"""
