"""Jobs that audit, clean and profile census data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null
from cohortlens.functions.names import columns
from cohortlens.operators import bias, census, frequencies, quality, summary, two_way
from cohortlens.operators.cleaning import drop_missing, replace_sentinel, strip_strings
from cohortlens.operators.raking import Raking
from cohortlens.operators.ranges import descending
from cohortlens.operators.running import rank_within_groups
from cohortlens.plans.ingest import ingest_census
from cohortlens.plans.two_way import publish_long_and_wide
from cohortlens.runtime import materialize
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables
from cohortlens.sources.tables import (
    CENSUS_COLUMNS,
    CENSUS_CATEGORICAL_COLUMNS,
    CENSUS_NUMERIC_COLUMNS,
    CENSUS_RECORD_SCHEMA,
)

_PEOPLE_SCHEMA = f"row_id bigint, {CENSUS_RECORD_SCHEMA}"


def income_rates(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Write the high-income `rates` by sex and race, using complete records only."""
    return publish_tables(
        spark,
        output,
        {
            "rates": census.complete_case_income_rates(
                read_source(spark, people, _PEOPLE_SCHEMA)
            )
        },
    )


def reweight_complete_cases(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Reweight complete records by raking to the original distributions of sex, race, country and occupation.

    Writes `weighted_records`, `category_shares` (before cleaning, after cleaning and weighted), `lost_categories`
    (those with no complete records to weight) and `largest_gap` (the category furthest from its target share).
    """
    census_df = census.unknown_as_null(read_source(spark, people, _PEOPLE_SCHEMA))
    is_complete = ~any_null(columns(CENSUS_COLUMNS))
    raking = Raking.fit(
        census_df, census.SENSITIVE_ATTRIBUTES, is_complete, n_rounds=10
    )
    shares = materialize(raking.shares())
    tables = {
        "weighted_records": lambda: raking.weigh(
            census_df.filter(is_complete), "row_id"
        ),
        "category_shares": shares,
        "lost_categories": shares.filter("n_after = 0").select(
            "col_name", "category", "n_before", "share_before"
        ),
        "largest_gap": shares.filter("n_after > 0")
        .orderBy(F.abs("gap").desc(), "col_name", "category")
        .limit(1),
    }
    return publish_tables(spark, output, tables)


def quality_audit(
    spark: SparkSession, lines: Source, output: str
) -> dict[str, DataFrame]:
    """Audit census CSV lines: missing values, the distribution shift from dropping them, and income by sex and race.

    `findings` has one row per metric. Also writes the ingested `records` and `rejected_lines`, a data profile,
    the `cleaned` table with unknown values set to null, and its `complete_records`.
    """
    ingested = ingest_census(spark, lines, output)
    census_df = ingested["records"].select(CENSUS_COLUMNS)
    cleaned = census.unknown_as_null(ingested["records"])
    complete = drop_missing(cleaned, CENSUS_COLUMNS)
    tables = {
        "table_info": lambda: quality.table_info(census_df),
        "numeric_summary": lambda: summary.describe(census_df, CENSUS_NUMERIC_COLUMNS),
        "commonest_values": lambda: frequencies.value_counts(
            census_df, CENSUS_CATEGORICAL_COLUMNS, dropna=False, top=15
        ),
        "unknown_counts": lambda: quality.sentinel_counts(
            census_df.select(CENSUS_CATEGORICAL_COLUMNS), census.UNKNOWN
        ),
        "cleaned": cleaned,
        "complete_records": complete,
        "findings": lambda: _compute_audit_metrics(cleaned.select(CENSUS_COLUMNS)),
    }
    return ingested | publish_tables(spark, output, tables)


def income_gap_report(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Profile the population and rank sex, race and education groups by their high-income `rates`.

    Incomplete records are included. Only an exact '?' is treated as missing, so ' ?' (with a leading space) is
    reported as a separate category.
    """
    census_df = strip_strings(
        replace_sentinel(read_source(spark, people, _PEOPLE_SCHEMA), "?"), ["income"]
    )
    numeric_cols = ["age", "hours_per_week"]

    def compute_rates() -> DataFrame:
        ranked = bias.ranked_rates(
            census_df, ["sex", "race", "education"], census.has_high_income()
        )
        return ranked.withColumnRenamed("n_positive", "n_high").withColumn(
            "place", F.col("place").cast("int")
        )

    tables = {
        "histograms": lambda: summary.histogram(census_df, numeric_cols, bins=30),
        "means_and_medians": lambda: summary.mean_median(census_df, numeric_cols),
        "age_skewness": lambda: summary.skewness(census_df, ["age"]),
        "income_counts": lambda: frequencies.value_shares(census_df, ["income"]),
        "income_by_sex": lambda: two_way.crosstab(census_df, "sex", "income"),
        "sample": lambda: census.scatter_sample(census_df),
        "rates": compute_rates,
    }
    return publish_tables(spark, output, tables)


def clean_census(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Write the `cleaned` census: unknown values set to null, strings trimmed, and missing capital gains set to 0."""
    return publish_tables(
        spark,
        output,
        {"cleaned": census.cleaned(read_source(spark, people, _PEOPLE_SCHEMA))},
    )


def drop_sparse_answers(
    spark: SparkSession,
    people: Source,
    output: str,
    limits_pct: Sequence[float] = (0, 5),
) -> dict[str, DataFrame]:
    """Write one census table per threshold, dropping columns whose percentage of missing values exceeds it.

    The `report` lists the retained columns and the resulting number of complete records for each threshold.
    """
    census_df = census.unknown_as_null(read_source(spark, people, _PEOPLE_SCHEMA))
    report = quality.sparse_column_report(census_df.select(CENSUS_COLUMNS), limits_pct)
    retained_cols = (
        report.filter("kept").select("max_missing_pct", "col_name").collect()
    )
    tables = {
        f"within_{limit}_pct": census_df.select(
            "row_id", *[name for pct, name in retained_cols if pct == limit]
        )
        for limit in limits_pct
    }
    return publish_tables(spark, output, {"report": report, **tables})


def education_by_district(
    spark: SparkSession, people: Source, output: str
) -> dict[str, DataFrame]:
    """Count people by district and known education level, as a `long` and a `wide` table."""
    census_df = read_source(
        spark, people, "row_id bigint, district_id bigint, education string"
    )
    counts = two_way.crosstab(
        census.unknown_as_null(census_df), "district_id", "education"
    )
    return publish_long_and_wide(counts, "district_id", "education", "n_rows", output)


def _compute_audit_metrics(cleaned: DataFrame) -> DataFrame:
    """Compute all audit metrics in two scans: one wide aggregation and one count by sensitive attribute."""

    def build_section(
        name_expr: str, df: DataFrame, metric_expr: str, **label_exprs: str
    ) -> DataFrame:
        label_cols = [
            F.expr(label_exprs.get(label, "''")).alias(label)
            for label in ("col_name", "category", "income")
        ]
        return df.select(
            F.expr(name_expr).alias("section"),
            *label_cols,
            F.expr(metric_expr).cast("double").alias("figure"),
        )

    records = cleaned.withColumn("complete", ~any_null(columns(CENSUS_COLUMNS)))
    metrics = [
        "'rows', '', 'all', double(count(*))",
        "'rows', '', 'complete', double(count_if(complete))",
        *(
            f"'missing_pct', '{name}', '', 100 * avg(int({name} IS NULL))"
            for name in CENSUS_COLUMNS
        ),
    ]
    totals = records.selectExpr(
        f"stack({len(metrics)}, {', '.join(metrics)}) AS (name, col_name, category, figure)"
    )

    unpivoted = records.unpivot(
        ["complete", "income"], census.SENSITIVE_ATTRIBUTES, "col_name", "category"
    )
    counts = materialize(
        unpivoted.filter("category IS NOT NULL")
        .groupBy(unpivoted.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    stage = F.expr(
        "explode(if(complete, array('share_before', 'share_after'), array('share_before'))) AS name"
    )
    category_counts = (
        counts.select("*", stage)
        .groupBy("name", "col_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    attribute_totals = category_counts.groupBy("name", "col_name").agg(
        F.sum("n_rows").alias("whole")
    )
    top_categories = rank_within_groups(
        category_counts,
        ["name", "col_name"],
        [descending("n_rows"), "category"],
        top=10,
    )
    # Safe to broadcast: `attribute_totals` has at most two rows per sensitive attribute.
    shares = top_categories.join(F.broadcast(attribute_totals), ["name", "col_name"])

    group_counts = counts.filter("complete AND col_name IN ('sex', 'race')")
    income_crosstab = two_way.crosstab(
        group_counts, "category", "income", by=["col_name"], weight="n_rows"
    )
    sections = [
        build_section(
            "name", totals, "figure", col_name="col_name", category="category"
        ),
        build_section(
            "name", shares, "n_rows / whole", col_name="col_name", category="category"
        ),
        build_section(
            "'income_pct'",
            income_crosstab,
            "row_pct",
            col_name="col_name",
            category="category",
            income="income",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
