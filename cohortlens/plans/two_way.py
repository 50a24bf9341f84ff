"""Jobs that write two-way tables in long and wide format."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import census, two_way
from cohortlens.operators.cleaning import drop_missing
from cohortlens.segmentation.profiles import filter_segmented
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables, write_table
from cohortlens.sources.tables import CENSUS_COLUMNS, CENSUS_RECORD_SCHEMA


def publish_long_and_wide(
    cells: DataFrame, row_col: str, pivot_col: str, value_col: str, output: str
) -> dict[str, DataFrame]:
    """Write `cells` unchanged as `long` and pivoted on `pivot_col` as `wide`."""
    long_table = write_table(cells, f"{output}/long")
    return {
        "long": long_table,
        "wide": write_table(
            two_way.spread(long_table, row_col, pivot_col, value_col), f"{output}/wide"
        ),
    }


def percent_tables(
    spark: SparkSession,
    people: Source,
    shoppers: Source,
    labels: Source,
    output: str,
    scheme: str = "crm_segment",
) -> dict[str, DataFrame]:
    """Write four wide-format crosstabs of row percentages for stacked bar charts.

    `income_by_sex` and `income_by_race` cover complete census records. `gender_by_segment` and `category_by_segment`
    cover customers assigned to a segment. `long` contains the cells of all four, and `rows` their rows as arrays.
    """
    census_records = census.unknown_as_null(
        read_source(spark, people, f"row_id bigint, {CENSUS_RECORD_SCHEMA}")
    )
    customers = read_source(
        spark, shoppers, "shopper_id bigint, gender string, preferred_category string"
    )
    segments = filter_segmented(
        read_source(spark, labels, f"shopper_id bigint, {scheme} int").toDF(
            "shopper_id", "cluster"
        )
    )
    stacked_incomes = drop_missing(census_records, CENSUS_COLUMNS).selectExpr(
        "stack(2, 'income_by_sex', sex, 'income_by_race', race) AS (table_name, row_label)",
        "income AS heading",
    )
    stacked_segments = customers.join(segments, "shopper_id").selectExpr(
        "stack(2, 'gender_by_segment', gender, 'category_by_segment', preferred_category) AS (table_name, heading)",
        "string(cluster) AS row_label",
    )
    crosstabs = two_way.crosstab(
        stacked_incomes.unionByName(stacked_segments),
        "row_label",
        "heading",
        by=["table_name"],
    )
    cells = write_table(crosstabs, f"{output}/long")

    def pivot_crosstab(table_name: str) -> DataFrame:
        return two_way.spread(
            cells.filter(F.col("table_name") == table_name),
            "row_label",
            "heading",
            "row_pct",
        )

    table_names = (
        "income_by_sex",
        "income_by_race",
        "gender_by_segment",
        "category_by_segment",
    )
    rows = two_way.row_lists(cells, "row_label", "heading", by=["table_name"])
    return {"long": cells} | publish_tables(
        spark,
        output,
        {"rows": rows, **{name: partial(pivot_crosstab, name) for name in table_names}},
    )
