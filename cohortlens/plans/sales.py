"""Store sales reporting jobs: `tienda` is the store, `mes` the month and `ventas` the sales amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import quality, selection, summary, two_way
from cohortlens.plans.two_way import publish_long_and_wide
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables
from cohortlens.sources.tables import SCHEMAS

# Inclusive thresholds for on-target and high sales amounts.
EXPECTED_AMOUNT = 110
HIGH_AMOUNT = 120


def sales_review(
    spark: SparkSession, sales: Source, output: str, month: str = "2025-02"
) -> dict[str, DataFrame]:
    """Profile the sales data and write the standard extracts and a full `enriched` table with derived columns."""
    sales_df = read_source(spark, sales, SCHEMAS["store_sales"])
    amount = F.col("ventas")
    in_month = F.col("mes") == month
    derived = selection.derive_columns(
        sales_df, {"numero_fijo": 2, "ventas_cuadrado": amount * amount}
    )
    tables = {
        "table_info": lambda: quality.table_info(sales_df),
        "numeric_summary": lambda: summary.describe(sales_df, ["ventas", "unidades"]),
        "store_a": selection.filter_compare(sales_df, "tienda", "==", "A"),
        "store_c": selection.filter_compare(sales_df, "tienda", "==", "C"),
        "store_b_in_month": selection.filter_compound(
            sales_df, all_of=[F.col("tienda") == "B", in_month]
        ),
        "month_amounts": selection.filter_select(
            sales_df, in_month, ["tienda", "mes", "ventas"]
        ),
        "high_amounts": selection.filter_compare(sales_df, "ventas", ">=", HIGH_AMOUNT),
        "enriched": selection.flag(
            derived, "ventas_esperadas", amount >= EXPECTED_AMOUNT
        ),
    }
    return publish_tables(spark, output, tables)


def monthly_means(
    spark: SparkSession, sales: Source, output: str
) -> dict[str, DataFrame]:
    """Write the mean sales amount by store and month as a `long` and a `wide` table."""
    means = two_way.pivot_mean(
        read_source(spark, sales, SCHEMAS["store_sales"]), "tienda", "mes", "ventas"
    )
    return publish_long_and_wide(
        means.withColumnRenamed("mean_value", "mean_ventas"),
        "tienda",
        "mes",
        "mean_ventas",
        output,
    )
