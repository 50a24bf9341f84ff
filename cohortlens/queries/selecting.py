"""Column selection, filters, derived columns and set operations on the sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.predicates import compare
from cohortlens.operators import selection, sets
from cohortlens.operators.cleaning import drop_missing
from cohortlens.plans.sales import EXPECTED_AMOUNT, HIGH_AMOUNT, sales_review
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import load_table, table_path


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "store_sales")


def _load_store_categories(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the non-null (store, category) pairs for January and February 2025, one DataFrame per month."""
    sales = _load_sales(spark, data_dir)
    month_filters = [F.col("mes") == month for month in ("2025-01", "2025-02")]
    return [
        drop_missing(selection.filter_select(sales, cond, ["tienda", "categoria"]))
        for cond in month_filters
    ]


_STORE_CATEGORIES_TEMPLATE = "(SELECT tienda, categoria FROM store_sales WHERE mes = '{}' AND tienda || categoria IS NOT NULL)"
_JANUARY = _STORE_CATEGORIES_TEMPLATE.format("2025-01")
_FEBRUARY = _STORE_CATEGORIES_TEMPLATE.format("2025-02")


def store_sales_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales review and return records with derived columns and a flag for meeting the expected amount."""
    output_dir = new_run_dir(spark, "sales-review")
    return sales_review(spark, table_path(data_dir, "store_sales"), output_dir)[
        "enriched"
    ]


STORE_SALES_REVIEW_SQL = f"""
SELECT *, 2 AS numero_fijo, ventas * ventas AS ventas_cuadrado, coalesce(ventas >= 110, false) AS ventas_esperadas
FROM {sql.SALES}
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row ID, category and store columns by name."""
    return selection.select_columns(
        _load_sales(spark, data_dir), ["row_id", "categoria", "tienda"]
    )


SELECT_COLUMNS_SQL = "SELECT row_id, categoria, tienda FROM store_sales"


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first three columns of the sales table."""
    return selection.select_by_position(_load_sales(spark, data_dir), 0, 3)


SELECT_BY_POSITION_SQL = "SELECT #1, #2, #3 FROM store_sales"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unit price to each sales record."""
    return selection.derive_columns(
        _load_sales(spark, data_dir), {"unit_price": F.try_divide("ventas", "unidades")}
    )


DERIVE_COLUMNS_SQL = (
    f"SELECT *, ventas / nullif(unidades, 0) AS unit_price FROM {sql.SALES}"
)


def flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 0/1 `is_return` flag that marks records with a negative amount."""
    return selection.flag(
        _load_sales(spark, data_dir), "is_return", F.col("ventas") < 0, as_int=True
    )


FLAG_SQL = f"SELECT *, coalesce(ventas < 0, false)::INT AS is_return FROM {sql.SALES}"


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sales record to a band based on its amount."""
    amount = F.col("ventas")
    bands = [
        (amount >= HIGH_AMOUNT, "high"),
        (amount >= EXPECTED_AMOUNT, "expected"),
        (amount.isNotNull(), "low"),
    ]
    return selection.case_when(
        _load_sales(spark, data_dir), "band", bands, default="unreported"
    )


CASE_WHEN_SQL = f"""
SELECT *, CASE WHEN ventas >= 120 THEN 'high' WHEN ventas >= 110 THEN 'expected' WHEN ventas IS NOT NULL THEN 'low'
               ELSE 'unreported' END AS band
FROM {sql.SALES}
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales records with an amount of at least `HIGH_AMOUNT`."""
    return selection.filter_compare(
        _load_sales(spark, data_dir), "ventas", ">=", HIGH_AMOUNT
    )


FILTER_COMPARE_SQL = f"SELECT * FROM {sql.SALES} WHERE ventas >= 120"


def filter_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store and amount of each February 2025 sales record."""
    return selection.filter_select(
        _load_sales(spark, data_dir),
        F.col("mes") == "2025-02",
        ["row_id", "tienda", "ventas"],
    )


FILTER_SELECT_SQL = (
    f"SELECT row_id, tienda, ventas FROM {sql.SALES} WHERE mes = '2025-02'"
)


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return February sales from store B or with a high amount, excluding store A, sales under 8 units and "Bazar"."""
    store = F.col("tienda")
    return selection.filter_compound(
        _load_sales(spark, data_dir),
        all_of=[F.col("mes") == "2025-02", compare(store, "!=", "A")],
        any_of=[store == "B", F.col("ventas") >= HIGH_AMOUNT],
        none_of=[F.col("unidades") < 8, F.col("categoria") == "Bazar"],
    )


FILTER_COMPOUND_SQL = f"""
SELECT * FROM {sql.SALES}
WHERE mes = '2025-02' AND tienda IS DISTINCT FROM 'A' AND (tienda = 'B' OR ventas >= 120)
  AND (unidades < 8) IS NOT TRUE AND categoria IS DISTINCT FROM 'Bazar'
"""


def filter_expr(
    spark: SparkSession,
    data_dir: str,
    condition: str = "ventas < 30 and unidades >= 2",
    cols: tuple[str, ...] = ("row_id", "tienda", "ventas", "unidades"),
) -> DataFrame:
    """Filter sales by the `condition` expression string and select `cols`. Defaults to low-value multi-unit sales."""
    return selection.filter_expr(_load_sales(spark, data_dir), condition, cols)


FILTER_EXPR_SQL = f"SELECT row_id, tienda, ventas, unidades FROM {sql.SALES} WHERE ventas < 30 AND unidades >= 2"


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each store sold in January or February 2025."""
    return sets.set_union(*_load_store_categories(spark, data_dir))


SET_UNION_SQL = f"{_JANUARY} UNION {_FEBRUARY}"


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each store sold in both January and February 2025."""
    return sets.set_intersect(*_load_store_categories(spark, data_dir))


SET_INTERSECT_SQL = f"{_JANUARY} INTERSECT {_FEBRUARY}"


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each store sold in January 2025 but not in February."""
    return sets.set_difference(*_load_store_categories(spark, data_dir))


SET_DIFFERENCE_SQL = f"{_JANUARY} EXCEPT {_FEBRUARY}"


def set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union, intersection and difference of the January and February 2025 store categories in one table."""
    return sets.set_operations(*_load_store_categories(spark, data_dir))


SET_OPERATIONS_SQL = f"""
SELECT 'union' AS operation, * FROM ({SET_UNION_SQL})
UNION ALL SELECT 'intersection', * FROM ({SET_INTERSECT_SQL})
UNION ALL SELECT 'difference', * FROM ({SET_DIFFERENCE_SQL})
"""
