"""Queries that depend on row order."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import ordering, running
from cohortlens.operators.census import scatter_sample
from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.operators.ranges import descending
from cohortlens.queries import sql_parts as sql
from cohortlens.sources.tables import load_table

_SOURCE_ORDER = ["row_id"]


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "store_sales")


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales record's position in source order and in descending order of amount."""
    return running.with_running_sums(
        nans_to_nulls(_load_sales(spark, data_dir).select("row_id", "ventas")),
        running.row_position("source_position", _SOURCE_ORDER),
        running.row_position("sorted_position", [descending("ventas"), *_SOURCE_ORDER]),
    )


SORT_BY_SQL = f"""
SELECT row_id, ventas, row_number() OVER (ORDER BY row_id) - 1 AS source_position,
       row_number() OVER (ORDER BY ventas DESC NULLS LAST, row_id) - 1 AS sorted_position
FROM {sql.SALES}
"""


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row index to the interviews, ordered by interview time with nulls last."""
    interviews = load_table(spark, data_dir, "census_people").select(
        "row_id", "interviewed_at"
    )
    return running.with_row_index(interviews, ["interviewed_at", "row_id"])


WITH_ROW_INDEX_SQL = """
SELECT row_id, interviewed_at, row_number() OVER (ORDER BY interviewed_at NULLS LAST, row_id) - 1 AS row_position
FROM census_people
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales totals in source order, overall and per store."""
    totals = running.with_running_sums(
        _load_sales(spark, data_dir),
        running.cumulative_sum("running_total", "ventas", _SOURCE_ORDER),
        running.cumulative_sum(
            "store_running_total", "ventas", _SOURCE_ORDER, by=["tienda"]
        ),
    )
    return totals.select("row_id", "tienda", "running_total", "store_running_total")


RUNNING_SUM_SQL = f"""
SELECT row_id, tienda, if(amount IS NULL, NULL, sum(amount) OVER (ORDER BY row_id)) AS running_total,
       if(amount IS NULL OR tienda IS NULL, NULL,
          sum(amount) OVER (PARTITION BY tienda ORDER BY row_id)) AS store_running_total
FROM (SELECT *, {sql.finite('ventas')} AS amount FROM store_sales)
"""


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales records."""
    return ordering.head(_load_sales(spark, data_dir), _SOURCE_ORDER)


HEAD_SQL = f"SELECT * FROM {sql.SALES} ORDER BY row_id LIMIT 5"


def tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five sales records."""
    return ordering.tail(_load_sales(spark, data_dir), _SOURCE_ORDER)


TAIL_SQL = f"SELECT * FROM {sql.SALES} ORDER BY row_id DESC LIMIT 5"


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month and amount for four slices: head, tail, positions 1-3 and 1,000 rows starting at the midpoint."""
    sales = _load_sales(spark, data_dir).select("row_id", "mes", "ventas")
    n_rows = sales.count()
    bounds = {
        "head": (0, 5),
        "tail": (-2, None),
        "near": (1, 4),
        "deep": (n_rows // 2, n_rows // 2 + 1000),
    }
    return ordering.named_slices(sales, _SOURCE_ORDER, bounds, n_rows)


SLICE_ROWS_SQL = f"""
SELECT slice_name, p AS row_position, row_id, mes, ventas
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS p, count(*) OVER () AS n FROM {sql.SALES}),
     unnest(['head', 'tail', 'near', 'deep']) s(slice_name)
WHERE CASE slice_name WHEN 'head' THEN p < 5 WHEN 'tail' THEN p >= n - 2 WHEN 'near' THEN p BETWEEN 1 AND 3
                      ELSE p BETWEEN n // 2 AND n // 2 + 999 END
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sales records by amount."""
    top_sales = ordering.top_k(
        _load_sales(spark, data_dir), "ventas", 10, tie_break=_SOURCE_ORDER
    )
    return top_sales.select("place", "row_id", "tienda", "mes", "ventas")


TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY ventas DESC, row_id)::INT AS place, row_id, tienda, mes, ventas
FROM store_sales WHERE NOT isnan(ventas) QUALIFY place <= 10
"""


def arg_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the highest amount for each store, breaking ties by lowest `row_id`."""
    top_per_store = ordering.arg_best(
        _load_sales(spark, data_dir), "ventas", tie_break=_SOURCE_ORDER, by=["tienda"]
    )
    return top_per_store.select("tienda", "row_id", "mes", "categoria", "ventas")


ARG_BEST_SQL = """
SELECT tienda, row_id, mes, categoria, ventas FROM store_sales WHERE tienda IS NOT NULL AND NOT isnan(ventas)
QUALIFY row_number() OVER (PARTITION BY tienda ORDER BY ventas DESC, row_id) = 1
"""


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 3,000 people for scatter plots."""
    return scatter_sample(load_table(spark, data_dir, "census_people"))
