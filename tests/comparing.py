"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, with a float tolerance of 1e-9. Rows are dictionaries or tuples."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        *(
            sorted(map(_normalize_value, rows), key=_order)
            for rows in (actual, expected)
        )
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, (list, tuple))
        else value
    )


def _order(row: list) -> tuple:
    """Return a sort key with exact values first, so that floating-point error rarely affects the order."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
