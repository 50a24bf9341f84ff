"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from cohortlens import queries
from cohortlens.operators import groups, joins, ordering, ranges, running
from tests.comparing import assert_same_rows, run_sql


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, statement in vars(module).items():
            # EXACT_* statements return partial results or the exact values a query bounds; they are tested elsewhere.
            if name.endswith("_SQL") and not name.startswith("EXACT_"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query, statement", list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


SIZE_DEPENDENT_QUERIES = """census_income_gap_report crosstab_counts describe_columns distinct_values district_income_gaps
    gradebook_course_summary impute_by_district iqr_outliers_by_district pivot_mean quantiles running_sum
    segment_composition share_within_group slice_rows sort_by with_row_index""".split()


@pytest.mark.parametrize(
    "query, statement",
    [case for case in discover_sql_queries() if case.id in SIZE_DEPENDENT_QUERIES],
)
def test_large_table_plan_matches_reference_sql(
    spark, monkeypatch, awkward_dir, query, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(groups, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(ordering, "SHALLOW_ROWS", 0)
    monkeypatch.setattr(running, "PLAIN_WINDOW_ROWS", 0)
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(ranges, "shuffle_width", lambda spark: 32)
    assert_same_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))
