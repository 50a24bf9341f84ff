"""Tests for physical plan properties that affect query scalability."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from cohortlens.operators import joins, selection
from cohortlens.queries import (
    containers,
    fairness,
    inspection,
    ordering,
    scalars,
    segments,
    selecting,
    statistics,
)
from tests.comparing import assert_same_rows


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def find_shuffles(df: DataFrame) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (.*)", get_query_plan(df))


@pytest.mark.parametrize(
    "query, pushed",
    [
        (selecting.filter_compare, "GreaterThanOrEqual(ventas,120.0)"),
        (selecting.filter_compound, "EqualTo(mes,2025-02)"),
        (selecting.filter_expr, "LessThan(ventas,30.0)"),
        (selecting.set_operations, "EqualTo(mes,2025-01)"),
        (segments.restrict_by_labels, "EqualTo(agency_segment,-1)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, query, pushed):
    assert pushed in " ".join(
        re.findall(
            "PushedFilters: .*", get_query_plan(query(spark, small_dir), "formatted")
        )
    )


@pytest.mark.parametrize(
    "condition, kept",
    [
        ("v > 0", [1]),
        ("NOT (v > 5) OR id = 2", [1, 2]),
        ("v IS NULL", [2, 3]),
        ("coalesce(v, 0) = 0", [2, 3]),
    ],
)
def test_predicate_pushdown_preserves_nan_semantics(spark, condition, kept):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 1D), (2, double('NaN')), (3, NULL) AS t(id, v)"
    )
    assert_same_rows(
        selection.filter_expr(df, condition, ["id"]), [(row_id,) for row_id in kept]
    )


def test_unused_columns_are_pruned(spark, small_dir):
    plan = get_query_plan(
        containers.gradebook_course_summary(spark, small_dir), "formatted"
    )
    assert "ReadSchema: struct<student_id:bigint,student:struct<nombre:string>>" in plan
    assert "struct<age:bigint,hours_per_week:bigint>" in get_query_plan(
        statistics.histogram(spark, small_dir), "formatted"
    )


@pytest.mark.parametrize(
    "query",
    [
        inspection.null_mask,
        statistics.minmax_normalize,
        scalars.arithmetic,
        scalars.string_case_and_tests,
        scalars.string_split,
        containers.array_edit,
        containers.map_edit,
        segments.pca_project,
    ],
)
def test_row_wise_queries_avoid_python_udfs_and_shuffles(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        fairness.complete_case_income_rates,
        inspection.missing_report,
        inspection.table_info,
        inspection.value_counts,
    ],
)
def test_multi_column_reports_scan_once(spark, small_dir, query):
    assert get_query_plan(query(spark, small_dir)).count("FileScan") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(ordering.arg_best(spark, small_dir)),
    )
    assert "TakeOrderedAndProject" in get_query_plan(ordering.top_k(spark, small_dir))


def test_running_sum_partitions_by_range_instead_of_store(spark, small_dir):
    totals = ordering.running_sum(spark, small_dir)
    amount_windows = re.findall(r"Window \[sum\(_w0.*", get_query_plan(totals))
    assert len(amount_windows) == 2 and all(
        "_range" in window for window in amount_windows
    )


@pytest.mark.parametrize(
    "query", [ordering.running_sum, ordering.sort_by, ordering.slice_rows]
)
def test_ordered_queries_scan_source_at_most_four_times(
    spark, small_dir, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        return lambda df: plans.append(get_query_plan(df)) or action(df)

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    query(spark, small_dir).collect()
    assert "".join(plans).count("FileScan") <= 4


def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, small_dir, monkeypatch
):
    assert not find_shuffles(statistics.share_within_group(spark, small_dir))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    shuffles = find_shuffles(statistics.share_within_group(spark, small_dir))
    assert shuffles and all("_salt" in shuffle for shuffle in shuffles)
