"""Compare query results on small synthetic tables with hand-computed values."""

import math

import pytest

from cohortlens.queries import containers, fairness, inspection, segments, statistics
from tests.awkward_tables import write_tables
from tests.comparing import assert_same_rows


def make_person(row_id, district, age, occupation, sex, gain, hours, income):
    values = [
        age,
        " State",
        1,
        " School",
        " Single",
        occupation,
        " Own",
        " White",
        sex,
        gain,
        hours,
        " Peru",
        income,
    ]
    return row_id, district, None, *values


TABLES = {
    "census_people": [
        make_person(1, 7, 20, " Cook", " Female", 0, 10, " <=50K"),
        make_person(2, 7, 20, " ?", " Female", 100, 10, " >50K "),
        make_person(3, 7, 50, " Cook", " Male", 0, 40, " >50K"),
        make_person(4, 8, 35, " Pilot", " Male", None, 25, " >50K"),
    ],
    "store_sales": [
        (1, "A", "2025-01", 10.0, 1.0, "Hogar"),
        (2, "A", "2025-02", -30.0, math.nan, "Hogar"),
        (3, "B", "2025-02", None, 4.0, "Hogar"),
        (4, None, "2025-02", 20.0, 2.0, "Bazar"),
    ],
    "students": [(1, ("Ana", 19, "Art"), "Gil", "1"), (2, None, "Paz", "2")],
    "gradebooks": [
        (1, 5, 2, False, [5.0, 3.0, 4.5]),
        (2, 5, 1, None, [math.nan, 2.0, 4.0]),
        (3, None, 1, True, None),
    ],
    "code_books": [
        (1, {"kavo": "k", "dofi": "d", "Zed": None}),
        (2, {"belu": "b"}),
        (3, None),
    ],
    "shoppers": [(number, math.nan, *[1.0] * 5, "F", None) for number in range(1, 6)],
    "shopper_labels": [
        (1, 0, None, 0),
        (2, -1, 0, 0),
        (3, 1, -1, 0),
        (4, None, 0, 0),
        (9, 0, 0, 0),
    ],
}

EXPECTED_RESULTS = {
    fairness.cleaning_loss_by_group: [
        (sex, " White", " Peru", 2, 1, 0.5, 1.0) for sex in (" Female", " Male")
    ],
    fairness.missing_strategy_comparison: [
        ("drop", " Cook", 2, 1.0, 0.5),
        ("flag", " Cook", 2, 0.5, 0.5),
        ("flag", " ?", 1, 0.25, 1.0),
        ("flag", " Pilot", 1, 0.25, 1.0),
        ("impute", " Cook", 3, 0.75, 2 / 3),
        ("impute", " Pilot", 1, 0.25, 1.0),
    ],
    fairness.district_income_gaps: [
        (7, 3, 2 / 3, 0.5, 1.0, 0.5, 2),
        (8, 1, 1.0, None, 1.0, None, 1),
    ],
    fairness.age_hours_income_map: [
        (" Female", 0, 0, 20.0, 10.0, 2, 1.0, 0.5, 50.0),
        (" Male", 15, 15, 35.0, 25.0, 1, 0.5, 1.0, 0.0),
        (" Male", 29, 29, 49.0, 39.0, 1, 0.5, 1.0, 0.0),
    ],
    statistics.group_means: [("A", "Hogar", -10.0, 1.0), ("B", "Hogar", None, 4.0)],
    statistics.column_extrema: [
        ("ventas", -30.0, 20.0, 30.0),
        ("unidades", 1.0, 4.0, 4.0),
    ],
    containers.gradebook_report: [
        (1, 5, 2, [5.0, 3.0, 4.5], 3, 12.5 / 3, 5.0),
        (2, 5, 1, [2.0, 4.0, 4.8], 3, 3.6, 4.8),
        (3, None, 1, [4.8], 1, 4.8, 4.8),
    ],
    containers.gradebook_course_summary: [(5, 2, 5.0, 4.0, 2, "Ana")],
    containers.array_edit: [
        (
            1,
            [5, 3, 5],
            [5, 3, 4.5, 2],
            [3, 4.5],
            [5, 3, 4.5, 5, 6, 7],
            [5, 3, 4.5] * 3,
            [25, 9, 20.25],
        ),
        (
            2,
            [None, 2, 5],
            [None, 2, 4, 2],
            [None, 2, 4],
            [None, 2, 4, 5, 6, 7],
            [None, 2, 4] * 3,
            [16],
        ),
        (3, *[None] * 6),
    ],
    containers.map_edit: [
        (1, "k", ["Zed", "belu"], [None, "ZZ-0000"]),
        (2, None, ["belu"], ["ZZ-0000"]),
        (3, None, None, None),
    ],
    containers.struct_fields: [
        (1, "Ana", 19, "Art", ("Ana", 20, "Art")),
        (2, *[None] * 4),
    ],
    segments.restrict_by_labels: [(1, None, *[1.0] * 5, "F", None)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(TABLES, tmp_path_factory.mktemp("by_hand"))


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED_RESULTS[query])


def test_distinct_values(spark, data_dir):
    actual = (
        inspection.distinct_values(spark, data_dir)
        .filter("col_name = 'income'")
        .drop("col_name")
    )
    assert_same_rows(actual, [(1, " <=50K", 1), (2, " >50K ", 2), (3, " >50K", 3)])
