"""Test column expressions against the Python operations whose semantics they follow."""

import itertools
import math
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions import arrays, numbers, text
from cohortlens.functions.predicates import compare, first_match
from cohortlens.operators.cleaning import cast_columns, round_columns
from cohortlens.operators.selection import arithmetic
from cohortlens.queries.scalars import string_case_and_tests
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows

EXTREME_INTEGERS = [-(2**63), -(2**62) - 1, -9, -1, 0, 1, 2, 31, 2**21, 2**63 - 1]


def evaluate_expressions(spark, values, data_type, *expressions):
    """Evaluate each expression on a column `v` holding `values` and return one list of results per value."""
    df = from_records(spark, {"v": values}, f"v {data_type}")
    return [
        list(row)
        for row in df.select(
            [build_expr(F.col("v")) for build_expr in expressions]
        ).collect()
    ]


def test_integer_arithmetic_is_exact_or_null(spark):
    def null_on_overflow(value):
        return value if -(2**63) <= value < 2**63 else None

    pairs = list(itertools.product(EXTREME_INTEGERS, repeat=2))
    expected = [
        (
            a,
            b,
            *map(null_on_overflow, (a + b, a - b, a * b, a**3)),
            *((a / b, null_on_overflow(a // b), a % b) if b else [None] * 3),
        )
        for a, b in pairs
    ]
    assert_same_rows(
        arithmetic(
            from_records(spark, pairs, "a bigint, b bigint"), "a", "b", exponent=3
        ),
        expected,
    )


def test_float_floor_division_matches_divmod(spark):
    pairs = list(itertools.product([7.5, -7.5, 1.0, 0.0], [2.0, -2.0, 0.1]))
    actual = arithmetic(
        from_records(spark, pairs, "a double, b double"), "a", "b"
    ).select("floor_quotient", "remainder")
    assert_same_rows(actual, [divmod(a, b) for a, b in pairs])


def test_percentages_round_half_to_even(spark):
    pairs = [(part, 2000) for part in range(40)] + [(1, 3), (2, 3), (10**12, 10**12)]
    df = from_records(spark, pairs, "part bigint, whole bigint")
    actual = [
        pct
        for (pct,) in df.select(numbers.rounded_percent(df.part, df.whole)).collect()
    ]
    assert actual == [
        float(round(Fraction(100 * part, whole), 1)) for part, whole in pairs
    ]


def test_rounding_and_casting_columns(spark):
    df = from_records(
        spark,
        [(0.125, 2.0**63, " +07"), (math.inf, -3.9, "3.0")],
        "`a.b` double, c double, d string",
    )
    assert_same_rows(
        round_columns(df, ["a.b"], digits=0, scale=100).select("`a.b`"),
        [(12.0,), (None,)],
    )
    assert_same_rows(
        cast_columns(df, {"c": "bigint", "d": "int"}).select("c", "d"),
        [(None, 7), (-3, None)],
    )
    assert evaluate_expressions(
        spark, [250.0, 350.0], "double", lambda v: numbers.round_half_even(v, -2)
    ) == [[200], [400]]


def test_comparisons_are_never_null(spark):
    predicates = [lambda v, op=op: compare(v, op, 2) for op in ("==", "!=", "<", ">=")]
    assert evaluate_expressions(spark, [2, None], "int", *predicates) == [
        [True, False, False, True],
        [False, True, False, False],
    ]
    assert evaluate_expressions(
        spark,
        [None],
        "int",
        lambda v: first_match([(v > 0, "up"), (v <= 0, "down")], "?"),
    ) == [["?"]]
    with pytest.raises(ValueError, match="comparison"):
        compare(F.col("v"), "=>", 1)


def test_slices_match_python(spark):
    lists = [list(range(n)) for n in range(7)]
    bounds = [None, -9, -2, 0, 1, 4, 9]
    slices = [
        slice(*args) for args in itertools.product(bounds, bounds, [1, 2, -1, -3])
    ]
    slice_exprs = [
        lambda v, s=s: arrays.take_slice(v, s.start, s.stop, s.step) for s in slices
    ]
    expected = [[items[s] for s in slices] for items in lists] + [[None] * len(slices)]
    assert (
        evaluate_expressions(spark, [*lists, None], "array<int>", *slice_exprs)
        == expected
    )


def test_set_element_supports_negative_index(spark):
    actual = evaluate_expressions(
        spark, [[1, 2, 3], [1]], "array<int>", lambda v: arrays.set_element(v, -2, 9)
    )
    assert actual == [[[1, 9, 3]], [[1]]]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aA.ßǅé\U0001f600+-0½ \t\n\xa0", max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_text_functions_match_python(spark, texts):
    pairs = [
        (text.strip, str.strip),
        (text.words, str.split),
        (text.characters, list),
        (text.swap_case, str.swapcase),
        (text.is_lower, str.islower),
        (text.is_numeric, str.isnumeric),
        (lambda v: text.zero_pad(v, 6), lambda s: s.zfill(6)),
        (lambda v: text.count_occurrences(v, "a."), lambda s: s.count("a.")),
        (
            lambda v: text.position_of(v, "+"),
            lambda s: s.index("+") if "+" in s else None,
        ),
        (lambda v: text.substring_before(v, "\n"), lambda s: s.partition("\n")[0]),
    ]
    actual = evaluate_expressions(
        spark, texts, "string", *(spark_fn for spark_fn, _ in pairs)
    )
    assert actual == [[python_fn(value) for _, python_fn in pairs] for value in texts]


def test_fill_template_supports_format_specs_and_literal_percent_signs(spark):
    actual = evaluate_expressions(
        spark,
        [2.5, None],
        "double",
        lambda v: text.fill_template("{v:.2f}% of {{{v}}}", v=v),
    )
    assert actual == [["2.50% of {2.5}"], [None]]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_student_case_conversions_and_string_predicates_match_python(
    spark, request, folder
):
    def compute_expected(surname, card_no):
        surname_fns = [
            str.upper,
            str.lower,
            str.swapcase,
            str.islower,
            lambda name: name.startswith("a"),
        ]
        return *(None if surname is None else f(surname) for f in surname_fns), (
            None if card_no is None else card_no.isnumeric()
        )

    data_dir = request.getfixturevalue(folder)
    students = pd.read_parquet(f"{data_dir}/students.parquet").itertuples()
    expected = [
        (row.student_id, *compute_expected(row.apellido, row.card_no))
        for row in students
    ]
    assert_same_rows(string_case_and_tests(spark, data_dir), expected)
