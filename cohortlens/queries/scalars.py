"""Queries that apply scalar numeric and string functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import numbers, text
from cohortlens.functions.missing import finite
from cohortlens.functions.predicates import first_match
from cohortlens.operators import cleaning, selection
from cohortlens.queries import sql_parts as sql
from cohortlens.sources.tables import load_table

_AGE_AND_HOURS = "(SELECT row_id, age::HUGEINT AS a, hours_per_week::HUGEINT AS b FROM census_people)"


def _load_age_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "census_people").select(
        "row_id", "age", "hours_per_week"
    )


def predicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age with weekly hours, run membership and null checks on hours, and derive three CASE WHEN labels."""
    age, hours = F.col("age"), F.col("hours_per_week")
    labels = {
        "relation": first_match(
            [(age < hours, "less"), (age > hours, "greater"), (age == hours, "equal")],
            "unknown",
        ),
        "band": first_match(
            [((hours > 5) & (hours < 8), "middle"), (hours >= 8, "high")], "low"
        ),
        "divisibility": first_match(
            [(age % 2 == 0, "even"), (age % 3 == 0, "by_three")], "other"
        ),
    }
    flags = selection.predicate_columns(
        _load_age_and_hours(spark, data_dir), "age", "hours_per_week", [20, 40, 60]
    )
    return flags.withColumns(labels).drop("age", "hours_per_week")


PREDICATE_COLUMNS_SQL = f"""
SELECT row_id, (a = b) IS TRUE AS is_eq, NOT is_eq AS is_ne, (a < b) IS TRUE AS is_lt, (a <= b) IS TRUE AS is_le,
       (a > b) IS TRUE AS is_gt, (a >= b) IS TRUE AS is_ge, (b IN (20, 40, 60)) IS TRUE AS is_member,
       NOT is_member AS not_member, b IS NULL AS b_is_null,
       CASE WHEN a < b THEN 'less' WHEN a > b THEN 'greater' WHEN a = b THEN 'equal' ELSE 'unknown' END AS relation,
       CASE WHEN b > 5 AND b < 8 THEN 'middle' WHEN b >= 8 THEN 'high' ELSE 'low' END AS band,
       CASE WHEN a % 2 = 0 THEN 'even' WHEN a % 3 = 0 THEN 'by_three' ELSE 'other' END AS divisibility
FROM {_AGE_AND_HOURS}
"""


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply basic arithmetic to age and weekly hours, returning null on overflow or division by zero."""
    results = selection.arithmetic(
        _load_age_and_hours(spark, data_dir), "age", "hours_per_week", exponent=3
    )
    return results.selectExpr(
        "row_id",
        "total",
        "difference",
        "product",
        "power AS a_cubed",
        "quotient",
        "floor_quotient",
        "remainder",
    )


ARITHMETIC_SQL = f"""
SELECT row_id, try_cast(a + b AS BIGINT) AS total, try_cast(a - b AS BIGINT) AS difference,
       try_cast(a * b AS BIGINT) AS product, try_cast(try_cast(a * a AS BIGINT) * a AS BIGINT) AS a_cubed,
       a / divisor AS quotient, try_cast((a - rest) // divisor AS BIGINT) AS floor_quotient, rest::BIGINT AS remainder
FROM (SELECT *, nullif(b, 0) AS divisor, (a % divisor + divisor) % divisor AS rest FROM {_AGE_AND_HOURS})
"""


def round_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round sales amounts half to even at one and zero decimal places, and truncate them to integers."""
    amount = finite(F.col("ventas"))
    return load_table(spark, data_dir, "store_sales").select(
        "row_id",
        numbers.round_half_even(amount, 1).alias("ventas_tenths"),
        numbers.round_half_even(amount).alias("ventas_whole"),
        numbers.truncate(amount).alias("ventas_truncated"),
    )


ROUND_COLUMNS_SQL = f"""
SELECT row_id, round_even(amount * 10, 0) / 10 AS ventas_tenths, round_even(amount, 0) AS ventas_whole,
       try_cast(trunc(amount) AS BIGINT) AS ventas_truncated
FROM (SELECT row_id, {sql.finite('ventas')} AS amount FROM store_sales)
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw card numbers to bigint and back to string, and ages to double. Invalid values become null."""
    students = load_table(spark, data_dir, "students")
    raw_df = students.selectExpr(
        "student_id", "card_no AS card_number", "student.edad AS edad_float"
    )
    typed_df = cleaning.cast_columns(
        raw_df, {"card_number": "bigint", "edad_float": "double"}
    )
    return typed_df.selectExpr(
        "student_id", "card_number", "string(card_number) AS card_text", "edad_float"
    )


CAST_COLUMNS_SQL = f"""
SELECT student_id, if(regexp_full_match(card, '[+-]?[0-9]+'), try_cast(card AS BIGINT), NULL) AS card_number,
       card_number::VARCHAR AS card_text, student.edad::DOUBLE AS edad_float
FROM (SELECT *, {sql.strip_whitespace('card_no')} AS card FROM students)
"""


def string_case_and_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert surnames to upper, lower and swapped case; check for lowercase, a prefix and a numeric card number."""
    surname = F.col("apellido")
    return load_table(spark, data_dir, "students").select(
        "student_id",
        F.upper(surname).alias("upper_text"),
        F.lower(surname).alias("lower_text"),
        text.swap_case(surname).alias("swapped_text"),
        text.is_lower(surname).alias("is_lower"),
        surname.startswith("a").alias("starts_with_a"),
        text.is_numeric(F.col("card_no")).alias("card_is_numeric"),
    )


def string_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build strings from student fields using concatenation, repetition, templating, joining and zero-padding."""
    fields = {
        name: F.col("student")[name].cast("string")
        for name in ("nombre", "edad", "programa")
    }
    return load_table(spark, data_dir, "students").select(
        "student_id",
        F.concat(fields["nombre"], F.lit(" "), "apellido").alias("full_name"),
        F.repeat(fields["nombre"], 3).alias("name_thrice"),
        text.fill_template(
            "Mi nombre es {nombre}, tengo {edad} años y soy {programa}", **fields
        ).alias("sentence"),
        F.concat_ws(" ", *fields.values()).alias("joined"),
        text.zero_pad(F.col("card_no"), 10).alias("padded_card"),
    )


STRING_BUILD_SQL = """
SELECT student_id, nombre || ' ' || apellido AS full_name, repeat(nombre, 3) AS name_thrice,
       'Mi nombre es ' || nombre || ', tengo ' || edad || ' años y soy ' || programa AS sentence,
       concat_ws(' ', nombre, edad, programa) AS joined,
       sign || repeat('0', 10 - length(card_no)) || card_no[length(sign) + 1:] AS padded_card
FROM (SELECT *, student.*, regexp_extract(card_no, '^[+-]?') AS sign FROM students)
"""


def string_search(
    spark: SparkSession, data_dir: str, word: str = "banano"
) -> DataFrame:
    """Return each essay's length, case-sensitive and case-insensitive counts of `word`, and first match position."""
    body = F.col("body")
    return load_table(spark, data_dir, "essays").select(
        "essay_id",
        F.length(body).alias("n_chars"),
        text.count_occurrences(body, word).alias("n_exact"),
        text.count_occurrences(body, word, ignore_ascii_case=True).alias("n_any_case"),
        text.position_of(body, word).alias("first_position"),
    )


STRING_SEARCH_SQL = """
SELECT essay_id, length(body)::INT AS n_chars, len(regexp_extract_all(body, 'banano'))::INT AS n_exact,
       len(regexp_extract_all(body, '[bB][aA][nN][aA][nN][oO]'))::INT AS n_any_case,
       (nullif(strpos(body, 'banano'), 0) - 1)::INT AS first_position
FROM essays
"""


def string_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three variants of each essay: "a" replaced by "i", "h" removed, and the substring before the first "h"."""
    body = F.col("body")
    return load_table(spark, data_dir, "essays").select(
        "essay_id",
        text.replace_literal(body, "a", "i").alias("replaced"),
        text.replace_literal(body, "h").alias("without_h"),
        text.substring_before(body, "h").alias("before_h"),
    )


STRING_EDIT_SQL = """
SELECT essay_id, replace(body, 'a', 'i') AS replaced, replace(body, 'h', '') AS without_h,
       string_split(body, 'h')[1] AS before_h
FROM essays
"""


def string_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each essay into one row per word, with the word's position and characters."""
    essays = load_table(spark, data_dir, "essays")
    words = selection.enumerate_elements(
        essays, text.words(F.col("body")), "word_position", "word"
    )
    return words.select(
        "essay_id",
        "word_position",
        "word",
        text.characters(F.col("word")).alias("word_chars"),
    )


STRING_SPLIT_SQL = f"""
SELECT *, regexp_extract_all(word, '.') AS word_chars
FROM (SELECT essay_id, (generate_subscripts(words, 1) - 1)::INT AS word_position, unnest(words) AS word
      FROM (SELECT essay_id, regexp_extract_all(body, '[^{text.WHITE_SPACE}]+') AS words FROM essays))
"""
