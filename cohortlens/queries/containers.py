"""Queries on array, map and struct columns, and the gradebook reports built on them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import arrays, maps
from cohortlens.functions.missing import finite, nan_to_null
from cohortlens.operators.gradebooks import PASS_MARK, course_summary
from cohortlens.operators.selection import enumerate_elements
from cohortlens.plans import gradebooks
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import new_run_dir
from cohortlens.sources.tables import load_table, table_path

_MARKS = f"(SELECT entry_id, student_id, [{sql.not_nan('x')} FOR x IN scores] AS marks FROM gradebooks)"


def _marks(
    spark: SparkSession, data_dir: str, usable: Callable[[Column], Column] = nan_to_null
) -> DataFrame:
    return load_table(spark, data_dir, "gradebooks").withColumn(
        "marks", F.transform("scores", usable)
    )


def _names_and_codes(codes: Column) -> list[Column]:
    entries = maps.sorted_entries(codes)
    return [entries["key"].alias("user_names"), entries["value"].alias("code_values")]


def gradebook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gradebook entry's final marks, including the attendance mark, with their mean and maximum."""
    output = new_run_dir(spark, "gradebooks")
    return gradebooks.gradebook_report(
        spark, table_path(data_dir, "gradebooks"), output
    )["closed"]


GRADEBOOK_REPORT_SQL = """
SELECT entry_id, course_id, student_id,
       list_concat([x FOR x IN scores IF isfinite(x)], if(attended IS FALSE, [], [4.8::DOUBLE])) AS final_scores,
       len(final_scores)::INT AS n_marks, list_avg(final_scores) AS mean_mark, list_max(final_scores) AS max_mark
FROM gradebooks
"""


def gradebook_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gradebooks by course.

    Returns the mean first mark, the first student with a failing second mark, and the mean third mark excluding
    high scores.
    """
    return course_summary(
        load_table(spark, data_dir, "gradebooks"),
        load_table(spark, data_dir, "students"),
    )


GRADEBOOK_COURSE_SUMMARY_SQL = """
SELECT courses.*, student.nombre AS first_failed_name
FROM (SELECT course_id, count(*) AS n_entries, avg(scores[1]) FILTER (isfinite(scores[1])) AS mean_first,
             avg(scores[3]) FILTER (isfinite(scores[3]) AND scores[3] <= 4) AS mean_third_capped,
             min(entry_id) FILTER (isfinite(scores[2]) AND scores[2] < 3) AS first_failed_entry_id
      FROM gradebooks WHERE course_id IS NOT NULL GROUP BY course_id) courses
LEFT JOIN gradebooks ON entry_id = first_failed_entry_id LEFT JOIN students USING (student_id)
"""


def array_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each marks array from both ends and take forward, strided and reversed slices."""
    marks = F.col("marks")
    return _marks(spark, data_dir).select(
        "entry_id",
        arrays.element(marks, 0).alias("first_mark"),
        arrays.element(marks, 4).alias("fifth_mark"),
        arrays.element(marks, -1).alias("last_mark"),
        arrays.take_slice(marks, 1, 5).alias("middle_marks"),
        arrays.take_slice(marks, step=2).alias("even_marks"),
        arrays.take_slice(marks, step=-1).alias("backward_marks"),
    )


ARRAY_ACCESS_SQL = f"""
SELECT entry_id, marks[1] AS first_mark, marks[5] AS fifth_mark, marks[-1] AS last_mark, marks[2:5] AS middle_marks,
       [x FOR x, i IN marks IF i % 2 = 1] AS even_marks, list_reverse(marks) AS backward_marks
FROM {_MARKS}
"""


def array_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply set, append, remove, extend and repeat operations to each marks array, and square its passing marks."""
    marks = F.col("marks")
    return _marks(spark, data_dir).select(
        "entry_id",
        arrays.set_element(marks, 2, 5.0).alias("with_third_set"),
        F.array_append(marks, 2.0).alias("appended"),
        arrays.remove_first(marks, 5.0).alias("without_first_five"),
        arrays.extend(marks, [5.0, 6.0, 7.0]).alias("extended"),
        arrays.repeat(marks, 3).alias("tripled"),
        arrays.filter_and_transform(
            marks, lambda mark: mark >= PASS_MARK, lambda mark: mark * mark
        ).alias("passed_squares"),
    )


ARRAY_EDIT_SQL = f"""
SELECT entry_id, [if(i = 3, 5, x) FOR x, i IN marks] AS with_third_set, marks || [2] AS appended,
       [x FOR x, i IN marks IF i IS DISTINCT FROM list_position(marks, 5)] AS without_first_five,
       marks || [5, 6, 7] AS extended, marks || marks || marks AS tripled,
       [x * x FOR x IN marks IF x >= 3] AS passed_squares
FROM {_MARKS}
"""


def array_order_and_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each marks array in both directions and return its min, max, sum, mean and the indices of its max and 3.0."""
    marks = F.col("marks")
    return _marks(spark, data_dir, usable=finite).select(
        "entry_id",
        arrays.sort(marks).alias("sorted_up"),
        arrays.sort(marks, descending=True).alias("sorted_down"),
        F.array_min(marks).alias("min_mark"),
        F.array_max(marks).alias("max_mark"),
        arrays.total(marks).alias("sum_mark"),
        arrays.mean(marks).alias("mean_mark"),
        arrays.index_of(marks, F.array_max(marks)).alias("max_position"),
        arrays.index_of(marks, 3.0).alias("three_position"),
    )


ARRAY_ORDER_AND_STATS_SQL = f"""
SELECT entry_id, list_sort(marks, 'ASC', 'NULLS LAST') AS sorted_up,
       list_sort(marks, 'DESC', 'NULLS LAST') AS sorted_down, list_min(marks) AS min_mark, list_max(marks) AS max_mark,
       list_sum(marks || [0]) AS sum_mark, list_avg(marks) AS mean_mark,
       if(max_mark IS NULL, NULL, list_position(marks, max_mark) - 1) AS max_position,
       list_position(marks, 3) - 1 AS three_position
FROM (SELECT entry_id, [{sql.finite('x')} FOR x IN scores] AS marks FROM gradebooks)
"""


def array_enumerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each marks array into one row per mark, with its index."""
    exploded = enumerate_elements(
        load_table(spark, data_dir, "gradebooks"),
        F.col("scores"),
        "mark_position",
        "mark",
    )
    return exploded.select(
        "entry_id",
        "mark_position",
        "student_id",
        nan_to_null(F.col("mark")).alias("mark"),
    )


ARRAY_ENUMERATE_SQL = f"""
SELECT entry_id, (generate_subscripts(marks, 1) - 1)::INT AS mark_position, student_id, unnest(marks) AS mark
FROM {_MARKS}
"""


def map_access(
    spark: SparkSession, data_dir: str, user_name: str = "kavo"
) -> DataFrame:
    """Return whether each `codes` map contains `user_name`, that key's value, and all keys and values sorted by key."""
    codes = F.col("codes")
    return load_table(spark, data_dir, "code_books").select(
        "book_id",
        F.map_contains_key(codes, user_name).alias("has_name"),
        maps.get_value(codes, user_name).alias("found_code"),
        *_names_and_codes(codes),
    )


MAP_ACCESS_SQL = """
SELECT book_id, map_contains(codes, 'kavo') AS has_name, codes['kavo'] AS found_code,
       list_sort(map_keys(codes)) AS user_names, [codes[name] FOR name IN list_sort(map_keys(codes))] AS code_values
FROM code_books
"""


def map_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one key, delete another and pop a third in each `codes` map, returning the entries and the popped value."""
    codes = F.col("codes")
    updated_codes = maps.remove_keys(
        maps.put(codes, {"belu": "ZZ-0000"}), ["dofi", "kavo"]
    )
    code_books = load_table(spark, data_dir, "code_books")
    return code_books.select(
        "book_id",
        maps.get_value(codes, "kavo").alias("popped_code"),
        *_names_and_codes(updated_codes),
    )


MAP_EDIT_SQL = """
SELECT book_id, codes['kavo'] AS popped_code, user_names,
       [if(name = 'belu', 'ZZ-0000', codes[name]) FOR name IN user_names] AS code_values
FROM (SELECT *, list_sort([k FOR k IN map_keys(codes) IF k NOT IN ('belu', 'dofi', 'kavo')] || ['belu']) AS user_names
      FROM code_books)
"""


def struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each student struct and add a copy of it with the age incremented by one."""
    updated_student = maps.update_fields(
        F.col("student"), {"edad": F.try_add("student.edad", F.lit(1))}
    )
    return load_table(spark, data_dir, "students").select(
        "student_id", "student.*", updated_student.alias("updated_student")
    )


STRUCT_FIELDS_SQL = """
SELECT student_id, student.*,
       if(student IS NULL, NULL, {'nombre': student.nombre, 'edad': try_cast(student.edad::HUGEINT + 1 AS BIGINT),
                                  'programa': student.programa}) AS updated_student
FROM students
"""
