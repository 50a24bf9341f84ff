"""Gradebook reports. The input has one entry per student and course, with the marks stored as an array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import arrays
from cohortlens.functions.missing import finite, is_finite
from cohortlens.functions.predicates import null_as_false
from cohortlens.operators.joins import salted_join
from cohortlens.runtime import materialize

# On a 0-5 scale: the mark awarded for attendance, the minimum passing mark, and the high-score threshold (exclusive).
ATTENDANCE_MARK = 4.8
PASS_MARK = 3.0
HIGH_MARK = 4.0


def close_gradebooks(
    gradebooks: DataFrame, attendance_mark: float = ATTENDANCE_MARK
) -> DataFrame:
    """Keep each entry's finite marks, append the attendance mark unless `attended` is false, and add summary stats."""
    marks = F.coalesce(F.filter("scores", is_finite), F.array())
    final_scores = F.when(null_as_false(~F.col("attended")), marks).otherwise(
        arrays.extend(marks, [attendance_mark])
    )
    finalized = gradebooks.select(
        "entry_id", "course_id", "student_id", final_scores.alias("final_scores")
    )
    scores = F.col("final_scores")
    return finalized.withColumns(
        {
            "n_marks": F.array_size(scores),
            "mean_mark": arrays.mean(scores),
            "max_mark": F.array_max(scores),
        }
    )


def course_summary(
    gradebooks: DataFrame,
    students: DataFrame,
    pass_mark: float = PASS_MARK,
    cap: float = HIGH_MARK,
) -> DataFrame:
    """Return each course's mean first mark, mean of third marks <= `cap`, and first student to fail the second."""
    first, second, third = (
        finite(arrays.element(F.col("scores"), position)) for position in range(3)
    )
    failed_entry_id = F.when(second < pass_mark, F.col("entry_id"))
    courses = (
        gradebooks.filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.avg(first).alias("mean_first"),
            F.avg(F.when(third <= cap, third)).alias("mean_third_capped"),
            F.min(failed_entry_id).alias("first_failed_entry_id"),
            F.min_by("student_id", failed_entry_id).alias("student_id"),
        )
    )
    names = students.select(
        "student_id", F.col("student.nombre").alias("first_failed_name")
    )
    # The join key is skewed: every course with no failures has a null `student_id`.
    return salted_join(
        materialize(courses), names, ["student_id"], ["course_id"], how="left"
    ).drop("student_id")
