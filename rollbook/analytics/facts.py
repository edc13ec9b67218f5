"""Fact tables of attendance records and valid assessment results for analyses and models.

Rows of deleted students are excluded. Jobs that aggregate per student apply
:func:`filter_known_students` afterwards, once the hot key (the student id shared by walk-in guests)
has been reduced to a few rows. Other jobs start from :func:`get_known_student_attendance` or
:func:`get_known_student_results`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.scores import is_finite, percent
from rollbook.operators.joins import (
    repartition_for_tasks,
    lookup_join,
    filter_valid_references,
    salted_join,
    estimate_task_count,
)
from rollbook.sources.tables import Tables


def get_attendance_records(tables: Tables) -> DataFrame:
    """Join attendance to existing sessions. ``subject_id`` and ``duration`` come from attendance."""
    return salted_join(
        tables["session_students"], _session_details(tables), "session_id"
    )


def get_scored_results(tables: Tables) -> DataFrame:
    """Return results with an existing session and a finite ``percent``, plus assessment details."""
    assessments_df = tables["assessments"].filter(
        is_finite("max_score") & (F.col("max_score") > 0)
    )
    session_results_df = salted_join(
        tables["assessments_students"], _session_details(tables), "session_id"
    )
    results_df = lookup_join(
        session_results_df,
        "assessment_id",
        assessments_df,
        "max_score",
        "pre",
        "post",
        how="inner",
    )
    return results_df.filter(is_finite("score")).withColumn("percent", percent())


def get_known_student_attendance(tables: Tables) -> DataFrame:
    """Return the attendance records of existing students."""
    attendance_df = get_attendance_records(tables)
    return filter_valid_references(
        attendance_df, "student_id", tables["students"], tables["session_students"]
    )


def get_known_student_results(tables: Tables) -> DataFrame:
    """Return the scored results of existing students, with their ``grade_level``."""
    return with_grade_level(
        get_scored_results(tables), tables, tables["assessments_students"]
    )


def filter_known_students(df: DataFrame, tables: Tables) -> DataFrame:
    return filter_valid_references(df, "student_id", tables["students"])


def with_grade_level(
    df: DataFrame, tables: Tables, origin: DataFrame | None = None
) -> DataFrame:
    """Add each student's ``grade_level``, dropping rows with no matching student."""
    students_df = tables["students"]
    return lookup_join(
        df, "student_id", students_df, "grade_level", how="inner", origin=origin
    )


def repartition_by_attendance_size(
    df: DataFrame, tables: Tables, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` for a step that processes about as many rows as the attendance table."""
    return repartition_for_tasks(
        df, estimate_task_count(tables["session_students"], "session_id"), *keys
    )


def _session_details(tables: Tables) -> DataFrame:
    return tables["sessions"].select(
        F.col("id").alias("session_id"),
        "tutor_id",
        "location_id",
        "program_id",
        "semester_id",
        "session_date",
        "substitute",
    )
