"""Joined extracts that feed the reports: tutor sessions, attendance and assessment results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, prefilter_referenced_rows
from rollbook.plans.selection import Selection
from rollbook.sources.tables import Tables

NAMES = ("first_name", "last_name")
TIMEFRAME = ("timeframe", "timeframe_start", "timeframe_end")
TEST_DETAILS = ("letter", "cycle", "pre", "mid", "post", "version")


def with_tutor_and_program(sessions: DataFrame, tables: Tables) -> DataFrame:
    """Add tutor and program names. ``program_id`` is set to null if the program was deleted."""
    tutors = prefilter_referenced_rows(tables["tutors"], sessions, "tutor_id")
    enriched = lookup_join(sessions, "tutor_id", tutors, *NAMES, origin=sessions)
    enriched = lookup_join(
        enriched,
        "program_id",
        tables["programs"],
        "program_name",
        F.col("id").alias("found_id"),
    )
    return enriched.withColumns(
        {"session_id": F.col("id"), "program_id": F.col("found_id")}
    )


def select_named_people(people: DataFrame, id_alias: str) -> DataFrame:
    """Select the id (as ``id_alias``) and names of tutors or students, dropping rows with nulls."""
    return people.select(F.col("id").alias(id_alias), *NAMES).dropna()


def tutor_sessions(selection: Selection) -> DataFrame:
    """Return one row per selected session, with tutor and program names where available."""
    return with_tutor_and_program(selection.sessions(), selection.tables).select(
        *selection.by,
        "session_id",
        "tutor_id",
        "session_date",
        "substitute",
        "student_count",
        "start_time",
        "duration",
        "notes",
        *NAMES,
        "program_name",
        "program_id",
    )


def student_sessions(selection: Selection) -> DataFrame:
    """Return one row per selected attendance record of an existing student.

    ``id`` is the student id. ``session_id`` is the id of the attendance record, not of its session,
    because that is the value attendance reports show in this column.
    """
    return selection.attendance().select(
        *selection.by,
        F.col("student_id").alias("id"),
        *NAMES,
        "grade_level",
        F.col("id").alias("session_id"),
        "absent",
        "duration",
        "session_date",
        *TIMEFRAME,
        "subject",
        "program_name",
    )


def extract_student_assessments(selection: Selection) -> DataFrame:
    """Return one row per selected result of an existing student. ``id`` is the student id."""
    assessments = selection.tables["assessments"].withColumnRenamed(
        "title", "assessment_title"
    )
    subjects = selection.tables["subjects"].withColumnRenamed("title", "subject_title")
    df = selection.of_students("assessments_students")
    df = lookup_join(
        df, "assessment_id", assessments, "assessment_title", "max_score", *TEST_DETAILS
    )
    return lookup_join(df, "subject_id", subjects, "subject_title").select(
        *selection.by,
        F.col("student_id").alias("id"),
        *NAMES,
        "session_date",
        "session_id",
        "assessment_title",
        "subject_id",
        "subject_title",
        *TEST_DETAILS,
        "score",
        "max_score",
    )
