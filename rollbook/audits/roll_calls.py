"""Attendance audits: deduplication and reconciliation with head counts and assessment results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.marks import is_absent
from rollbook.operators.joins import join_groups
from rollbook.sources.tables import Source, open_tables

_ATTENDANCE_KEYS = ["session_id", "student_id"]


def headcount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions whose head count, shown in tutor reports, does not match their roll call."""
    tables = open_tables(spark, source)
    attendance_counts = (
        tables["session_students"]
        .groupBy("session_id")
        .agg(F.count("*").alias("listed"), F.count_if(~is_absent()).alias("attended"))
    )
    headcount = F.col("student_count")
    listed_count = F.col("listed")
    finding = (
        F.when(listed_count == 0, "no_roll_call")
        .when(headcount.isNull(), "no_count")
        .when(headcount > listed_count, "count_too_high")
        .when(headcount < listed_count, "count_too_low")
    )
    return (
        tables["sessions"]
        .select(
            F.col("id").alias("session_id"), "location_id", "tutor_id", "student_count"
        )
        .join(attendance_counts, "session_id", "left")
        .fillna(0, ["listed", "attended"])
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def attendance_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the latest record per student and session, and flag conflicting absence values.

    Records with a null session or student id cannot be matched and are never deduplicated.
    """
    attendance = open_tables(spark, source)["session_students"]
    fallback_key = F.when(
        F.col("session_id").isNull() | F.col("student_id").isNull(), F.col("id")
    )
    latest = [
        F.max_by(name, "id").alias(name)
        for name in ("subject_id", "absent", "duration")
    ]
    return (
        attendance.groupBy(*_ATTENDANCE_KEYS, fallback_key.alias("own_seat"))
        .agg(
            F.max("id").alias("id"),
            *latest,
            F.count("*").alias("entries"),
            (F.bool_or(is_absent()) & F.bool_or(~is_absent())).alias("conflicting"),
        )
        .select(*attendance.columns, "entries", "conflicting")
    )


def results_without_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Find assessment results for students who are not recorded as present in the session."""
    tables = open_tables(spark, source)
    attendance = tables["session_students"]
    result_counts = (
        tables["assessments_students"]
        .dropna(subset=_ATTENDANCE_KEYS)
        .groupBy(_ATTENDANCE_KEYS)
        .agg(F.count("*").alias("results"))
    )
    absence_flags = attendance.groupBy(_ATTENDANCE_KEYS).agg(
        F.bool_and(is_absent()).alias("marked_absent")
    )
    roll_call_sessions = (
        attendance.select("session_id").distinct().withColumn("called", F.lit(True))
    )
    reason = (
        F.when(F.col("marked_absent"), "marked_absent")
        .when(F.col("called"), "not_listed")
        .otherwise("no_roll_call")
    )
    not_present = result_counts.join(absence_flags, _ATTENDANCE_KEYS, "left").filter(
        ~F.col("marked_absent").eqNullSafe(False)
    )
    enriched = join_groups(not_present, roll_call_sessions, ["session_id"], "left")
    return enriched.select(*_ATTENDANCE_KEYS, "results", reason.alias("reason"))
