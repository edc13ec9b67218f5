"""Tutor utilization: timesheets, double bookings and teaching continuity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import get_attendance_records, filter_known_students
from rollbook.functions.days import day_of, month_of
from rollbook.functions.marks import is_absent, total, non_negative_minutes
from rollbook.operators.intervals import count_overlaps
from rollbook.operators.joins import lookup_join
from rollbook.sources.tables import Source, open_tables


def tutor_timesheet(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each tutor's teaching time per month after deduplicating sessions."""
    tables = open_tables(spark, source)
    minutes = non_negative_minutes()
    days_worked = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, dayofmonth(session_date))"))
    )
    monthly_df = (
        tables["sessions"]
        .filter(F.col("tutor_id").isNotNull() & F.col("session_date").isNotNull())
        .drop("id")
        .distinct()
        .groupBy("tutor_id", month_of().alias("month_start"))
        .agg(
            F.count("*").alias("sessions"),
            days_worked.cast("bigint").alias("days_worked"),
            total(minutes).alias("minutes"),
            total(F.when(F.col("substitute"), minutes)).alias("substitute_minutes"),
            F.count_if(minutes == 0).alias("unusable_durations"),
        )
    )
    group_keys = monthly_df.columns[:2]
    metric_cols = monthly_df.columns[2:]
    timesheet_df = lookup_join(
        monthly_df, "tutor_id", tables["tutors"], "first_name", "last_name"
    )
    return timesheet_df.select(*group_keys, "first_name", "last_name", *metric_cols)


def tutor_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlapping sessions for the same tutor, which inflate reported workload.

    Sessions timestamped exactly at midnight have no known start time and are excluded.
    """
    start_time = F.col("session_date")
    timed_sessions_df = open_tables(spark, source)["sessions"].filter(
        F.col("tutor_id").isNotNull()
        & (F.col("duration") > 0)
        & (start_time != day_of().cast("timestamp_ntz"))
    )
    # Use decimal microseconds so that end times stay exact even for extremely long durations.
    start_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', session_date)"
    )
    intervals_df = timed_sessions_df.selectExpr(
        "id",
        "tutor_id AS owner",
        f"CAST({start_micros} AS decimal(30)) AS start",
        f"CAST({start_micros} + duration * 60000000BD AS decimal(30)) AS end",
    )
    return timed_sessions_df.join(count_overlaps(intervals_df), "id").select(
        F.col("id").alias("session_id"),
        "tutor_id",
        "session_date",
        F.col("overlaps").alias("clashes"),
        F.col("first_overlap_id").alias("first_clash_id"),
    )


def tutor_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how consistently each student is taught by the same tutor within a semester."""
    tables = open_tables(spark, source)
    group_keys = ["student_id", "semester_id"]
    per_tutor_df = (
        get_attendance_records(tables)
        .filter(
            ~is_absent()
            & F.col("tutor_id").isNotNull()
            & F.col("semester_id").isNotNull()
        )
        .select(*group_keys, "tutor_id", "session_id", "substitute")
        .distinct()
        .groupBy(*group_keys, "tutor_id")
        .agg(F.count("*").alias("taught"), F.count_if("substitute").alias("stood_in"))
    )
    per_semester_df = per_tutor_df.groupBy(group_keys).agg(
        F.sum("taught").alias("sessions"),
        F.count("*").alias("tutors"),
        F.min(F.struct((-F.col("taught")).alias("rank"), "tutor_id", "taught")).alias(
            "main"
        ),
        F.sum("stood_in").alias("substitute_sessions"),
    )
    return filter_known_students(per_semester_df, tables).select(
        *group_keys,
        "sessions",
        "tutors",
        F.col("main.tutor_id").alias("main_tutor_id"),
        (F.col("main.taught") / F.col("sessions")).alias("main_share"),
        "substitute_sessions",
    )
