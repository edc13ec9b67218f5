"""Session data entry audits: duplicate rows, mistyped years and inconsistent start times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.days import (
    day_of,
    is_midnight,
    minute_of_day,
    parse_minute_of_day,
)
from rollbook.operators.joins import join_groups
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize

DAYS_PER_YEAR = 365.25


def duplicate_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions that duplicate an earlier one in every column except the id.

    Tutor reports double-count these sessions. ``original_id`` is the lowest id in the duplicate
    group and ``copies`` is the group size, including the original.
    """
    sessions = open_tables(spark, source)["sessions"]
    dedup_keys = [name for name in sessions.columns if name != "id"]
    duplicate_groups = materialize(
        sessions.groupBy(dedup_keys)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        join_groups(sessions, duplicate_groups, dedup_keys)
        .filter(F.col("id") != F.col("original_id"))
        .selectExpr(
            "id AS session_id", "original_id", "copies", "location_id", "session_date"
        )
    )


def stray_session_dates(
    spark: SparkSession, source: Source, max_days_off: int = 183
) -> DataFrame:
    """Find sessions more than ``max_days_off`` days from their semester's median session date.

    These outliers usually come from a mistyped year, and a single one adds hundreds of columns
    without sessions to any calendar that includes it. ``likely_day`` is the session date shifted
    by whole years to be closest to the median.
    """
    sessions = (
        open_tables(spark, source)["sessions"]
        .withColumn("session_day", day_of())
        .filter(F.col("semester_id").isNotNull() & F.col("session_date").isNotNull())
    )
    # These windows run over each semester's daily counts, not over individual sessions.
    semester_window = Window.partitionBy("semester_id")
    cumulative_count = F.sum("count").over(semester_window.orderBy("session_day"))
    median_dates = materialize(
        sessions.groupBy("semester_id", "session_day")
        .count()
        .withColumn(
            "is_past_half", 2 * cumulative_count >= F.sum("count").over(semester_window)
        )
        .filter("is_past_half")
        .groupBy("semester_id")
        .agg(F.min("session_day").alias("semester_middle"))
    )
    offset_days = F.datediff("session_day", "semester_middle")
    offset_years = F.rint(offset_days / DAYS_PER_YEAR).cast("int")
    return (
        join_groups(sessions, median_dates, ["semester_id"])
        .filter(F.abs(offset_days) > max_days_off)
        .select(
            F.col("id").alias("session_id"),
            "location_id",
            "semester_id",
            "session_day",
            offset_days.alias("days_off"),
            F.add_months("session_day", -12 * offset_years).alias("likely_day"),
        )
    )


def start_time_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each dated session's time of day with its free-text ``start_time``, to the minute.

    A midnight timestamp means the session was entered without a time, so its mark sorts first in a
    calendar cell. Its ``finding`` is ``recoverable`` if ``start_time`` parses to a later time and
    ``no_time`` if it cannot be parsed. Other sessions are returned if ``start_time`` is
    ``unreadable`` or ``disagrees``. ``typed_start`` combines the session date and the parsed time.
    """
    parsed_minute = F.col("typed_minute")
    finding = (
        F.when(is_midnight() & parsed_minute.isNull(), "no_time")
        .when(is_midnight() & (parsed_minute > 0), "recoverable")
        .when(parsed_minute.isNull() & (F.trim("start_time") != ""), "unreadable")
        .when(parsed_minute != minute_of_day(), "disagrees")
    )
    return (
        open_tables(spark, source)["sessions"]
        .filter(F.col("session_date").isNotNull())
        .withColumn("typed_minute", parse_minute_of_day("start_time"))
        .select(
            F.col("id").alias("session_id"),
            "location_id",
            "session_date",
            "start_time",
            (
                day_of().cast("timestamp_ntz") + F.make_dt_interval(mins=parsed_minute)
            ).alias("typed_start"),
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )
