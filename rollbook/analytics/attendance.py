"""Attendance over time: totals, monthly grids, trends, chronic absence and retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    get_known_student_attendance,
    filter_known_students,
    repartition_by_attendance_size,
)
from rollbook.functions.days import month_of, week_of
from rollbook.functions.marks import (
    ABSENT,
    NO_SESSION,
    PRESENT,
    is_absent,
    minutes_present,
)
from rollbook.sources.tables import Source, Tables, open_tables


def attendance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up attendance by location, program and semester, with subtotals and a grand total."""
    tables = open_tables(spark, source)
    rollup_keys = ["location_id", "program_id", "semester_id"]
    # Pre-aggregate by student so the rollup replicates only these rows per grain, not all records.
    per_student_df = (
        get_attendance_records(tables)
        .groupBy(*rollup_keys, "student_id")
        .agg(*_attendance_count_columns(), minutes_present().alias("minutes_present"))
    )
    grain = (
        F.when(F.grouping("location_id") == 1, "total")
        .when(F.grouping("program_id") == 1, "location")
        .when(F.grouping("semester_id") == 1, "program")
        .otherwise("semester")
    )
    totals_df = (
        filter_known_students(per_student_df, tables)
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            F.sum("absences").alias("absences"),
            F.count_distinct("student_id").alias("students"),
            F.sum("minutes_present").alias("minutes_present"),
        )
    )
    return totals_df.select(
        "grain",
        *rollup_keys,
        "records",
        "absences",
        "students",
        "minutes_present",
        _absence_rate(),
    )


def attendance_month_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot attendance to one row per student and month, with one column per day.

    Each month's days are encoded as two bitmasks, which aggregate map-side in a single step.
    """
    tables = open_tables(spark, source)
    month_length = F.dayofmonth(F.last_day("month_start"))
    bitmasks_df = _monthly_day_bitmasks(tables).withColumn("month_length", month_length)
    day_exprs = [
        f"CASE WHEN getbit(attended, {day}) = 1 THEN '{PRESENT}'"
        f" WHEN getbit(scheduled, {day}) = 1 THEN '{ABSENT}'"
        f" WHEN month_length >= {day} THEN '{NO_SESSION}' END AS d{day:02d}"
        for day in range(1, 32)
    ]
    return filter_known_students(bitmasks_df, tables).selectExpr(
        "student_id", "month_start", *day_exprs
    )


def chronic_absence(
    spark: SparkSession, source: Source, min_days: int = 10, missed_one_in: int = 10
) -> DataFrame:
    """List students who missed at least 10% (by default) of their tutoring days in a semester."""
    tables = open_tables(spark, source)
    scheduled_days = F.col("scheduled_days")
    missed_days = F.col("missed_days")
    chronic_df = (
        _monthly_day_bitmasks(tables, "semester_id")
        .filter(F.col("semester_id").isNotNull())
        .groupBy("student_id", "semester_id")
        .agg(
            F.expr("sum(bit_count(scheduled)) AS scheduled_days"),
            F.expr("sum(bit_count(scheduled & ~attended)) AS missed_days"),
        )
        .filter(
            (scheduled_days >= min_days)
            & (missed_days * missed_one_in >= scheduled_days)
        )
    )
    return filter_known_students(chronic_df, tables).withColumn(
        "missed_share", missed_days / scheduled_days
    )


def absence_streaks(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Find each student's streaks of consecutive missed tutoring days, with the return date.

    The window runs over one row per student and day, so partition size is bounded by the date range.
    """
    tables = open_tables(spark, source)
    student_window = Window.partitionBy("student_id").orderBy("day")
    bitmasks_df = filter_known_students(_monthly_day_bitmasks(tables), tables)
    return (
        _scheduled_days(
            repartition_by_attendance_size(bitmasks_df, tables, "student_id")
        )
        .withColumns(
            {
                "days_attended": F.count_if(~F.col("missed")).over(student_window),
                "next_day": F.lead("day").over(student_window),
            }
        )
        .filter("missed")
        .groupBy("student_id", "days_attended")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("missed_days"),
            F.max_by("next_day", "day").alias("returned_on"),
        )
        .filter(F.col("missed_days") >= min_days)
        .drop("days_attended")
    )


def weekly_attendance_trend(
    spark: SparkSession, source: Source, trailing_weeks: int = 4
) -> DataFrame:
    """Compute each location's weekly absence rate and rolling rate over trailing calendar weeks."""
    tables = open_tables(spark, source)
    trailing_window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (trailing_weeks - 1), 0)
    )
    trailing_rate = F.sum("absences").over(trailing_window) / F.sum("records").over(
        trailing_window
    )
    return (
        get_known_student_attendance(tables)
        .filter(F.col("location_id").isNotNull() & F.col("session_date").isNotNull())
        .groupBy("location_id", week_of().alias("week_start"))
        .agg(*_attendance_count_columns())
        .select("*", _absence_rate(), trailing_rate.alias("trailing_rate"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly student retention by program and first month attended."""
    tables = open_tables(spark, source)
    active_months_df = (
        get_attendance_records(tables)
        .filter(
            ~is_absent()
            & F.col("program_id").isNotNull()
            & F.col("session_date").isNotNull()
        )
        .select("program_id", "student_id", month_of().alias("month"))
        .distinct()
    )
    cohort_month = F.min("month").over(Window.partitionBy("student_id", "program_id"))
    months_later = F.months_between("month", "cohort_month").cast("int")
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_students").over(
        Window.partitionBy("program_id", "cohort_month")
    )
    return (
        filter_known_students(active_months_df, tables)
        .withColumn("cohort_month", cohort_month)
        .groupBy("program_id", "cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_students"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retained_share", F.col("active_students") / F.col("cohort_size"))
    )


def _attendance_count_columns() -> list[Column]:
    return [F.count("*").alias("records"), F.count_if("absent").alias("absences")]


def _absence_rate() -> Column:
    return (F.col("absences") / F.col("records")).alias("absence_rate")


def _monthly_day_bitmasks(tables: Tables, *extra_keys: str) -> DataFrame:
    """Build bitmasks of ``scheduled`` and ``attended`` days per student and month."""
    day_bit = F.expr("shiftleft(1L, dayofmonth(session_date))")
    return (
        get_attendance_records(tables)
        .filter(F.col("session_date").isNotNull())
        .groupBy("student_id", *extra_keys, month_of().alias("month_start"))
        .agg(
            F.bit_or(day_bit).alias("scheduled"),
            F.bit_or(F.when(is_absent(), 0).otherwise(day_bit)).alias("attended"),
        )
    )


def _scheduled_days(bitmasks_df: DataFrame) -> DataFrame:
    """Explode bitmasks into scheduled days; a day is ``missed`` if all its records are absences."""
    return (
        bitmasks_df.withColumn("number", F.explode(F.lit(list(range(1, 32)))))
        .filter("getbit(scheduled, number) = 1")
        .selectExpr(
            "student_id",
            "date_add(month_start, number - 1) AS day",
            "getbit(attended, number) = 0 AS missed",
        )
    )
