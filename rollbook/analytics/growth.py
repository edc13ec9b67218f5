"""Learning gains and tutoring time received before assessments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    filter_known_students,
    get_scored_results,
    repartition_by_attendance_size,
)
from rollbook.functions.days import day_of, month_of, week_of
from rollbook.functions.marks import is_absent, total, non_negative_minutes
from rollbook.operators.joins import lookup_join, filter_valid_references
from rollbook.operators.layout import union_by_name
from rollbook.operators.running import totals_before
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import materialize

STUDENT_SUBJECT_KEYS = ["student_id", "subject_id"]
TEST_PAIR_KEYS = [*STUDENT_SUBJECT_KEYS, "semester_id"]

MEDIUM_DOSE_MINUTES = 600
HIGH_DOSE_MINUTES = 1200


def pre_post_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each student's first pre-test with their last post-test in a subject and semester.

    Timestamp ties are broken by highest percentage, then lowest session id. The post-test must be
    on a later day and determines the pair's program.
    """
    tables = open_tables(spark, source)
    pre_struct = F.struct("session_date", (-F.col("percent")).alias("rank"), "percent")
    post_struct = F.struct(
        "session_date",
        "percent",
        F.bitwise_not("session_id").alias("rank"),
        "program_id",
    )
    pairs_df = (
        get_scored_results(tables)
        .filter(F.col("pre") | F.col("post"))
        .dropna(subset=[*TEST_PAIR_KEYS, "session_date"])
        .groupBy(TEST_PAIR_KEYS)
        .agg(
            F.min(F.when(F.col("pre"), pre_struct)).alias("first"),
            F.max(F.when(F.col("post"), post_struct)).alias("last"),
        )
        .select(
            *TEST_PAIR_KEYS,
            "last.program_id",
            day_of("first.session_date").alias("pre_day"),
            day_of("last.session_date").alias("post_day"),
            F.col("first.percent").alias("pre_percent"),
            F.col("last.percent").alias("post_percent"),
        )
        .filter(F.col("post_day") > F.col("pre_day"))
        .withColumn("gain", F.col("post_percent") - F.col("pre_percent"))
    )
    return filter_known_students(pairs_df, tables)


def with_minutes_between_tests(
    pairs_df: DataFrame, tables: Tables, *extra_keys: str
) -> DataFrame:
    """Add the ``minutes`` attended in each pair's subject from pre-test through post-test day.

    With ``extra_keys``, each pair has one row per combination of those attendance columns, plus one
    with nulls. Attendance is pre-aggregated by day, and the join key includes the month to reduce
    skew from the student id shared by walk-in guests.
    """
    daily_minutes_df = (
        get_attendance_records(tables)
        .filter(~is_absent() & (F.col("duration") > 0))
        .groupBy(*STUDENT_SUBJECT_KEYS, *extra_keys, day_of().alias("day"))
        .agg(F.sum("duration").alias("minutes"))
        .withColumn("month", month_of("day"))
    )
    months = F.sequence(
        month_of("pre_day"), month_of("post_day"), F.expr("INTERVAL 1 MONTH")
    )
    pair_minutes_df = (
        pairs_df.withColumn("month", F.explode(months))
        .join(daily_minutes_df, [*STUDENT_SUBJECT_KEYS, "month"])
        .filter(F.col("day").between(F.col("pre_day"), F.col("post_day")))
    )
    return (
        union_by_name([pairs_df, pair_minutes_df])
        .groupBy(*pairs_df.columns, *extra_keys)
        .agg(total("minutes").alias("minutes"))
    )


def program_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare programs by pre- and post-test results at a low, medium and high dose of tutoring."""
    tables = open_tables(spark, source)
    dose = (
        F.when(F.col("minutes") >= HIGH_DOSE_MINUTES, "high")
        .when(F.col("minutes") >= MEDIUM_DOSE_MINUTES, "medium")
        .otherwise("low")
    )
    return (
        with_minutes_between_tests(pre_post_growth(spark, tables), tables)
        .groupBy("program_id", dose.alias("dose"))
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("gain") > 0).alias("improved"),
            F.avg("minutes").alias("mean_minutes"),
            F.avg("pre_percent").alias("mean_pre"),
            F.avg("post_percent").alias("mean_post"),
        )
    )


def minutes_before_assessment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a student's cumulative tutoring in the subject before each assessment attempt.

    Attempts and lessons are unioned into one timeline per student and subject. Running totals over
    that timeline avoid a range join between each attempt and all earlier lessons.
    """
    tables = open_tables(spark, source)
    event_keys = [*STUDENT_SUBJECT_KEYS, "session_date"]
    results_df = tables["assessments_students"]
    attempts_df = results_df.select(*STUDENT_SUBJECT_KEYS, "session_id").distinct()
    attempts_df = lookup_join(
        attempts_df, "session_id", tables["sessions"], "session_date", origin=results_df
    )
    attempts_df = filter_valid_references(
        attempts_df.dropna(), "student_id", tables["students"], origin=results_df
    )
    lessons_df = (
        get_attendance_records(tables)
        .filter(~is_absent())
        .select(*event_keys, non_negative_minutes().alias("minutes"))
        .dropna()
    )
    events_df = lessons_df.unionByName(
        attempts_df.select(event_keys), allowMissingColumns=True
    )
    timeline_df = materialize(
        repartition_by_attendance_size(events_df, tables, *event_keys)
        .groupBy(event_keys)
        .agg(
            F.count("minutes").alias("records"),
            F.sum("minutes").alias("minutes"),
            F.bool_or(F.isnull("minutes")).alias("has_sitting"),
        )
    )
    timeline_df = repartition_by_attendance_size(
        timeline_df, tables, *STUDENT_SUBJECT_KEYS, week_of()
    )
    running_totals_df = totals_before(
        timeline_df.withColumn("lesson_day", F.when(F.col("records") > 0, day_of())),
        STUDENT_SUBJECT_KEYS,
        "session_date",
        week_of(),
        sums={"records_before": "records", "minutes_before": "minutes"},
        maxima={"last_lesson": "lesson_day"},
    )
    return attempts_df.join(running_totals_df.filter("has_sitting"), event_keys).select(
        *STUDENT_SUBJECT_KEYS,
        "session_id",
        "records_before",
        "minutes_before",
        F.datediff(day_of(), "last_lesson").alias("days_since_last"),
    )
