"""Score distributions, ranks and progress cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    get_known_student_results,
    filter_known_students,
    get_scored_results,
    with_grade_level,
)
from rollbook.functions.days import day_of
from rollbook.functions.marks import minutes_present
from rollbook.operators.joins import join_groups
from rollbook.operators.running import totals_before
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def student_progress_card(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize attendance and scores for each student and subject."""
    tables = open_tables(spark, source)
    group_keys = ["student_id", "subject_id"]
    attendance_df = get_attendance_records(tables).select(
        *group_keys, "id", "absent", "duration"
    )
    results_df = get_scored_results(tables).select(*group_keys, "percent")
    summary_df = (
        attendance_df.unionByName(results_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.count("id").alias("records"),
            F.count_if("absent").alias("absences"),
            minutes_present().alias("minutes_present"),
            F.count("percent").alias("results"),
            F.avg("percent").alias("mean_percent"),
            F.max("percent").alias("best_percent"),
        )
    )
    return filter_known_students(summary_df, tables)


def assessment_score_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact score statistics per assessment: counts, mean and interpolated quartiles.

    Quartiles are derived from a frequency table of percentages, so no task has to hold all of an
    assessment's results.
    """
    tables = open_tables(spark, source)
    out_of_range = (F.col("score") < 0) | (F.col("score") > F.col("max_score"))
    results_df = materialize(
        get_known_student_results(tables).select(
            "assessment_id", "student_id", "percent", out_of_range.alias("out_of_range")
        )
    )
    totals_df = results_df.groupBy("assessment_id").agg(
        F.count("*").alias("results"),
        F.count_distinct("student_id").alias("students"),
        F.avg("percent").alias("mean_percent"),
        F.count_if("out_of_range").alias("out_of_range"),
    )
    return (
        join_groups(
            _score_distribution(results_df, ["assessment_id"], "percent"),
            totals_df,
            ["assessment_id"],
        )
        .groupBy(totals_df.columns)
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
        .select(
            "assessment_id",
            "results",
            "students",
            "mean_percent",
            *QUARTILES,
            "out_of_range",
        )
    )


def latest_score_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each student's latest score in a subject among all students of the same grade."""
    tables = open_tables(spark, source)
    latest_df = (
        get_scored_results(tables)
        .filter(F.col("subject_id").isNotNull() & F.col("session_date").isNotNull())
        .groupBy("student_id", "subject_id")
        .agg(F.max(F.struct("session_date", "percent")).alias("latest"))
    )
    latest_df = materialize(
        with_grade_level(latest_df, tables).select(
            "student_id",
            "subject_id",
            "grade_level",
            day_of("latest.session_date").alias("test_day"),
            F.col("latest.percent").alias("latest_percent"),
        )
    )
    peer_keys = ["subject_id", "grade_level"]
    peer_counts_df = latest_df.groupBy(peer_keys).agg(F.count("*").alias("peers"))
    distribution_df = join_groups(
        _score_distribution(latest_df, peer_keys, "latest_percent"),
        peer_counts_df,
        peer_keys,
    )
    peer_count = F.col("peers")
    below_count = F.col("below")
    equal_count = F.col("equal")
    return join_groups(
        latest_df, distribution_df, [*peer_keys, "latest_percent"]
    ).select(
        *latest_df.columns,
        peer_count,
        (peer_count - below_count - equal_count + 1).alias("place"),
        (below_count / peer_count).alias("share_below"),
    )


def _score_distribution(
    df: DataFrame, group_keys: list[str], percent_col: str
) -> DataFrame:
    """Count the rows ``equal`` to and ``below`` each distinct percentage within each group."""
    counts_df = df.groupBy(*group_keys, percent_col).agg(F.count("*").alias("equal"))
    return totals_before(
        counts_df, group_keys, percent_col, F.rint(percent_col), {"below": "equal"}
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates at zero-based rank ``probability * (results - 1)``."""
    rank = (F.col("results") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("below") <= integer_rank, F.col("percent")))
        for integer_rank in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * (rank - F.floor(rank))
