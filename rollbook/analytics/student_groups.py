"""Connected components of students linked by shared sessions or near-duplicate registrations."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    get_known_student_attendance,
)
from rollbook.functions.marks import is_absent
from rollbook.operators.components import connected_components, build_star_edges
from rollbook.operators.joins import join_groups, salted_join
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize


def student_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Group students into circles: connected components of the session co-attendance graph.

    Each circle can be rescheduled or evaluated independently.
    """
    tables = open_tables(spark, source)
    present_df = get_known_student_attendance(tables).where(~is_absent())
    attendees_df = materialize(present_df.select("session_id", "student_id").distinct())
    edges_df = build_star_edges(
        attendees_df,
        ["session_id"],
        "student_id",
        lambda df, hubs_df, join_keys: salted_join(df, hubs_df, *join_keys),
    )
    components_df = connected_components(edges_df)
    students_df = attendees_df.select("student_id").distinct()
    return students_df.join(
        components_df, F.col("student_id") == F.col("node"), "left"
    ).select(
        "student_id",
        F.coalesce("component", "student_id").alias("circle_id"),
        F.coalesce("size", F.lit(1)).alias("circle_size"),
    )


def duplicate_student_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate registrations, which split a student's attendance across multiple ids.

    Two students match if they share a location, grade and first name, and their last names are
    within Levenshtein distance 1. No pairwise comparison is needed: all students who share a
    wildcard pattern match each other, so one edge per student connects them.
    """
    tables = open_tables(spark, source)
    names_df = (
        tables["students"]
        .dropna(subset=["grade_level", "first_name", "last_name"])
        .where((F.trim("first_name") != "") & (F.trim("last_name") != ""))
        .select(
            F.col("id").alias("student_id"),
            "grade_level",
            _normalize_name("first_name"),
            _normalize_name("last_name"),
        )
    )
    student_locations_df = (
        get_attendance_records(tables)
        .select("student_id", "location_id")
        .dropna()
        .distinct()
    )
    registrations_df = materialize(student_locations_df.join(names_df, "student_id"))

    blocking_keys = ["location_id", "grade_level", "first_name"]
    candidate_blocks_df = (
        registrations_df.groupBy(blocking_keys).count().where(F.col("count") > 1)
    )
    patterns_df = _wildcard_patterns(
        join_groups(registrations_df, candidate_blocks_df, blocking_keys, "left_semi")
    )
    edges_df = build_star_edges(
        patterns_df, [*blocking_keys, "position", "rest"], "student_id"
    )
    return connected_components(edges_df).toDF(
        "student_id", "cluster_id", "cluster_size"
    )


def _normalize_name(name_col: str) -> Column:
    """Normalize a name column to Unicode NFC, then trim and lowercase it."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(F.trim(normalize_nfc(name_col))).alias(name_col)


def _wildcard_patterns(registrations_df: DataFrame) -> DataFrame:
    """Explode each last name into all patterns with one wildcard substituted or inserted.

    A pattern consists of the wildcard's ``position`` and the ``rest`` of the text. Two names are
    within edit distance 1 if and only if they share a pattern.
    """
    return (
        registrations_df.withColumn("replaced", F.explode(F.lit([0, 1])))
        .withColumn(
            "position", F.expr("explode(sequence(1, length(last_name) + 1 - replaced))")
        )
        .withColumn("rest", F.overlay("last_name", F.lit(""), "position", "replaced"))
    )
