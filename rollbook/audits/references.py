"""Referential integrity audits: null and orphaned foreign keys and the report rows they drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.marks import total
from rollbook.operators.joins import lookup_join
from rollbook.operators.layout import create_literal_df, union_by_name
from rollbook.plans.selection import with_subject_and_program
from rollbook.sources.tables import Source, open_tables

# Foreign key columns per table, and the parent table that each foreign key references.
REFERENCES = {
    "sessions": ("tutor_id", "program_id", "subject_id"),
    "session_students": ("session_id", "student_id", "subject_id"),
    "assessments_students": ("student_id", "assessment_id", "session_id", "subject_id"),
}
REFERENCED_TABLES = {
    "tutor_id": "tutors",
    "program_id": "programs",
    "subject_id": "subjects",
    "session_id": "sessions",
    "student_id": "students",
    "assessment_id": "assessments",
}


def broken_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned rows for each foreign key.

    Each table is read once and aggregated to distinct key values before the join, so a hot or null
    key contributes only one row.
    """
    tables = open_tables(spark, source)
    group_keys = ["table_name", "column_name"]
    fk_values = union_by_name(
        tables[table]
        .unpivot([], list(columns), "column_name", "id")
        .select(F.lit(table).alias("table_name"), "column_name", "id")
        for table, columns in REFERENCES.items()
    )
    parent_ids = union_by_name(
        tables[table].select(
            F.lit(column).alias("column_name"), "id", F.lit(True).alias("found")
        )
        for column, table in REFERENCED_TABLES.items()
    )
    row_count = F.col("rows")
    is_orphan = F.col("id").isNotNull() & F.col("found").isNull()
    counts = (
        fk_values.groupBy(*group_keys, "id")
        .agg(F.count("*").alias("rows"))
        .join(parent_ids, ["column_name", "id"], "left")
        .groupBy(group_keys)
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(F.col("id").isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )
    fk_columns = [
        (table, column) for table, columns in REFERENCES.items() for column in columns
    ]
    all_references = create_literal_df(
        spark, fk_columns, "table_name string, column_name string"
    )
    return all_references.join(counts, group_keys, "left").fillna(0)


def calendar_dropped_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count attendance records shown or dropped by the student calendar, by location and reason."""
    tables = open_tables(spark, source)
    has_name = (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias(
        "has_name"
    )
    session_cols = (
        F.lit(True).alias("has_session"),
        "location_id",
        "program_id",
        "session_date",
    )
    entries = tables["session_students"]
    enriched = lookup_join(
        entries, "session_id", tables["sessions"], *session_cols, origin=entries
    )
    enriched = lookup_join(
        enriched, "student_id", tables["students"], has_name, origin=entries
    )
    reason = (
        F.when(F.col("has_session").isNull(), "no_session")
        .when(F.col("has_name").isNull(), "no_student")
        .when(~F.col("has_name"), "no_name")
        .when(F.col("subject").isNull(), "no_subject")
        .when(F.col("program_name").isNull(), "no_program")
        .when(F.col("session_date").isNull(), "no_date")
        .otherwise("shown")
    )
    return (
        with_subject_and_program(enriched, tables)
        .groupBy("location_id", reason.alias("reason"))
        .agg(F.count("*").alias("records"), total("duration").alias("minutes"))
    )
