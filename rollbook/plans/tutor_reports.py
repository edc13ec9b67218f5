"""Tutor reports: the session list, and workload totals with a presence calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.days import day_of
from rollbook.functions.marks import NO_SESSION, PRESENT, any_flag, repeated_mark, total
from rollbook.operators.calendars import (
    STRIP_COLUMNS,
    as_strips,
    merge_strips,
    store_strips,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.layout import conform_to_schema
from rollbook.plans.content import ReportContent
from rollbook.plans.extracts import select_named_people, tutor_sessions
from rollbook.plans.selection import Selection
from rollbook.sinks.report_csv import CsvLayout
from rollbook.sources.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, build_schema
from rollbook.sources.tables import Tables

SESSION_LIST_SCHEMA = build_schema(
    tutor_id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    session_id=BIGINT,
    student_count=BIGINT,
    session_date=TIMESTAMP,
    duration=BIGINT,
    notes=STRING,
    program_name=STRING,
    start_time=STRING,
    substitute=BOOLEAN,
)

# Column headers for tutor report files.
DISPLAY_HEADERS = {
    "tutor_id": "Tutor id",
    "first_name": "First name",
    "last_name": "Last name",
    "session_id": "Session id",
    "student_count": "Student count",
    "session_date": "Session date",
    "duration": "Duration",
    "notes": "Notes",
    "program_name": "Program name",
    "start_time": "Start time",
    "substitute": "Substitute",
}

WORKLOAD_KEYS = ("first_name", "last_name", "tutor_id", "program_name")
WORKLOAD_TOTALS = ("total_students", "substitute_flag", "sessions")
WORKLOAD_COLUMNS = (*WORKLOAD_KEYS, *WORKLOAD_TOTALS)

SESSION_LIST_LAYOUT = CsvLayout(DISPLAY_HEADERS)
WORKLOAD_CALENDAR_LAYOUT = CsvLayout(
    {name: DISPLAY_HEADERS.get(name, name) for name in WORKLOAD_COLUMNS},
    order=WORKLOAD_KEYS,
    is_calendar=True,
)


def build_tutor_detail(
    extract_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Conform a tutor extract to ``group_keys`` plus the session list schema, adding missing columns."""
    key_fields = [extract_df.schema[name] for name in group_keys]
    return conform_to_schema(
        extract_df, StructType([*key_fields, *SESSION_LIST_SCHEMA])
    )


def session_list(selection: Selection) -> ReportContent:
    """Build the session list report, with one row per selected session."""
    return ReportContent(build_tutor_detail(tutor_sessions(selection), selection.by))


def build_workload_aggregates() -> list[Column]:
    """Return the aggregate expressions for the workload totals of a group of sessions."""
    return [
        total("student_count").alias("total_students"),
        any_flag("substitute").alias("substitute_flag"),
        F.count("*").alias("sessions"),
    ]


def join_named_programs(sessions_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``program_name`` to the sessions, dropping those without a named program."""
    programs_df = tables["programs"].withColumnRenamed("id", "program_id").dropna()
    return sessions_df.join(programs_df, "program_id")


def summarize_workload(sessions_df: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate by tutor and program name, excluding sessions missing a tutor or program name."""
    return (
        join_named_programs(sessions_df, tables)
        .groupBy("tutor_id", "program_name")
        .agg(*build_workload_aggregates())
        .join(select_named_people(tables["tutors"], "tutor_id"), "tutor_id")
        .select(*WORKLOAD_COLUMNS)
    )


def workload_calendar(selection: Selection, fill: str = NO_SESSION) -> ReportContent:
    """Build the workload totals with a daily calendar per tutor that shows one ``P`` per session.

    A tutor's calendar spans all programs, so it is the same on each of their rows. The date range
    covers all selected sessions, including those that produce no output row. Tutors with no dated
    session are excluded.
    """
    group_keys = selection.by
    segments_df, date_ranges_df = store_strips(
        _build_workload_segments(selection, fill), group_keys
    )
    report_df = (
        segments_df.dropna(subset="strip_start")
        .join(select_named_people(selection.tables["tutors"], "tutor_id"), "tutor_id")
        .select("*", F.inline("programs"))
        .select(*group_keys, *WORKLOAD_COLUMNS, *STRIP_COLUMNS)
    )
    return ReportContent(report_df, date_ranges_df, fill)


def _build_workload_segments(selection: Selection, fill: str) -> DataFrame:
    """Compute each tutor's calendar marks and ``programs`` totals in one pass over the sessions.

    Sessions are pre-aggregated by day and by program before the shuffle, so the data collected
    per tutor is bounded by the number of days and programs.
    """
    tutor_keys = [*selection.by, "tutor_id"]
    programs_df = selection.tables["programs"]
    totals_df = (
        lookup_join(selection.sessions(), "program_id", programs_df, "program_name")
        .withColumn("day", day_of())
        .groupingSets(
            [[*tutor_keys, "day"], [*tutor_keys, "program_name"]],
            *tutor_keys,
            "day",
            "program_name"
        )
        .agg(*build_workload_aggregates())
    )
    program_totals = F.when(
        F.col("program_name").isNotNull(), F.struct("program_name", *WORKLOAD_TOTALS)
    )
    segments_df = as_strips(
        totals_df, F.col("day"), repeated_mark(PRESENT, F.col("sessions"))
    )
    return merge_strips(
        segments_df, tutor_keys, fill, F.collect_list(program_totals).alias("programs")
    )
