"""Student reports: the attendance list, and attendance totals with a calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.days import day_of
from rollbook.functions.marks import ABSENT, attendance_mark, ordered_marks, total
from rollbook.operators.calendars import (
    STRIP_COLUMNS,
    as_strips,
    merge_strips,
    store_strips,
)
from rollbook.operators.joins import lookup_join
from rollbook.plans.content import ReportContent
from rollbook.plans.extracts import select_named_people, student_sessions
from rollbook.plans.selection import Selection, with_subject_and_program
from rollbook.sinks.report_csv import CsvLayout
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

ATTENDANCE_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "grade_level",
    "session_id",
    "absent",
    "duration",
    "session_date",
    "timeframe",
    "timeframe_start",
    "timeframe_end",
    "subject",
    "program_name",
    "present",
)
SUMMARY_KEYS = ("id", "first_name", "last_name", "subject", "program_name")
TOTALS = ("duration_total", "absent_count", "present_count")
SUMMARY_COLUMNS = (*SUMMARY_KEYS, *TOTALS)

CELL_KEYS = ("student_id", "subject", "program_name", "session_day")

# Marks within a day are ordered by session timestamp, then by record id (insertion order).
MARK_ORDER = ("session_date", "id")

# Ids that differ only in this many low bits share a chunk, capping it at 16,384 records.
RUN_BITS = 14

ATTENDANCE_LIST_LAYOUT = CsvLayout({name: name for name in ATTENDANCE_COLUMNS})
ATTENDANCE_CALENDAR_LAYOUT = CsvLayout(
    {name: name for name in SUMMARY_COLUMNS},
    order=("id", "subject", "program_name", "calendar_program"),
    is_calendar=True,
)


def attendance_list(selection: Selection) -> ReportContent:
    """Return one row per selected attendance record, with its date and ``P`` or ``A`` mark."""
    return ReportContent(
        student_sessions(selection)
        .withColumns({"session_date": day_of(), "present": attendance_mark()})
        .select(*selection.by, *ATTENDANCE_COLUMNS)
    )


def build_attendance_aggregates() -> list[Column]:
    """Return the attendance aggregate expressions. ``present_count`` also includes absences."""
    return [
        total("duration").alias("duration_total"),
        F.count_if("absent").alias("absent_count"),
        F.count("*").alias("present_count"),
    ]


def summarize_attendance(records: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate attendance records by student, subject and program.

    Records must include their session's ``program_id``. Those with a null student name, subject
    or program name are dropped.
    """
    return (
        with_subject_and_program(records, tables)
        .dropna(subset=["subject", "program_name"])
        .groupBy(F.col("student_id").alias("id"), "subject", "program_name")
        .agg(*build_attendance_aggregates())
        .join(select_named_people(tables["students"], "id"), "id")
        .select(*SUMMARY_COLUMNS)
    )


def build_entry_marks(attendance: DataFrame, tables: Tables) -> DataFrame:
    """Return the cell keys, chunk keys and mark of each batch or streaming attendance record."""
    sessions = tables["sessions"]
    origin = tables["session_students"]
    records = lookup_join(
        attendance,
        "session_id",
        sessions,
        "session_date",
        "program_id",
        how="inner",
        origin=origin,
    )
    return (
        with_subject_and_program(records, tables)
        .withColumns({"session_day": day_of(), **_build_chunk_keys()})
        .dropna(subset=CELL_KEYS)
        .select(
            *CELL_KEYS, attendance_mark().alias("marks"), *_build_chunk_keys(), "id"
        )
    )


def aggregate_mark_chunks(marks: DataFrame) -> DataFrame:
    """Concatenate the ``marks`` from :func:`build_entry_marks` per calendar cell and chunk.

    A chunk holds records with the same timestamp (``moment``) and a bounded id range, so no single
    aggregation collects all records of a skewed cell.
    """
    return marks.groupBy(*CELL_KEYS, *_build_chunk_keys()).agg(
        ordered_marks(F.col("marks"), "id").alias("marks")
    )


def build_day_marks(chunks: DataFrame, tables: Tables) -> DataFrame:
    """Concatenate chunk-level marks into one row per non-empty calendar cell."""
    cells = chunks.groupBy(*CELL_KEYS).agg(
        ordered_marks(F.col("marks"), *_build_chunk_keys()).alias("marks")
    )
    return _filter_named_students(cells, tables)


def get_changed_day_marks(
    new: DataFrame, existing: DataFrame, tables: Tables
) -> DataFrame:
    """Recompute the cells affected by ``new`` marks, including their ``existing`` marks.

    Most cells have a single mark and need no aggregation. Counting by a hash of the cell keys
    finds the rest, and only those are aggregated and sorted. Hash collisions are safe because the
    aggregation groups by the actual cell keys.
    """
    new, existing = (
        marks.withColumns({"cell": F.xxhash64(*CELL_KEYS), "is_new": F.lit(is_new)})
        for marks, is_new in ((new, True), (existing, False))
    )
    marks = new.unionByName(existing)
    flagged = marks.groupBy("cell").agg(
        F.expr("count(*) > 1 AND bool_or(is_new) AS is_due")
    )
    multi_mark_cells = materialize(flagged.filter("is_due").select("cell"))
    aggregated = build_day_marks(
        aggregate_mark_chunks(marks.join(multi_mark_cells, "cell", "left_semi")), tables
    )
    return aggregated.unionByName(
        _filter_named_students(new.join(multi_mark_cells, "cell", "left_anti"), tables)
    )


def attendance_calendar(
    selection: Selection, fill: str = ABSENT, match_program: bool = False
) -> ReportContent:
    """Return totals per student, subject and program, with a calendar of daily marks.

    By default each program's totals are paired with the calendar of every program in which the
    student takes that subject, identified by ``calendar_program``. With ``match_program`` they are
    paired only with their own program's calendar. The date range covers all selected records,
    including those dropped for a null name, subject or program.
    """
    request_keys = selection.by
    hot_keys = selection.hot_students()
    chunks, days = store_strips(
        _aggregate_attendance_chunks(selection, hot_keys, fill), request_keys
    )
    chunks = chunks.dropna(subset=SUMMARY_KEYS)
    summary = chunks.filter("run IS NULL").select(
        *request_keys, *SUMMARY_COLUMNS, *STRIP_COLUMNS
    )
    if hot_keys:
        summary = summary.unionByName(
            materialize(
                _merge_chunks(chunks.filter("run IS NOT NULL"), request_keys, fill)
            )
        )
    if not match_program:
        summary = _combine_across_programs(summary, request_keys)
    return ReportContent(summary.dropna(subset="strip_start"), days, fill)


def _filter_named_students(cells: DataFrame, tables: Tables) -> DataFrame:
    joined = cells.join(
        select_named_people(tables["students"], "student_id"), "student_id"
    )
    return joined.select(*CELL_KEYS, "marks")


def _build_chunk_keys() -> dict[str, Column]:
    return {"moment": F.col("session_date"), "run": F.shiftright("id", RUN_BITS)}


def _aggregate_attendance_chunks(
    selection: Selection, hot_keys: list[int | None], fill: str
) -> DataFrame:
    """Aggregate totals and marks by student, subject and program, and also by chunk for hot keys.

    A hot key, such as the student id shared by walk-in guests, is aggregated in stages to limit
    skew: by chunk, then by day, then over the whole calendar. No task collects more than one chunk
    of its records at a time. All other students are fully aggregated by this first stage.
    """
    group_keys = ["student_id", *selection.by, "subject", "program_name"]
    is_hot = F.col("student_id").isin(hot_keys)
    chunk_keys = {"day": day_of(), **_build_chunk_keys()}
    records = (
        selection.roll_call_entries().withColumns(
            {name: F.when(is_hot, value) for name, value in chunk_keys.items()}
        )
        # The input is clustered by session, so map-side aggregation would not reduce it.
        .repartition(*group_keys, *chunk_keys)
    )
    marks = as_strips(records, day_of(), attendance_mark())
    return (
        merge_strips(
            marks,
            [*group_keys, *chunk_keys],
            fill,
            *build_attendance_aggregates(),
            order=MARK_ORDER
        )
        .withColumnRenamed("student_id", "id")
        .join(
            selection.tables["students"].select("id", "first_name", "last_name"), "id"
        )
    )


def _merge_chunks(
    chunks: DataFrame, request_keys: Sequence[str], fill: str
) -> DataFrame:
    group_keys = [*request_keys, *SUMMARY_KEYS]
    sums = [F.sum(name).alias(name) for name in TOTALS]
    daily = merge_strips(
        chunks, [*group_keys, "day"], fill, *sums, order=_build_chunk_keys()
    )
    return merge_strips(daily, group_keys, fill, *sums)


def _combine_across_programs(
    summary: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Join totals to calendars on student and subject; the program count bounds the fan-out."""
    join_keys = [*request_keys, "id", "subject"]
    calendars = summary.select(
        *join_keys, F.col("program_name").alias("calendar_program"), *STRIP_COLUMNS
    )
    joined = summary.drop(*STRIP_COLUMNS).join(calendars, join_keys)
    return joined.select(
        *request_keys, *SUMMARY_COLUMNS, "calendar_program", *STRIP_COLUMNS
    )
