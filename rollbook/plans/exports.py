"""Jobs that produce one report directly, by default for the whole organization.

Jobs with an ``output`` also write the report to ``<output>/reports/<report name>.csv``, overwriting
any existing file. Without an ``output`` they write to a new scratch directory in shared storage.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.days import day_of
from rollbook.functions.marks import NO_SESSION, PRESENT, total
from rollbook.operators.calendars import (
    compute_day_bounds,
    build_date_spine,
    pivot_day_columns,
)
from rollbook.operators.filters import ReportFilter
from rollbook.operators.layout import create_literal_df
from rollbook.operators.numbering import number_rows
from rollbook.plans import catalogue, extracts
from rollbook.plans.content import ReportContent
from rollbook.plans.selection import Selection, has_matching_attendance
from rollbook.plans.student_reports import (
    attendance_calendar,
    summarize_attendance,
    build_day_marks,
    aggregate_mark_chunks,
    build_entry_marks,
)
from rollbook.plans.tutor_reports import (
    WORKLOAD_KEYS,
    summarize_workload,
    workload_calendar,
)
from rollbook.sinks.report_csv import CsvLayout, read_report, report_path
from rollbook.sinks.report_files import ReportFolder
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import new_scratch_path

NO_FILTER = ReportFilter()

# Tutor reports require at least one filter, so organization-wide exports set a start date.
DEFAULT_DATE_FILTER = ReportFilter(date_from=date(2024, 1, 1))


def export_report(
    spark: SparkSession,
    source: Source,
    report: catalogue.Report,
    report_filter: ReportFilter,
    output: str | None = None,
) -> DataFrame:
    """Build any of the six reports for one filter, write it as CSV and return its rows."""
    content = _build(report, open_tables(spark, source), report_filter)
    sort_keys = report.layout.order
    ordered = (
        replace(content, compact=content.compact.orderBy(*sort_keys))
        if sort_keys
        else content
    )
    _folder(spark, output).write(
        ordered.rows, report.layout, _get_output_key(report), content.days
    )
    return content.rows


def tutor_detail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = DEFAULT_DATE_FILTER,
) -> DataFrame:
    """Export sessions with tutor and program names, using display headers."""
    return export_report(spark, source, catalogue.TUTOR_DETAIL, report_filter, output)


def tutor_calendar(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = DEFAULT_DATE_FILTER,
) -> DataFrame:
    """Export workload per tutor and program, with the tutor's daily attendance."""
    return export_report(spark, source, catalogue.TUTOR_CALENDAR, report_filter, output)


def student_detail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = NO_FILTER,
) -> DataFrame:
    """Export attendance records with student, subject, program and a present or absent mark."""
    return export_report(spark, source, catalogue.STUDENT_DETAIL, report_filter, output)


def student_calendar(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = NO_FILTER,
) -> DataFrame:
    """Export attendance totals per student, subject and program, with daily marks."""
    return export_report(
        spark, source, catalogue.STUDENT_CALENDAR, report_filter, output
    )


def assessment_detail(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = NO_FILTER,
) -> DataFrame:
    """Export assessment results with student, test details and percentage score."""
    return export_report(
        spark, source, catalogue.ASSESSMENT_DETAIL, report_filter, output
    )


def assessment_by_student(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_filter: ReportFilter = NO_FILTER,
) -> DataFrame:
    """Export assessment results sorted by student; ``line_number`` is the position in the file."""
    report = catalogue.ASSESSMENT_BY_STUDENT
    content = _build(report, open_tables(spark, source), report_filter)
    numbered = number_rows(content.rows, report.layout.order)
    _folder(spark, output).write(numbered, report.layout, _get_output_key(report))
    return numbered


def csv_roundtrip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the sessions' free-text fields to a CSV report and read them back.

    All values are preserved, except that empty strings are read as null.
    """
    output = output or new_scratch_path(spark, "export")
    key = "session_notes.csv"
    notes = open_tables(spark, source)["sessions"].select(
        "id", "session_date", "start_time", "student_count", "substitute", "notes"
    )
    _folder(spark, output).write(
        notes, CsvLayout({name: name for name in notes.columns}), key
    )
    return read_report(spark, report_path(output, key), notes.schema)


def extract_tutor_sessions(
    spark: SparkSession,
    source: Source,
    report_filter: ReportFilter = DEFAULT_DATE_FILTER,
) -> DataFrame:
    """Return sessions joined to tutors and programs, for querying rather than for export."""
    return extracts.tutor_sessions(_build_selection(spark, source, report_filter))


def extract_student_sessions(
    spark: SparkSession, source: Source, report_filter: ReportFilter = NO_FILTER
) -> DataFrame:
    """Return attendance joined to students, sessions, subjects and programs, with timestamps."""
    return extracts.student_sessions(_build_selection(spark, source, report_filter))


def extract_assessments(
    spark: SparkSession, source: Source, report_filter: ReportFilter = NO_FILTER
) -> DataFrame:
    """Return results joined to students, sessions, assessments and subjects, with timestamps."""
    return extracts.extract_student_assessments(
        _build_selection(spark, source, report_filter)
    )


def tutor_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return workload totals per tutor and program over all sessions, numbered in report order."""
    tables = open_tables(spark, source)
    return number_rows(summarize_workload(tables["sessions"], tables), WORKLOAD_KEYS)


def student_summary(
    spark: SparkSession, source: Source, report_filter: ReportFilter = NO_FILTER
) -> DataFrame:
    """Return attendance totals per student, subject and program, numbered in report order."""
    selection = _build_selection(spark, source, report_filter)
    totals = summarize_attendance(
        selection.rows_of("session_students"), selection.tables
    )
    return number_rows(totals, ["id", "subject", "program_name"])


def student_day_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the student calendar in long format, one row per marked day, for pivoting."""
    tables = open_tables(spark, source)
    return build_day_marks(
        aggregate_mark_chunks(build_entry_marks(tables["session_students"], tables)),
        tables,
    )


def student_calendar_per_program(
    spark: SparkSession,
    source: Source,
    report_filter: ReportFilter = NO_FILTER,
    fill: str = NO_SESSION,
) -> DataFrame:
    """Return student calendars with their own program's totals, using ``fill`` for empty days."""
    selection = _build_selection(spark, source, report_filter)
    return attendance_calendar(selection, fill, match_program=True).rows


def calendar_wide(
    spark: SparkSession,
    source: Source,
    entity: str = catalogue.TUTOR,
    report_filter: ReportFilter | None = None,
    fill: str = NO_SESSION,
) -> DataFrame:
    """Return the tutor or student calendar pivoted to one ``yyyy-MM-dd`` column per day."""
    if entity == catalogue.TUTOR:
        build_calendar = workload_calendar
        default_filter = DEFAULT_DATE_FILTER
    elif entity == catalogue.STUDENT:
        build_calendar = attendance_calendar
        default_filter = NO_FILTER
    else:
        raise ValueError(f"There is no calendar for the entity {entity!r}.")
    content = build_calendar(
        _build_selection(spark, source, report_filter or default_filter), fill
    )
    return pivot_day_columns(content.rows, content.days)


def calendar_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return session, tutor and student counts for every day from the first session to the last."""
    sessions = open_tables(spark, source)["sessions"].withColumn("day", day_of())
    daily_totals = sessions.groupBy("day").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("tutor_id").alias("active_tutors"),
        total("student_count").alias("total_students"),
    )
    spine = build_date_spine(compute_day_bounds(sessions))
    return (
        spine.join(daily_totals, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "session_day")
    )


def calendar_csv_readback(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the tutor calendar, then read the CSV back and compute daily totals."""
    output = output or new_scratch_path(spark, "export")
    tutor_calendar(spark, source, output)
    exported = read_report(
        spark, report_path(output, _get_output_key(catalogue.TUTOR_CALENDAR))
    )
    return calendar_day_totals(exported)


def calendar_day_totals(calendar: DataFrame, fill: str = NO_SESSION) -> DataFrame:
    """Count ``fill`` cells and ``P`` marks in each day column of a wide, string-typed calendar.

    Day columns are identified solely by their ``yyyy-MM-dd`` names.
    """
    positions = {
        name: pos for pos, name in enumerate(calendar.columns, 1) if _is_iso_date(name)
    }
    day_columns = create_literal_df(
        calendar.sparkSession,
        [(index, name, pos) for index, (name, pos) in enumerate(positions.items())],
        "day_index int, heading string, column_number int",
    )
    quoted_columns = ", ".join(f"`{name}`" for name in positions)
    cells = calendar.selectExpr(
        f"posexplode(CAST(array({quoted_columns}) AS array<string>)) AS (day_index, cell)"
    )
    cell_counts = cells.groupBy("day_index", "cell").agg(F.count("*").alias("rows"))
    totals = cell_counts.groupBy("day_index").agg(
        F.sum(F.when(F.col("cell") == fill, F.col("rows"))).alias("idle_rows"),
        F.sum(F.regexp_count("cell", F.lit(PRESENT)) * F.col("rows")).alias("marks"),
    )
    return (
        day_columns.join(totals, "day_index", "left")
        .select(
            day_of("heading").alias("session_day"),
            "column_number",
            "idle_rows",
            "marks",
        )
        .fillna(0)
    )


def _is_iso_date(column_name: str) -> bool:
    try:
        return date.fromisoformat(column_name).isoformat() == column_name
    except ValueError:
        return False


def _build_selection(
    spark: SparkSession, source: Source, report_filter: ReportFilter
) -> Selection:
    return Selection.of_filter(open_tables(spark, source), report_filter)


def _build(
    report: catalogue.Report, tables: Tables, report_filter: ReportFilter
) -> ReportContent:
    """Build a report. Assessment reports are empty if the filter matches no attendance at all."""
    selection = Selection.of_filter(tables, report_filter)
    content = report.build(selection)
    if report.source == catalogue.RESULTS and not has_matching_attendance(
        selection, report_filter
    ):
        return ReportContent(content.rows.limit(0))
    return content


def _folder(spark: SparkSession, output: str | None) -> ReportFolder:
    return ReportFolder(spark, output or new_scratch_path(spark, "export"))


def _get_output_key(report: catalogue.Report) -> str:
    return f"{report.name}.csv"
