"""Tests for the six reports, using handwritten input rows and explicit expected values."""

import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from rollbook.functions.scores import normalized_score
from rollbook.operators.filters import ReportFilter
from rollbook.operators.layout import create_literal_df
from rollbook.plans import exports
from rollbook.plans.assessment_reports import SCORE_COLUMNS, build_assessment_detail
from rollbook.plans.selection import Selection
from rollbook.plans.sql import STUDENT_CALENDAR_PER_PROGRAM_SQL
from rollbook.plans.student_totals import StudentTotals
from rollbook.plans.tutor_reports import SESSION_LIST_SCHEMA, build_tutor_detail
from rollbook.sources.tables import open_tables
from tests.support import (
    assert_matches_sql,
    at,
    read_csv,
    collect_sorted_tuples,
    write_tables,
)

PROGRAMS = [{"id": 1, "program_name": "Alpha"}, {"id": 2, "program_name": "Beta"}]


@pytest.fixture(scope="module")
def september(tmp_path_factory):
    """Session 3 has no program and session 4 a deleted tutor; entry 14 has a deleted subject."""
    columns = (
        "id",
        "tutor_id",
        "location_id",
        "program_id",
        "subject_id",
        "student_count",
    )
    sessions = [
        dict(
            zip(columns, values),
            session_date=at(start),
            substitute=substitute,
            semester_id=1,
        )
        for *values, start, substitute in [
            (1, 1, 10, 1, 1, 3, "2025-09-01 09:00", False),
            (2, 1, 10, 2, 2, None, "2025-09-01 14:00", None),
            (3, 1, 20, None, 1, 4, "2025-09-03 23:59:59.999999", True),
            (4, 9, 20, 1, 1, 2, "2025-09-04 00:00", False),
        ]
    ]
    entries = [
        dict(
            zip(("id", "session_id", "subject_id", "duration", "absent"), values),
            student_id=5,
        )
        for values in [
            (12, 1, 1, 30, True),
            (11, 1, 1, 30, False),
            (13, 2, 1, None, None),
            (14, 4, 7, 20, False),
        ]
    ]
    return write_tables(
        tmp_path_factory.mktemp("september"),
        sessions=sessions,
        session_students=entries,
        assessments_students=[
            {"student_id": 5, "assessment_id": 1, "session_id": session_id, "score": 18}
            for session_id in (1, 3)
        ],
        students=[{"id": 5, "first_name": "Noor", "last_name": "Vale"}],
        tutors=[{"id": 1, "first_name": "Kim", "last_name": "Ode"}],
        programs=PROGRAMS,
        subjects=[{"id": 1, "title": "Math"}],
        assessments=[{"id": 1, "max_score": 20}],
    )


@pytest.mark.parametrize(
    ("report_filter", "session_ids"),
    [
        (ReportFilter(), []),
        (ReportFilter(location_id=10), [1, 2]),
        (ReportFilter(location_id=20, program_id=1, semester_id=1), [4]),
        (ReportFilter(location_id=30), []),
        (ReportFilter(subject_id=2), [2]),
        (ReportFilter(date_from=date(2025, 9, 3)), [3, 4]),
        (ReportFilter(date_from=date(2025, 9, 1), date_to=date(2025, 9, 3)), [1, 2, 3]),
        (ReportFilter(date_from=date(2025, 9, 3), date_to=date(2025, 9, 1)), []),
        (ReportFilter(semester_id=1, date_to=date(2025, 9, 1)), [1, 2, 3, 4]),
    ],
)
def test_filters_select_tutor_sessions(spark, september, report_filter, session_ids):
    sessions_df = exports.extract_tutor_sessions(spark, september, report_filter)
    assert [
        id for (id,) in collect_sorted_tuples(sessions_df, "session_id")
    ] == session_ids


def test_student_subject_filter_applies_to_entry_not_session(spark, september):
    sessions_df = exports.extract_student_sessions(
        spark, september, ReportFilter(subject_id=1)
    )
    assert collect_sorted_tuples(sessions_df, "session_id") == [(11,), (12,), (13,)]


def test_tutor_detail_file_has_display_headers(spark, september, output):
    exports.tutor_detail(spark, september, output, ReportFilter(location_id=20))
    header, *lines = read_csv(output, "tutor_detail.csv")
    assert ", ".join(header) == (
        "Tutor id, First name, Last name, Session id, Student count, Session date, Duration,"
        " Notes, Program name, Start time, Substitute"
    )
    assert sorted(lines) == [
        [
            "1",
            "Kim",
            "Ode",
            "3",
            "4",
            "2025-09-03 23:59:59.999999",
            "",
            "",
            "",
            "",
            "True",
        ],
        ["9", "", "", "4", "2", "2025-09-04 00:00:00", "", "", "Alpha", "", "False"],
    ]


def test_tutor_calendar_is_shared_across_programs_and_spans_selected_days(
    spark, september, output
):
    exports.tutor_calendar(spark, september, output)
    header, *lines = read_csv(output, "tutor_calendar.csv")
    assert header[:4] == ["First name", "Last name", "Tutor id", "Program name"]
    assert header[4:7] == ["total_students", "substitute_flag", "sessions"]
    assert header[7:] == ["2025-09-01", "2025-09-02", "2025-09-03", "2025-09-04"]
    assert lines == [
        ["Kim", "Ode", "1", "Alpha", "3", "No", "1", "P ,P", "N", "P", "N"],
        ["Kim", "Ode", "1", "Beta", "0", "No", "1", "P ,P", "N", "P", "N"],
    ]


def test_student_totals_are_joined_to_every_program_calendar(spark, september, output):
    exports.student_calendar(spark, september, output)
    assert [line[4:] for line in read_csv(output, "student_calendar.csv")[1:]] == [
        ["Alpha", "60", "1", "2", "P ,A", "A", "A", "A"],
        ["Alpha", "60", "1", "2", "P", "A", "A", "A"],
        ["Beta", "0", "0", "1", "P ,A", "A", "A", "A"],
        ["Beta", "0", "0", "1", "P", "A", "A", "A"],
    ]


def test_per_program_calendar_distinguishes_unscheduled_days_from_absences(
    spark, september
):
    calendar_df = exports.student_calendar_per_program(spark, september)
    assert collect_sorted_tuples(calendar_df, "program_name", "day_cells") == [
        ("Alpha", "P ,A|N|N|N"),
        ("Beta", "P|N|N|N"),
    ]


def test_skewed_calendar_cell_preserves_order_when_built_in_chunks(
    spark, make_source, as_if_large
):
    start_times = [
        at("2025-09-01 15:00"),
        at("2025-09-01 09:00"),
        at("2025-09-03 09:00"),
        None,
    ]
    rng = random.Random(4)
    entries = [
        {
            "id": id,
            "student_id": 1,
            "session_id": rng.randrange(4),
            "absent": rng.random() < 0.5,
        }
        for id in rng.sample(range(-100_000, 100_000), 20_000)
    ]
    source = make_source(
        sessions=[
            {"id": id, "program_id": 1, "session_date": s}
            for id, s in enumerate(start_times)
        ],
        session_students=entries,
        students=[{"id": 1, "first_name": "Walk-in", "last_name": "Guest"}],
        programs=PROGRAMS,
    )
    calendar_df = exports.student_calendar_per_program(spark, source)
    assert (
        assert_matches_sql(calendar_df, source, STUDENT_CALENDAR_PER_PROGRAM_SQL) == 1
    )


def test_wide_calendars_have_one_column_per_day_and_custom_fill(spark, september):
    days = ["2025-09-01", "2025-09-02", "2025-09-03", "2025-09-04"]
    tutors_df = exports.calendar_wide(spark, september, fill="it's free")
    assert tutors_df.columns[7:] == days
    assert set(collect_sorted_tuples(tutors_df, *days)) == {
        ("P ,P", "it's free", "P", "it's free")
    }
    students_df = exports.calendar_wide(spark, september, "student", fill="")
    assert set(collect_sorted_tuples(students_df, *days)) == {
        ("P ,A", "", "", ""),
        ("P", "", "", ""),
    }


def test_wide_calendar_without_sessions_has_no_day_columns(spark, empty):
    assert len(exports.calendar_wide(spark, empty).columns) == 7


@pytest.mark.parametrize("arguments", [{"entity": "guardian"}, {"fill": "a|b"}])
def test_wide_calendar_rejects_invalid_arguments(spark, september, arguments):
    with pytest.raises(ValueError):
        exports.calendar_wide(spark, september, **arguments)


def test_assessment_detail_requires_attendance_matching_filter(spark, september):
    day = date(2025, 9, 3)
    no_attendance_filter = ReportFilter(date_from=day, date_to=day)
    assert exports.assessment_detail(
        spark, september, report_filter=no_attendance_filter
    ).isEmpty()
    detail_df = exports.assessment_detail(
        spark, september, report_filter=ReportFilter(date_from=day)
    )
    assert collect_sorted_tuples(detail_df, "session_id", "normalized_score") == [
        (3, 90.0)
    ]


def test_finds_attendance_present_only_in_last_session(spark, make_source):
    source = make_source(
        sessions=[{"id": id} for id in range(200)],
        session_students=[
            {"id": id, "session_id": id, "student_id": id} for id in range(200)
        ],
        assessments_students=[{"session_id": 0, "student_id": 199}],
        students=[{"id": 199}],
    )
    assert collect_sorted_tuples(exports.assessment_detail(spark, source), "id") == [
        (199,)
    ]


def test_normalized_score_rounds_half_even_to_two_decimals(spark):
    cases = [
        (1, 32, 3.12),
        (0.23, 40, 0.57),
        (12, 10, 120.0),
        (5, 0, None),
        (5, None, None),
    ]
    df = create_literal_df(
        spark, cases, "score double, max_score double, expected double"
    )
    assert all(
        actual == expected
        for actual, expected in df.select(normalized_score(), "expected").take(9)
    )


def test_assessment_by_student_is_written_in_line_number_order(spark, awkward, output):
    scores_df = exports.assessment_by_student(spark, awkward, output)
    header, *lines = read_csv(output, "assessment_by_student.csv")
    assert header == list(SCORE_COLUMNS)
    assert [
        (line_number, int(line[0]), int(line[4]))
        for line_number, line in enumerate(lines, 1)
    ] == collect_sorted_tuples(scores_df, "line_number", "id", "session_id")


def test_tutor_detail_fills_missing_columns_and_drops_extra_columns(spark):
    schema = "program_id int, first_name string, duration int"
    detail_df = build_tutor_detail(create_literal_df(spark, [(4, "Kim", 7)], schema))
    assert detail_df.schema == SESSION_LIST_SCHEMA
    non_null_values = {
        name: value
        for name, value in detail_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {"first_name": "Kim", "duration": 7}


def test_assessment_detail_raises_on_missing_column(spark, september):
    with pytest.raises(AnalysisException):
        build_assessment_detail(
            exports.extract_assessments(spark, september).drop("letter")
        )


def test_student_totals_merge_is_idempotent(spark, september, output):
    tables = open_tables(spark, september)
    entries_df = Selection.of_filter(tables, ReportFilter()).rows_of("session_students")
    totals = StudentTotals(spark, tables, output)
    totals.merge(entries_df.filter("id = 11"), load=1)
    for _ in range(2):
        totals.merge(entries_df.filter("id > 11"), load=5)
        assert collect_sorted_tuples(totals.read()) == [
            (5, "Math", "Alpha", 60, 1, 2, "updated"),
            (5, "Math", "Beta", 0, 0, 1, "inserted"),
        ]
    with pytest.raises(ValueError, match="must rise"):
        totals.merge(entries_df, load=3)
