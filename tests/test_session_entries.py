"""Tests for the session data-entry audits. The malformed times are synthetic."""

from datetime import date

from rollbook.audits.session_entries import start_time_audit, stray_session_dates
from rollbook.functions.days import parse_minute_of_day
from rollbook.operators.layout import create_literal_df
from tests.support import at, collect_sorted_tuples

TIME_PARSING_CASES = {
    "16:30": 990,
    " 16:30:59 ": 990,
    "4:30 PM": 990,
    "4:30pm": 990,
    "9:05": 545,
    "00:00": 0,
    "12:15 AM": 15,
    "12:15 PM": 735,
    **dict.fromkeys(["", "24:00", "16:60", "16:3", "13:00 PM", "16:30\n", "noon"]),
    "9" * 30 + ":00": None,
}


def test_parses_valid_times_and_returns_null_for_invalid(spark):
    input_df = create_literal_df(
        spark, [(text,) for text in TIME_PARSING_CASES], "text string"
    )
    parsed_df = input_df.withColumn("minute", parse_minute_of_day("text"))
    assert dict(collect_sorted_tuples(parsed_df)) == TIME_PARSING_CASES


def test_start_time_audit_reports_each_finding_type(spark, make_source):
    cases = [
        ("2025-03-09 02:30:10", "2:30 AM"),
        ("2025-03-09 02:30", ""),
        ("2025-03-09 02:30", "2:30 PM"),
        ("2025-03-09 02:30", "half past two"),
        ("2025-03-09 00:00", "02:30"),
        ("2025-03-09 00:00", None),
    ]
    sessions = [
        {"id": id, "session_date": at(session_date), "start_time": start_time}
        for id, (session_date, start_time) in enumerate(cases)
    ]
    findings_df = start_time_audit(
        spark, make_source(sessions=[*sessions, {"id": 9, "start_time": "?"}])
    )
    assert collect_sorted_tuples(
        findings_df, "session_id", "finding", "typed_start"
    ) == [
        (2, "disagrees", at("2025-03-09 14:30")),
        (3, "unreadable", None),
        (4, "recoverable", at("2025-03-09 02:30")),
        (5, "no_time", None),
    ]


def test_detects_mistyped_year_and_suggests_correction(spark, make_source):
    days = ["2024-01-09", "2025-01-09", "2025-03-10", "2025-05-30", "2205-02-03"]
    sessions = [
        {"id": id, "semester_id": 2, "session_date": at(day)}
        for id, day in enumerate(days)
    ]
    outliers_df = stray_session_dates(spark, make_source(sessions=sessions))
    suggested_dates = dict(
        collect_sorted_tuples(outliers_df, "session_id", "likely_day")
    )
    assert suggested_dates == {0: date(2025, 1, 9), 4: date(2025, 2, 3)}
