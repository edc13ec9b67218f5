"""Registry of the six report types and the request fields that select each one."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.plans import assessment_reports, student_reports, tutor_reports
from rollbook.plans.content import ReportContent
from rollbook.plans.selection import Selection
from rollbook.sinks.report_csv import CsvLayout

# Valid values for a request's entity field.
TUTOR = "tutor"
STUDENT = "student"

# Source tables for report rows.
SESSIONS = "sessions"
ATTENDANCE = "session_students"
RESULTS = "assessments_students"


@dataclass(frozen=True)
class Report:
    """Definition of a report type. A ``data_type`` of ``None`` matches any requested value."""

    name: str
    entity: str
    data_type: str | None
    sort_key: str
    source: str
    build: Callable[[Selection], ReportContent]
    layout: CsvLayout


TUTOR_DETAIL = Report(
    name="tutor_detail",
    entity=TUTOR,
    data_type=None,
    sort_key="all",
    source=SESSIONS,
    build=tutor_reports.session_list,
    layout=tutor_reports.SESSION_LIST_LAYOUT,
)
TUTOR_CALENDAR = Report(
    name="tutor_calendar",
    entity=TUTOR,
    data_type=None,
    sort_key="group_tutors",
    source=SESSIONS,
    build=tutor_reports.workload_calendar,
    layout=tutor_reports.WORKLOAD_CALENDAR_LAYOUT,
)
STUDENT_DETAIL = Report(
    name="student_detail",
    entity=STUDENT,
    data_type="Sessions",
    sort_key="all",
    source=ATTENDANCE,
    build=student_reports.attendance_list,
    layout=student_reports.ATTENDANCE_LIST_LAYOUT,
)
STUDENT_CALENDAR = Report(
    name="student_calendar",
    entity=STUDENT,
    data_type="Sessions",
    sort_key="group_students",
    source=ATTENDANCE,
    build=student_reports.attendance_calendar,
    layout=student_reports.ATTENDANCE_CALENDAR_LAYOUT,
)
ASSESSMENT_DETAIL = Report(
    name="assessment_detail",
    entity=STUDENT,
    data_type="Assessments",
    sort_key="all",
    source=RESULTS,
    build=assessment_reports.score_list,
    layout=assessment_reports.SCORE_LIST_LAYOUT,
)
ASSESSMENT_BY_STUDENT = Report(
    name="assessment_by_student",
    entity=STUDENT,
    data_type="Assessments",
    sort_key="group_students",
    source=RESULTS,
    build=assessment_reports.score_list,
    layout=assessment_reports.SCORES_BY_STUDENT_LAYOUT,
)

REPORTS = {
    report.name: report
    for report in (
        TUTOR_DETAIL,
        TUTOR_CALENDAR,
        STUDENT_DETAIL,
        STUDENT_CALENDAR,
        ASSESSMENT_DETAIL,
        ASSESSMENT_BY_STUDENT,
    )
}


def get_report_attribute(value_fn: Callable[[Report], object]) -> Column:
    """Map a request's ``report`` to the SQL value from ``value_fn``; null for unknown reports."""
    cases = [
        f"WHEN '{name}' THEN {value_fn(report)}" for name, report in REPORTS.items()
    ]
    return F.expr(f"CASE report {' '.join(cases)} END")
