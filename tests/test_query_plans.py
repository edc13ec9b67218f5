"""Check physical plans for performance regressions that small test tables would hide."""

from datetime import date

import pytest

from rollbook.analytics import attendance, estimates, scores
from rollbook.operators.filters import ReportFilter
from rollbook.plans import exports
from rollbook.plans.selection import Selection
from rollbook.service import ledger, requests
from rollbook.sources.tables import open_tables
from tests.support import get_executed_plan


def test_single_request_filters_are_pushed_down_to_scans(spark, awkward):
    report_filter = ReportFilter(program_id=2, subject_id=1, date_from=date(2025, 1, 5))
    df = exports.extract_student_sessions(spark, awkward, report_filter)
    plan = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(program_id,2)" in plan
    assert "EqualTo(subject_id,1)" in plan
    assert "GreaterThanOrEqual(session_date,2025-01-05T00:00)" in plan
    assert "notes" not in plan


def test_small_request_batch_does_not_shuffle_large_attendance_table(
    spark, school_year
):
    tables = open_tables(spark, school_year)
    requests_df = requests.get_valid_requests(tables["report_requests"]).filter(
        "location_id = 2"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        selection = Selection.of_requests(tables, requests_df, requests_df.count())
        plan = get_executed_plan(selection.rows_of("session_students"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_single_location_report_does_not_shuffle_students_table(spark, make_source):
    source = make_source(
        sessions=[{"id": id, "location_id": id % 500} for id in range(5000)],
        session_students=[
            {"id": id, "session_id": id // 5, "student_id": id} for id in range(25_000)
        ],
        students=[{"id": id, "first_name": f"Child {id}"} for id in range(25_000)],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        df = exports.extract_student_sessions(
            spark, source, ReportFilter(location_id=7)
        )
        assert "students.parquet" in " ".join(df.inputFiles())
        assert "hashpartitioning" not in get_executed_plan(df) and df.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audit_sample_applies_partial_limit_before_shuffle(spark, awkward):
    assert ", 20, Partial" in get_executed_plan(
        estimates.session_audit_sample(spark, awkward)
    )
