"""Test the CLI in-process using the shared test Spark session."""

import pytest

from rollbook.analytics.facts import get_attendance_records
from rollbook.analytics.sql import CHRONIC_ABSENCE_SQL
from rollbook.cli import main
from rollbook.sources.warehouse import catalog_tables
from rollbook.streaming.scoring import AssessmentScores
from rollbook.streaming.sql import ASSESSMENT_SCORES_SQL
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    read_csv,
    make_request_body,
)


@pytest.fixture
def run(spark, awkward, output):
    return lambda *args: main([*args, "--source", awkward, "--output", output])


def test_export_and_request_write_the_same_report(run, output):
    assert (
        run(
            "export",
            "student_detail",
            "--location-id",
            "2",
            "--date-from",
            "2025-01-01",
        )
        == 0
    )
    assert run("request", make_request_body(location_id=2, date="2025-01-01")) == 0
    exported = read_csv(output, "student_detail.csv")
    assert len(exported) > 1 and sorted(exported) == sorted(
        read_csv(output, "report.csv")
    )


def test_invalid_request_reports_validation_error(run, capsys):
    assert run("request", make_request_body(entity="guardian")) == 2
    assert "bad_entity" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(spark, output, capsys):
    assert main(["run", "calendar_spine", "--source", output, "--output", output]) == 1
    assert "sessions.parquet does not exist" in capsys.readouterr().err


def test_run_writes_result_to_parquet(spark, run, awkward, output):
    assert run("run", "chronic_absence") == 0
    result_df = spark.read.parquet(f"{output}/results/chronic_absence")
    assert_matches_sql(result_df, awkward, CHRONIC_ABSENCE_SQL)


def test_bucketed_tables_work_as_source_and_join_without_shuffle(
    spark, school_year, as_if_large, output
):
    bucket_args = [
        "--source",
        school_year,
        "--output",
        f"{output}/tables",
        "--buckets",
        "3",
    ]
    assert main(["bucket", "school", *bucket_args]) == 0
    assert "Exchange" not in get_executed_plan(
        get_attendance_records(catalog_tables(spark, "school"))
    )
    assert (
        main(
            ["run", "chronic_absence", "--source", "catalog:school", "--output", output]
        )
        == 0
    )
    result_df = spark.read.parquet(f"{output}/results/chronic_absence")
    assert_matches_sql(result_df, school_year, CHRONIC_ABSENCE_SQL)


def test_live_replay_processes_historical_data(spark, run, awkward, output):
    assert run("live", "assessment_scores", "--replay") == 0
    result_df = AssessmentScores(spark, awkward, output).read()
    assert_matches_sql(result_df, awkward, ASSESSMENT_SCORES_SQL)
