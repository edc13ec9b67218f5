"""CLI entry point: ``python -m rollbook <command> --source <tables> --output <folder>``."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.analytics import (
    attendance,
    estimates,
    growth,
    scores,
    staffing,
    student_groups,
)
from rollbook.audits import deliveries, references, roll_calls, session_entries
from rollbook.models import (
    achievement,
    forecast,
    note_topics,
    risk,
    segments,
    value_added,
)
from rollbook.operators.filters import DATE_FIELDS, FILTER_FIELDS, ReportFilter
from rollbook.plans import exports, student_totals
from rollbook.plans.catalogue import REPORTS
from rollbook.service import demand, erasure, jobs, ledger, requests
from rollbook.session import session_builder
from rollbook.sources import snapshot
from rollbook.sources.database import Database
from rollbook.sources.schemas import SCHEMAS, SchemaMismatch
from rollbook.sources.tables import Source, open_tables
from rollbook.sources.warehouse import catalog_tables, store_bucketed
from rollbook.streaming import alerts, report_service, scoring, totals
from rollbook.streaming.live import BATCH_BYTES
from rollbook.workspace import qualify_path, scratch_space

BATCH_JOBS = {
    job.__name__: job
    for job in (
        jobs.report_service_batch,
        jobs.requests_outcome,
        jobs.pending_report_recovery,
        jobs.stale_report_refresh,
        jobs.tutor_detail_requests,
        jobs.tutor_calendar_requests,
        jobs.student_detail_requests,
        jobs.student_calendar_requests,
        jobs.assessment_detail_requests,
        jobs.assessment_by_student_requests,
        requests.requests_decode,
        requests.requests_route,
        requests.equivalent_requests,
        demand.request_match_counts,
        demand.request_filter_funnel,
        demand.stale_reports,
        demand.report_size_estimate,
        ledger.status_update,
        ledger.ledger_sync,
        ledger.ledger_reconciliation,
        erasure.erase_leavers,
        report_service.deliver_held_reports,
        exports.extract_tutor_sessions,
        exports.extract_student_sessions,
        exports.extract_assessments,
        exports.tutor_summary,
        exports.student_summary,
        exports.student_day_marks,
        exports.student_calendar_per_program,
        exports.calendar_wide,
        exports.calendar_spine,
        exports.calendar_csv_readback,
        student_totals.student_summary_merge,
        exports.csv_roundtrip,
        snapshot.table_snapshot,
        references.broken_link_audit,
        references.calendar_dropped_rows,
        roll_calls.headcount_reconciliation,
        roll_calls.attendance_dedup,
        roll_calls.results_without_attendance,
        session_entries.duplicate_sessions,
        session_entries.stray_session_dates,
        session_entries.start_time_audit,
        deliveries.delivery_audit,
        attendance.attendance_rollup,
        attendance.attendance_month_grid,
        attendance.chronic_absence,
        attendance.absence_streaks,
        attendance.weekly_attendance_trend,
        attendance.cohort_retention,
        staffing.tutor_timesheet,
        staffing.tutor_double_booking,
        staffing.tutor_continuity,
        scores.student_progress_card,
        scores.assessment_score_stats,
        scores.latest_score_rank,
        growth.pre_post_growth,
        growth.program_outcomes,
        growth.minutes_before_assessment,
        estimates.approx_students_served,
        estimates.approx_score_percentiles,
        estimates.session_audit_sample,
        student_groups.student_circles,
        student_groups.duplicate_student_clusters,
        achievement.ability_difficulty_fit,
        achievement.post_score_model,
        risk.absence_risk_model,
        risk.non_return_model,
        segments.student_segments,
        forecast.session_demand_forecast,
        value_added.tutor_value_added,
        note_topics.session_note_topics,
    )
}

STREAMING_JOBS = {
    "report_service": report_service.ReportService,
    "request_volume": totals.RequestVolume,
    "tutor_summary": totals.TutorSummary,
    "student_day_marks": totals.StudentDayMarks,
    "missing_roll_call": totals.MissingRollCalls,
    "assessment_scores": scoring.AssessmentScores,
    "absence_alerts": alerts.AbsenceAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    source, shared = _open_source(spark, options)
    try:
        with scratch_space(spark):
            options.command(spark, source, options, shared)
    except jobs.InvalidRequest as exc:
        print(f"Invalid request: {exc}", file=sys.stderr)
        return 2
    except (FileNotFoundError, SchemaMismatch) as exc:
        print(f"Unusable source: {exc}", file=sys.stderr)
        return 1
    return 0


def _export(
    spark: SparkSession, source: Source, options: Namespace, shared: dict
) -> None:
    report_filter = ReportFilter(
        **{field: getattr(options, field) for field in FILTER_FIELDS}
    )
    exports.export_report(
        spark, source, REPORTS[options.report], report_filter, shared["output"]
    )


def _request(
    spark: SparkSession, source: Source, options: Namespace, shared: dict
) -> None:
    jobs.serve_request(spark, source, options.body, **shared)


def _run(spark: SparkSession, source: Source, options: Namespace, shared: dict) -> None:
    job = BATCH_JOBS[options.job]
    result = job(spark, source, **_filter_job_kwargs(job, shared))
    result.write.parquet(f"{options.output}/results/{options.job}", mode="overwrite")


def _bucket(
    spark: SparkSession, source: Source, options: Namespace, shared: dict
) -> None:
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        {"name": options.database, "folder": qualify_path(spark, options.output)},
    )
    store_bucketed(spark, source, options.database, options.buckets)


def _live(
    spark: SparkSession, source: Source, options: Namespace, shared: dict
) -> None:
    job_class = STREAMING_JOBS[options.job]
    job = job_class(spark, source, **_filter_job_kwargs(job_class, shared))
    if options.replay:
        job.replay(batch_bytes=options.batch_bytes)
    streams = job.inbox_streams(dict.fromkeys(job.streamed, options.batch_bytes))
    job.start(*streams, every=options.every).awaitTermination()


def _filter_job_kwargs(job, shared: dict) -> dict:
    parameters = inspect.signature(job).parameters
    return {name: value for name, value in shared.items() if name in parameters}


def _open_source(spark: SparkSession, options: Namespace) -> tuple[Source, dict]:
    """Return the table source and the shared keyword arguments for jobs that accept them."""
    source = options.source
    shared = {"output": options.output}
    if source.startswith("jdbc:"):
        jdbc_options = (
            json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
        )
        database = Database(source, options.jdbc_schema, jdbc_options)
        source = database.tables(spark)
        if options.update_database:
            shared["ledger"] = ledger.DatabaseLedger(spark, database)
    elif source.startswith("catalog:"):
        source = catalog_tables(spark, source.removeprefix("catalog:"))
    if options.queue:
        queue = spark.read.schema(SCHEMAS["report_requests"]).parquet(options.queue)
        source = open_tables(spark, source).replacing(report_requests=queue)
    return source, shared


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, JDBC URL or catalog:<database>",
    )
    common.add_argument(
        "--output", required=True, help="folder for reports, ledger and results"
    )
    common.add_argument(
        "--queue", help="Parquet table of requests, if not among the tables"
    )
    common.add_argument("--jdbc-schema", help="database schema that holds the tables")
    common.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password, driver"
    )
    common.add_argument(
        "--update-database",
        action="store_true",
        help="mark reports done in the database instead of in <output>/ledger",
    )

    parser = ArgumentParser(prog="rollbook", description="Tutoring reports on Spark.")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    export = add_command("export", _export, "write one report as CSV")
    export.add_argument("report", choices=REPORTS)
    for field in FILTER_FIELDS:
        arg_type = date.fromisoformat if field in DATE_FIELDS else int
        export.add_argument(f"--{field.replace('_', '-')}", type=arg_type)

    request = add_command(
        "request", _request, "serve one request and update the ledger"
    )
    request.add_argument("body", help="the request as JSON text")

    run = add_command(
        "run", _run, "run a batch job and store its result in <output>/results"
    )
    run.add_argument(
        "job", choices=BATCH_JOBS, metavar="job", help=", ".join(BATCH_JOBS)
    )

    bucket = add_command(
        "bucket", _bucket, "copy the tables into a catalog database at <output>"
    )
    bucket.add_argument("database", help="name of the new database")
    bucket.add_argument(
        "--buckets", type=int, required=True, help="number of buckets per table"
    )

    live = add_command(
        "live", _live, "run a live job on the files that reach <output>/inbox"
    )
    live.add_argument("job", choices=STREAMING_JOBS)
    live.add_argument(
        "--every", help='keep running, with a batch e.g. every "30 seconds"'
    )
    live.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="most bytes at a time"
    )
    live.add_argument(
        "--replay", action="store_true", help="first work off the stored history"
    )
    return parser
