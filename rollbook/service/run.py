"""Run the report service on one batch of requests.

Every request gets an outcome:

- ``invalid``: the message failed validation. Nothing is written.
- ``no_data``: a tutor request matches no sessions, or a student request matches no attendance.
  Nothing is written, so the request stays pending.
- ``no_report``: data matches, but the report type is unknown or there are no results for it. The
  key is marked done without writing a file.
- ``written``: the report is written, and only then is its key marked done.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import attrgetter, call

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.days import inclusive_day_count
from rollbook.operators.joins import join_groups
from rollbook.operators.layout import conform_to_schema, union_by_name
from rollbook.plans.catalogue import (
    ATTENDANCE,
    REPORTS,
    RESULTS,
    SESSIONS,
    STUDENT,
    TUTOR,
    Report,
    get_report_attribute,
)
from rollbook.plans.content import ReportContent
from rollbook.plans.lessons import attended_lessons, kept_lessons, selected_lessons
from rollbook.plans.selection import Selection
from rollbook.service.ledger import Ledger
from rollbook.service.requests import CONTENT_KEYS, deduplicate_by_content, is_valid
from rollbook.session import run_concurrently
from rollbook.sinks.report_files import ReportSpec, ReportFolder, ReportWriteError
from rollbook.sources.schemas import BIGINT, BOOLEAN, DATE, build_schema
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, materialize_measuring

INVALID = "invalid"
NO_DATA = "no_data"
NO_REPORT = "no_report"
WRITTEN = "written"

# Schema of the partial match statistics that a run collects and then aggregates per request.
_MATCH_STATS_SCHEMA = build_schema(
    message_id=BIGINT,
    has_sessions=BOOLEAN,
    has_attendance=BOOLEAN,
    is_row=BOOLEAN,
    first_day=DATE,
    last_day=DATE,
)

# Match flags implied when a request's report has a row or a date range.
_MATCH_FLAGS_BY_SOURCE = {
    SESSIONS: {"has_sessions": True},
    ATTENDANCE: {"has_attendance": True},
    RESULTS: {},
}

# Materializing one selected session's attendance costs about as much as reading this many lessons.
LESSONS_PER_SESSION = 4


class ReportRun:
    """The report rows and outcomes for a batch of decoded requests.

    Sessions are matched to all requests once, and attendance and results are each joined once,
    before the work branches by report, so the number of Spark jobs does not grow with the number
    of requests. Requests are deduplicated by content: only the first of each group is built, and
    its ID becomes the group's ``content_id``. The rows are materialized, and outcomes, headers and
    files all derive from that snapshot, so they stay consistent if the source changes mid-run.

    A dense batch, which selects the sessions of a large table several times over, materializes only
    the pairs that appear in a report. Its other requests only check whether attendance exists.
    Runs that share a ``lessons_path`` cache the attended lessons there until the tables change.
    Once the cache exists, all but small batches use it.

    :attr:`outcomes` has each message's ``s3_output_key``, ``report`` and ``outcome``. Written
    reports also have ``row_count`` and ``column_count``; calendars add ``first_day`` and ``last_day``.
    """

    def __init__(
        self, tables: Tables, requests_df: DataFrame, lessons_path: str | None = None
    ):
        spark = tables["sessions"].sparkSession
        requests_df = requests_df.selectExpr(
            "message_id", *CONTENT_KEYS, "s3_output_key", "problem"
        )
        self.requests = materialize(requests_df, spark)
        unique_requests_df, self._asked = materialize_measuring(
            deduplicate_by_content(self.requests.filter(is_valid())).withColumnRenamed(
                "first_message_id", "message_id"
            ),
            contents=F.count("*"),
            students=F.count_if(F.col("entity") == STUDENT),
            reports=F.collect_set("report"),
        )
        self._selection = Selection.of_requests(
            tables, unique_requests_df, self._asked["contents"] or 0
        )
        self._firsts = unique_requests_df
        self._lessons = partial(attended_lessons, spark, tables, lessons_path)
        self._kept_lessons = partial(kept_lessons, spark, tables, lessons_path)
        self._built: dict[str, ReportContent] = {}
        stats_per_source = run_concurrently(
            spark, self._work_off, [ATTENDANCE, RESULTS, SESSIONS]
        )
        self.outcomes = materialize(
            _aggregate_outcomes(
                self.requests, unique_requests_df, sum(stats_per_source, [])
            )
        )

    def written(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") == WRITTEN)

    def finished(self, unwritten_df: DataFrame | None = None) -> DataFrame:
        """Return requests to mark done: ``no_report``, or ``written`` and not in ``unwritten_df``."""
        written_df = self.written()
        if unwritten_df is not None:
            written_df = written_df.join(unwritten_df, "s3_output_key", "left_anti")
        return written_df.unionByName(
            self.outcomes.filter(F.col("outcome") == NO_REPORT)
        )

    def rows(self, report: Report) -> DataFrame:
        """Return the rows of all written requests for one report type, keyed by ``message_id``."""
        if report.name not in self._built:
            return report.build(self._selection.only(F.lit(False))).rows
        written_df = self.written().filter(F.col("report") == report.name)
        written_df = written_df.select("message_id", "content_id")
        rows = _key_by_content_id(self._built[report.name].rows)
        return written_df.join(rows, "content_id").drop("content_id")

    def write_files(
        self, folder: ReportFolder, files_df: DataFrame
    ) -> DataFrame | None:
        """Write reports for the given ``written`` requests (one per key) and return any failures."""
        report_specs = {
            name: ReportSpec(
                REPORTS[name].layout, _key_by_content_id(content.compact), content.fill
            )
            for name, content in sorted(self._built.items())
        }
        return folder.write_all(files_df, report_specs)

    def _work_off(self, source: str) -> list[DataFrame]:
        """Build the requested reports for one source table and return the match statistics."""
        requested_reports = [
            REPORTS[name] for name in sorted(self._asked["reports"] or ())
        ]
        source_reports = [
            report for report in requested_reports if report.source == source
        ]
        selection, jobs = self._selection, []
        is_source_report = (
            F.col("report")
            .isin([report.name for report in source_reports])
            .eqNullSafe(True)
        )
        if source == SESSIONS:
            tutor_selection = selection.only(
                (F.col("entity") == TUTOR) & ~is_source_report
            )
            jobs.append(
                partial(
                    _flag_matched_requests, tutor_selection.sessions, has_sessions=True
                )
            )
        if source == ATTENDANCE and self._asked["students"]:
            student_selection = selection.only(F.col("entity") == STUDENT)
            use_lessons = selection.is_dense or self._gains_by_kept_lessons()
            if use_lessons:
                student_selection = student_selection.only(is_source_report)
                other_requests_df = self._firsts.filter(
                    (F.col("entity") == STUDENT) & ~is_source_report
                )
                jobs.append(partial(self._find_attended, other_requests_df))
            selection = student_selection.storing_attendance(
                any(report.layout.is_calendar for report in source_reports)
            )
            if not use_lessons:
                other_selection = selection.only(~is_source_report)
                jobs.append(
                    partial(
                        _flag_matched_requests,
                        other_selection.attendance,
                        has_attendance=True,
                    )
                )
        for _, reports in groupby(source_reports, attrgetter("build")):
            jobs.append(partial(self._build, selection, list(reports)))
        return run_concurrently(selection.scope.sparkSession, call, jobs)

    def _gains_by_kept_lessons(self) -> bool:
        cached_lessons_df = self._kept_lessons()
        scope_df = self._selection.scope
        return (
            cached_lessons_df is not None
            and cached_lessons_df.count() <= LESSONS_PER_SESSION * scope_df.count()
        )

    def _find_attended(self, requests_df: DataFrame) -> DataFrame:
        return _flag_matched_requests(
            partial(selected_lessons, self._lessons(), requests_df), has_attendance=True
        )

    def _build(self, selection: Selection, reports: Sequence[Report]) -> DataFrame:
        """Build reports that differ only in layout and return their match statistics."""
        first_report = reports[0]
        content = first_report.build(
            selection.only(F.col("report").isin([report.name for report in reports]))
        )
        # An attendance list is only a projection of data that is already materialized.
        is_materialized = (
            first_report.source == ATTENDANCE and not first_report.layout.is_calendar
        )
        rows = content.compact if is_materialized else materialize(content.compact)
        self._built |= {
            report.name: replace(content, compact=rows) for report in reports
        }
        to_stats = partial(
            _to_match_stats, **_MATCH_FLAGS_BY_SOURCE[first_report.source]
        )
        stats_df = to_stats(rows, is_row=True)
        return (
            stats_df.union(to_stats(content.days))
            if first_report.layout.is_calendar
            else stats_df
        )


def process_requests(
    tables: Tables, requests_df: DataFrame, output: str, ledger: Ledger
) -> ReportRun:
    """Write the reports for decoded requests under ``<output>/reports/``, then update the ledger.

    A failed write raises an error and leaves its key pending. If only individual keys fail, such as
    names too long for the storage, the other requests are completed first. Safe to rerun.
    """
    run = ReportRun(tables, requests_df)
    folder = ReportFolder(run.outcomes.sparkSession, output)
    failed_df = run.write_files(
        folder, materialize(get_latest_request_per_key(run.written()))
    )
    if failed_df is not None:
        ledger.mark_done(run.finished(failed_df))
        raise ReportWriteError(failed_df)
    ledger.mark_done(run.finished())
    return run


def classify_outcome(has_data: Column, has_report: Column) -> Column:
    """Classify a decoded request by whether it is valid, matches data and produces a report."""
    return (
        F.when(~is_valid(), INVALID)
        .when(has_data & has_report, WRITTEN)
        .when(has_data, NO_REPORT)
        .otherwise(NO_DATA)
    )


def get_latest_request_per_key(requests_df: DataFrame) -> DataFrame:
    """Return the request with the highest message ID for each output key."""
    window = Window.partitionBy("s3_output_key").orderBy(F.desc("message_id"))
    ranked_df = requests_df.withColumn("_recency", F.row_number().over(window))
    return ranked_df.filter(F.col("_recency") == 1).drop("_recency")


def _key_by_content_id(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("message_id", "content_id")


def _flag_matched_requests(rows: Callable[[], DataFrame], **facts: bool) -> DataFrame:
    """Return one match statistics row, with the flags in ``facts``, per request in ``rows()``."""
    return _to_match_stats(materialize(rows().select("message_id").distinct()), **facts)


def _to_match_stats(rows: DataFrame, **facts: bool) -> DataFrame:
    return conform_to_schema(
        rows.withColumns({name: F.lit(value) for name, value in facts.items()}),
        _MATCH_STATS_SCHEMA,
    )


def _aggregate_outcomes(
    requests_df: DataFrame,
    unique_requests_df: DataFrame,
    stats_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Derive every request's outcome from the match statistics of the deduplicated requests."""
    content_stats_df = (
        union_by_name(stats_dfs)
        .groupBy("message_id")
        .agg(
            F.bool_or("has_sessions").alias("has_sessions"),
            F.bool_or("has_attendance").alias("has_attendance"),
            F.count_if("is_row").alias("rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .join(unique_requests_df, "message_id")
        .withColumnRenamed("message_id", "content_id")
    )
    has_data = F.expr(f"if(entity = '{TUTOR}', has_sessions, has_attendance)")
    # A calendar is written even if it has only a header.
    has_report = (F.col("rows") > 0) | get_report_attribute(
        lambda report: report.layout.is_calendar
    )
    day_count = F.zeroifnull(inclusive_day_count("first_day", "last_day"))
    column_count = (
        get_report_attribute(lambda report: len(report.layout.headers)) + day_count
    )
    is_written = F.col("outcome") == WRITTEN
    return (
        join_groups(requests_df, content_stats_df, CONTENT_KEYS, "left")
        .withColumn("outcome", classify_outcome(has_data, has_report))
        .select(
            "message_id",
            "s3_output_key",
            F.when(is_valid(), F.col("report")).alias("report"),
            "outcome",
            "content_id",
            F.when(is_written, F.col("rows")).alias("row_count"),
            F.when(is_written, column_count).alias("column_count"),
            "first_day",
            "last_day",
        )
    )
