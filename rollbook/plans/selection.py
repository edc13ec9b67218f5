"""Select the source rows that match a single report request or a batch of requests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.marks import subject_label
from rollbook.operators.filters import (
    SCOPE_FIELDS,
    FILTER_COLUMNS,
    ReportFilter,
    build_session_prefilter,
    matches_id_filters,
    has_any_filter,
    matches_session_filters,
)
from rollbook.operators.joins import (
    SAMPLE_SHARE,
    can_broadcast,
    for_all_cores,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from rollbook.operators.matching import match_sessions
from rollbook.session import run_concurrently
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize, materialize_measuring

# For batches of up to this many requests, filters are pushed down to the sessions scan.
FEW_REQUESTS = 32

# A batch is dense if both the session count and the average requests per session exceed these.
MANY_SESSIONS = 500_000
DENSE_REQUESTS_PER_SESSION = 2

# The attendance existence check probes this many rows before falling back to the full join.
PROBE_ROW_LIMIT = 50

# A batch materializes each row once per matching request, with only the values its report uses.
_SESSION_COLUMN_USAGE = {
    ("tutor_id", "student_count", "substitute"): ("tutor_detail", "tutor_calendar"),
    ("start_time", "duration", "notes"): ("tutor_detail",),
}
_ATTENDANCE_COLUMN_USAGE = {
    (
        "id",
        "student_id",
        "absent",
        "duration",
        "session_date",
        "subject",
        "program_name",
    ): (
        "student_detail",
        "student_calendar",
    ),
    (
        "first_name",
        "last_name",
        "grade_level",
        "timeframe",
        "timeframe_start",
        "timeframe_end",
    ): ("student_detail",),
}


def with_subject_and_program(attendance: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``subject`` and ``program_name`` report labels to attendance rows."""
    joined = lookup_join(attendance, "subject_id", tables["subjects"], "title")
    labelled = joined.withColumn("subject", subject_label("subject_id", "title")).drop(
        "title"
    )
    return lookup_join(labelled, "program_id", tables["programs"], "program_name")


@dataclass(frozen=True)
class Selection:
    """The source rows selected by one or more requests.

    ``scope`` holds the sessions matching the scope and date filters, along with the filter values.
    ``by`` lists the request key columns; every extract and report starts with them, so one plan
    serves any number of requests.

    A potentially small scope is materialized, and ``session_ids`` then holds its min and max id.
    Once Spark knows it is small, it filters out other rows during the scan, without a shuffle. If
    a batch ``is_dense``, its scope is several times larger than the sessions table. Each report
    then joins the sessions to its own requests on read, using a materialized copy of the sessions
    unless they are already in Parquet files.
    """

    tables: Tables
    scope: DataFrame
    by: tuple[str, ...] = ()
    session_ids: tuple[int | None, int | None] | None = None
    stored_attendance: DataFrame | None = None
    known_hot: list[int | None] | None = None
    is_dense: bool = False

    @classmethod
    def of_filter(cls, tables: Tables, report_filter: ReportFilter) -> "Selection":
        scope = (
            tables["sessions"]
            .withColumns(report_filter.columns())
            .filter(matches_session_filters())
        )
        selection = cls(tables, _with_tutor_filter_flag(scope))
        return (
            selection
            if report_filter.location_id is None
            else selection._storing_scope()
        )

    @classmethod
    def of_requests(
        cls, tables: Tables, requests: DataFrame, num_requests: int
    ) -> "Selection":
        """Build the selection for valid requests. The scope includes ``entity`` and ``report``."""
        sessions = tables["sessions"]
        is_dense = False
        is_mutable_source = tables.folder is None
        if num_requests <= FEW_REQUESTS:
            filters = [
                ReportFilter.of_request(request) for request in requests.collect()
            ]
            sessions = sessions.filter(build_session_prefilter(filters))
        else:
            is_dense = _is_dense(sessions, requests, num_requests)
            sessions = for_all_cores(sessions, "id")
            tables = tables.changing(
                "session_students", partial(for_all_cores, key="session_id")
            )
        if is_dense and is_mutable_source:
            sessions = materialize(sessions)
        scope = _with_tutor_filter_flag(
            match_sessions(sessions, requests, num_requests, "entity", "report")
        )
        required_columns = [
            "entity",
            "id",
            "session_date",
            "program_id",
            FILTER_COLUMNS["subject_id"],
            "for_tutors",
        ]
        selection = cls(
            tables,
            _nullify_unused_columns(scope, required_columns, _SESSION_COLUMN_USAGE),
            ("message_id",),
        )
        return (
            replace(selection, is_dense=True)
            if is_dense
            else selection._storing_scope()
        )

    def storing_attendance(self, detect_skew: bool = False) -> "Selection":
        """Return a copy with the joined attendance materialized for reuse across reports.

        With ``detect_skew``, hot student keys are detected concurrently.
        """
        pruned = _nullify_unused_columns(
            self.attendance(), [], _ATTENDANCE_COLUMN_USAGE
        )
        tasks = [
            partial(materialize, pruned),
            self.hot_students if detect_skew else lambda: None,
        ]
        materialized, hot_keys = run_concurrently(pruned.sparkSession, call, tasks)
        return replace(self, stored_attendance=materialized, known_hot=hot_keys)

    def only(self, predicate: Column) -> "Selection":
        """Return a copy restricted to the requests that match ``predicate``."""
        attendance = self.stored_attendance
        return replace(
            self,
            scope=self.scope.filter(predicate),
            stored_attendance=(
                None if attendance is None else attendance.filter(predicate)
            ),
        )

    def sessions(self) -> DataFrame:
        """Return the sessions for a tutor request. A request with no filters selects none."""
        return self.scope.filter("for_tutors")

    def rows_of(self, table_name: str) -> DataFrame:
        """Return attendance or result rows of the sessions in scope, with session date and program.

        The subject filter applies to the row, not to its session.
        """
        request_keys = [*self.by, "report"] if self.by else []
        sessions = self.scope.selectExpr(
            *request_keys,
            "id AS session_id",
            "session_date",
            "program_id",
            FILTER_COLUMNS["subject_id"],
        )
        joined = salted_join(self._in_reach[table_name], sessions, "session_id")
        return joined.filter(matches_id_filters("subject_id")).drop(
            FILTER_COLUMNS["subject_id"]
        )

    def of_students(self, table_name: str) -> DataFrame:
        """Inner join :meth:`rows_of` to the students table, adding the student columns.

        For a small scope the rows are materialized first. Spark then knows their size and
        broadcasts them instead of shuffling the students table.
        """
        df = self.rows_of(table_name)
        students = self.tables["students"]
        origin = self._in_reach[table_name]
        if self.session_ids and can_broadcast(self.scope.select("id")):
            if not can_broadcast(students):
                df = origin = materialize(df)
        student_columns = students.drop("id").columns
        return lookup_join(
            df, "student_id", students, *student_columns, how="inner", origin=origin
        )

    def attendance(self) -> DataFrame:
        """Return attendance of existing students, with student columns, subject and program."""
        if self.stored_attendance is not None:
            return self.stored_attendance
        return with_subject_and_program(
            self.of_students("session_students"), self.tables
        )

    def roll_call_entries(self) -> DataFrame:
        """Return a superset of the :meth:`attendance` rows, for plans that join students later."""
        if self.stored_attendance is not None:
            return self.stored_attendance
        return with_subject_and_program(self.rows_of("session_students"), self.tables)

    def hot_students(self) -> list[int | None]:
        if self.known_hot is not None:
            return self.known_hot
        return list(find_hot_keys(self._in_reach["session_students"], "student_id"))

    def _storing_scope(self) -> "Selection":
        scope, bounds = materialize_measuring(
            self.scope, lowest=F.min("id"), highest=F.max("id")
        )
        return replace(
            self, scope=scope, session_ids=(bounds["lowest"], bounds["highest"])
        )

    @cached_property
    def _in_reach(self) -> Tables:
        """The tables filtered to the selected session id range, if it is known."""
        if self.session_ids is None:
            return self.tables
        in_range = F.col("session_id").between(*map(F.lit, self.session_ids))
        return Tables(lambda name: self.tables[name].filter(in_range))


def has_matching_attendance(selection: Selection, report_filter: ReportFilter) -> bool:
    """Return whether a single-filter selection contains any attendance.

    One record is enough, so the full join runs only if a limited probe by id finds none.
    """

    def take_values(df: DataFrame, column: str) -> list[int | None]:
        return [value for (value,) in df.select(column).take(PROBE_ROW_LIMIT)]

    tables = selection.tables
    attendance = (
        tables["session_students"]
        .withColumns(report_filter.columns())
        .filter(F.col("session_id").isin(take_values(selection.scope, "id")))
        .filter(matches_id_filters("subject_id"))
    )
    students = tables["students"].filter(
        F.col("id").isin(take_values(attendance, "student_id"))
    )
    return (
        not students.isEmpty()
        or not selection.of_students("session_students").isEmpty()
    )


def _is_dense(sessions: DataFrame, requests: DataFrame, num_requests: int) -> bool:
    """Estimate density from a sample. This affects only materialization, never the results."""
    if can_broadcast(sessions):
        return False
    sampled = sessions.select("id", *SCOPE_FIELDS, "session_date").sample(
        SAMPLE_SHARE, seed=0
    )
    sample, metrics = materialize_measuring(sampled, size=F.count("*"))
    sample_size = metrics["size"] or 0
    if sample_size < MANY_SESSIONS * SAMPLE_SHARE:
        return False
    return (
        match_sessions(sample, requests, num_requests).count()
        > DENSE_REQUESTS_PER_SESSION * sample_size
    )


def _with_tutor_filter_flag(scope: DataFrame) -> DataFrame:
    return scope.withColumn(
        "for_tutors", has_any_filter() & matches_id_filters("subject_id")
    )


def _nullify_unused_columns(
    df: DataFrame,
    required_columns: Sequence[str],
    usage: Mapping[Sequence[str], Sequence[str]],
) -> DataFrame:
    """Keep request keys and ``required_columns``; null ``usage`` columns a row's report ignores."""
    optional_columns = [
        F.when(F.col("report").isin(*reports), F.col(name)).alias(name)
        for names, reports in usage.items()
        for name in names
    ]
    return df.select("message_id", "report", *required_columns, *optional_columns)
