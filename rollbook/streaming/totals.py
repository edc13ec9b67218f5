"""Streaming aggregations stored in tables where each micro-batch upserts only the changed rows."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.days import day_of
from rollbook.plans.catalogue import STUDENT, TUTOR
from rollbook.plans.extracts import select_named_people
from rollbook.plans.student_reports import (
    CELL_KEYS,
    get_changed_day_marks,
    build_entry_marks,
)
from rollbook.plans.tutor_reports import join_named_programs, build_workload_aggregates
from rollbook.service.requests import parse_message_body
from rollbook.sinks.stored_tables import KeyedTable, StepFolders
from rollbook.sources.tables import Source
from rollbook.streaming.live import LiveJob
from rollbook.workspace import scratch_space


class LiveTable(LiveJob):
    """A streaming job that upserts into a table with schema ``columns``, unique on ``keys``."""

    columns: str
    keys: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/table", self.columns, self.keys)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def is_stored(self, batch_id: int) -> bool:
        return self.table.has(batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class RequestVolume(LiveTable):
    """Counts distinct messages and redeliveries per day and entity."""

    streamed = ("report_requests",)
    columns = "sent_day date, entity string, messages bigint, redeliveries bigint"
    keys = ("sent_day", "entity")

    def transform(self, messages: DataFrame) -> DataFrame:
        entity = F.col("fields.entity")
        deliveries = parse_message_body(messages).select(
            "message_id",
            day_of("sent_at").alias("sent_day"),
            F.when(entity.isin(TUTOR, STUDENT), entity)
            .otherwise("other")
            .alias("entity"),
        )
        # Count every delivery as a redelivery, then subtract one for each distinct message.
        delivery_counts = deliveries.withColumns({"new": F.lit(0), "again": F.lit(1)})
        deduplicated = deliveries.dropDuplicates(["message_id"])
        corrections = deduplicated.withColumns({"new": F.lit(1), "again": F.lit(-1)})
        return (
            delivery_counts.unionByName(corrections)
            .groupBy(*self.keys)
            .agg(F.sum("new").alias("messages"), F.sum("again").alias("redeliveries"))
        )


class TutorSummary(LiveTable):
    """Aggregates workload totals per tutor and program name."""

    streamed = ("sessions",)
    columns = (
        "tutor_id bigint, program_name string, first_name string, last_name string,"
        " total_students bigint, substitute_flag string, sessions bigint,"
        " latest_session timestamp_ntz"
    )
    keys = ("tutor_id", "program_name")

    def transform(self, sessions: DataFrame) -> DataFrame:
        return (
            join_named_programs(sessions, self.tables)
            .groupBy(*self.keys)
            .agg(
                *build_workload_aggregates(),
                F.max("session_date").alias("latest_session"),
            )
            .join(select_named_people(self.tables["tutors"], "tutor_id"), "tutor_id")
        )


class StudentDayMarks(LiveTable):
    """Maintains the student calendar cells. A late-arriving roll call updates its session's day.

    There are nearly as many cells as entries, so they are not kept in Spark's state store. Each
    batch appends its marks to ``runs``, keyed by cell and run, then rebuilds the affected cells.
    """

    streamed = ("session_students",)
    columns = "student_id bigint, subject string, program_name string, session_day date, marks string"
    keys = CELL_KEYS

    @cached_property
    def runs(self) -> StepFolders:
        schema = f"{self.columns}, moment timestamp_ntz, run bigint, id bigint"
        return StepFolders(self.spark, f"{self.output}/runs", schema)

    def transform(self, roll_calls: DataFrame) -> DataFrame:
        return build_entry_marks(roll_calls, self.tables)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_batch_ids = list(self.runs.newest_first(before=batch_id))
        if self.table.latest() not in (None, batch_id, *previous_batch_ids):
            raise FileNotFoundError(
                f"The marks of the stored cells are not in {self.runs.path}"
            )
        self.runs.write(batch, batch_id)
        new_marks = self.runs.read([batch_id])
        previous_marks = self.runs.read(previous_batch_ids)
        with scratch_space(self.spark):
            self.table.upsert(
                get_changed_day_marks(new_marks, previous_marks, self.tables), batch_id
            )


class MissingRollCalls(LiveTable):
    """Tracks unmatched records: sessions without a roll call, and roll calls without a session.

    Both streams are unioned and aggregated by session ID, so the state holds only a few values per
    session, whereas a stream-stream join would have to buffer every row.
    """

    streamed = ("sessions", "session_students")
    columns = (
        "session_id bigint, waiting_for string, records bigint, tutor_id bigint,"
        " session_date timestamp_ntz"
    )
    keys = ("session_id",)

    def transform(self, sessions: DataFrame, roll_calls: DataFrame) -> DataFrame:
        session_events = sessions.select(
            F.col("id").alias("session_id"),
            "tutor_id",
            "session_date",
            F.lit(0).alias("records"),
        )
        roll_call_events = roll_calls.select(
            "session_id", F.lit(1).alias("records")
        ).dropna()
        waiting_for = F.when(F.col("records") == 0, "roll_call").when(
            ~F.col("entered"), "session"
        )
        return (
            session_events.unionByName(roll_call_events, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                F.bool_or(F.col("records") == 0).alias("entered"),
                F.sum("records").alias("records"),
                F.max("tutor_id").alias("tutor_id"),
                F.max("session_date").alias("session_date"),
            )
            .withColumn("waiting_for", waiting_for)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id, remove=F.col("waiting_for").isNull())


def stream_request_volume(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the stored queue and count its messages and redeliveries per day and entity."""
    return RequestVolume(spark, source, output).replay()


def stream_tutor_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the stored sessions into workload totals per tutor and program."""
    return TutorSummary(spark, source, output).replay()


def stream_student_day_marks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the stored roll calls into the cells of the student calendar."""
    return StudentDayMarks(spark, source, output).replay()


def stream_missing_roll_call(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream sessions and roll calls, and return those that are still unmatched."""
    return MissingRollCalls(spark, source, output).replay()
