"""Streaming report service: each micro-batch writes its report files, then updates the ledger."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.layout import union_by_name
from rollbook.service.ledger import Ledger, StoredLedger
from rollbook.service.requests import decode_requests
from rollbook.service.run import ReportRun, get_latest_request_per_key
from rollbook.sinks.report_files import FileSystemFactory, ReportFolder, connect_by_uri
from rollbook.sinks.stored_tables import KeyedTable
from rollbook.sources.tables import Source
from rollbook.streaming.live import LiveJob
from rollbook.workspace import materialize, scratch_space

_KEY = "s3_output_key"

# Each key has at most two rows: the request that produced its file, and a newer held request.
_DELIVERY_SCHEMA = (
    "s3_output_key string, held boolean, message_id bigint, entity string, report string,"
    " location_id bigint, program_id bigint, semester_id bigint, subject_id bigint,"
    " date_from date, date_to date, row_count bigint, column_count int, error string"
)


class ReportService(LiveJob):
    """Processes a stream of report requests, reloading the source tables for each micro-batch.

    Tracks which message produced each file, so an older or redelivered message never overwrites a
    newer report, regardless of arrival order. If storage rejects a report, its request is held for
    retry and its key is not marked done; other requests are not blocked. If storage accepts no
    writes at all, the batch fails.
    """

    streamed = ("report_requests",)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        progress: str | None = None,
        ledger: Ledger | None = None,
        filesystem_factory: FileSystemFactory = connect_by_uri,
    ):
        super().__init__(spark, source, output, progress)
        self.ledger = ledger or StoredLedger(spark, source, f"{self.output}/ledger")
        self._folder = ReportFolder(spark, self.output, filesystem_factory)
        self._deliveries = KeyedTable(
            spark, f"{self.output}/deliveries", _DELIVERY_SCHEMA, [_KEY, "held"]
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._serve(decode_requests(batch), batch_id)

    def is_stored(self, batch_id: int) -> bool:
        """Return False so replayed batches are reprocessed; marking keys done is idempotent."""
        return False

    def record(self, finished: DataFrame, batch_id: int | None) -> None:
        """Update the ledger. Called after all of the batch's files have been written."""
        self.ledger.mark_done(finished)

    def read(self) -> DataFrame:
        """Return the message ID, report type, and row and column counts of each published report."""
        published = self._deliveries.read().filter("NOT held")
        return published.select(
            "s3_output_key", "message_id", "report", "row_count", "column_count"
        )

    def held(self) -> DataFrame:
        """Return the latest decoded request and the storage ``error`` for each held key."""
        return self._deliveries.read().filter("held").drop("held")

    def deliver_held(self) -> None:
        """Retry the held requests and release those that storage no longer rejects.

        The queue is not read. Call this while the stream is stopped.
        """
        if not self.held().isEmpty():
            self._serve(self.held().withColumn("problem", F.lit(None).cast("string")))

    def _serve(self, requests: DataFrame, batch_id: int | None = None) -> None:
        """Write the files, update the ledger, then upsert the deliveries.

        In this order, a failure between steps only causes work to be repeated.
        """
        with scratch_space(self.spark):
            run = ReportRun(self.tables.reopened(), requests, f"{self.output}/lessons")
            keys = run.requests.select(_KEY).distinct()
            deliveries = materialize(
                self._deliveries.read().join(keys, _KEY, "left_semi")
            )
            files = materialize(_get_files_to_publish(run, deliveries))
            failures = self._write(run, files)
            if failures is None:
                failures = deliveries.select(_KEY, "error").limit(0)

            held = deliveries.filter("held")
            unattempted = held.join(files, _KEY, "left_anti")
            self.record(
                run.finished(unattempted.select(_KEY).union(failures.select(_KEY))),
                batch_id,
            )

            # Also release held requests that no longer produce a report.
            obsolete = unattempted.join(run.outcomes, "message_id", "left_semi")
            attempted = files.join(failures, _KEY, "left").withColumn(
                "held", F.isnotnull("error")
            )
            delivered = held.join(attempted.filter("NOT held"), _KEY, "left_semi")
            changes = union_by_name(
                [
                    attempted,
                    union_by_name([obsolete, delivered]).withColumn(
                        "released", F.lit(True)
                    ),
                ]
            )
            self._deliveries.upsert(
                changes, self._deliveries.next_step(), F.isnotnull("released")
            )

    def _write(self, run: ReportRun, files: DataFrame) -> DataFrame | None:
        """Write reports whose keys can be reserved; return any reservation and write failures."""
        reserve_failures = self._folder.reserve(files)
        if reserve_failures is None:
            return run.write_files(self._folder, files)
        write_failures = run.write_files(
            self._folder, materialize(files.join(reserve_failures, _KEY, "left_anti"))
        )
        return (
            reserve_failures
            if write_failures is None
            else reserve_failures.union(write_failures)
        )


class FaultInjectingReportService(ReportService):
    """Report service that fails once, after writing a batch's files but before the ledger update.

    Used to verify on a deployment's own storage that a restart causes no data loss.
    """

    stop_in_batch = 1
    stops = 0

    def record(self, finished: DataFrame, batch_id: int | None) -> None:
        if batch_id == self.stop_in_batch and not self.stops:
            self.stops += 1
            raise InterruptedError(f"Restart drill: planned stop in batch {batch_id}")
        super().record(finished, batch_id)

    def catch_up(self, bytes_per_batch: Mapping[str, int] | None = None) -> None:
        stops_before = self.stops
        try:
            super().catch_up(bytes_per_batch)
        except StreamingQueryException:
            if self.stops == stops_before:
                raise
            super().catch_up(bytes_per_batch)


def deliver_held_reports(
    spark: SparkSession, source: Source, output: str, ledger: Ledger | None = None
) -> DataFrame:
    """Retry the held requests of the service at ``output`` and return those still held."""
    service = ReportService(spark, source, output, ledger=ledger)
    service.deliver_held()
    return service.held()


def report_service_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stored queue through the streaming service and return the published reports."""
    return ReportService(spark, source, output).replay()


def report_service_restart(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the stored queue with an injected failure and restart, and return the final ledger."""
    service = FaultInjectingReportService(spark, source, output)
    service.replay()
    return service.ledger.read()


def _get_files_to_publish(run: ReportRun, deliveries: DataFrame) -> DataFrame:
    """Return the latest written request per key, unless already published or superseded.

    It must be newer than the key's published request and any other held request.
    """
    previous_ids = deliveries.groupBy(_KEY).agg(
        F.expr("max(if(held, NULL, message_id)) AS stored"),
        F.max("message_id").alias("newest"),
    )
    return (
        get_latest_request_per_key(run.written())
        .join(previous_ids, _KEY, "left")
        .filter("(message_id > stored AND message_id >= newest) IS NOT FALSE")
        .join(run.requests.drop(_KEY, "report"), "message_id")
    )
