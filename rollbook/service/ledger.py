"""The status ledger, which tells the requesting application when a report is ready."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import join_groups
from rollbook.operators.layout import repeat_rows, union_by_name
from rollbook.service.requests import decode_requests, get_valid_requests
from rollbook.sinks.stored_tables import KeyedTable
from rollbook.sources.database import Database
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize, new_scratch_path

DONE = "DONE"

_SOURCE_ROW_KEYS = ("s3_output_key", "source_status", "source_retry_count")


class Ledger(Protocol):
    """Interface for the store in which the service records finished reports."""

    def read(self) -> DataFrame:
        """Return a snapshot of the ledger that is unaffected by later updates."""

    def mark_done(self, finished_df: DataFrame) -> None:
        """Atomically mark the rows of each finished ``s3_output_key`` as done."""


class StoredLedger:
    """A copy of the source's ``organization_report``, stored at ``path``, that tracks completions.

    The source determines which rows exist. A completion applies only to the rows its key had at
    the time, so rows that the application inserts or updates later are pending again. Rows have no
    primary key, so duplicates are stored once with a ``copies`` count. Updates write only the
    changed rows.
    """

    def __init__(self, spark: SparkSession, source: Source, path: str):
        self._tables = open_tables(spark, source)
        self.table = KeyedTable(
            spark,
            path,
            "s3_output_key string, status string, retry_count bigint, copies bigint,"
            " source_status string, source_retry_count bigint, completed boolean",
            [*_SOURCE_ROW_KEYS, "completed"],
        )

    def read(self) -> DataFrame:
        return self.beside_source().drop("source_status", "source_retry_count")

    def beside_source(self) -> DataFrame:
        """Return the ledger rows along with their source status and source retry count."""
        ledger_df = repeat_rows(self._reconciled(), "copies")
        return ledger_df.select(*_SOURCE_ROW_KEYS, "status", "retry_count")

    def mark_done(self, finished_df: DataFrame) -> None:
        self._store(self._reconciled(finished_df))

    def sync(self) -> None:
        """Apply the source's inserts, updates and deletes. Every ledger update also does this."""
        self._store(self._reconciled())

    def _store(self, reconciled_df: DataFrame) -> None:
        changes_df = reconciled_df.filter("copies <> stored_copies")
        self.table.upsert(
            changes_df, self.table.next_step(), remove=F.col("copies") == 0
        )

    def _reconciled(self, finished_df: DataFrame | None = None) -> DataFrame:
        """Count the completed and pending ``copies`` of each distinct row, current and stored."""
        source_df = self._tables.reopened()["organization_report"].selectExpr(
            "s3_output_key",
            "status AS source_status",
            "retry_count AS source_retry_count",
        )
        counts_df = (
            union_by_name([source_df, self.table.read()])
            .groupBy(*_SOURCE_ROW_KEYS)
            .agg(
                F.expr("count_if(completed IS NULL) AS entered"),
                F.expr("sum(if(completed, copies, 0)) AS was_done"),
                F.expr("sum(if(NOT completed, copies, 0)) AS was_open"),
            )
        )
        done_count_sql = "least(was_done, entered)"
        if finished_df is not None:
            counts_df = _with_finished_flag(counts_df, finished_df)
            done_count_sql = f"if(_finished, entered, {done_count_sql})"
        unpivot_sql = f"stack(2, true, {done_count_sql}, was_done, false, entered - {done_count_sql}, was_open)"
        return counts_df.selectExpr(
            *_SOURCE_ROW_KEYS, f"{unpivot_sql} AS (completed, copies, stored_copies)"
        ).selectExpr(
            "*",
            f"if(completed, '{DONE}', source_status) AS status",
            "if(completed, 0, source_retry_count) AS retry_count",
        )


class DatabaseLedger:
    """A ledger backed by the live database's ``organization_report`` table, updated in place."""

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database

    def read(self) -> DataFrame:
        return materialize(self._database.scan(self._spark, "organization_report"))

    def mark_done(self, finished_df: DataFrame) -> None:
        keys_df = finished_df.select("s3_output_key").distinct()
        self._database.update(
            "organization_report", f"status = '{DONE}', retry_count = 0", keys_df
        )


def is_done() -> Column:
    return F.col("status").eqNullSafe(DONE)


def apply_done(ledger_df: DataFrame, finished_df: DataFrame) -> DataFrame:
    """Mark rows whose ``s3_output_key`` is in ``finished_df`` as done and reset their retry count."""
    return (
        _with_finished_flag(ledger_df, finished_df)
        .withColumns(
            {
                "status": F.when(F.col("_finished"), DONE).otherwise(F.col("status")),
                "retry_count": F.when(F.col("_finished"), 0).otherwise(
                    F.col("retry_count")
                ),
            }
        )
        .drop("_finished")
    )


def status_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Mark the keys of all valid requests as done in ``<output>/ledger``, without building reports.

    Returns every ledger row with its values before and after the update.
    """
    tables = open_tables(spark, source)
    ledger = StoredLedger(
        spark, tables, f"{output or new_scratch_path(spark, 'service')}/ledger"
    )
    finished_df = materialize(
        get_valid_requests(tables["report_requests"]).select("s3_output_key")
    )
    before_df = ledger.read().withColumns(
        {"old_status": F.col("status"), "old_retry_count": F.col("retry_count")}
    )
    ledger.mark_done(finished_df)
    return apply_done(before_df, finished_df).select(
        "s3_output_key", "old_status", "old_retry_count", "status", "retry_count"
    )


def ledger_sync(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Sync ``<output>/ledger`` with the source and return its rows along with the source values.

    Rows that still exist keep their completions; a key that was requested again becomes pending.
    """
    ledger = StoredLedger(
        spark, source, f"{output or new_scratch_path(spark, 'service')}/ledger"
    )
    ledger.sync()
    return ledger.beside_source()


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the queue with the ledger to find output keys missing or duplicated in either."""
    tables = open_tables(spark, source)
    requests_df = decode_requests(tables["report_requests"]).select(
        "s3_output_key", "message_id"
    )
    ledger_df = tables["organization_report"].select(
        "s3_output_key", is_done().alias("done")
    )
    finding = (
        F.when(F.col("ledger_rows") == 0, "no_ledger_row")
        .when(F.col("requests") == 0, "no_request")
        .when(F.col("ledger_rows") > 1, "repeated_ledger_row")
        .when(F.col("requests") > 1, "reused_key")
        .otherwise("ok")
    )
    return (
        requests_df.unionByName(ledger_df, allowMissingColumns=True)
        .dropna(subset="s3_output_key")
        .groupBy("s3_output_key")
        .agg(
            F.count("message_id").alias("requests"),
            F.count("done").alias("ledger_rows"),
            F.count_if("done").alias("done_rows"),
        )
        .withColumn("finding", finding)
    )


def _with_finished_flag(df: DataFrame, finished_df: DataFrame) -> DataFrame:
    keys_df = (
        finished_df.select("s3_output_key")
        .dropna()
        .distinct()
        .withColumn("_finished", F.lit(True))
    )
    return join_groups(df, keys_df, ["s3_output_key"], "left")
