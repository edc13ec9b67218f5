"""Persisted attendance totals that are updated incrementally, without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.days import day_of
from rollbook.operators.filters import ReportFilter
from rollbook.plans.selection import Selection
from rollbook.plans.student_reports import TOTALS, summarize_attendance
from rollbook.sinks.stored_tables import KeyedTable
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import new_scratch_path

_GROUP_KEYS = ["id", "subject", "program_name"]


class StudentTotals:
    """Attendance totals per student, subject and program, stored under ``path``."""

    def __init__(self, spark: SparkSession, tables: Tables, path: str):
        self._tables = tables
        self._stored = KeyedTable(
            spark,
            path,
            "id bigint, subject string, program_name string, duration_total bigint,"
            " absent_count bigint, present_count bigint, first_load bigint, last_load bigint",
            _GROUP_KEYS,
        )

    def merge(self, records: DataFrame, load: int) -> None:
        """Merge a numbered load of attendance records into the totals.

        Records must include their session's ``program_id``. Only the affected groups are upserted.
        Replaying a load that was already merged is a no-op.
        """
        if self._stored.has(load):
            return
        latest_load = self._stored.latest()
        if latest_load is not None and load < latest_load:
            raise ValueError(
                f"Load {load} comes after load {latest_load}; numbers must rise."
            )
        existing = self._stored.read().select(
            *_GROUP_KEYS, F.struct(*TOTALS, "first_load").alias("old")
        )
        load_id = F.lit(load).cast("bigint")
        merged = (
            summarize_attendance(records, self._tables)
            .join(existing, _GROUP_KEYS, "left")
            .withColumns(
                {name: F.col(name) + F.zeroifnull(f"old.{name}") for name in TOTALS}
            )
            .withColumns(
                {
                    "first_load": F.coalesce("old.first_load", load_id),
                    "last_load": load_id,
                }
            )
        )
        self._stored.upsert(merged, load)

    def read(self) -> DataFrame:
        """Return the totals; ``merge_action`` shows how the latest load affected each group."""
        latest_load = F.lit(self._stored.latest())
        action = (
            F.when(F.col("first_load") == latest_load, "inserted")
            .when(F.col("last_load") == latest_load, "updated")
            .otherwise("unchanged")
        )
        return self._stored.read().select(
            *_GROUP_KEYS, *TOTALS, action.alias("merge_action")
        )


def student_summary_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    increment_from: date = date(2025, 3, 1),
) -> DataFrame:
    """Store totals for sessions before ``increment_from``, then merge in the remaining records."""
    tables = open_tables(spark, source)
    totals = StudentTotals(
        spark, tables, f"{output or new_scratch_path(spark, 'totals')}/student_totals"
    )
    records = Selection.of_filter(tables, ReportFilter()).rows_of("session_students")
    totals.merge(records.filter(day_of() < increment_from), load=0)
    totals.merge(
        records.filter(day_of().isNull() | (day_of() >= increment_from)), load=1
    )
    return totals.read()
