"""Streaming alerts for students with repeated absences."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, filter_valid_references
from rollbook.sinks.stored_tables import KeyedTable
from rollbook.sources.tables import Source
from rollbook.streaming.live import LiveJob


class AbsenceAlerts(LiveJob):
    """Appends one alert for each absence threshold that a student reaches in a semester."""

    streamed = ("session_students",)
    thresholds = (3, 5, 10)

    @cached_property
    def alerts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/alerts",
            "student_id bigint, semester_id bigint, threshold int",
            ["student_id", "semester_id", "threshold"],
        )

    def transform(self, attendance_df: DataFrame) -> DataFrame:
        """Return all thresholds reached so far by each student with a new absence.

        Absences are deduplicated by student and session, then counted with map-side aggregation,
        so the student ID shared by walk-in guests does not cause data skew.
        """
        sessions_df = self.tables["sessions"]
        history_df = self.tables["session_students"]
        absences_df = (
            attendance_df.filter("absent")
            .select("student_id", "session_id")
            .dropna()
            .distinct()
        )
        counts_df = (
            lookup_join(
                absences_df,
                "session_id",
                sessions_df,
                "semester_id",
                how="inner",
                origin=history_df,
            )
            .filter(F.col("semester_id").isNotNull())
            .groupBy("student_id", "semester_id")
            .agg(F.count("*").alias("missed"))
        )
        alerts_df = counts_df.withColumn(
            "threshold", F.explode(F.lit(list(self.thresholds)))
        )
        alerts_df = alerts_df.filter(F.col("threshold") <= F.col("missed"))
        return filter_valid_references(alerts_df, "student_id", self.tables["students"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.alerts.read()
        self.alerts.upsert(
            batch_df.join(existing_df, existing_df.columns, "left_anti"), batch_id
        )

    def is_stored(self, batch_id: int) -> bool:
        return self.alerts.has(batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_absence_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay attendance history as a stream and return the alerts for 3, 5 and 10 absences."""
    return AbsenceAlerts(spark, source, output).replay()
