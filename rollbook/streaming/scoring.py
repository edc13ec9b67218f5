"""Streaming validation and scoring of assessment results."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.scores import is_finite, normalized_score
from rollbook.operators.joins import lookup_join, prefilter_referenced_rows
from rollbook.sinks.stored_tables import StepFolders
from rollbook.sources.tables import Source, Tables
from rollbook.streaming.live import LiveJob

_SCORE_SCHEMA = (
    "student_id bigint, assessment_id bigint, session_id bigint, score double,"
    " normalized_score double, problem string"
)


def score_results(results: DataFrame, tables: Tables) -> DataFrame:
    """Return each result with its ``normalized_score``, or its first failed check in ``problem``."""
    enriched = results
    for entity, lookup_columns in {
        "student": [],
        "session": [],
        "assessment": ["max_score"],
    }.items():
        lookup = prefilter_referenced_rows(
            tables[f"{entity}s"].select("id", *lookup_columns), results, f"{entity}_id"
        )
        match_flag = F.lit(True).alias(f"has_{entity}")
        enriched = lookup_join(
            enriched,
            f"{entity}_id",
            lookup,
            match_flag,
            *lookup_columns,
            origin=results,
        )
    problem = (
        F.when(F.col("has_student").isNull(), "no_student")
        .when(F.col("has_session").isNull(), "no_session")
        .when(F.col("has_assessment").isNull(), "no_assessment")
        .when(~is_finite("score"), "no_score")
        .when(~is_finite("max_score") | (F.col("max_score") == 0), "no_maximum")
    )
    return enriched.select(
        "student_id",
        "assessment_id",
        "session_id",
        "score",
        F.when(problem.isNull(), normalized_score()).alias("normalized_score"),
        problem.alias("problem"),
    )


class AssessmentScores(LiveJob):
    """Appends valid results to ``<output>/scores`` and invalid ones to ``<output>/quarantine``."""

    streamed = ("assessments_students",)
    output_mode = "append"

    @cached_property
    def scores(self) -> StepFolders:
        return StepFolders(self.spark, f"{self.output}/scores", _SCORE_SCHEMA)

    @cached_property
    def quarantine(self) -> StepFolders:
        return StepFolders(self.spark, f"{self.output}/quarantine", _SCORE_SCHEMA)

    def transform(self, results: DataFrame) -> DataFrame:
        return results

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Score and write the batch, reloading the lookup tables so that new sessions match."""
        scored = score_results(batch, self.tables.reopened()).persist()
        try:
            self.scores.write(scored.filter(F.col("problem").isNull()), batch_id)
            self.quarantine.write(scored.filter(F.col("problem").isNotNull()), batch_id)
        finally:
            scored.unpersist()

    def is_stored(self, batch_id: int) -> bool:
        return self.quarantine.has(batch_id)

    def read(self) -> DataFrame:
        return self.scores.read().unionByName(self.quarantine.read())


def stream_assessment_scores(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the stored results and return each with its percentage score or validation error."""
    return AssessmentScores(spark, source, output).replay()
