"""Test score models: student ability and test difficulty, and post-test score prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    filter_known_students,
    get_scored_results,
    with_grade_level,
)
from rollbook.analytics.growth import TEST_PAIR_KEYS, pre_post_growth
from rollbook.models.fitting import ConvergenceError, fit_linear
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize, materialize_measuring


def ability_difficulty_fit(
    spark: SparkSession, source: Source, tolerance: float = 0.03, max_sweeps: int = 500
) -> DataFrame:
    """Model each percentage score as the global mean plus student ability minus test difficulty.

    Both effects are shrunk towards zero by one pseudo-observation at the mean. They are fitted by
    alternating least squares until no difficulty changes by more than ``tolerance``. Results are
    pre-aggregated by student and test, so each student has at most one row per test in the
    catalogue. These rows stay partitioned by student, so an iteration shuffles only per-test sums.
    """
    tables = open_tables(spark, source)
    totals = (
        get_scored_results(tables)
        .groupBy("student_id", "assessment_id")
        .agg(F.count("*").alias("results"), F.sum("percent").alias("points"))
    )
    totals = materialize(filter_known_students(totals, tables))
    global_mean = totals.agg(F.sum("points") / F.sum("results")).first()[0] or 0.0
    result_count = F.col("results")
    scores = (
        totals.withColumn("surplus", F.col("points") - result_count * global_mean)
        .repartition("student_id")
        .sortWithinPartitions("student_id")
        .persist()
    )
    try:
        difficulties, _ = _refit_test_difficulties(
            scores.withColumns({"ability": F.lit(0.0), "effect": F.lit(0.0)})
        )
        for _ in range(max_sweeps):
            difficulties, max_change = _refit_test_difficulties(
                _with_ability(scores, difficulties)
            )
            if max_change <= tolerance:
                break
        else:
            raise ConvergenceError(f"Difficulties still move by {max_change}.")
        abilities = materialize(
            _with_ability(scores, difficulties)
            .groupBy("student_id")
            .agg(F.sum(result_count).alias("results"), F.max("ability").alias("effect"))
        )
    finally:
        scores.unpersist()
    return abilities.selectExpr(
        "'student' AS kind", "student_id AS id", "results", "effect"
    ).union(difficulties.selectExpr("'assessment'", "assessment_id", "taken", "effect"))


def post_score_model(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict post-test scores for pairs ending on or after ``cutoff``, training on earlier pairs.

    The only features are the pair's own pre-test score and the student's grade level. Using other
    results would leak scores that were not yet available on some pairs' pre-test dates.
    """
    tables = open_tables(spark, source)
    pairs = materialize(with_grade_level(pre_post_growth(spark, tables), tables))
    pre = F.col("pre_percent")
    post = F.col("post_percent")
    is_train = F.col("post_day") < cutoff
    predicted = fit_linear(pairs.filter(is_train), [pre], post)
    if predicted is None:
        predicted = pre
    else:
        # Grade level is a weak predictor, so fit it to the residuals with strong regularization.
        grade = F.zeroifnull(F.tanh((F.col("grade_level") - 6) / 12))
        predicted += fit_linear(
            pairs.filter(is_train), [grade], post - predicted, penalty=10_000
        )
    return pairs.filter(~is_train).select(
        *TEST_PAIR_KEYS, pre, post, predicted.alias("predicted_percent")
    )


def _with_ability(scores: DataFrame, difficulties: DataFrame) -> DataFrame:
    """Join each test's current difficulty (``effect``) and estimate each student's ``ability``."""
    student_window = Window.partitionBy("student_id")
    residual_sum = F.sum(F.col("surplus") + F.col("results") * F.col("effect")).over(
        student_window
    )
    ability = residual_sum / (F.sum("results").over(student_window) + 1)
    return scores.join(difficulties, "assessment_id").withColumn("ability", ability)


def _refit_test_difficulties(scores: DataFrame) -> tuple[DataFrame, float]:
    """Return difficulties refitted to the current abilities, and their maximum absolute change."""
    residual_sum = F.sum(F.col("results") * F.col("ability") - F.col("surplus"))
    refitted = scores.groupBy("assessment_id").agg(
        F.sum("results").alias("taken"),
        F.max("effect").alias("before"),
        (residual_sum / (F.sum("results") + 1)).alias("effect"),
    )
    difficulties, metrics = materialize_measuring(
        refitted, largest=F.expr("max(abs(effect - before))")
    )
    return difficulties.drop("before"), metrics["largest"] or 0.0
