"""Value-added estimates of each tutor's contribution to student growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.growth import (
    TEST_PAIR_KEYS,
    with_minutes_between_tests,
    pre_post_growth,
)
from rollbook.models.fitting import ConvergenceError, fit_linear
from rollbook.operators.joins import join_groups, lookup_join
from rollbook.sources.tables import Source, open_tables
from rollbook.workspace import materialize, materialize_measuring

# Pseudo-count that shrinks the effect of a program or tutor with few test pairs towards zero.
PRIOR_PAIRS = 10.0


def tutor_value_added(
    spark: SparkSession, source: Source, tolerance: float = 0.02, max_sweeps: int = 200
) -> DataFrame:
    """Estimate the post-test points that each tutor adds relative to the expected score.

    The expected score controls for pre-test score, minutes taught and program. Each pre/post pair's
    residual is attributed to its tutors in proportion to their minutes. All effects are estimated
    jointly, so a tutor is not credited with another tutor's effect.

    ``pairs`` counts the pairs that the tutor contributed to and ``exposure`` sums their shares.
    ``value_added`` is the effect on a student taught only by this tutor. Students are not randomly
    assigned, so the estimate is descriptive rather than causal.
    """
    tables = open_tables(spark, source)
    growth = pre_post_growth(spark, tables)
    tutor_minutes = materialize(with_minutes_between_tests(growth, tables, "tutor_id"))
    pairs = materialize(
        tutor_minutes.groupBy(
            *TEST_PAIR_KEYS, "program_id", "pre_percent", "post_percent"
        ).agg(F.sum("minutes").alias("all_minutes"))
    )
    shares = materialize(
        tutor_minutes.dropna(subset="tutor_id")
        .join(_residual_growth(pairs), TEST_PAIR_KEYS)
        .select(
            *TEST_PAIR_KEYS,
            "tutor_id",
            "minutes",
            "unexplained",
            (F.col("minutes") / F.col("all_minutes")).alias("share"),
        )
    )
    effects = shares.select("tutor_id", F.lit(0.0).alias("value_added")).distinct()
    for _ in range(max_sweeps):
        effects, max_change = _gradient_step(shares, effects)
        if max_change <= tolerance:
            enriched = lookup_join(
                effects, "tutor_id", tables["tutors"], "first_name", "last_name"
            )
            return enriched.select(
                "tutor_id", "first_name", "last_name", *effects.columns[1:]
            )
    raise ConvergenceError(f"Tutor effects still move by {max_change}.")


def _residual_growth(pairs: DataFrame) -> DataFrame:
    """Return post-test residuals (``unexplained``), adjusted for pre-test, minutes and program."""
    post = F.col("post_percent")
    predicted = fit_linear(pairs, [F.col("pre_percent"), F.log1p("all_minutes")], post)
    pairs = pairs.withColumn(
        "surprise", post - (post if predicted is None else predicted)
    )
    program_effects = pairs.groupBy("program_id").agg(
        (F.sum("surprise") / (F.count("*") + PRIOR_PAIRS)).alias("program_effect")
    )
    return join_groups(pairs, program_effects, ["program_id"]).select(
        *TEST_PAIR_KEYS,
        "all_minutes",
        (F.col("surprise") - F.col("program_effect")).alias("unexplained"),
    )


def _gradient_step(shares: DataFrame, effects: DataFrame) -> tuple[DataFrame, float]:
    """Run one gradient step of the ridge regression of residual growth on tutor shares.

    A pair's shares sum to at most 1, so scaling each step by tutor exposure guarantees convergence.
    """
    share, error = F.col("share"), F.col("error")
    shares_with_effects = shares.join(
        effects.select("tutor_id", "value_added"), "tutor_id"
    )
    errors = shares_with_effects.groupBy(TEST_PAIR_KEYS).agg(
        (F.max("unexplained") - F.sum(share * F.col("value_added"))).alias("error")
    )
    previous_effect = F.max("value_added")
    step = (F.sum(share * error) - PRIOR_PAIRS * previous_effect) / (
        F.sum(share) + PRIOR_PAIRS
    )
    updated_effects = (
        join_groups(shares_with_effects, errors, TEST_PAIR_KEYS)
        .groupBy("tutor_id")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("minutes").alias("minutes"),
            F.sum(share).alias("exposure"),
            (previous_effect + step).alias("value_added"),
            F.abs(step).alias("step"),
        )
    )
    effects, metrics = materialize_measuring(updated_effects, largest=F.max("step"))
    return effects.drop("step"), metrics["largest"] or 0.0
