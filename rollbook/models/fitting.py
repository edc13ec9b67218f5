"""Fit regressions with Spark ML and return their predictions as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pseudo-counts for smoothing each student's absence rate: one absence in ten sessions.
PRIOR_ABSENCES = 1
PRIOR_RECORDS = 10


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge to within its tolerance."""


def absence_log_odds(absences: Column | str, records: Column | str) -> Column:
    """Return a student's log odds of absence, shrunk towards the prior for small samples."""
    smoothed_absences = F.zeroifnull(absences) + PRIOR_ABSENCES
    return F.log(
        smoothed_absences / (F.zeroifnull(records) + PRIOR_RECORDS - smoothed_absences)
    )


def fit_linear(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 1.0
) -> Column | None:
    """Fit a ridge regression and return its prediction column, or ``None`` if ``df`` is empty.

    ``penalty`` is divided by the row count, so regularization weakens as the training set grows.
    """
    return _fit_glm("gaussian", df, features, label, F.lit(1.0), penalty)


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    rate: Column,
    trials: Column | None = None,
    penalty: float = 1.0,
) -> Column | None:
    """Fit a logistic regression and return its probability column. ``trials`` weights each row."""
    weight = F.lit(1.0) if trials is None else trials
    log_odds = _fit_glm("binomial", df, features, rate, weight, penalty)
    return None if log_odds is None else logistic(log_odds)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_glm(
    family: str,
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column | None:
    training_data = df.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    ).persist()
    try:
        total_weight = training_data.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return None
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty / total_weight, tol=1e-3
        ).fit(training_data)
    finally:
        training_data.unpersist()
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
