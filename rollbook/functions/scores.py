"""Column expressions that convert assessment scores to percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def percent(score_col: str = "score", max_score_col: str = "max_score") -> Column:
    """Return the percentage without rounding or clamping, or null if the maximum score is 0."""
    return F.try_divide(score_col, max_score_col) * 100


def normalized_score(
    score_col: str = "score", max_score_col: str = "max_score"
) -> Column:
    """Return the percentage rounded to two decimals using half-even rounding.

    Rounding applies to the binary floating-point value. ``bround`` uses the decimal representation
    instead and would turn 0.23 out of 40 into 0.58 rather than 0.57.
    """
    return F.rint(percent(score_col, max_score_col) * 100) / 100
