"""Forecast weekly session counts per location."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.days import day_of
from rollbook.functions.marks import total
from rollbook.sources.tables import Source, open_tables

HISTORY_WEEKS = 12
WEEKLY_DECAY = 0.9

# Weeks with organization-wide volume below this fraction of the median are treated as holidays.
OPEN_WEEK_SHARE = 0.6


def session_demand_forecast(
    spark: SparkSession,
    source: Source,
    first_week: date = date(2025, 4, 14),
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual weekly session counts per location, starting at ``first_week``.

    The forecast is an exponentially weighted mean of the location's recent weeks. It excludes
    holiday weeks, detected from organization-wide volume, and weeks before the location opened.
    """
    week, sessions = F.col("week"), F.col("sessions")
    weekly_counts = (
        open_tables(spark, source)["sessions"]
        .filter(F.col("location_id").isNotNull() & F.col("session_date").isNotNull())
        .withColumn(
            "week", F.floor(F.datediff(day_of(), F.lit(first_week)) / 7).cast("int")
        )
        .groupBy("location_id", "week")
        .agg(F.count("*").alias("sessions"))
    )
    recent_totals = (
        weekly_counts.filter(week.between(-HISTORY_WEEKS, -1))
        .groupBy("week")
        .sum("sessions")
    )
    weights = _week_weights(dict(recent_totals.collect()))

    weighted_sessions = F.sum(sessions * F.get(F.lit(weights), -week - 1))
    weeks_open = F.least(-F.min(week), F.lit(HISTORY_WEEKS))
    total_weight = F.get(F.lit(list(accumulate(weights))), weeks_open - 1)
    actuals = F.array(
        [total(F.when(week == horizon, sessions)) for horizon in range(weeks)]
    )
    return (
        weekly_counts.groupBy("location_id")
        .agg(
            F.min(week).alias("opened"),
            F.zeroifnull(F.try_divide(weighted_sessions, total_weight)).alias("level"),
            actuals.alias("actual"),
        )
        .filter(F.col("opened") < 0)
        .select(
            "location_id",
            "level",
            F.posexplode("actual").alias("ahead", "actual_sessions"),
        )
        .select(
            "location_id",
            F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
            "actual_sessions",
            F.col("level").alias("forecast_sessions"),
        )
    )


def _week_weights(sessions_by_week: dict[int, int]) -> list[float]:
    """Return the decay weight of each past week, most recent first, with zero for holidays."""
    volumes = [sessions_by_week.get(-lag, 0) for lag in range(1, HISTORY_WEEKS + 1)]
    nonzero_volumes = sorted(volume for volume in volumes if volume) or [0]
    median_volume = nonzero_volumes[len(nonzero_volumes) // 2]
    return [
        WEEKLY_DECAY**lag if volume >= OPEN_WEEK_SHARE * median_volume else 0.0
        for lag, volume in enumerate(volumes)
    ]
