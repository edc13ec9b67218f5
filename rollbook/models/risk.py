"""Student absence and dropout risk models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    filter_known_students,
    get_scored_results,
)
from rollbook.functions.days import day_of, month_of
from rollbook.models.fitting import absence_log_odds, fit_logistic, logistic
from rollbook.operators.joins import salted_join
from rollbook.session import run_concurrently
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import materialize


def absence_risk_model(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict the probability of absence for each attendance record on or after ``cutoff``.

    The features are the student's absence history and the day of the week. The model is trained on
    records before the cutoff. Each record's history covers only earlier months, which prevents
    target leakage.
    """
    tables = open_tables(spark, source)
    records = (
        get_attendance_records(tables)
        .filter(F.col("absent").isNotNull())
        .withColumn("weekday", F.weekday(day_of()))
    )
    history = (
        records.filter(day_of() < cutoff)
        .groupBy("student_id", F.unix_date(month_of()).alias("month"), "weekday")
        .agg(F.count("*").alias("records"), F.count_if("absent").alias("absences"))
    )
    history = materialize(filter_known_students(history, tables))
    prior_months = (
        Window.partitionBy("student_id")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_aggs = {
        "earlier_absences": F.sum("absences"),
        "earlier_records": F.sum("records"),
    }
    baseline_log_odds = absence_log_odds(*history_aggs)
    weekday_dummies = [
        (F.col("weekday") == weekday).cast("int") for weekday in range(1, 7)
    ]
    training_data = (
        history.withColumns(
            {name: agg.over(prior_months) for name, agg in history_aggs.items()}
        )
        .groupBy(*history_aggs, "weekday")
        .agg(F.sum("absences").alias("absences"), F.sum("records").alias("records"))
    )
    risk = fit_logistic(
        training_data,
        [baseline_log_odds, *weekday_dummies],
        F.col("absences") / F.col("records"),
        F.col("records"),
    )

    totals_at_cutoff = history.groupBy("student_id").agg(
        *(agg.alias(name) for name, agg in history_aggs.items())
    )
    students = tables["students"].selectExpr("id AS student_id")
    scoring_data = salted_join(
        records.filter(day_of() >= cutoff),
        materialize(students.join(totals_at_cutoff, "student_id", "left")),
        "student_id",
        origin=tables["session_students"],
    )
    return scoring_data.select(
        F.col("id").alias("attendance_id"),
        "student_id",
        "absent",
        (logistic(baseline_log_odds) if risk is None else risk).alias("risk"),
    )


def non_return_model(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1), folds: int = 4
) -> DataFrame:
    """Predict which students with attendance records before ``cutoff`` have none from then on.

    Predictions are out-of-fold: each fold of students is scored by a model trained on the others.
    """
    students = _build_dropout_training_data(open_tables(spark, source), cutoff)
    students = materialize(
        students.withColumn("fold", F.pmod(F.xxhash64("student_id"), folds))
    )
    baseline_log_odds = absence_log_odds("absences", "records")
    features = [
        baseline_log_odds,
        F.col("absence_rate"),
        F.log("records"),
        F.log("days_away"),
        F.zeroifnull(F.tanh((F.col("mean_percent") - 50) / 50)),
    ]

    def score_fold(fold: int) -> Column:
        in_fold = F.col("fold") == fold
        risk = fit_logistic(
            students.filter(~in_fold), features, F.col("dropped_out"), penalty=20
        )
        return F.when(in_fold, logistic(baseline_log_odds) if risk is None else risk)

    risk = F.coalesce(*run_concurrently(spark, score_fold, range(folds)))
    return students.select(
        "student_id", "absence_rate", "dropped_out", risk.alias("risk")
    )


def _build_dropout_training_data(tables: Tables, cutoff: date) -> DataFrame:
    """Build per-student features from data before the cutoff, plus the ``dropped_out`` label."""
    before_cutoff = day_of() < cutoff
    attendance = (
        get_attendance_records(tables)
        .filter(F.col("session_date").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count_if(before_cutoff).alias("records"),
            F.count_if(before_cutoff & F.col("absent")).alias("absences"),
            F.datediff(F.lit(cutoff), F.max(F.when(before_cutoff, day_of()))).alias(
                "days_away"
            ),
            F.bool_and(before_cutoff).alias("dropped_out"),
        )
        .filter(F.col("records") > 0)
        .withColumn("absence_rate", F.try_divide("absences", "records"))
    )
    scores = get_scored_results(tables).filter(before_cutoff).groupBy("student_id")
    return filter_known_students(attendance, tables).join(
        scores.agg(F.avg("percent").alias("mean_percent")), "student_id", "left"
    )
