"""Cluster students by tutoring volume, absence rate and test scores."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    filter_known_students,
    get_scored_results,
)
from rollbook.session import run_concurrently
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import materialize


def student_segments(
    spark: SparkSession, source: Source, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Cluster students with both attendance and test results into segments for support planning.

    Runs k-means on the standardized log record count, absence rate and mean percentage score. The
    lowest-cost model of ``starts`` runs is used, since one run can waste a cluster on an outlier.
    """
    profiles = materialize(_build_student_profiles(open_tables(spark, source)))
    features = [F.log1p("records"), F.col("absence_rate"), F.col("mean_percent")]
    stats = profiles.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", F.lit(0))
    standardized = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    training_data = profiles.withColumn(
        "features", array_to_vector(F.array(standardized))
    )

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        return k_means.fit(training_data)

    models = run_concurrently(spark, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def _build_student_profiles(tables: Tables) -> DataFrame:
    attendance = (
        get_attendance_records(tables)
        .groupBy("student_id")
        .agg(
            F.count("*").alias("records"),
            (F.count_if("absent") / F.count("*")).alias("absence_rate"),
        )
    )
    scores = (
        get_scored_results(tables)
        .groupBy("student_id")
        .agg(F.avg("percent").alias("mean_percent"))
    )
    return filter_known_students(attendance.join(scores, "student_id"), tables)
