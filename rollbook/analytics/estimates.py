"""Approximate analytics with bounded error, using sketches and samples of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.analytics.facts import (
    get_attendance_records,
    get_known_student_results,
    filter_known_students,
)
from rollbook.functions.days import month_of
from rollbook.functions.marks import is_absent
from rollbook.operators.joins import join_groups
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import new_scratch_path

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14

# The rank error of an approximate percentile is at most 1/2000 of the group size.
PERCENTILE_ACCURACY = 2000
NORM_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_student_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog sketch and record count of students present, per program and month."""
    monthly_attendance_df = (
        get_attendance_records(tables)
        .filter(
            ~is_absent()
            & F.col("program_id").isNotNull()
            & F.col("session_date").isNotNull()
        )
        .groupBy("program_id", month_of().alias("month_start"), "student_id")
        .agg(F.count("*").alias("records"))
    )
    return (
        filter_known_students(monthly_attendance_df, tables)
        .groupBy("program_id", "month_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_students(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct students per program and month, per program and overall."""
    grain = (
        F.when(F.grouping("program_id") == 1, "total")
        .when(F.grouping("month_start") == 1, "program")
        .otherwise("month")
    )
    return (
        sketches_df.rollup("program_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students_estimate"),
        )
        .select("grain", "program_id", "month_start", "records", "students_estimate")
    )


def approx_students_served(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write sketches to ``<output>/student_sketches`` and use them to estimate students served."""
    path = f"{output or new_scratch_path(spark, 'sketches')}/student_sketches"
    sketches_df = build_student_sketches(open_tables(spark, source))
    sketches_df.write.parquet(path, mode="overwrite")
    return estimate_distinct_students(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def approx_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of scores per subject and grade."""
    tables = open_tables(spark, source)
    percentiles = F.percentile_approx(
        "percent", list(NORM_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        get_known_student_results(tables)
        .groupBy("subject_id", "grade_level")
        .agg(
            F.count("*").alias("results"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(NORM_PERCENTILES)
            ),
        )
    )


def session_audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample sessions, stratified by location and semester, to audit against paper logs.

    Sessions are ranked by a hash of their id and the seed, so the sample is independent of row
    order. Spark keeps only each task's top-ranked rows per stratum before the shuffle.
    """
    sessions_df = open_tables(spark, source)["sessions"]
    stratum_keys = ["location_id", "semester_id"]
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    ranked_df = sessions_df.withColumn("draw", F.row_number().over(sample_window))
    stratum_sizes_df = sessions_df.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return join_groups(
        ranked_df.filter(F.col("draw") <= per_stratum), stratum_sizes_df, stratum_keys
    ).select(
        *stratum_keys,
        "draw",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))).alias(
            "weight"
        ),
        F.col("id").alias("session_id"),
        "tutor_id",
        "session_date",
    )
