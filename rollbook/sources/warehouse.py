"""Spark catalog tables, and bucketed copies that avoid a shuffle in the largest join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import find_hot_keys, compute_salt
from rollbook.session import run_concurrently
from rollbook.sources.schemas import DATABASE_TABLES, SCHEMAS, check_schema
from rollbook.sources.tables import Source, Tables, open_tables

# Nearly every job joins attendance or results to their sessions.
BUCKET_COLUMNS = {
    "sessions": "id",
    "session_students": "session_id",
    "assessments_students": "session_id",
}


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Open the tables of a catalog database, in any table format, as a job source."""

    def open_table(name: str) -> DataFrame:
        spark.catalog.refreshTable(f"{database}.{name}")
        df = spark.table(f"{database}.{name}")
        check_schema(name, df.schema)
        return df.selectExpr(SCHEMAS[name].names)

    return Tables(open_table)


def store_bucketed(
    spark: SparkSession, source: Source, database: str, buckets: int
) -> Tables:
    """Copy the nine tables to a catalog database and open them. They must not already exist there.

    Sessions, attendance and results are bucketed by session, so they are shuffled once here instead
    of in every job. Aim for a few hundred megabytes of attendance data per bucket.
    """
    tables = open_tables(spark, source)

    def write_table(name: str) -> None:
        df, key = tables[name], BUCKET_COLUMNS.get(name)
        writer = df.write
        if key:
            # Each task writes one bucket, except that hot session keys are salted across tasks.
            salt = compute_salt(key, find_hot_keys(df, key), df.columns)
            partition_key = F.when(salt == 0, F.col(key)).otherwise(
                F.xxhash64(key, salt)
            )
            writer = (
                df.repartition(buckets, partition_key)
                .write.bucketBy(buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(spark, write_table, DATABASE_TABLES)
    return catalog_tables(spark, database)
