"""Validated database snapshots, so that all reports in a run read the same data."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.layout import union_by_name
from rollbook.session import run_concurrently
from rollbook.sources.schemas import DATABASE_TABLES, SCHEMAS, check_schema
from rollbook.sources.tables import Source, Tables, open_tables
from rollbook.workspace import new_scratch_path, qualify_path

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER (WHERE {column} IS NULL) AS null_count FROM {table}"""
    for table in DATABASE_TABLES
    for column in SCHEMAS[table].names
)


class SnapshotMismatchError(RuntimeError):
    """Raised when a snapshot's row or non-null counts differ from those read from the source."""


def table_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the nine database tables to ``output``, then read back and profile the copy.

    Data is copied without cleaning, overwriting any existing snapshot. Any other job can use the
    snapshot folder as its source. The profile has row and null counts for every table and column.
    """
    output = output or new_scratch_path(spark, "snapshot")
    if isinstance(source, str) and qualify_path(spark, source) == qualify_path(
        spark, output
    ):
        raise ValueError("A snapshot cannot replace the tables that it copies.")
    tables = open_tables(spark, source)
    # Validate all schemas before overwriting any table of an existing snapshot.
    run_concurrently(
        spark, lambda name: check_schema(name, tables[name].schema), DATABASE_TABLES
    )
    return profile_tables(spark, Tables(lambda name: _copy_table(tables, name, output)))


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and null counts for every column of the nine database tables."""
    tables = open_tables(spark, source)
    profile_dfs = run_concurrently(
        spark, lambda name: _profile_table(name, tables[name]), DATABASE_TABLES
    )
    return union_by_name(profile_dfs)


def _copy_table(tables: Tables, name: str, output: str) -> DataFrame:
    """Copy one table and reconcile the copy's counts with those observed during the write."""
    columns = SCHEMAS[name].names
    path = f"{output}/{name}.parquet"
    observation = Observation()
    df = tables[name].select(columns)
    # A partitioned write of an empty DataFrame produces no data files, so the schema would be lost.
    if name == "sessions" and not df.isEmpty():
        month = F.date_format("session_date", "yyyy-MM")
        df = df.withColumn("session_month", month).hint("rebalance", "session_month")
        writer = df.observe(
            observation, *_build_count_aggregates(columns)
        ).write.partitionBy("session_month")
    else:
        writer = df.observe(observation, *_build_count_aggregates(columns)).write
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")

    snapshot_df = (
        df.sparkSession.read.schema(SCHEMAS[name]).parquet(path).select(columns)
    )
    stored_counts = snapshot_df.agg(*_build_count_aggregates(columns)).first().asDict()
    if stored_counts != observation.get:
        raise SnapshotMismatchError(
            f"Table {name}: read {observation.get} but stored {stored_counts}"
        )
    return snapshot_df


def _build_count_aggregates(columns: list[str]) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in columns),
    ]


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    return (
        df.agg(*_build_count_aggregates(df.columns))
        .unpivot("row_count", df.columns, "column_name", "filled")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )
    )
