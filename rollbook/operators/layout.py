"""Helpers for conforming DataFrames to a fixed schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast only the schema's columns, in order. Missing columns become typed nulls."""
    exprs = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in df.columns
    }
    return df.selectExpr(
        [
            f"CAST({exprs[c.name]} AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks across tasks."""
    return (
        df.where(f"{count_col} > 0")
        .selectExpr("*", f"explode(sequence(1L, {count_col}, {chunk_size}L)) AS _first")
        .repartition(*df.columns, "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_col})))",
        )
        .select(df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
