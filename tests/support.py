"""Test helpers for building small tables and reading results independently of the library."""

import csv
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.service.requests import UNSET_DATE
from rollbook.sources.schemas import SCHEMAS

at = datetime.fromisoformat


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.pop(table_name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts for the space-separated columns, parsing ``session_date`` as an ISO string."""
    rows = [dict(zip(columns.split(), row, strict=True)) for row in values]
    return [
        (
            row | {"session_date": at(row["session_date"])}
            if row.get("session_date")
            else row
        )
        for row in rows
    ]


def make_request_body(**overrides) -> str:
    """Build a JSON request for the unfiltered student attendance list, applying any overrides."""
    defaults = {
        "entity": "student",
        "data_type": "Sessions",
        "sort_key": "all",
        "date": UNSET_DATE,
        "date_end": UNSET_DATE,
        "s3_output_key": "report.csv",
    }
    return json.dumps(defaults | overrides)


def make_message(message_id: int, **overrides) -> dict:
    return {"message_id": message_id, "body": make_request_body(**overrides)}


def run_reference_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a canonical sort order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that column names, types and unordered rows match the query; return the row count."""
    actual = df.toArrow()
    expected = run_reference_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def read_csv(output_dir: str, key: str) -> list[list[str]]:
    """Read a stored report's header and rows in order. All part files must have the same header."""
    parts = []
    for path in sorted(Path(output_dir, "reports", key).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as part_file:
            parts.append(list(csv.reader(part_file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def read_stored_reports(output_dir: str) -> dict[str, list[list[str]]]:
    root = Path(output_dir, "reports")
    keys = {
        str(part_file.parent.relative_to(root))
        for part_file in root.rglob("part-*.csv")
    }
    return {key: read_csv(output_dir, key) for key in keys}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0, str(value))
    return (1, round(value, 7) if isinstance(value, float) else value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
