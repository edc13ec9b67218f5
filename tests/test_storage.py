"""Tests for sources, snapshots, stored tables and scratch storage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rollbook.operators.layout import create_literal_df
from rollbook.plans.exports import (
    assessment_detail,
    extract_student_sessions,
    tutor_summary,
)
from rollbook.plans.sql import STUDENT_SESSIONS_SQL, TUTOR_SUMMARY_SQL
from rollbook.service.ledger import DatabaseLedger
from rollbook.sinks.stored_tables import KeyedTable, StepFolders
from rollbook.sources.schemas import DATABASE_TABLES, SchemaMismatch
from rollbook.sources.snapshot import table_snapshot
from rollbook.sources.tables import read_table
from rollbook.sources.warehouse import store_bucketed
from rollbook.workspace import exists, materialize, scratch_space, get_shared_folder
from tests.support import assert_matches_sql, collect_sorted_tuples


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1]}, "title is missing"),
        ({"id": ["1"], "title": ["Art"]}, "id is string"),
    ],
)
def test_missing_column_or_wrong_type_raises_schema_mismatch(
    spark, make_source, output, columns, complaint
):
    source = make_source()
    pq.write_table(pa.table(columns), f"{source}/subjects.parquet")
    for job in (assessment_detail, table_snapshot):
        with pytest.raises(SchemaMismatch, match=complaint):
            job(spark, source, output)
    assert not Path(output).exists()


def test_snapshot_is_readable_as_source_and_fully_overwritten(
    spark, awkward, empty, output
):
    table_snapshot(spark, awkward, output)
    assert Path(output, "sessions.parquet", "session_month=2025-01").is_dir()
    for name in DATABASE_TABLES:
        assert_matches_sql(
            read_table(spark, output, name), awkward, f"SELECT * FROM {name}"
        )
    with pytest.raises(ValueError, match="cannot replace"):
        table_snapshot(spark, output, f"{output}/")
    table_snapshot(spark, empty, output)
    assert read_table(spark, output, "sessions").isEmpty()


def test_bucketing_preserves_all_rows_of_skewed_session(spark, awkward, as_if_large):
    spark.sql("CREATE DATABASE skewed")
    bucketed_tables = store_bucketed(spark, awkward, "skewed", buckets=4)
    for name in DATABASE_TABLES:
        assert_matches_sql(bucketed_tables[name], awkward, f"SELECT * FROM {name}")
    assert len(bucketed_tables["session_students"].inputFiles()) > 4
    assert_matches_sql(
        extract_student_sessions(spark, bucketed_tables), awkward, STUDENT_SESSIONS_SQL
    )


def test_failed_step_is_not_committed_and_can_be_retried(spark, output):
    steps = StepFolders(spark, output, "id bigint")
    steps.write(spark.range(1), 0)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        steps.write(failing_df, 1)
    assert collect_sorted_tuples(steps.read()) == [(0,)]
    steps.write(spark.range(5, 6), 1)
    steps.write(spark.range(7, 9), 1)
    assert collect_sorted_tuples(steps.read()) == [(0,), (5,)]


def test_compaction_preserves_upserts_and_deletes(spark, output):
    schema = "key string, value int"
    table = KeyedTable(spark, output, schema, ["key"], compact_every=2)
    changes = [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"b": None, None: 3},
        {"c": 4},
        {"b": 5},
    ]
    expected = {}
    for step, change in enumerate(changes):
        updates_df = create_literal_df(spark, list(change.items()), schema)
        table.upsert(updates_df, step, remove=F.col("value").isNull())
        expected = {key: value for key, value in (expected | change).items() if value}
        assert dict(collect_sorted_tuples(table.read())) == expected
        assert table.read().count() == len(expected)


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    [outer_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_space(spark):
        [scratch_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in scratch_file
    assert exists(spark, outer_file) and not exists(spark, scratch_file)
