"""Tests for the report service's output files and ledger updates."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from rollbook.plans.exports import export_report
from rollbook.plans.selection import Selection
from rollbook.service.ledger import StoredLedger, ledger_sync
from rollbook.sinks import report_files
from rollbook.sources.tables import open_tables
from rollbook.streaming.report_service import (
    ReportService,
    FaultInjectingReportService,
    deliver_held_reports,
)
from rollbook.streaming.sql import FINAL_LEDGER_SQL, PUBLISHED_REPORTS_SQL
from tests.support import (
    at,
    make_message,
    read_csv,
    read_stored_reports,
    collect_sorted_tuples,
    write_table,
    write_tables,
)

QUEUE = [
    make_message(1, s3_output_key="shared", location_id=1),
    make_message(2, s3_output_key="shared", location_id=2),
    make_message(3, s3_output_key="shared", location_id=99),
    make_message(4, s3_output_key="no data", location_id=3, data_type="Assessments"),
    make_message(5, s3_output_key="no results", location_id=1, data_type="Assessments"),
    make_message(6, s3_output_key="no route", sort_key="by_name"),
    make_message(7, s3_output_key="invalid", location_id="north"),
    make_message(
        8, s3_output_key="header only", location_id=2, sort_key="group_students"
    ),
]
KEYS = ["shared", "no data", "no results", "no route", "invalid", "header only"]
FINISHED = {"shared", "no results", "no route", "header only"}


def make_ledger_rows(*keys, status="PENDING", retries=2):
    return [
        {"s3_output_key": key, "status": status, "retry_count": retries} for key in keys
    ]


def with_ledger(spark, source, ledger_source):
    ledger_df = open_tables(spark, ledger_source)["organization_report"]
    return open_tables(spark, source).replacing(organization_report=ledger_df)


@pytest.fixture(scope="module")
def three_sites(tmp_path_factory):
    """Sites 1 and 2 have attendance; site 3 has only an assessment result. No session has a program."""
    return write_tables(
        tmp_path_factory.mktemp("three_sites"),
        sessions=[
            {
                "id": site,
                "location_id": site,
                "session_date": at(f"2025-01-0{site} 10:00"),
            }
            for site in (1, 2, 3)
        ],
        session_students=[
            {"id": 10 * id, "session_id": id, "student_id": 1} for id in (1, 2)
        ],
        assessments_students=[{"session_id": 3, "student_id": 1}],
        students=[{"id": 1, "first_name": "Noor", "last_name": "Vale"}],
        report_requests=QUEUE,
        organization_report=make_ledger_rows(*KEYS),
    )


def read_done_keys(spark, source, output):
    ledger_df = StoredLedger(spark, source, f"{output}/ledger").read()
    return {
        key
        for key, status, retries in collect_sorted_tuples(ledger_df)
        if (status, retries) == ("DONE", 0)
    }


def read_entry_ids(output, key):
    return [line[4] for line in read_csv(output, key)[1:]]


def enqueue_messages(output, file_name, messages):
    write_table(
        Path(output, "inbox/report_requests", file_name), "report_requests", messages
    )


def test_ledger_includes_keys_added_to_source_later(spark, make_source, output):
    initial_rows = [
        {"s3_output_key": key, "status": "PENDING"} for key in ("a", "a", None)
    ]
    ledger = StoredLedger(spark, make_source(organization_report=initial_rows), output)
    ledger.mark_done(
        spark.sql("SELECT explode(array('a', 'a', 'unknown')) AS s3_output_key")
    )
    updated_source = make_source(
        organization_report=[*initial_rows, {"s3_output_key": "b", "status": "PENDING"}]
    )
    assert collect_sorted_tuples(
        StoredLedger(spark, updated_source, output).read(), "s3_output_key", "status"
    ) == [
        (None, "PENDING"),
        ("a", "DONE"),
        ("a", "DONE"),
        ("b", "PENDING"),
    ]


def test_ledger_sync_applies_inserts_updates_and_deletes(spark, make_source, output):
    def sync_and_collect(*batches):
        source = make_source(
            organization_report=[row for batch in batches for row in batch]
        )
        return collect_sorted_tuples(
            ledger_sync(spark, source, output), "s3_output_key", "status", "retry_count"
        )

    initial_source = make_source(
        organization_report=make_ledger_rows("a", "b", "c", "c", None)
    )
    ledger = StoredLedger(spark, initial_source, f"{output}/ledger")
    ledger.mark_done(spark.sql("SELECT explode(array('a', 'c')) AS s3_output_key"))
    changes = make_ledger_rows("a", status="RETRY"), make_ledger_rows(
        "b", status="FAILED", retries=5
    )
    assert sync_and_collect(make_ledger_rows("a", "a", "c", None, None), *changes) == [
        *[(None, "PENDING", 2)] * 2,
        ("a", "DONE", 0),
        ("a", "PENDING", 2),
        ("a", "RETRY", 2),
        ("b", "FAILED", 5),
        ("c", "DONE", 0),
    ]
    for _ in range(2):
        assert sync_and_collect(make_ledger_rows("c", "c")) == [
            ("c", "DONE", 0),
            ("c", "PENDING", 2),
        ]
    assert ledger.table.changed_in(ledger.table.latest()).isEmpty()


def test_ledger_update_writes_only_changed_rows(spark, three_sites, output):
    ledger = StoredLedger(spark, three_sites, output)
    ledger.sync()
    ledger.mark_done(spark.sql("SELECT 'shared' AS s3_output_key"))
    changes = collect_sorted_tuples(
        ledger.table.changed_in(2), "s3_output_key", "status", "copies"
    )
    assert changes == [("shared", "DONE", 1), ("shared", "PENDING", 0)]


def test_streaming_service_holds_rejected_keys_and_delivers_on_retry(
    spark, three_sites, make_source, output
):
    """A synthetic overlong key always fails; another key is temporarily blocked by a file."""
    overlong_key = "long" * 100
    ledger_source = make_source(
        organization_report=make_ledger_rows("good", overlong_key, "blocked/a", "later")
    )
    tables = with_ledger(spark, three_sites, ledger_source)
    blocking_file = Path(output, "reports", "blocked")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    keys = ["good", overlong_key, "blocked/a"]
    first_batch = [
        make_message(id, s3_output_key=key) for id, key in enumerate(keys, 1)
    ]
    stale_message = make_message(0, s3_output_key="blocked/a", location_id=1)
    for name, messages in {
        "1": first_batch,
        "2": [stale_message, make_message(4, s3_output_key="later")],
    }.items():
        enqueue_messages(output, f"{name}.parquet", messages)
        service = ReportService(spark, tables, output)
        service.catch_up()
    assert (
        read_done_keys(spark, tables, output)
        == set(read_stored_reports(output))
        == {"good", "later"}
    )
    assert collect_sorted_tuples(service.held(), "s3_output_key", "message_id") == [
        ("blocked/a", 3),
        (overlong_key, 2),
    ]

    blocking_file.unlink()
    [(key, error)] = collect_sorted_tuples(
        deliver_held_reports(spark, tables, output), "s3_output_key", "error"
    )
    assert key == overlong_key and "too long" in error
    assert read_done_keys(spark, tables, output) == {"good", "later", "blocked/a"}
    assert sorted(read_entry_ids(output, "blocked/a")) == ["10", "20"]


def test_early_rejection_skips_staging_and_late_rejection_is_also_held(
    spark, three_sites, output, monkeypatch
):
    """A file blocks one report's directory, and a directory blocks another report's part file."""
    Path(output, "reports/late/part-00000.csv").mkdir(parents=True)
    Path(output, "reports/early").touch()
    original_stage = report_files._stage

    def fail_if_first_message_staged(storage, batches):
        batches = list(batches)
        if any(1 in batch["message_id"].to_pylist() for batch in batches):
            raise RuntimeError("A refused report was staged.")
        return original_stage(storage, batches)

    monkeypatch.setattr(report_files, "_stage", fail_if_first_message_staged)
    keys = enumerate(["early", "late", "good"], 1)
    enqueue_messages(
        output,
        "first.parquet",
        [make_message(id, s3_output_key=key) for id, key in keys],
    )
    service = ReportService(spark, three_sites, output)
    service.catch_up()
    assert collect_sorted_tuples(service.held(), "s3_output_key", "message_id") == [
        ("early", 1),
        ("late", 2),
    ]
    assert sorted(read_entry_ids(output, "good")) == ["10", "20"]


def test_recovers_from_failure_between_file_write_and_ledger_update(
    spark, three_sites, output
):
    failing_service = FaultInjectingReportService(spark, three_sites, output)
    enqueue_messages(output, "first.parquet", QUEUE[7:])
    failing_service.catch_up()
    enqueue_messages(output, "second.parquet", QUEUE[1:3])
    with pytest.raises(StreamingQueryException, match="planned stop"):
        failing_service.start(*failing_service.inbox_streams()).awaitTermination()
    assert set(read_stored_reports(output)) == {"shared", "header only"}
    assert read_done_keys(spark, three_sites, output) == {"header only"}

    first_report = Path(output, "reports/header only/part-00000.csv")
    original_mtime = first_report.stat().st_mtime_ns
    enqueue_messages(output, "late and redelivered.parquet", QUEUE[:1] + QUEUE[3:])
    restarted_service = ReportService(spark, three_sites, output)
    restarted_service.catch_up()
    assert first_report.stat().st_mtime_ns == original_mtime
    assert read_entry_ids(output, "shared") == ["20"]
    assert read_done_keys(spark, three_sites, output) == FINISHED
    assert collect_sorted_tuples(restarted_service.read()) == [
        ("header only", 8, "student_calendar", 0, 9),
        ("shared", 2, "student_detail", 1, 14),
    ]
