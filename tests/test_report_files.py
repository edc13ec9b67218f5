"""Tests for the CSV format and report overwrites. The edge-case strings are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rollbook.operators.layout import create_literal_df
from rollbook.plans import exports
from rollbook.sinks import report_files
from rollbook.sinks.report_csv import CsvLayout, read_report, report_path
from rollbook.sinks.report_files import ReportSpec, ReportFolder, ReportWriteError
from tests.support import at, read_csv, read_stored_reports, collect_sorted_tuples

TEXT_FRAGMENTS = ["", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "NULL", "é🙂"]
TEXTS = sorted({"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)})
NOTES_LAYOUT = CsvLayout({"note": "Note, as typed", "id": "id"}, order=["id"])
MANY_NOTES = [f"note {number}" for number in range(200)]


def write_notes(spark, output, notes_by_key, layout=NOTES_LAYOUT):
    """Write one report per key in a single batch and return the rejected keys."""
    reports = list(enumerate(notes_by_key.items()))
    notes_df = create_literal_df(
        spark,
        [
            (report_id, note, id)
            for report_id, (_, notes) in reports
            for id, note in enumerate(notes)
        ],
        "content_id bigint, note string, id bigint",
    )
    files_df = create_literal_df(
        spark,
        [
            (report_id, key, "notes", len(notes), 2, None, None)
            for report_id, (key, notes) in reports
        ],
        "message_id bigint, s3_output_key string, report string, row_count bigint,"
        " column_count int, first_day date, last_day date",
    ).withColumn("content_id", F.col("message_id"))
    rejected_df = ReportFolder(spark, output).write_all(
        files_df, {"notes": ReportSpec(layout, notes_df)}
    )
    return (
        []
        if rejected_df is None
        else [key for key, _ in collect_sorted_tuples(rejected_df)]
    )


def read_stored_notes(output):
    return {
        key: [note for note, _ in lines[1:]]
        for key, lines in read_stored_reports(output).items()
    }


def list_part_files(output, key):
    return sorted(Path(output, "reports", key).glob("part-*.csv"))


@pytest.fixture(params=["one part", "many parts"])
def in_parts(request):
    """Run with single-part and multipart output. Only Spark's partitioning differs."""
    if request.param == "many parts":
        request.getfixturevalue("as_if_large")
    return request.param == "many parts"


def test_writes_exact_csv_format(spark, output):
    df = create_literal_df(
        spark,
        [
            (3, True, at("2025-03-09 02:30"), ' say "a\\b", then ', 12.5),
            (None, False, at("2025-01-01 23:59:59.999999"), "", None),
        ],
        "count bigint, flag boolean, time timestamp_ntz, note string, score double",
    )
    layout = CsvLayout({name: name for name in df.columns})
    ReportFolder(spark, output).write(df.coalesce(1), layout, "plain.csv")
    [part_file] = list_part_files(output, "plain.csv")
    assert part_file.read_bytes().decode() == (
        "count,flag,time,note,score\n"
        '3,True,2025-03-09 02:30:00," say ""a\\b"", then ",12.5\n'
        ",False,2025-01-01 23:59:59.999999,,\n"
    )


def test_csv_round_trip_preserves_special_characters(spark, output):
    rows = [(text, id, text) for id, text in enumerate([*TEXTS, "long " * 5000])]
    input_df = create_literal_df(spark, rows, "first string, id bigint, last string")
    key = "a [b]*/{c}.csv"
    ReportFolder(spark, output).write(
        input_df, CsvLayout({c: c for c in input_df.columns}), key
    )
    expected_df = input_df.replace("", None)
    assert collect_sorted_tuples(
        read_report(spark, report_path(output, key), input_df.schema)
    ) == collect_sorted_tuples(expected_df)


def test_preserves_text_and_row_order(spark, output, in_parts):
    write_notes(spark, output, {"all.csv": TEXTS, "none.csv": []})
    header = ["Note, as typed", "id"]
    lines = [[text, str(id)] for id, text in enumerate(TEXTS)]
    assert (len(list_part_files(output, "all.csv")) > 1) == in_parts
    assert read_csv(output, "all.csv") == [header, *lines]
    assert read_csv(output, "none.csv") == [header]
    assert not list(Path(output, "_staging").iterdir())


def test_unordered_report_part_count_depends_on_size(
    spark, output, as_if_large, monkeypatch
):
    monkeypatch.setattr(report_files, "PART_FIELDS", 40)
    write_notes(
        spark,
        output,
        {"large": MANY_NOTES, "small": MANY_NOTES[:20]},
        CsvLayout(NOTES_LAYOUT.headers),
    )
    assert (
        len(list_part_files(output, "small"))
        == 1
        < len(list_part_files(output, "large"))
    )
    assert sorted(read_stored_notes(output)["large"]) == sorted(MANY_NOTES)


def test_rerun_overwrites_nested_keys_and_keys_with_colons(spark, output, in_parts):
    keys = ["m", "m/a.csv", "x/10:30 a.csv"]
    for run in ("first", "second"):
        notes = {key: [f"{run} {key} {note}" for note in MANY_NOTES] for key in keys}
        assert write_notes(spark, output, notes) == []
        assert read_stored_notes(output) == notes
    assert all((len(list_part_files(output, key)) > 1) == in_parts for key in keys)


def test_overwrite_with_smaller_report_leaves_no_stale_rows(spark, output, in_parts):
    for notes in (MANY_NOTES, ["new"], []):
        write_notes(spark, output, {"a.csv": notes})
        assert read_stored_notes(output) == {"a.csv": notes}


def test_failed_overwrite_preserves_existing_report(
    spark, output, in_parts, monkeypatch
):
    write_notes(spark, output, {"a.csv": MANY_NOTES})
    original_stage = report_files._stage

    def fail_on_last_line(storage, batches):
        batches = list(batches)
        yield from original_stage(storage, batches)
        if any(
            "last" in line for batch in batches for line in batch["line"].to_pylist()
        ):
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(report_files, "_stage", fail_on_last_line)
    with pytest.raises(Exception, match="made-up failure"):
        write_notes(spark, output, {"a.csv": ["new"] * 199 + ["last"]})
    assert read_stored_notes(output) == {"a.csv": MANY_NOTES}


@pytest.mark.parametrize("step", ["_stage", "_publish"])
def test_task_retry_is_idempotent(spark, output, in_parts, monkeypatch, step):
    original_step = getattr(report_files, step)

    def fail_on_first_attempt(storage, batches):
        yield from original_step(storage, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(report_files, step, fail_on_first_attempt)
    notes = {"short.csv": ["x"], "long.csv": MANY_NOTES}
    assert write_notes(spark, output, notes) == []
    assert read_stored_notes(output) == notes


def test_reports_spanning_arrow_batches_are_complete(spark, output):
    notes = {f"{size}.csv": ["x"] * size for size in (9_999, 1, 25_000, 10_000)}
    write_notes(spark, output, notes)
    for key, expected in notes.items():
        assert [int(id) for _, id in read_csv(output, key)[1:]] == list(
            range(len(expected))
        )


def test_many_rejected_keys_do_not_block_valid_reports(spark, output):
    overlong_keys = sorted(f"{number}{'x' * 300}" for number in range(1200))
    assert (
        write_notes(spark, output, dict.fromkeys([*overlong_keys, "fine"], ["x"]))
        == overlong_keys
    )
    assert read_stored_notes(output) == {"fine": ["x"]}


def test_does_not_overwrite_regular_file_at_report_path(spark, output):
    Path(output, "reports").mkdir(parents=True)
    Path(output, "reports", "taken").write_text("put here by hand")
    with pytest.raises(ReportWriteError, match="taken"):
        ReportFolder(spark, output).write(
            spark.range(3), CsvLayout({"id": "id"}), "taken"
        )
    assert Path(output, "reports", "taken").read_text() == "put here by hand"


def test_part_names_sort_in_numeric_order():
    names = [
        report_files._format_part_name(number)
        for number in (0, 9, 99_999, 100_000, 1_000_000)
    ]
    assert names == sorted(names)


def test_multipart_calendar_matches_wide_table(spark, awkward, as_if_large, output):
    exports.student_calendar(spark, awkward, output)
    exports.student_calendar(spark, awkward, output)
    assert len(list_part_files(output, "student_calendar.csv")) > 1
    wide_df = exports.calendar_wide(spark, awkward, "student", fill="A").drop(
        "calendar_program"
    )
    header, *lines = read_csv(output, "student_calendar.csv")
    assert header == wide_df.columns
    assert sorted(lines) == sorted(
        [str(value) for value in row] for row in collect_sorted_tuples(wide_df)
    )
    sort_keys = [
        (int(id), subject, program) for id, _, _, subject, program, *_ in lines
    ]
    assert sort_keys == sorted(sort_keys)
