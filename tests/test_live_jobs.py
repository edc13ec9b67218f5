"""Test incremental processing and failure recovery in streaming jobs."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.plans import student_reports
from rollbook.plans.exports import student_day_marks
from rollbook.plans.sql import STUDENT_DAY_MARKS_SQL
from rollbook.sources.tables import Tables, read_table
from rollbook.streaming import sql as streaming_sql
from rollbook.streaming.alerts import AbsenceAlerts
from rollbook.streaming.live import STATE_SETTINGS
from rollbook.streaming.scoring import AssessmentScores
from rollbook.streaming.totals import (
    MissingRollCalls,
    RequestVolume,
    StudentDayMarks,
    TutorSummary,
)
from tests.support import assert_matches_sql, at, collect_sorted_tuples, write_table


def ingest_and_read(job, **rows_by_table):
    for table, new_rows in rows_by_table.items():
        inbox = Path(job.output, "inbox", table)
        write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, new_rows)
    job.catch_up()
    return collect_sorted_tuples(job.read())


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (RequestVolume, streaming_sql.REQUEST_VOLUME_SQL),
        (TutorSummary, streaming_sql.LIVE_TUTOR_SUMMARY_SQL),
        (AssessmentScores, streaming_sql.ASSESSMENT_SCORES_SQL),
        (AbsenceAlerts, streaming_sql.ABSENCE_ALERTS_SQL),
    ],
    ids=["volume", "summary", "scores", "alerts"],
)
def test_batch_retry_after_crash_is_idempotent(spark, awkward, output, kind, sql):
    class CrashingJob(kind):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(spark, awkward, output).replay()
    assert_matches_sql(kind(spark, awkward, output).replay(), awkward, sql)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (StudentDayMarks, STUDENT_DAY_MARKS_SQL),
        (AssessmentScores, streaming_sql.ASSESSMENT_SCORES_SQL),
        (AbsenceAlerts, streaming_sql.ABSENCE_ALERTS_SQL),
    ],
    ids=["marks", "scores", "alerts"],
)
def test_joins_to_tables_too_large_to_broadcast(
    spark, awkward, as_if_large, output, kind, sql
):
    assert_matches_sql(kind(spark, awkward, output).replay(waves=2), awkward, sql)


def test_late_record_updates_day_marks_in_session_order(spark, make_source, output):
    source = make_source(
        sessions=[
            {"id": hour, "program_id": 1, "session_date": at(f"2025-01-06 {hour}:00")}
            for hour in (10, 15)
        ],
        students=[{"id": 1, "first_name": "Noor", "last_name": "Vale"}],
        programs=[{"id": 1, "program_name": "Oak"}],
    )
    job = StudentDayMarks(spark, source, output)
    afternoon = {"id": 1, "session_id": 15, "student_id": 1, "absent": True}
    morning = {"id": 2, "session_id": 10, "student_id": 1}
    assert [row[-1] for row in ingest_and_read(job, session_students=[afternoon])] == [
        "A"
    ]
    assert [row[-1] for row in ingest_and_read(job, session_students=[morning])] == [
        "P ,A"
    ]


def test_large_marks_cell_is_chunked_and_preserves_order(
    spark, make_source, output, monkeypatch
):
    monkeypatch.setattr(student_reports, "RUN_BITS", 4)
    rng = random.Random(0)
    entries = [
        {"id": id, "session_id": rng.choice([10, 15]), "student_id": 1}
        | {"absent": rng.random() < 0.5}
        for id in rng.sample(range(-100, 100), 200)
    ]
    source = make_source(
        sessions=[
            {"id": hour, "program_id": 1, "session_date": at(f"2025-01-06 {hour}:00")}
            for hour in (10, 15)
        ],
        session_students=entries,
        students=[{"id": 1, "first_name": "Walk-in", "last_name": "Guest"}],
        programs=[{"id": 1, "program_name": "Oak"}],
    )
    sorted_entries = sorted(
        entries, key=lambda entry: (entry["session_id"], entry["id"])
    )
    expected = [
        (" ,".join("A" if entry["absent"] else "P" for entry in sorted_entries),)
    ]
    job = StudentDayMarks(spark, source, output)
    assert collect_sorted_tuples(student_day_marks(spark, source), "marks") == expected
    assert collect_sorted_tuples(job.replay(), "marks") == expected
    assert (
        max(
            len(marks.split(","))
            for (marks,) in collect_sorted_tuples(job.runs.read(), "marks")
        )
        <= 16
    )


def test_day_marks_recover_from_stored_marks_without_state_store(
    spark, make_source, output
):
    class CrashingJob(StudentDayMarks):
        def store(self, batch_df, batch_id):
            self.runs.write(batch_df, batch_id)
            raise InterruptedError("made-up crash")

    source = make_source(
        sessions=[
            {"id": day, "program_id": 1, "session_date": at(f"2025-01-0{day} 10:00")}
            for day in (6, 7, 8)
        ],
        students=[{"id": 1, "first_name": "Noor", "last_name": "Vale"}],
        programs=[{"id": 1, "program_name": "Oak"}],
    )
    initial_rows = [
        {"id": 2 * n, "session_id": 6 + n // 2, "student_id": 1} for n in range(4)
    ]
    late_rows = [
        {"id": day - 5, "session_id": day, "student_id": 1, "absent": True}
        for day in (6, 8)
    ]
    job = StudentDayMarks(spark, source, output)
    ingest_and_read(job, session_students=initial_rows)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_and_read(CrashingJob(spark, source, output), session_students=late_rows)
    assert [row[-1] for row in ingest_and_read(job)] == ["P ,A ,P", "P ,P", "A"]
    assert collect_sorted_tuples(job.table.changed_in(1), "marks") == [
        ("A",),
        ("P ,A ,P",),
    ]
    assert not Path(job.progress, "state").exists()


def test_replay_batch_count_depends_on_batch_bytes(spark, awkward, output):
    tables = Tables(lambda name: read_table(spark, awkward, name).repartition(2))
    default_job, size_limited_job = (
        TutorSummary(spark, tables, f"{output}/{name}") for name in "ab"
    )
    assert collect_sorted_tuples(default_job.replay()) == collect_sorted_tuples(
        size_limited_job.replay(batch_bytes=1)
    )
    assert (default_job.table.latest(), size_limited_job.table.latest()) == (2, 5)


def test_scoring_uses_sessions_added_after_job_start(spark, make_source, output):
    lookup_source = make_source(
        students=[{"id": 1}], assessments=[{"id": 1, "max_score": 8}]
    )
    sessions_path = Path(output, "sessions.parquet")

    def open_table(name):
        return read_table(spark, output if name == "sessions" else lookup_source, name)

    job = AssessmentScores(spark, Tables(open_table), output)
    for id in (1, 2):
        write_table(sessions_path / f"{id}.parquet", "sessions", [{"id": id}])
        result = {"student_id": 1, "assessment_id": 1, "session_id": id, "score": id}
        scored_rows = ingest_and_read(job, assessments_students=[result])
    assert [row[-2:] for row in scored_rows] == [(12.5, None), (25.0, None)]


def test_missing_roll_call_cases_close_on_match_and_stay_closed(spark, empty, output):
    job = MissingRollCalls(spark, empty, output)
    cases = ingest_and_read(
        job, sessions=[{"id": 1}], session_students=[{"id": 1, "session_id": 2}]
    )
    assert [case[:3] for case in cases] == [(1, "roll_call", 0), (2, "session", 1)]
    assert (
        ingest_and_read(
            job, sessions=[{"id": 2}], session_students=[{"id": 2, "session_id": 1}]
        )
        == []
    )
    assert ingest_and_read(job, session_students=[{"id": 3, "session_id": 1}]) == []


def test_alerts_are_appended_in_batch_that_reaches_threshold(
    spark, make_source, output
):
    source = make_source(
        sessions=[{"id": id, "semester_id": 1} for id in range(12)],
        students=[{"id": 7}],
    )
    job = AbsenceAlerts(spark, source, output)

    def ingest_absences(*session_ids):
        entries = [
            {"session_id": id, "student_id": 7, "absent": True} for id in session_ids
        ]
        return [
            threshold
            for *_, threshold in ingest_and_read(job, session_students=entries)
        ]

    assert ingest_absences(0, 1, 1) == []
    assert ingest_absences(1, 2) == [3]
    assert ingest_absences(*range(11)) == [3, 5, 10]
    assert collect_sorted_tuples(job.alerts.changed_in(2), "threshold") == [(5,), (10,)]
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)
