"""Test analytics edge cases on datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from rollbook.analytics import attendance, growth, scores, staffing, student_groups
from tests.support import at, make_rows, collect_sorted_tuples

day = date.fromisoformat
STUDENTS = [{"id": id} for id in range(1, 6)]
ASSESSMENTS = make_rows(
    "id max_score pre post",
    (1, 8, True, False),
    (2, 8, False, True),
    (3, 0, None, None),
)


@pytest.fixture
def visits(make_source):
    """Return a factory that writes one session per (student, time, absent[, overrides]) tuple."""

    def write_source(*visits, **tables):
        defaults = {
            "semester_id": 1,
            "location_id": 1,
            "program_id": 1,
            "subject_id": 1,
        }
        rows = [
            {"id": id, "session_id": id, "student_id": student_id, "absent": absent}
            | {"session_date": session_date and at(str(session_date))}
            | defaults
            | dict(*overrides)
            for id, (student_id, session_date, absent, *overrides) in enumerate(visits)
        ]
        results = [row for row in rows if "assessment_id" in row]
        base_tables = {
            "students": STUDENTS,
            "assessments": ASSESSMENTS,
            "assessments_students": results,
        }
        return make_source(sessions=rows, session_students=rows, **base_tables | tables)

    return write_source


def make_attendance_visits(student_id, marks):
    """Build one visit per mark, every other day from 1 January; "A" marks an absence."""
    start_date = day("2025-01-01")
    return [
        (student_id, start_date + timedelta(2 * n), mark == "A")
        for n, mark in enumerate(marks)
    ]


def make_assessment_visit(student_id, session_date, assessment_id, score):
    return (
        student_id,
        session_date,
        True,
        {"assessment_id": assessment_id, "score": score},
    )


def test_chronic_absence_requires_ten_days_and_ten_percent_absent(spark, visits):
    partial_absence = [
        *make_attendance_visits(4, "A" + "P" * 9),
        (4, "2025-01-01 17:00", None),
    ]
    below_threshold = [
        *make_attendance_visits(2, "A" + "P" * 10),
        *make_attendance_visits(3, "A" * 9),
    ]
    source = visits(
        *make_attendance_visits(1, "A" + "P" * 9), *below_threshold, *partial_absence
    )
    assert collect_sorted_tuples(attendance.chronic_absence(spark, source)) == [
        (1, 1, 10, 1, 0.1)
    ]


def test_absence_streaks_require_three_scheduled_days(spark, visits):
    assert collect_sorted_tuples(
        attendance.absence_streaks(
            spark, visits(*make_attendance_visits(1, "AAPAAAPAAAA"))
        )
    ) == [
        (1, day("2025-01-07"), day("2025-01-11"), 3, day("2025-01-13")),
        (1, day("2025-01-15"), day("2025-01-21"), 4, None),
    ]


def test_empty_weeks_count_toward_trailing_window(spark, visits):
    source = visits(
        (1, "2025-01-06", True),
        (1, "2025-01-12 23:59", True),
        (1, "2025-01-27", False),
        (2, "2025-01-27", None),
        (1, "2025-02-03", True),
    )
    assert collect_sorted_tuples(attendance.weekly_attendance_trend(spark, source)) == [
        (1, day("2025-01-06"), 2, 2, 1.0, 1.0),
        (1, day("2025-01-27"), 2, 0, 0.0, 2 / 4),
        (1, day("2025-02-03"), 1, 1, 1.0, 1 / 3),
    ]


def test_rollup_distinguishes_null_ids_from_subtotals(spark, visits):
    source = visits(
        (1, None, None, {"duration": 30}),
        (1, None, True, {"duration": 5}),
        (2, None, False, {"duration": -10, "program_id": None}),
        (9, None, False),
    )
    assert collect_sorted_tuples(attendance.attendance_rollup(spark, source)) == [
        ("location", 1, None, None, 3, 1, 2, 20, 1 / 3),
        ("program", 1, None, None, 1, 0, 1, -10, 0.0),
        ("program", 1, 1, None, 2, 1, 1, 30, 0.5),
        ("semester", 1, None, 1, 1, 0, 1, -10, 0.0),
        ("semester", 1, 1, 1, 2, 1, 1, 30, 0.5),
        ("total", None, None, None, 3, 1, 2, 20, 1 / 3),
    ]


def test_month_grid_pads_short_months_with_nulls(spark, visits):
    source = visits(
        (1, "2025-02-01", True), (1, "2025-02-01", None), (1, "2025-02-28", True)
    )
    assert collect_sorted_tuples(attendance.attendance_month_grid(spark, source)) == [
        (1, day("2025-02-01"), "P", *"N" * 26, "A", None, None, None)
    ]


def test_cohort_starts_at_first_attendance_and_allows_gaps(spark, visits):
    source = visits(
        (1, "2024-11-30", True),
        (1, "2024-12-31", False),
        (2, "2024-12-01", None),
        (1, "2025-02-01", False),
        (1, "2025-02-02", False),
    )
    assert collect_sorted_tuples(attendance.cohort_retention(spark, source)) == [
        (1, day("2024-12-01"), 0, 2, 2, 1.0),
        (1, day("2024-12-01"), 2, 1, 2, 0.5),
    ]


def test_timesheet_deduplicates_sessions(spark, make_source):
    sessions = make_rows(
        "id tutor_id session_date duration substitute",
        (1, 7, "2025-01-31 10:00", 60, None),
        (2, 7, "2025-01-31 10:00", 60, None),
        (3, 7, "2025-01-31 12:00", 45, True),
        (4, 7, "2025-01-01 12:00", -5, True),
        (5, 7, "2025-02-01 00:00", None, False),
    )
    assert collect_sorted_tuples(
        staffing.tutor_timesheet(spark, make_source(sessions=sessions))
    ) == [
        (7, day("2025-01-01"), None, None, 3, 2, 105, 45, 1),
        (7, day("2025-02-01"), None, None, 1, 1, 0, 0, 1),
    ]


def test_double_booking_ignores_adjacent_sessions_and_avoids_overflow(
    spark, make_source
):
    sessions = make_rows(
        "id tutor_id session_date duration",
        (1, 7, "2025-03-09 01:30", 90),
        (2, 7, "2025-03-09 03:00", 60),
        (3, 7, "2025-03-09 03:59:59.999999", 1),
        (4, 7, "2025-03-09 00:00", 600),
        (5, 8, "2025-01-01 10:00", 2**63 - 1),
        (6, 8, "9999-01-01 10:00", 30),
    )
    clashes_df = staffing.tutor_double_booking(spark, make_source(sessions=sessions))
    expected = [(2, 1, 3), (3, 1, 2), (5, 1, 6), (6, 1, 5)]
    assert (
        collect_sorted_tuples(clashes_df, "session_id", "clashes", "first_clash_id")
        == expected
    )


def test_main_tutor_tie_is_broken_by_lowest_id(spark, visits):
    tutor_visits = [
        (8, False),
        (8, None),
        (7, False),
        (7, False),
        (8, True),
        (None, False),
    ]
    source = visits(
        *(
            (1, None, absent, {"tutor_id": id, "substitute": id == 8})
            for id, absent in tutor_visits
        )
    )
    assert collect_sorted_tuples(staffing.tutor_continuity(spark, source)) == [
        (1, 1, 4, 2, 7, 0.5, 2)
    ]


def test_quartiles_interpolate_and_include_out_of_range_scores(spark, visits):
    results = [
        (1, 1, -1),
        (1, 1, 2),
        (2, 1, 4),
        (3, 1, 10),
        (4, 1, float("nan")),
        (4, 3, 5),
    ]
    source = visits(
        *(
            make_assessment_visit(student_id, None, assessment_id, score)
            for student_id, assessment_id, score in results
        )
    )
    assert collect_sorted_tuples(scores.assessment_score_stats(spark, source)) == [
        (1, 4, 3, 46.875, 15.625, 37.5, 68.75, 2)
    ]
    assert collect_sorted_tuples(scores.student_progress_card(spark, source))[::3] == [
        (1, 1, 2, 2, 0, 2, 6.25, 25.0),
        (4, 1, 2, 2, 0, 0, None, None),
    ]


def test_tied_latest_scores_have_same_rank(spark, visits):
    results = [(1, 1, 8), (1, 2, 2), (1, 2, 4), (2, 1, 4), (3, 1, 6), (4, 1, 0)]
    source = visits(
        *(
            make_assessment_visit(id, f"2025-0{month}-01", 1, score)
            for id, month, score in results
        )
    )
    ranks_df = scores.latest_score_rank(spark, source)
    assert collect_sorted_tuples(
        ranks_df, "student_id", "latest_percent", "peers", "place", "share_below"
    ) == [
        (1, 50.0, 4, 2, 0.25),
        (2, 50.0, 4, 2, 0.25),
        (3, 75.0, 4, 1, 0.75),
        (4, 0.0, 4, 4, 0.0),
    ]


def test_pre_post_growth_requires_post_test_on_later_day(spark, visits):
    source = visits(
        make_assessment_visit(1, "2025-01-06", 1, 1),
        make_assessment_visit(1, "2025-01-06", 1, 2),
        make_assessment_visit(1, "2025-01-07", 1, 8),
        make_assessment_visit(1, "2025-02-03", 2, 8),
        make_assessment_visit(1, "2025-03-03", 2, 6),
        make_assessment_visit(2, "2025-01-06 09:00", 1, 2),
        make_assessment_visit(2, "2025-01-06 18:00", 2, 6),
    )
    assert collect_sorted_tuples(growth.pre_post_growth(spark, source)) == [
        (1, 1, 1, 1, day("2025-01-06"), day("2025-03-03"), 25.0, 75.0, 50.0)
    ]


def test_dosage_bands_change_at_600_and_1200_minutes(spark, visits):
    def make_course_visits(student_id, minutes):
        return [
            make_assessment_visit(student_id, "2025-01-06 12:00", 1, 2),
            make_assessment_visit(student_id, "2025-03-03 12:00", 2, student_id),
            (student_id, "2025-01-06 08:00", None, {"duration": 99}),
            (student_id, "2025-03-03 23:00", False, {"duration": minutes - 99}),
            (student_id, "2025-02-03", False, {"duration": -1}),
            (student_id, "2025-03-04", False, {"duration": 1}),
        ]

    minutes_by_student = {1: 599, 2: 600, 3: 1199, 4: 1200}
    source = visits(
        *(
            visit
            for pair in minutes_by_student.items()
            for visit in make_course_visits(*pair)
        )
    )
    assert collect_sorted_tuples(growth.program_outcomes(spark, source)) == [
        (1, "high", 1, 1, 1200.0, 25.0, 50.0),
        (1, "low", 1, 0, 599.0, 25.0, 12.5),
        (1, "medium", 2, 1, 899.5, 25.0, 31.25),
    ]


def test_minutes_before_assessment_counts_only_strictly_earlier_sessions(spark, visits):
    source = visits(
        make_assessment_visit(1, "2025-01-10 12:00", 1, None),
        make_assessment_visit(2, "2025-01-10 12:00", 1, 3),
        (1, "2025-01-10 12:00", False, {"duration": 60}),
        (1, "2025-01-09 23:00", True, {"duration": 60}),
        (1, "2025-01-08 23:00", None, {"duration": -5}),
        (1, "2025-01-02 10:00", False, {"duration": 45}),
    )
    assert collect_sorted_tuples(growth.minutes_before_assessment(spark, source)) == [
        (1, 1, 0, 2, 45, 2),
        (2, 1, 1, 0, 0, None),
    ]


def test_duplicate_students_cluster_transitively_within_edit_distance_one(
    spark, visits
):
    students = make_rows(
        "id first_name last_name grade_level",
        (1, "Zoé", "Vale", 3),
        (2, " ZOÉ", "Vales", 3),
        (3, "zoé", "Bales", 3),
        (4, "Zoé", "Vale", 4),
        (5, "Zoé", "Vale", 3),
        (6, "Zoé", "Vlae", 3),
    )
    student_visits = [
        (id, None, True, {"location_id": 2 if id == 5 else 1}) for id in range(1, 7)
    ]
    clusters_df = student_groups.duplicate_student_clusters(
        spark, visits(*student_visits, students=students)
    )
    assert collect_sorted_tuples(clusters_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
