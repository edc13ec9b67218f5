"""Evaluate models on holdout data or synthetic ground truth, and check for temporal leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.analytics.sql import PRE_POST_GROWTH_SQL, SCORED_RESULTS_SQL
from rollbook.models.achievement import ability_difficulty_fit, post_score_model
from rollbook.models.forecast import session_demand_forecast
from rollbook.models.risk import absence_risk_model, non_return_model
from rollbook.models.segments import student_segments
from rollbook.models.value_added import tutor_value_added
from rollbook.plans.sql import ATTENDANCE_RECORDS_SQL as RECORDS
from rollbook.sources.tables import open_tables
from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    at,
    run_reference_sql,
    collect_sorted_tuples,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture
def one_student(make_source):
    """Return a single-student source in which every feature and label is constant."""
    days = ["2024-10-01", "2024-11-01", "2025-03-03", "2025-04-01"]
    return make_source(
        sessions=[
            {
                "id": id,
                "session_date": at(day),
                "semester_id": id // 2,
                "notes": "Fractions.",
            }
            | dict.fromkeys(("tutor_id", "location_id"), 1)
            for id, day in enumerate(days)
        ],
        session_students=[
            {"id": id, "session_id": id, "student_id": 1, "subject_id": 1}
            | {"absent": False, "duration": 60}
            for id in range(4)
        ],
        assessments_students=[
            {
                "session_id": id,
                "student_id": 1,
                "subject_id": 1,
                "assessment_id": 1,
                "score": 5,
            }
            for id in range(4)
        ],
        students=[{"id": 1}],
        assessments=[{"id": 1, "max_score": 10, "pre": True, "post": True}],
    )


@pytest.mark.parametrize("tables", ["awkward", "school_year"])
def test_ability_difficulty_fit_satisfies_normal_equations(spark, request, tables):
    source = request.getfixturevalue(tables)
    effects = (
        to_pandas(ability_difficulty_fit(spark, source))
        .set_index(["kind", "id"])
        .sort_index()
    )
    results = run_reference_sql(source, SCORED_RESULTS_SQL).to_pandas()
    centered_scores = results.percentage - results.percentage.mean()
    ability = results.student_id.map(effects.effect["student"])
    difficulty = results.assessment_id.map(effects.effect["assessment"])
    for kind, terms in {
        "student": centered_scores + difficulty,
        "assessment": ability - centered_scores,
    }.items():
        groups = terms.groupby(results[f"{kind}_id"])
        assert effects.results[kind].to_dict() == groups.size().to_dict()
        assert (
            effects.effect[kind] - groups.sum() / (groups.size() + 1)
        ).abs().max() < 0.05


def test_absence_risk_auc_is_comparable_to_historical_rate_baseline(spark, school_year):
    holdout_sql = f"""
        WITH known AS (SELECT * FROM ({RECORDS}) WHERE absent IS NOT NULL)
        SELECT id AS attendance_id, student_id, absent, coalesce(rate, 0.1) AS baseline
        FROM known LEFT JOIN (
            SELECT student_id, (sum(absent::INT) + 1) / (count(*) + 10) AS rate
            FROM known WHERE session_date < '2025-03-01' GROUP BY ALL
        ) USING (student_id)
        WHERE session_date >= '2025-03-01'
    """
    expected = run_reference_sql(school_year, holdout_sql).to_pandas()
    predictions = to_pandas(absence_risk_model(spark, school_year))
    merged = predictions.merge(expected)
    assert len(merged) == len(predictions) == len(expected)
    assert merged.risk.between(0, 1).all()
    baseline_auc = area_under_curve(merged.absent, merged.baseline)
    assert area_under_curve(merged.absent, merged.risk) > baseline_auc - 0.01


def test_absence_risk_does_not_leak_outcomes_after_cutoff(spark, awkward, make_source):
    rows = generate_edge_case_rows()
    dates = {session["id"]: session["session_date"] for session in rows["sessions"]}
    for entry in rows["session_students"]:
        is_holdout = (dates.get(entry["session_id"]) or datetime.min) >= at(
            "2025-03-01"
        )
        if is_holdout and entry["absent"] is not None:
            entry |= {"absent": not entry["absent"], "duration": 1}
    before, after = (
        dict(
            collect_sorted_tuples(
                absence_risk_model(spark, source), "attendance_id", "risk"
            )
        )
        for source in (awkward, make_source(**rows))
    )
    assert after == pytest.approx(before)


def test_non_return_auc_is_comparable_to_absence_rate_baseline(spark, school_year):
    labels_sql = f"""
        SELECT student_id,
               avg((absent IS TRUE)::INT) FILTER (session_date < '2025-01-01') AS absence_rate,
               max(session_date) < '2025-01-01' AS dropped_out
        FROM ({RECORDS}) GROUP BY student_id HAVING absence_rate IS NOT NULL
    """
    result_df = non_return_model(spark, school_year)
    assert_matches_sql(result_df.drop("risk"), school_year, labels_sql)
    predictions = to_pandas(result_df)
    baseline_auc = area_under_curve(predictions.dropped_out, predictions.absence_rate)
    assert (
        area_under_curve(predictions.dropped_out, predictions.risk)
        > baseline_auc - 0.03
    )


def test_non_return_risk_does_not_leak_students_own_label(spark, awkward, make_source):
    rows = generate_edge_case_rows()
    dates = {session["id"]: session["session_date"] for session in rows["sessions"]}
    rows["session_students"] = [
        entry
        for entry in rows["session_students"]
        if entry["student_id"] != 1
        or (dates.get(entry["session_id"]) or datetime.min).year < 2025
    ]
    retained_row, dropout_row = (
        non_return_model(spark, source).where("student_id = 1").first()
        for source in (awkward, make_source(**rows))
    )
    assert (retained_row.dropped_out, dropout_row.dropped_out) == (False, True)
    assert dropout_row.risk == pytest.approx(retained_row.risk)


def test_post_score_error_is_comparable_to_linear_baseline(spark, school_year):
    training = run_reference_sql(
        school_year, f"FROM ({PRE_POST_GROWTH_SQL}) WHERE post_day < '2025-01-01'"
    ).to_pandas()
    result_df = post_score_model(spark, school_year)
    assert_matches_sql(
        result_df.drop("predicted_percent"),
        school_year,
        f"""SELECT student_id, subject_id, semester_id, pre_percent, post_percent
            FROM ({PRE_POST_GROWTH_SQL}) WHERE post_day >= '2025-01-01'""",
    )
    predictions = to_pandas(result_df)
    coefficients = np.polyfit(training.pre_percent, training.post_percent, 1)
    baseline = np.polyval(coefficients, predictions.pre_percent)
    error = np.linalg.norm(predictions.predicted_percent - predictions.post_percent)
    assert error < 1.02 * np.linalg.norm(baseline - predictions.post_percent)


def test_quiz_scores_do_not_affect_post_score_predictions(spark, school_year):
    tables = open_tables(spark, school_year)
    quizzes_df = tables["assessments"].where("pre IS NOT TRUE AND post IS NOT TRUE")
    is_quiz = F.col("assessment_id").isin(
        [id for (id,) in collect_sorted_tuples(quizzes_df, "id")]
    )
    scores_df = tables["assessments_students"]
    modified_df = scores_df.withColumn(
        "score", F.when(is_quiz, 1.0).otherwise(F.col("score"))
    )
    assert not scores_df.where(is_quiz).isEmpty()
    before, after = (
        np.array(collect_sorted_tuples(post_score_model(spark, source)))
        for source in (tables, tables.replacing(assessments_students=modified_df))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_post_score_falls_back_to_pre_test_without_training_data(spark, awkward):
    predictions = to_pandas(
        post_score_model(spark, awkward, cutoff=at("2020-01-01").date())
    )
    assert len(predictions) and predictions.predicted_percent.equals(
        predictions.pre_percent
    )


def test_student_segments_are_compact_and_converged(spark, school_year):
    students = to_pandas(student_segments(spark, school_year))
    features = np.column_stack(
        [np.log1p(students.records), students.absence_rate, students.mean_percent]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(students.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = pd.DataFrame(features).groupby(students.segment).mean().to_numpy()
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == students.segment).mean() >= 0.98
    assert ((features - centroids[students.segment]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_forecast_outperforms_eight_week_mean_baseline(spark, school_year):
    baseline_sql = """
        SELECT location_id, count(*) FILTER (session_date >= '2025-02-17') / 8 AS baseline
        FROM sessions WHERE session_date < '2025-04-14' AND location_id IS NOT NULL GROUP BY ALL
    """
    actuals_sql = f"""
        SELECT location_id, week_start,
               (SELECT count(*) FROM sessions s WHERE s.location_id = known.location_id
                AND date_trunc('week', session_date) = week_start) AS actual_sessions
        FROM ({baseline_sql}) known,
             (SELECT DATE '2025-04-14' + 7 * range::INT AS week_start FROM range(4))
    """
    forecast_df = session_demand_forecast(spark, school_year)
    assert_matches_sql(forecast_df.drop("forecast_sessions"), school_year, actuals_sql)
    weeks = to_pandas(forecast_df).merge(
        run_reference_sql(school_year, baseline_sql).to_pandas()
    )
    error = (weeks.forecast_sessions - weeks.actual_sessions).abs().sum()
    assert error < (weeks.baseline - weeks.actual_sessions).abs().sum()


def test_forecast_skips_holidays_and_weeks_before_opening(spark, make_source):
    def make_sessions(location_id, week_offsets, sessions_per_week):
        start = at("2025-04-14 10:00")
        return [
            (location_id, start + timedelta(weeks=offset)) for offset in week_offsets
        ] * sessions_per_week

    rows = (
        make_sessions(1, [-6, -5, -4, -2, -1], 10)
        + make_sessions(2, [-2, -1], 3)
        + make_sessions(1, [0], 500)
    )
    source = make_source(
        sessions=[
            {"id": id, "location_id": location_id, "session_date": start}
            for id, (location_id, start) in enumerate(rows)
        ]
    )
    forecasts = collect_sorted_tuples(
        session_demand_forecast(spark, source), "location_id", "forecast_sessions"
    )
    assert dict(forecasts) == pytest.approx({1: 10, 2: 3})


def test_value_added_separates_effects_of_tutors_sharing_students(spark, make_source):
    """Tutor 2 has no effect but mostly shares students with tutor 1, who adds 8 points."""
    true_effects = {1: 8, 2: 0, 3: -8, 4: 0}
    tutor_pairs = [(1, 1), (1, 2), (1, 2), (3, 3), (3, 4), (3, 4), (2, 4)]
    rng = random.Random(2)
    sessions, entries, results = [], [], []
    for student_id in range(1400):
        tutor_pair, pre = tutor_pairs[student_id % len(tutor_pairs)], rng.uniform(
            20, 70
        )
        post = (
            25
            + 0.7 * pre
            + sum(true_effects[tutor_id] for tutor_id in tutor_pair) / 2
            + rng.gauss(0, 2)
        )
        for assessment_id, (tutor_id, score) in enumerate(zip(tutor_pair, (pre, post))):
            id = 2 * student_id + assessment_id
            common_fields = {
                "session_id": id,
                "student_id": student_id,
                "subject_id": 1,
            }
            day = at(f"2024-1{assessment_id}-01")
            sessions.append(
                {"id": id, "tutor_id": tutor_id, "semester_id": 1, "session_date": day}
            )
            entries.append(common_fields | {"id": id, "duration": 60})
            results.append(
                common_fields | {"assessment_id": assessment_id, "score": score}
            )
    source = make_source(
        sessions=sessions,
        session_students=entries,
        assessments_students=results,
        students=[{"id": id} for id in range(1400)],
        assessments=[
            {"id": id, "max_score": 100, "pre": id == 0, "post": id == 1}
            for id in (0, 1)
        ],
    )
    effects = dict(
        collect_sorted_tuples(
            tutor_value_added(spark, source), "tutor_id", "value_added"
        )
    )
    assert effects == pytest.approx(true_effects, abs=0.8)
