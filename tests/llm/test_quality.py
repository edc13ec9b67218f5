"""Tests for text counts, robust fitting and quality filtering. Low-quality texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import jobs, robust_fit
from rollbook.llm.quality import COUNT_COLUMNS, evaluate_quality, compute_text_counts
from rollbook.llm.robust_fit import chi_square_quantile, fit_cohorts
from rollbook.workspace import materialize, materialize_measuring
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    collect_ids,
    generate_text,
)
from tests.support import get_executed_plan


def test_text_counts_match_hand_computed_values():
    text = "a b c\n\né# <1> X\na b c\n \n\na b c \na"
    assert dict(zip(COUNT_COLUMNS, compute_text_counts(text))) == {
        "n_words": 12,
        "word_chars": 17,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 10,
        "n_lines": 5,
        "n_non_letters": 4,
        "n_capitals": 1,
    }
    assert compute_text_counts("") == (0,) * len(COUNT_COLUMNS)
    assert [compute_text_counts("a " * n)[4] for n in (3, 4)] == [0, 4]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_fit_tolerates_20_percent_outliers_and_finds_min_determinant_subset(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    outliers = rng.normal([0, 9], 1, (1000, 2))
    large_cohort = [*rng.multivariate_normal([1, 2], covariance, 4000), *outliers]
    small_cohort = np.array([*rng.normal(0, 1, (9, 2)), *rng.normal(8, 3, (3, 2))])
    rows = [
        (id, point.tolist())
        for id, cohort in enumerate([large_cohort, small_cohort])
        for point in cohort
    ]
    points = spark.createDataFrame(
        [*rows, (2, [5.0, 5.0])], "cohort long, point array<double>"
    )
    fits = collect_by_id(fit_cohorts(points, [0.01, 0.01], support=0.75), "cohort")

    assert fits[0].centre == pytest.approx([1, 2], abs=0.1)
    whitening = np.reshape(fits[0].whitening, (2, 2))
    whitened = whitening @ covariance @ whitening.T
    assert whitened / whitened[0, 0] == pytest.approx(np.eye(2), abs=0.1)
    best_subset = min(
        combinations(small_cohort, 9),
        key=lambda subset: np.linalg.det(np.cov(subset, rowvar=False)),
    )
    assert fits[1].centre == pytest.approx(np.mean(best_subset, axis=0))
    assert fits[2].centre == [5, 5]


def test_skewed_cohort_uses_skew_join_when_broadcast_is_disabled(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    plans = []

    def capture_plan_and_materialize(df, **metrics):
        df.collect()
        plans.append(get_executed_plan(df))
        return materialize_measuring(df, **metrics)

    monkeypatch.setattr(
        robust_fit, "materialize_measuring", capture_plan_and_materialize
    )
    points = session.range(-4000, 4001, 1, 4).selectExpr(
        "0L AS cohort", "array(id / 4000) AS point"
    )
    [fit] = fit_cohorts(materialize(points), [0.01], support=0.75).collect()
    assert fit.centre == pytest.approx([0], abs=0.01)
    assert plans and all("skew=true" in plan for plan in plans)


def test_documents_are_evaluated_within_their_cohort(spark):
    def generate_code(seed):
        return generate_text(seed, 120).replace(" ", " <$> ")

    half_repeated = " ".join(
        generate_text("half", 15).split() * 2 + generate_text("rest", 30).split()
    )
    cases = {
        "code among prose": (generate_code("stray"), "web", False),
        "prose among code": (generate_text("stray", 120), "code", False),
        "shouting": (generate_text("loud", 120).upper(), "web", False),
        "no spaces": (generate_text("glued", 800).replace(" ", ""), "web", False),
        "long": (generate_text("long", 20_000), "web", True),
        "fifty words": (generate_text("fifty", 50), "web", True),
        "49 words": (generate_text("short", 49), "web", False),
    }
    rows = [
        (id, text, "ka", source) for id, (text, source, _) in enumerate(cases.values())
    ]
    rows += [
        (50, half_repeated, "ka", "web"),
        (51, half_repeated.rsplit(" ", 1)[0], "ka", "web"),
    ]
    rows += [(id, generate_text(id, 120), "ka", "web") for id in range(100, 160)]
    rows += [(id, generate_code(id), "ka", "code") for id in range(200, 240)]
    result = collect_by_id(evaluate_quality(documents(spark, rows)))
    assert {name: result[id].kept for id, name in enumerate(cases)} == {
        name: should_keep for name, (_, _, should_keep) in cases.items()
    }
    assert {id for id, row in result.items() if row.base_failed} == {6, 51}
    assert all(row.kept for id, row in result.items() if id >= 100)


def test_small_sources_fall_back_to_language_cohort(spark):
    long_words = "kallio metsaa jarven saaren talven kesaan"
    rows = [(id, generate_text(id, 120), "ka", f"site {id % 10}") for id in range(100)]
    rows += [
        (id, generate_text(id, 120, long_words), "kallio", f"site {id}")
        for id in range(100, 108)
    ]
    rows += [(id, generate_text(id, 120), None, "web") for id in range(200, 240)]
    rows += [
        (300, generate_text(300, 120).upper(), "ka", "site 0"),
        (301, generate_text(301, 120).upper(), None, "lone site"),
        (302, generate_text(302, 120), None, None),
    ]
    assert collect_ids(evaluate_quality(documents(spark, rows)).filter("NOT kept")) == [
        300,
        301,
    ]


def test_job_agrees_with_unseen_quality_labels(spark, school_year):
    labels = jobs.read(spark, school_year, "labels")
    scored_df = jobs.quality_outliers(spark, school_year).filter("NOT base_failed")
    labeled_df = scored_df.join(labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(labeled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_evaluates_all_edge_case_rows(odd_docs):
    result = evaluate_quality(odd_docs).collect()
    assert collect_ids(result) == collect_ids(EDGE_CASE_ROWS)
    assert collect_ids([row for row in result if row.base_failed]) == [3, 4, 5, None]
    assert all(row.kept is not row.base_failed for row in result)


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []
