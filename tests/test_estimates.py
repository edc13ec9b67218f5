"""Test sketches, approximate aggregates and samples against exact results."""

import math
import random
from collections import Counter

import pytest

from rollbook.analytics import estimates
from rollbook.analytics.sql import SCORED_RESULTS_SQL
from rollbook.plans.sql import ATTENDANCE_RECORDS_SQL
from tests.support import run_reference_sql, collect_sorted_tuples


@pytest.fixture(params=["awkward", "school_year", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_students_served_is_close_to_exact_distinct_count(spark, source):
    exact_sql = f"""
        SELECT program_id, date_trunc('month', session_date)::DATE AS month_start,
               count(*) AS records, count(DISTINCT student_id) AS students
        FROM ({ATTENDANCE_RECORDS_SQL})
        WHERE absent IS NOT TRUE AND program_id IS NOT NULL AND session_date IS NOT NULL
        GROUP BY ROLLUP (program_id, month_start) HAVING records > 0
    """
    estimated = collect_sorted_tuples(
        estimates.approx_students_served(spark, source).drop("grain")
    )
    for actual, expected in zip(
        estimated,
        collect_sorted_tuples(run_reference_sql(source, exact_sql)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03)


def test_approx_percentile_rank_error_is_within_one_percent(spark, source):
    exact_sql = f"""
        SELECT subject_id, grade_level, list(percentage ORDER BY percentage) AS percentages
        FROM ({SCORED_RESULTS_SQL}) JOIN students ON id = student_id GROUP BY ALL
    """
    estimated = collect_sorted_tuples(estimates.approx_score_percentiles(spark, source))
    for actual, (*group_key, values) in zip(
        estimated,
        collect_sorted_tuples(run_reference_sql(source, exact_sql)),
        strict=True,
    ):
        size = len(values)
        assert actual[:3] == (*group_key, size)
        for quantile, estimate in zip((0.1, 0.5, 0.9), actual[3:]):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size) + 1, size)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_audit_sample_is_uniform_deterministic_and_covers_all_strata(
    spark, make_source
):
    sessions = [
        {"id": id, "location_id": id // 100, "semester_id": 1} for id in range(4000)
    ]
    sessions += [{"id": -id} for id in range(1, 8)]
    columns = ("location_id", "draw", "stratum_size", "weight", "session_id")

    def collect_sample(rows, **options):
        return collect_sorted_tuples(
            estimates.session_audit_sample(
                spark, make_source(sessions=rows), **options
            ),
            *columns,
        )

    sample = collect_sample(sessions)
    assert [row[:4] for row in sample] == [
        (None, draw, 7, 1.0) for draw in range(1, 8)
    ] + [
        (location_id, draw, 100, 5.0)
        for location_id in range(40)
        for draw in range(1, 21)
    ]
    assert len({row[-1] for row in sample}) == len(sample)
    assert all(location_id == id // 100 for location_id, *_, id in sample[7:])
    assert 360 < Counter(id % 100 < 50 for *_, id in sample[7:])[True] < 440
    assert collect_sample(random.Random(1).sample(sessions, len(sessions))) == sample
    assert collect_sample(sessions, seed=1) != sample
