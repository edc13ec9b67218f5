"""Test operators against brute-force results, forcing execution across multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rollbook.analytics.student_groups import student_circles
from rollbook.operators.components import connected_components
from rollbook.operators.intervals import count_overlaps
from rollbook.operators.joins import (
    two_sided_salted_join,
    find_hot_keys,
    prefilter_referenced_rows,
    salted_join,
)
from rollbook.operators.layout import create_literal_df
from rollbook.operators.numbering import number_rows, number_rows_per_group
from rollbook.operators.running import totals_before
from rollbook.plans.sql import ATTENDANCE_RECORDS_SQL
from tests.support import get_executed_plan, run_reference_sql, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def components_by_brute_force(groups):
    components = []
    for group in map(set, groups):
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    return sorted(
        (node, min(group), len(group)) for group in components for node in group
    )


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_row_numbers_follow_sort_order_and_duplicates_span_partitions(spark):
    df = spark.range(9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id, 4444) AS value"
    )
    numbered_df = number_rows(df, ["value"])
    expected = [
        (row_number, value)
        for row_number, (value,) in enumerate(collect_sorted_tuples(df), 1)
    ]
    assert collect_sorted_tuples(numbered_df, "line_number", "value") == expected
    assert max(count_rows_per_partition(numbered_df)) < 3500


def test_row_numbers_restart_in_each_group(spark):
    df = spark.range(1000).selectExpr(
        "if(id < 700, 0, id % 7) AS report", "-id AS value"
    )
    numbered_rows = collect_sorted_tuples(
        number_rows_per_group(df, "report", ["value"])
    )
    for report in range(7):
        row_numbers = [
            row_number for group, _, row_number in numbered_rows if group == report
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_splits_hot_keys(spark, how):
    key_expr = "CASE WHEN id % 10 < 5 THEN -1 WHEN id % 10 < 9 THEN NULL ELSE id % 500 END AS site"
    facts_df = spark.range(20_000).selectExpr("id", key_expr)
    requests_df = spark.range(200).selectExpr("id % 100 - 1 AS site", "id AS wish")
    joined_df = salted_join(facts_df, requests_df, "site", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(requests_df, "site", how)
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_only_keys_needing_multiple_salt_buckets_are_hot(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS site"
    )
    assert list(find_hot_keys(spark.range(500_000).selectExpr(key_expr), "site")) == [
        -1
    ]


@pytest.mark.parametrize(("sessions", "requests"), [(3000, 2), (2, 3000), (300, 300)])
def test_two_sided_salted_join_splits_hot_keys_on_either_side(
    spark, sessions, requests
):
    left_df = spark.range(sessions + 600).selectExpr(
        "id", "if(id < 600, id, -1) AS site"
    )
    right_df = spark.range(requests + 600).selectExpr(
        "id AS wish", "if(id < 600, id, -1) AS site"
    )
    joined_df = two_sided_salted_join(left_df, right_df, "site", "id", "wish")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "site")
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_large_table_is_prefiltered_by_batch_keys_without_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    batch_df = create_literal_df(
        spark, [(7,), (7,), (None,), (-1,)], "session_id bigint"
    )
    filtered_df = prefilter_referenced_rows(
        spark.range(100_000), batch_df, "session_id"
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert collect_sorted_tuples(filtered_df) == [(7,)]


def test_running_totals_accumulate_across_blocks(spark):
    amounts = [random.Random(step).choice([None, -2, 1, 5]) for step in range(60)]
    rows = [
        (group, step, amount)
        for group in (None, 1)
        for step, amount in enumerate(amounts)
    ]
    result_df = totals_before(
        create_literal_df(spark, rows, "owner int, step int, amount bigint"),
        ["owner"],
        "step",
        F.expr("step div 7"),
        sums={"total": "amount"},
        maxima={"peak": "amount"},
    )
    totals = list(accumulate((amount or 0 for amount in amounts), initial=0))
    assert collect_sorted_tuples(result_df) == [
        (
            group,
            step,
            amount,
            totals[step],
            max(filter(None, amounts[:step]), default=None),
        )
        for group, step, amount in rows
    ]


def test_overlap_counts_match_pairwise_comparison(spark):
    rng = random.Random(3)
    lengths = [1, 2, 5, 200]
    spans = [
        (rng.randrange(3), rng.randrange(300), rng.choice(lengths)) for _ in range(400)
    ]
    spans += [(0, 100, 5)] * 200
    ids = rng.sample(range(-1000, 1000), len(spans))
    rows = [
        (id, owner, start, start + length)
        for id, (owner, start, length) in zip(ids, spans)
    ]
    expected = []
    for id, owner, start, end in sorted(rows):
        overlap_ids = {
            r[0] for r in rows if r[1] == owner and r[2] < end and start < r[3]
        } - {id}
        if overlap_ids:
            expected.append((id, len(overlap_ids), min(overlap_ids)))
    intervals_df = create_literal_df(
        spark, rows, "id bigint, owner int, start int, end int"
    )
    assert collect_sorted_tuples(count_overlaps(intervals_df)) == expected


def test_count_overlaps_scales_to_many_identical_intervals(spark):
    intervals_df = spark.range(60_000).selectExpr(
        "id", "1 AS owner", "0 AS start", "1 AS end"
    )
    summary_df = (
        count_overlaps(intervals_df).groupBy("overlaps", "first_overlap_id").count()
    )
    assert collect_sorted_tuples(summary_df) == [(59_999, 0, 59_999), (59_999, 1, 1)]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 1500)
    edges = list(zip(chain, chain[1:]))
    edges += [(7, leaf) for leaf in range(100, 600)] + [
        (id, id + 1) for id in range(1000, 1100, 2)
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components_df) == components_by_brute_force(edges)


@pytest.mark.parametrize("tables", ["awkward", "school_year", "empty"])
def test_student_circles_match_co_attendance_components(spark, request, tables):
    source = request.getfixturevalue(tables)
    attendees_sql = f"""
        SELECT list(student_id) FROM ({ATTENDANCE_RECORDS_SQL})
        WHERE absent IS NOT TRUE GROUP BY session_id
    """
    groups = [
        students
        for (students,) in collect_sorted_tuples(
            run_reference_sql(source, attendees_sql)
        )
    ]
    assert collect_sorted_tuples(
        student_circles(spark, source)
    ) == components_by_brute_force(groups)
