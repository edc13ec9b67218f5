"""Tests that source mixing meets its word targets and packs the sampled words into blocks."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm import jobs
from rollbook.llm.corpus import WORD_PATTERN
from rollbook.llm.mixing import mix_sources, permute_index
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_ids
from tests.support import get_executed_plan, collect_sorted_tuples

# Each word encodes its document ID and position. The sources have 100, 500, 9,000, 400 and 0 words.
SIZES = {
    "a": [60, 40],
    "b": [100] * 5,
    "c": [30] * 200 + [3000],
    None: [399, 1],
    "empty": [0],
}
ROWS = [
    (id, " ".join(f"{id}:{position}" for position in range(size)), None, source)
    for id, (source, size) in enumerate(
        (s, size) for s, sizes in SIZES.items() for size in sizes
    )
]
# Source a's share (10,000 * 5/15) is capped at 300; the excess pushes the null source, then b, over their caps.
TARGETS = {"a": 300, "b": 1500, "c": 7000, None: 1200, "empty": 0}


def run_mix_sources(spark, partitions=3, **kwargs):
    docs = documents(spark, ROWS, partitions)
    return mix_sources(
        docs, jobs.cyclic_weights(docs), block_words=16, shard_blocks=50, **kwargs
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix_sources(spark)


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().orderBy("slot").collect()


def test_source_word_counts_match_capped_targets(mixture):
    sampled_counts = Counter()
    for row in mixture.usage().collect():
        assert row.target == pytest.approx(TARGETS[row.source])
        assert row.source_size == sum(SIZES[row.source])
        assert row.taken <= row.size * (1 if row.source == "c" else 3)
        sampled_counts[row.source] += row.taken
    assert sampled_counts == TARGETS


def test_packs_blocks_into_sequential_shards(blocks):
    assert [(row.slot, row.shard) for row in blocks] == [
        (n, n // 50) for n in range(len(blocks))
    ]
    partial_block_counts = Counter(
        row.source for row in blocks if len(row.tokens) != 16
    )
    assert partial_block_counts == {"a": 3, "b": 3, "c": 1}


def test_source_counts_per_shard_have_multinomial_variance(blocks):
    counts = Counter(row.shard for row in blocks[:600] if row.source == "c")
    proportion = sum(row.source == "c" for row in blocks) / len(blocks)
    variance = sum((count - 50 * proportion) ** 2 for count in counts.values()) / len(
        counts
    )
    assert 0.2 < variance / (50 * proportion * (1 - proportion)) < 3


def test_word_counts_match_across_blocks_documents_and_usage(mixture, blocks):
    block_word_counts = Counter(word for row in blocks for word in row.tokens)
    text_word_counts = Counter(
        word for row in mixture.documents().collect() for word in row.text.split()
    )
    assert block_word_counts == text_word_counts
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(collect_sorted_tuples(mixture.usage(), "doc_id", "taken"))
    )


def test_mix_does_not_depend_on_partitioning(spark, mixture, as_if_large):
    assert collect_sorted_tuples(
        run_mix_sources(spark, partitions=7).pieces
    ) == collect_sorted_tuples(mixture.pieces)


def test_plans_avoid_python_udfs_and_cross_joins(mixture):
    for result in (mixture.usage(), mixture.blocks(), mixture.documents()):
        assert not re.search(
            "Python|Pandas|MapInArrow|Cartesian|NestedLoop", get_executed_plan(result)
        )


def test_permute_index_gives_permutation_for_each_size(spark):
    index = F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("index")
    count = F.col("id")
    permuted_cols = [
        permute_index(F.col("index"), count, F.lit(seed)) for seed in (1, 2)
    ]
    pairs_by_size = defaultdict(list)
    for size, *pair in (
        spark.range(1, 70).select("id", index).select("id", *permuted_cols).collect()
    ):
        pairs_by_size[size].append(pair)
    for size, pairs in pairs_by_size.items():
        first_order, second_order = map(list, zip(*pairs))
        assert sorted(first_order) == sorted(second_order) == list(range(size))
        assert size < 10 or sorted(first_order) != first_order != second_order


def test_job_allocates_full_word_budget(spark, school_year):
    docs = jobs.read(spark, school_year).collect()
    usage = jobs.source_mix(spark, school_year).collect()
    assert sorted(row[:2] for row in usage) == sorted(
        (doc.doc_id, len(re.findall(WORD_PATTERN, doc.text))) for doc in docs
    )
    targets = {row.source: row.target for row in usage}
    sampled_counts = Counter()
    for row in usage:
        sampled_counts[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_handles_edge_case_rows_and_weights(spark, odd_docs):
    weights = [
        ("web", 1.0),
        ("web", 0.5),
        (None, 1.0),
        ("books", None),
        ("absent", 9.0),
    ]
    mixture = mix_sources(
        odd_docs, spark.createDataFrame(weights, "source string, weight double")
    )
    usage = mixture.usage().collect()
    assert collect_ids(usage) == collect_ids(EDGE_CASE_ROWS)
    assert all(
        row.taken == (0 if row.source == "books" else 3 * row.size) for row in usage
    )
    assert mixture.documents().dtypes == odd_docs.dtypes
    expected = [
        row for row in EDGE_CASE_ROWS if row[3] != "books" and (row[1] or "").strip()
    ]
    assert Counter(row[:4] for row in mixture.documents().collect()) == Counter(
        expected * 3
    )


def test_empty_input_returns_empty_mix(no_docs):
    mixture = mix_sources(no_docs, jobs.cyclic_weights(no_docs))
    assert mixture.usage().collect() == mixture.blocks().collect() == []
