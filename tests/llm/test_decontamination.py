"""Tests for benchmark contamination detection against a brute-force containment search."""

import random
import re

import pytest

from rollbook.llm import decontamination, jobs
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    collect_ids,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def reference_search(docs, items, threshold=0.8):
    items = [(id, shingles(text)) for id, text in items]
    return {
        doc_id: [
            id
            for id, item in items
            if len(item & doc_shingles) / len(item) >= threshold
        ]
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
    }


def collect_item_ids(result):
    return {id: row.item_ids for id, row in collect_by_id(result).items()}


@pytest.mark.parametrize(("threshold", "filter_bits"), [(0.8, 1 << 28), (0.5, 128)])
def test_matches_reference_for_full_truncated_and_split_items(
    spark, monkeypatch, threshold, filter_bits
):
    """The small filter is saturated and rejects nothing, so that case relies on the sketches alone."""
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        generate_text(("item", id), size)
        for id, size in enumerate([5, 6, 9, 14, 30, 70, 300] * 3)
    ]
    texts = [
        " ".join(items),
        f"{generate_text('long', 8_000)} {items[1].upper().replace(' ', ', ')}",
    ]
    for id in range(80):
        words = rng.choice(items).split()
        prefix = words[: round(len(words) * rng.uniform(0.5, 1.2))]
        split_index = rng.randrange(len(prefix))
        texts.append(
            " ".join(
                [
                    *prefix[split_index:],
                    generate_text(id, 100),
                    *prefix[: split_index + 4],
                ]
            )
        )
    result = find_contamination(
        make_numbered_documents(spark, texts),
        make_benchmark(spark, list(enumerate(items))),
        threshold=threshold,
    )
    expected = reference_search(enumerate(texts), enumerate(items), threshold)
    assert collect_item_ids(result) == expected
    assert expected[1] == [1] and [] in expected.values()


def test_containment_threshold_is_inclusive(spark):
    words = generate_text("item", 14).split()
    docs = make_numbered_documents(spark, [" ".join(words[:12]), " ".join(words[:11])])
    result = collect_by_id(
        find_contamination(docs, make_benchmark(spark, [(7, " ".join(words))]))
    )
    assert [result[0][1:], result[1][1:]] == [(True, [7], 0.8), (False, [], 0.0)]


def test_job_matches_reference_search(spark, school_year):
    docs = jobs.read(spark, school_year).select("doc_id", "text").collect()
    expected = reference_search(
        docs, sorted(jobs.read(spark, school_year, "benchmark").collect())
    )
    assert any(expected.values())
    assert (
        collect_item_ids(jobs.benchmark_contamination(spark, school_year)) == expected
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    short_item = " ".join(generate_text("other two", 70).split()[:4])
    items = [(1, generate_text("one", 20))] * 2 + [
        (None, generate_text("nameless", 20)),
        (2, short_item),
    ]
    items = with_conflicting_columns(
        make_benchmark(spark, [*items, (3, None), (4, ""), (5, "?!")])
    )
    result = find_contamination(odd_docs, items).collect()
    assert collect_ids(result) == collect_ids(EDGE_CASE_ROWS)
    matches = sorted((row.item_ids, row.doc_id) for row in result if row.contaminated)
    assert matches == [([], None), ([1], 1), ([1], 1), ([2], 2)]

    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.dtypes == odd_docs.dtypes
    assert collect_ids(clean_df) == collect_ids(
        [row for row in result if not row.contaminated]
    )


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark(spark, [(1, "an item")])).collect()
        == []
    )
    assert collect_ids(
        drop_contaminated(odd_docs, make_benchmark(spark, []))
    ) == collect_ids(EDGE_CASE_ROWS)
