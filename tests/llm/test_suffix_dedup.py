"""Tests for exact substring deduplication against a sliding-window reference implementation."""

import hashlib
import random
from itertools import groupby

import pytest

from rollbook.llm import jobs
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    collect_ids,
    make_numbered_documents,
    generate_text,
)


def reference_dedup(texts, window):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield deduplicated, sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask)
        )


def run_dedup(spark, texts, window, **kwargs):
    result = collect_by_id(
        remove_duplicate_substrings(
            make_numbered_documents(spark, texts), window, **kwargs
        )
    )
    return [
        (bytes(result[id].kept), len(result[id].removed)) for id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(100, 200_000), (100, 90), (9, 1000)]
)
def test_matches_reference_for_spliced_periodic_and_overlapping_text(
    spark, window, bucket_suffixes
):
    rng = random.Random(window)
    base_text = generate_text("stock", 400) + "é🙂" * 40

    def generate_fragment():
        start = rng.randrange(len(base_text))
        return rng.choice(
            [
                base_text[start : start + rng.randint(window - 3, window + 60)],
                generate_text(rng.random(), 25)[: rng.randint(1, 130)]
                * rng.randint(1, 9),
                "".join(rng.choices("ab", k=40)),
                "x" * rng.randint(window - 2, window + 2),
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(400)
    ]
    expected = list(reference_dedup(texts, window))
    assert run_dedup(spark, texts, window, bucket_suffixes=bucket_suffixes) == expected


def test_window_boundary_conditions(spark):
    line = generate_text("line", 40)
    texts = [
        line[:150],
        line[:99],
        line[50:150],
        line[150:200],
        line[200:250],
        line[150:250],
    ]
    texts += ["z" * 100, "y" * 101, "na " * 700_000]
    assert run_dedup(spark, texts, 100) == [
        *((text.encode(), 0) for text in texts[:2]),
        (b"", 1),
        *((text.encode(), 0) for text in texts[3:7]),
        (b"y", 1),
        (b"na ", 1),
    ]


def test_job_matches_reference_dedup(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = jobs.read(spark, data_dir).orderBy("doc_id").collect()
    result = collect_by_id(jobs.exact_repeats(spark, data_dir))
    assert any(row.n_removed for row in result.values())
    for doc, (deduplicated, num_spans) in zip(
        docs, reference_dedup([doc.text for doc in docs], 100)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert result[doc.doc_id][1:] == (
            size,
            size - len(deduplicated),
            num_spans,
            digest,
        )


def test_edge_case_rows_are_unchanged_unless_duplicated(odd_docs):
    result = remove_duplicate_substrings(odd_docs).collect()
    assert collect_ids(result) == collect_ids(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.kept_text) for row in result if row.removed] == [(1, "")]
    assert {row.kept_text for row in result} == {
        text or "" for _, text, *_ in EDGE_CASE_ROWS
    }


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []
