"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from rollbook.llm import jobs
from rollbook.llm.corpus import WORD_PATTERN
from rollbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, collect_ids, generate_text


def reference_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "A b\tC",
        "É é x y\x1cz w v",
        "a b c d e",
        "a " * 9,
        generate_text(1, 300),
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(4, 20_000), (3, 1 << 20), (0, 100)]
)
def test_links_fingerprints_within_hamming_distance(spark, distance, cell_variants):
    """One dense cluster forces cell splitting; the small clusters cover Hamming distances 0 to 6."""
    rng = random.Random(distance)

    def flip_random_bits(center, num_bits):
        return center ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    unsigned = [
        *centers,
        *(flip_random_bits(center, i % 7) for i, center in enumerate(centers)),
    ]
    unsigned += [flip_random_bits(centers[2], rng.randint(1, 6)) for _ in range(200)]
    fingerprints = {value - 2**63 for value in unsigned}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = link_fingerprints(fingerprints_df, distance, cell_variants).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_job_matches_pairwise_comparison(spark, samples):
    data_dir = str(samples / "sf0.001")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in jobs.read(spark, data_dir).collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_components(fingerprints, edges)
    assert edges
    assert {
        id: row[1:3]
        for id, row in collect_by_id(jobs.simhash_groups(spark, data_dir)).items()
    } == {id: (f"{value:016x}", components[id]) for id, value in fingerprints.items()}


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    groups = find_near_duplicate_groups(odd_docs).collect()
    assert collect_ids(groups) == collect_ids(EDGE_CASE_ROWS)
    assert {row.component_id for row in groups if row.fingerprint == 0} == {3}
    assert collect_ids([row for row in groups if row.is_duplicate]) == [1, 4, 5, None]

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_ids(deduplicated_df) == collect_ids(
        [row for row in groups if not row.is_duplicate]
    )
    assert deduplicated_df.first()["fingerprint"] == "my fingerprint"


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
