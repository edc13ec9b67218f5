"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of both.
Each distinct fingerprint therefore emits all such variants. After a shuffle, fingerprints that
collide on a variant are verified and connected by an edge.

A fingerprint has 2,081 variants within two bits. Variants are partitioned by their bit prefix
(``cell``). All variants of a fingerprint in one cell are shuffled as a single ``stem`` row, which
the receiving task expands. Cells skewed by many similar fingerprints are split on a longer prefix.
"""

from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import Batches, run_offsets, rebatch_by_group
from rollbook.llm.corpus import (
    pack_rows_with_key,
    get_shuffle_partitions,
    store,
    store_with_count,
    unpack_rows,
)
from rollbook.operators.components import (
    connected_components,
    local_connected_components,
)
from rollbook.operators.joins import join_groups

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Maximum number of variants per cell. A task expands one cell at a time.
VARIANTS_PER_CELL = 1 << 20
_BITS_PER_SPLIT = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``is_duplicate``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and every document except the
    first in its component is marked as a duplicate.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Identical rows are duplicates of each other. A component with only null ids has a null id. Empty
    input returns no rows, and other columns are ignored.
    """
    return _group_near_duplicates(
        pack_rows_with_key(docs), shingle_words, max_distance
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document per :func:`find_near_duplicate_groups` group, with all columns."""
    rows = pack_rows_with_key(docs)
    duplicates = (
        _group_near_duplicates(rows, shingle_words, max_distance)
        .filter("is_duplicate")
        .select("key")
    )
    return unpack_rows(rows.join(store(duplicates), "key", "left_anti"), docs)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a long, setting the bits set in over half the XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as one shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_variants: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    """
    radius = ceil(max_distance / 2)
    stems, num_fingerprints = store_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    # Repartition explicitly: fingerprints explode into many rows, so input size understates load.
    num_partitions = get_shuffle_partitions(fingerprints)
    stems = stems.repartition(num_partitions, "fingerprint").withColumn(
        "stem", F.col("fingerprint")
    )
    # Start cells at 25% of capacity on average, so that only skewed cells need splitting.
    num_cells = (
        4
        * max(num_fingerprints, 1)
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        / max_cell_variants
    )
    prev_depth, depth = 0, min(max(ceil(log2(num_cells)), 1), FINGERPRINT_BITS)
    finalized_stems = []
    while True:
        for start in range(prev_depth, depth, _BITS_PER_SPLIT):
            stems = _expand_prefixes(
                stems, start, min(start + _BITS_PER_SPLIT, depth), radius
            )
        stems = stems.withColumns(
            {
                "depth": F.lit(depth),
                "cell": F.shiftrightunsigned("stem", FINGERPRINT_BITS - depth),
            }
        )
        ball_sizes = [
            _hamming_ball_size(FINGERPRINT_BITS - depth, radius - flips)
            for flips in range(radius + 1)
        ]
        cell_sizes = stems.groupBy("cell").agg(
            F.sum(_long_array_literal(ball_sizes)[_flipped_bit_count()]).alias(
                "variants"
            )
        )
        skewed_cells, num_skewed = store_with_count(
            cell_sizes.filter(F.col("variants") > max_cell_variants)
        )
        if not num_skewed or depth == FINGERPRINT_BITS:
            break
        finalized_stems.append(stems.join(skewed_cells, "cell", "left_anti"))
        stems = store(stems.join(skewed_cells, "cell", "left_semi"))
        prev_depth, depth = depth, min(depth + _BITS_PER_SPLIT, FINGERPRINT_BITS)
    return (
        reduce(DataFrame.unionByName, finalized_stems, stems)
        .repartition(num_partitions, "cell", "depth")
        .sortWithinPartitions("cell", "depth")
        .mapInArrow(
            partial(_link_cell_fingerprints, radius, max_distance), "a long, b long"
        )
    )


def _group_near_duplicates(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint_col = compute_fingerprints(F.col("text").cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = store(rows.select("key", "doc_id", fingerprint_col))
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    members = store(
        fingerprints.join(
            store(components), F.col("fingerprint") == F.col("node"), "left"
        ).select(
            *fingerprints.columns,
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("key").alias("first"), F.min("doc_id").alias("component_id")
    )
    return join_groups(members, representatives, ["component"]).select(
        *fingerprints.columns,
        "component_id",
        (F.col("key") != F.col("first")).alias("is_duplicate"),
    )


def _expand_prefixes(stems: DataFrame, start: int, end: int, radius: int) -> DataFrame:
    """Explode stems by flipping bits ``start`` to ``end`` (from the MSB), within ``radius``."""
    masks = [
        _long_array_literal(
            (_bit_flip_masks(end - start, radius - flips) << (FINGERPRINT_BITS - end))
            .view(np.int64)
            .tolist()
        )
        for flips in range(radius + 1)
    ]
    exploded = stems.withColumn(
        "mask", F.explode(F.array(*masks)[_flipped_bit_count()])
    )
    return exploded.selectExpr("fingerprint", "stem ^ mask AS stem")


def _flipped_bit_count() -> Column:
    return F.expr("bit_count(stem ^ fingerprint)")


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(radius + 1))


def _bit_flip_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the lowest ``num_bits`` bits set."""
    bit_values = [1 << bit for bit in range(num_bits)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_values, flips)
    ]
    return np.array(masks, np.uint64)


def _link_cell_fingerprints(
    radius: int, max_distance: int, batches: Batches
) -> Batches:
    """Expand each cell's stems into variants and yield edges between colliding fingerprints."""
    masks_by_depth: dict[int, list[np.ndarray]] = {}
    for batch, offsets in rebatch_by_group(batches, "cell", "depth"):
        for start, end in pairwise(offsets):
            depth = batch["depth"][start].as_py()
            if depth not in masks_by_depth:
                masks_by_depth[depth] = [
                    _bit_flip_masks(FINGERPRINT_BITS - depth, max_flips)
                    for max_flips in range(radius, -1, -1)
                ]
            fingerprints = batch["fingerprint"][start:end].to_numpy().view(np.uint64)
            stems = batch["stem"][start:end].to_numpy().view(np.uint64)
            flip_counts = np.bitwise_count(fingerprints ^ stems)
            variants, originals = [], []
            for flips, masks in enumerate(masks_by_depth[depth]):
                variants.append((stems[flip_counts == flips, None] ^ masks).ravel())
                originals.append(
                    np.repeat(fingerprints[flip_counts == flips], len(masks))
                )
            a, b = _link_collisions(
                np.concatenate(variants), np.concatenate(originals), max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _link_collisions(
    variants: np.ndarray, originals: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the verified collisions, with at most one edge per fingerprint.

    ``originals`` holds the fingerprint that generated each variant. Fingerprints sharing a variant
    are paired only with the one nearest to it. This preserves connectivity: two close fingerprints
    share a variant on a shortest path between them, and its nearest fingerprint is close to both.
    """
    sorted_variants = np.sort(variants)
    collision_filter = np.zeros(1 << 16, bool)
    collision_filter[
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]].astype(
            np.uint16
        )
    ] = True
    candidates = np.flatnonzero(collision_filter[variants.astype(np.uint16)])
    variants = variants[candidates]
    originals = originals[candidates]

    order = np.lexsort((np.bitwise_count(variants ^ originals), variants))
    originals = originals[order]
    offsets = run_offsets(variants[order])
    nearest = np.repeat(originals[offsets[:-1]], np.diff(offsets))
    is_match = (nearest != originals) & (
        np.bitwise_count(nearest ^ originals) <= max_distance
    )

    nodes, node_indices = np.unique(
        [nearest[is_match], originals[is_match]], return_inverse=True
    )
    roots = nodes[local_connected_components(*node_indices.reshape(2, -1), len(nodes))]
    return roots[roots != nodes], nodes[roots != nodes]
