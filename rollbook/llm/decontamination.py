"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, and for each partition a document's shingles
are split into chunks no larger than its largest item. Each MinHash value of a contained item then
matches some chunk with a known minimum probability, which determines the partition's threshold.
Candidates are verified by exact shingle comparison.

Shingles absent from the benchmark cannot contribute to containment. A bounded-size Bloom filter
drops most of them during the document scan, so clean text is neither sketched nor shuffled.
"""

from functools import partial
from itertools import accumulate, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import Batches, run_offsets, mix64, slice_by_text_bytes
from rollbook.llm.corpus import pack_rows_with_key, pack_rows, store, unpack_rows
from rollbook.llm.words import Words, is_letter_or_digit

NUM_PERMUTATIONS = 128

# Probability of missing an item whose containment is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

# Caps the Bloom filter at 32 MiB. A saturated filter slows the search but never drops a match.
MAX_FILTER_BITS = 1 << 28
_BLOOM_BITS_PER_SHINGLE = 256
_BLOOM_HASH_SHIFTS = (0, 18, 36)


class _SizePartition(NamedTuple):
    """A group of items with shingle counts from ``smallest`` to ``largest``."""

    number: int
    smallest: int
    largest: int

    def votes_needed(self, threshold: float) -> int:
        """Return the number of MinHash matches a candidate needs, given ``FALSE_NEGATIVE_RATE``."""
        match_prob = threshold * self.smallest / (self.smallest + self.largest)
        binomial_pmf = (
            comb(NUM_PERMUTATIONS, votes)
            * match_prob**votes
            * (1 - match_prob) ** (NUM_PERMUTATIONS - votes)
            for votes in range(NUM_PERMUTATIONS)
        )
        return max(
            1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``max_containment`` per document.

    A document contains an item of ``benchmark`` (``item_id``, ``text``) if it has at least a
    ``threshold`` fraction of the item's distinct shingles. Words are case-insensitive sequences of
    letters and digits. An item shorter than one shingle must match in full. Clean documents have no
    item ids and a containment of 0.

    Null and empty texts on either side never match, and long texts are not truncated. Every
    document row is evaluated, even with a null or duplicate id. Duplicate items are listed once. An
    item with a null id flags the document but is not listed. An empty benchmark leaves all
    documents clean. Other columns are ignored.
    """
    packed_df = pack_rows_with_key(docs)
    matches_df = (
        _find_contained_items(packed_df, benchmark, shingle_words, threshold)
        .groupBy("key")
        .agg(
            F.collect_set("item_id").alias("ids"),
            F.max("containment").alias("containment"),
        )
    )
    return packed_df.join(matches_df, "key", "left").select(
        "doc_id",
        F.isnotnull("containment").alias("contaminated"),
        F.coalesce(F.sort_array("ids"), F.array()).alias("item_ids"),
        F.zeroifnull("containment").alias("max_containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all input columns."""
    packed_df = pack_rows_with_key(docs)
    matched_keys_df = (
        _find_contained_items(packed_df, benchmark, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    return unpack_rows(packed_df.join(store(matched_keys_df), "key", "left_anti"), docs)


def _find_contained_items(
    packed_df: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items_df = store(
        pack_rows(benchmark, "item_id")
        .drop("row")
        .distinct()
        .mapInArrow(
            partial(_sketch_items, shingle_words),
            "item_id long, width long, partition long, shingles array<string>, "
            "hashes array<long>, minima array<long>",
        )
        .withColumn("item", F.monotonically_increasing_id())
    )
    # Item sizes double from one partition to the next, so at most 32 rows are collected.
    shingle_count = F.size("hashes")
    stats_df = items_df.groupBy("partition").agg(
        F.min(shingle_count),
        F.max(shingle_count),
        F.sum(shingle_count).alias("total"),
        F.collect_set("width").alias("widths"),
    )
    partition_stats = stats_df.collect()
    partitions = [_SizePartition(*row[:3]) for row in partition_stats]
    widths = sorted(
        {shingle_words, *(width for row in partition_stats for width in row.widths)}
    )
    bloom = _build_bloom_filter(items_df, sum(row.total for row in partition_stats))

    doc_sketches_df = store(
        packed_df.select("key", "text").mapInArrow(
            partial(_sketch_documents, bloom, widths, partitions, threshold),
            "key long, found array<string>, minima array<long>",
        )
    )
    min_votes = F.lit(1)
    for partition in partitions:
        in_partition = F.col("partition") == partition.number
        min_votes = F.when(in_partition, partition.votes_needed(threshold)).otherwise(
            min_votes
        )
    minhash_value = F.explode("minima").alias("minimum")
    candidates_df = (
        doc_sketches_df.select("key", minhash_value)
        .join(items_df.select("item", "partition", minhash_value), "minimum")
        .groupBy("key", "item", "partition")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= min_votes)
    )
    containment = F.size(F.array_intersect("found", "shingles")) / F.size("shingles")
    return (
        candidates_df.join(items_df.select("item", "item_id", "shingles"), "item")
        .join(doc_sketches_df.select("key", "found"), "key")
        .select("key", "item_id", containment.alias("containment"))
        .filter(F.col("containment") >= threshold)
    )


def _build_bloom_filter(items_df: DataFrame, shingles: int) -> Broadcast:
    num_bits = min(
        1 << max(shingles * _BLOOM_BITS_PER_SHINGLE, 64).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_HASH_SHIFTS
    ]
    nonzero_cells = (
        items_df.select(F.explode("hashes").alias("hash"))
        .select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return items_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _minhash_signature(hashes: np.ndarray, partition: int) -> np.ndarray:
    """Compute a set's MinHash signature. Each size partition uses different permutations."""
    seeds = (
        np.arange(NUM_PERMUTATIONS, dtype=np.uint64) + partition * NUM_PERMUTATIONS + 1
    )
    chunks = np.array_split(hashes, len(hashes) // 1024 + 1)
    chunk_minima = [
        mix64(chunk[:, None] ^ mix64(seeds)).min(axis=0) for chunk in chunks
    ]
    return np.min(chunk_minima, axis=0).view(np.int64)


def _sketch_items(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = Words(batch["text"].to_pylist(), is_letter_or_digit)
        hashes, _ = words.shingles(shingle_words)
        sketches = []
        for start, end in pairwise(np.unique(words.bounds).tolist()):
            width = min(shingle_words, end - start)
            shingle_positions = {
                words.spelling(pos, width): pos for pos in range(start, end - width + 1)
            }
            item_hashes = hashes[list(shingle_positions.values())]
            partition = len(shingle_positions).bit_length()
            sketches.append(
                {
                    "width": width,
                    "partition": partition,
                    "shingles": list(shingle_positions),
                    "hashes": item_hashes.view(np.int64),
                    "minima": _minhash_signature(item_hashes, partition),
                }
            )
        if sketches:
            item_ids = batch["item_id"].filter(np.diff(words.bounds) > 0)
            yield pa.RecordBatch.from_pylist(sketches).add_column(
                0, "item_id", item_ids
            )


def _sketch_documents(
    bloom: Broadcast,
    widths: list[int],
    partitions: list[_SizePartition],
    threshold: float,
    batches: Batches,
) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = Words(batch["text"].to_pylist(), is_letter_or_digit)
        sketches = []
        for doc_index, shingles in _filtered_shingles(
            words, widths, bloom.value
        ).items():
            hashes = np.array(list(shingles.values()), np.uint64)
            signatures = [
                _minhash_signature(
                    hashes[start : start + partition.largest], partition.number
                )
                for partition in partitions
                if len(hashes) / partition.smallest >= threshold
                for start in range(0, len(hashes), partition.largest)
            ]
            if signatures:
                key = batch["key"][doc_index].as_py()
                sketches.append(
                    {
                        "key": key,
                        "found": list(shingles),
                        "minima": np.unique(signatures),
                    }
                )
        if sketches:
            yield pa.RecordBatch.from_pylist(sketches)


def _filtered_shingles(
    words: Words, widths: list[int], bitset: np.ndarray
) -> dict[int, dict[str, int]]:
    """Return ``{doc_index: {shingle: hash}}`` for Bloom filter hits, omitting texts with none."""
    shingles_by_doc: dict[int, dict[str, int]] = {}
    for width in widths:
        hashes, is_complete = words.shingles(width)
        positions = np.flatnonzero(is_complete)
        for shift in _BLOOM_HASH_SHIFTS:
            bit_indices = (hashes[positions] >> shift) & (64 * len(bitset) - 1)
            positions = positions[
                (bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        for start, end in pairwise(run_offsets(words.owners[positions])):
            doc_shingles = {
                words.spelling(pos, width): hashes[pos] for pos in positions[start:end]
            }
            shingles_by_doc.setdefault(int(words.owners[positions[start]]), {}).update(
                doc_shingles
            )
    return shingles_by_doc
