"""Exact substring deduplication using a depth-limited MSD radix sort of suffixes.

Suffixes are sorted by their first ``window`` bytes only. Groups still tied at that depth are
exactly the duplicate windows, and the first occurrence in each group is kept.

Shuffling every suffix would move about 100 times the corpus size. Instead, the first pass buckets
suffixes by their *anchor*, a minimizer: the lowest hash of any short substring in the window. Equal
windows have equal anchors, and adjacent suffixes usually do, so they are shuffled together as one
*run*, with its bytes in the ``strip`` column. A run that is alone in its bucket has no duplicates
and is pruned before any text is shuffled. The remaining buckets are sorted by their bytes, so hash
collisions cannot affect the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    Batches,
    flatten_text_bytes,
    merge_spans,
    run_offsets,
    sliding_reduce,
    expand_ranges,
    slice_by_text_bytes,
    rebatch_by_group,
    without_spans,
)
from rollbook.llm.corpus import (
    pack_rows_with_key,
    get_shuffle_partitions,
    store,
    store_with_count,
    stored_for_now,
)
from rollbook.operators.joins import join_groups

# Buckets with more suffixes than this are treated as skewed and split before sorting.
SUFFIXES_PER_BUCKET = 200_000

_DIGIT_BYTES = 4
_HASH_BATCH_SIZE = 1 << 15
_PERIODIC_RUN_LENGTH = 256
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a preceding document or at a lower offset in the same one. Matches may overlap
    but never cross documents. Returns each document's ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans of its UTF-8 bytes (``start``, ``end``) and the ``kept`` bytes. ``kept_text``
    is ``kept`` decoded as text, with U+FFFD wherever a removal split a character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Among
    duplicate rows, one counts as the first occurrence; null ids sort last. Empty input returns no
    rows, and other columns are ignored.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes.")
    texts = pack_rows_with_key(docs).select(
        "key", "doc_id", F.col("text").cast("binary")
    )
    candidates = _find_candidate_runs(texts, window)
    runs_with_bytes = texts.join(candidates, "key").mapInArrow(
        partial(_attach_run_bytes, window),
        "anchor long, strip binary, key long, start int",
    )
    # Adjacent runs overlap, so they compress well when stored in document order.
    with stored_for_now(runs_with_bytes) as runs:
        distinct_runs = store(_deduplicate_runs(runs))
    first_occurrences = (
        _split_skewed_buckets(distinct_runs, window, bucket_suffixes)
        .repartition(get_shuffle_partitions(docs), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_occurrences, window),
            "key long, start int, suffixes int",
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "suffixes")).alias("firsts"))
    )
    deduplicated = texts.join(
        store(candidates.join(first_occurrences, "key", "left")), "key", "left"
    ).mapInArrow(
        partial(_remove_duplicate_windows, window),
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the positions of runs that share a bucket with another run, grouped by document."""
    all_runs = texts.drop("doc_id").mapInArrow(
        partial(_find_suffix_runs, window),
        "anchor long, key long, start int, suffixes int",
    )
    positions = F.sort_array(F.collect_list(F.struct("start", "suffixes", "anchor")))
    with stored_for_now(all_runs) as runs:
        shared_anchors = runs.groupBy("anchor").count().filter("count > 1")
        candidates = join_groups(runs, shared_anchors, ["anchor"], "left_semi")
        return store(candidates.groupBy("key").agg(positions.alias("contested")))


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Drop later copies of each run before the shuffle, as they contain no first occurrences."""
    return (
        runs.groupBy("anchor", "strip")
        .agg(F.min(F.struct("key", "start")).alias("earliest"))
        .select("anchor", "strip", "earliest.*")
    )


def _split_skewed_buckets(
    runs: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Redistribute suffixes in skewed buckets (e.g. a common line) by hashing the full window."""
    suffix_count = F.length("strip") - window + 1
    bucket_sizes = runs.groupBy("anchor").agg(F.sum(suffix_count).alias("size"))
    skewed_buckets, num_skewed = store_with_count(
        bucket_sizes.filter(F.col("size") > bucket_suffixes)
    )
    if not num_skewed:
        return runs
    suffix = F.substring("strip", F.col("shift") + 1, F.lit(window))
    rehashed = (
        runs.join(skewed_buckets, "anchor", "left_semi")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), suffix_count - 1)))
        .withColumns(
            {
                "anchor": F.xxhash64(suffix),
                "strip": suffix,
                "start": F.expr("start + shift"),
            }
        )
    )
    return runs.join(skewed_buckets, "anchor", "left_anti").unionByName(
        _deduplicate_runs(rehashed)
    )


def _find_suffix_runs(window: int, batches: Batches) -> Batches:
    """Group all suffixes of at least ``window`` bytes into consecutive runs with one anchor each."""
    for batch in slice_by_text_bytes(batches):
        data, offsets = flatten_text_bytes(batch["text"])
        if len(data) < window:
            continue
        anchors, anchor_at_end = _compute_anchors(data, window)
        is_run_start = np.ones(len(anchors) + 1, bool)
        is_run_start[1:-1] = anchors[1:] != anchors[:-1]
        tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_run_start[
            np.minimum(np.concatenate([offsets, tail_starts]), len(anchors))
        ] = True

        # A run can contain duplicate windows only if its anchor recurs within it. Splitting there
        # prevents it from being pruned as a singleton and keeps runs of periodic text short.
        recurrences = np.flatnonzero(anchor_at_end & ~is_run_start[:-1])
        split_keys = (
            anchors[recurrences],
            recurrences // _PERIODIC_RUN_LENGTH,
            np.searchsorted(offsets, recurrences, "right"),
        )
        is_run_start[recurrences[run_offsets(*split_keys)[:-1]]] = True

        run_bounds = np.flatnonzero(is_run_start)
        doc_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
        yield pa.record_batch(
            {
                "anchor": anchors[run_bounds[:-1]].view(np.int64),
                "key": batch["key"].take(doc_indices),
                "start": (run_bounds[:-1] - offsets[doc_indices]).astype(np.int32),
                "suffixes": np.diff(run_bounds).astype(np.int32),
            }
        ).filter(run_bounds[:-1] < tail_starts[doc_indices])


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window's last n-gram hashes to it."""
    ngram_bytes = max(window // 24, 1) * 8
    ngrams_per_window = window - ngram_bytes + 1
    anchors = np.empty(len(data) - window + 1, np.uint64)
    anchor_at_end = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, len(anchors))
        blocks = _overlapping_int_view(data[start : end + window - 1], "<u8").copy()
        hashes = np.zeros(end - start + ngrams_per_window - 1, np.uint64)
        for shift in range(0, ngram_bytes, 8):
            hashes ^= blocks[shift : shift + len(hashes)]
            hashes *= 0x9E3779B97F4A7C15
            hashes ^= hashes >> 32
        anchors[start:end] = sliding_reduce(np.minimum, hashes, ngrams_per_window)
        anchor_at_end[start:end] = hashes[ngrams_per_window - 1 :] == anchors[start:end]
    return anchors, anchor_at_end


def _overlapping_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of overlapping ``dtype`` integers, one starting at each byte."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _attach_run_bytes(window: int, batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        texts = batch["text"].to_pylist()
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["contested"].value_lengths()
        )
        starts, suffix_counts, anchors = batch["contested"].flatten().flatten()
        ends = starts.to_numpy() + suffix_counts.to_numpy() + window - 1
        spans = zip(doc_indices.tolist(), starts.to_numpy().tolist(), ends.tolist())
        run_bytes = pa.array(
            [texts[i][start:end] for i, start, end in spans], pa.binary()
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                "strip": run_bytes,
                "key": batch["key"].take(doc_indices),
                "start": starts,
            }
        )


def _find_first_occurrences(window: int, batches: Batches) -> Batches:
    """Yield the runs of suffixes whose windows have no earlier occurrence."""
    for batch, bucket_offsets in rebatch_by_group(batches, "anchor"):
        data, offsets = flatten_text_bytes(batch["strip"])
        keys = batch["key"].to_numpy()
        starts = batch["start"].to_numpy()
        bucket_ids = np.repeat(
            np.arange(len(bucket_offsets) - 1), np.diff(bucket_offsets)
        )
        order = np.lexsort((starts, keys, bucket_ids))
        counts = np.diff(offsets)[order] - window + 1
        suffixes = expand_ranges(offsets[order], counts)
        suffix_rows = np.repeat(order, counts)

        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            _find_duplicate_suffixes(data, suffixes, bucket_ids[suffix_rows], window)
        ] = True
        run_bounds = run_offsets(suffix_rows, is_duplicate[suffixes])
        run_starts = suffixes[run_bounds[:-1]]
        run_rows = suffix_rows[run_bounds[:-1]]
        yield pa.record_batch(
            {
                "key": keys[run_rows],
                "start": (starts[run_rows] + run_starts - offsets[run_rows]).astype(
                    np.int32
                ),
                "suffixes": np.diff(run_bounds).astype(np.int32),
            }
        ).filter(~is_duplicate[run_starts])


def _find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the offsets of suffixes whose window duplicates an earlier one in the same group.

    Each pass of the radix sort stably orders the groups by their next digit and splits them.
    Singleton groups are already sorted and are excluded from later passes.
    """
    digits = _overlapping_int_view(data, f">u{_DIGIT_BYTES}")
    for depth in range(0, window, _DIGIT_BYTES):
        digit = digits[suffixes + min(depth, window - _DIGIT_BYTES)]
        sort_keys = group_ids << 8 * _DIGIT_BYTES | digit
        order = np.argsort(sort_keys, kind="stable")
        sizes = np.diff(run_offsets(sort_keys[order]))
        suffixes = suffixes[order[np.repeat(sizes > 1, sizes)]]
        group_ids = np.repeat(np.flatnonzero(sizes > 1), sizes[sizes > 1])
    return suffixes[1:][group_ids[1:] == group_ids[:-1]]


def _remove_duplicate_windows(window: int, batches: Batches) -> Batches:
    """Remove the candidate windows that are not first occurrences."""
    for batch in slice_by_text_bytes(batches):
        _, offsets = flatten_text_bytes(batch["text"])
        is_duplicate = np.zeros(offsets[-1] + 1, bool)
        for column, value in (("contested", True), ("firsts", False)):
            doc_starts = np.repeat(
                offsets[:-1], batch[column].value_lengths().fill_null(0)
            )
            runs = batch[column].flatten()
            starts, counts = (
                runs.field("start").to_numpy(),
                runs.field("suffixes").to_numpy(),
            )
            is_duplicate[expand_ranges(doc_starts + starts, counts)] = value
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(starts, offsets)
        removed_spans = [
            (
                merge_spans(
                    starts[lo:hi] - doc_start, ends[lo:hi] - doc_start + window - 1
                )
                if lo < hi
                else []
            )
            for lo, hi, doc_start in zip(span_offsets, span_offsets[1:], offsets)
        ]
        kept_bytes = map(without_spans, batch["text"].to_pylist(), removed_spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )
