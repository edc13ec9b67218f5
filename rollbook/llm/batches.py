"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Keeps the intermediate arrays for each slice small enough to fit mostly in the CPU cache.
SLICE_BYTES = 1 << 19


def slice_by_text_bytes(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``text`` each, never splitting a row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split; yield batches with group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_cols = [
            part
            for key in keys
            for part in (rows[key].is_null(), rows[key].fill_null(0))
        ]
        offsets = run_offsets(
            *(column.to_numpy(zero_copy_only=False) for column in key_cols)
        )
        if len(offsets) > 2:
            yield rows.slice(0, offsets[-2]), offsets[:-1]
        pending = [rows.slice(offsets[-2])] if len(rows) else []
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def without_spans[Text: (str, bytes)](text: Text, spans: list[tuple[int, int]]) -> Text:
    """Return ``text`` with the given spans removed. Spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by doubling the window up to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
