"""Vectorized word splitting and hashing for text batches, avoiding per-word Python loops."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from rollbook.llm.batches import SLICE_BYTES, lengths_to_offsets, mix64

# An odd base is invertible modulo 2**64, so a polynomial hash can be shifted to any position.
_HASH_BASE = 0x9E3779B97F4A7C15

# Powers of the base cached per worker. Only slices containing a very long text need more.
_NUM_CACHED_POWERS = SLICE_BYTES * 5 // 4


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def is_not_whitespace(character: str) -> bool:
    return character not in " \t\n\v\f\r"


class Words:
    """Lowercased words (runs of characters matching ``is_word_char``), indexed across all texts.

    ``characters`` holds the concatenated code points, with 0 for non-word characters, and
    ``origins`` holds each text's start offset. Word ``i`` spans ``starts[i]`` to ``ends[i]`` and
    belongs to text ``owners[i]``. Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[str], is_word_char: Callable[[str], bool]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.int32
        )
        lowercase_table = np.zeros(max(code_points.max() + 1, 128), np.uint32)
        for code_point in [
            *range(128),
            *np.flatnonzero(np.bincount(code_points[code_points >= 128])).tolist(),
        ]:
            if is_word_char(chr(code_point)):
                lowercase_table[code_point] = ord(chr(code_point).lower()[0])
        self.characters = lowercase_table.take(code_points)
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        word_bounds = np.flatnonzero(np.diff(self.characters != 0)) + 1
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = _span_hashes(self.characters, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word shingle hash at each word, and a mask of complete shingles."""
        starts = np.arange(len(self.hashes))
        ends = np.minimum(starts + width, self.bounds[1:][self.owners])
        return _span_hashes(self.hashes, starts, ends), ends - starts == width

    def spelling(self, start: int, width: int) -> str:
        """Return ``width`` words from word index ``start``, joined by single spaces."""
        span = self.characters[self.starts[start] : self.ends[start + width - 1]]
        return " ".join(filter(None, span.tobytes().decode("utf-32-le").split("\0")))


def _powers(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its modular inverse."""
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _cached_powers() -> list[np.ndarray]:
    return _powers(_NUM_CACHED_POWERS)


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    powers, inverses = (
        _cached_powers() if len(values) <= _NUM_CACHED_POWERS else _powers(len(values))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(powers[: len(values)], values, out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums.take(ends) - prefix_sums.take(starts)) * inverses.take(starts)
    )
