"""Tokenize text inside Spark tasks using a ``tokenizers`` vocabulary."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.batches import lengths_to_offsets, flatten_text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Size limit in bytes for each worker process's cache of words and their token ids.
MEMORY_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 256
_WORDS_PER_CHUNK = 64


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encode texts to the tokenizer's ids without adding special tokens, padding or truncating.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it.
    Texts are split at those boundaries, and each distinct word is tokenized once and cached. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = 3 * len(self._words) // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        # Arrow's memory pool would otherwise retain every old copy of the two cache arrays.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining those whose tokens cannot merge to reduce per-string overhead."""
        data, word_offsets = flatten_text_bytes(words)
        is_chunk_boundary = ~_word_ends(data)[word_offsets]
        is_chunk_boundary[::_WORDS_PER_CHUNK] = True
        ids = self._encode_each(
            _split_at_offsets(data, word_offsets[is_chunk_boundary])
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets).astype(np.int32), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.int32)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(ids)
        )


class SharedTokenizer:
    """A tokenizer definition broadcast from the driver and loaded once per worker process."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core, so tokenizer threads would oversubscribe them.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or ``None`` if per-word encoding is unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        or any(set(token["content"]) & set(" \n,.") for token in added_tokens)
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets where a space, newline, comma or period follows a word."""
    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    after_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_lower = data.take(punctuation - 1, mode="clip") | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[whitespace[after_word]] = is_word_end[punctuation[after_letter]] = True
    return is_word_end


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
