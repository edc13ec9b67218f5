"""Quality filters: two fixed thresholds, then robust outlier detection per language and source."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import Batches, slice_by_text_bytes
from rollbook.llm.corpus import pack_rows, store
from rollbook.llm.robust_fit import (
    chi_square_quantile,
    fit_cohorts,
    squared_mahalanobis_distance,
)
from rollbook.operators.joins import join_groups

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)

# Maps each variance-stabilized feature to a minimum standard deviation, so that harmless variation
# is tolerated even in uniform cohorts. Document length is excluded because it is not a defect.
STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.18,
}

_GROUP_KEYS = ("lang", "source")
_SYMBOLS = b"#*$%&|<>"
_NON_LETTERS = (string.digits + string.punctuation).encode()
_CAPITALS = string.ascii_uppercase.encode()


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.75,
    confidence: float = 0.9999,
    min_cohort_size: int = 30,
) -> DataFrame:
    """Evaluate each document against the base rules and its cohort's feature distribution.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance``.

    A document fails the base rules if it has fewer than 50 words, or over half of its words are in
    repeated trigrams. The rest are grouped into cohorts by ``lang`` and ``source``, and are kept if
    their Mahalanobis ``distance`` from the cohort's robust estimate is within the ``confidence``
    region. Within a language, cohorts of fewer than ``min_cohort_size`` documents are pooled, or
    merged into the largest cohort if the pool is still too small. Cohorts never span languages.

    Null and empty texts have no words and fail with a null distance; long texts are not truncated.
    Null is treated as a regular language or source. Every row is counted and evaluated, regardless
    of its id. Empty input returns no rows, and other columns are ignored.
    """
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    schema = (
        f"doc_id long, lang string, source string, {' long, '.join(COUNT_COLUMNS)} long"
    )
    texts = pack_rows(docs, "doc_id", *_GROUP_KEYS).drop("row")
    text_counts = store(
        texts.mapInArrow(_compute_batch_counts, schema).withColumn(
            "base_failed", base_failed
        )
    )
    cohorts = store(_assign_cohorts(text_counts, min_cohort_size))
    feature_vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
    features = store(
        join_groups(text_counts, cohorts, _GROUP_KEYS).withColumn(
            "point", feature_vector
        )
    )

    estimates = fit_cohorts(
        features.filter("NOT base_failed"), list(STATISTICS.values()), support
    )
    threshold = chi_square_quantile(confidence, len(STATISTICS))
    return (
        features.join(store(estimates), "cohort", "left")
        .withColumn("squared", squared_mahalanobis_distance(len(STATISTICS)))
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            (~F.col("base_failed") & (F.col("squared") <= threshold)).alias("kept"),
            F.sqrt("squared").alias("distance"),
        )
    )


def compute_text_counts(text: str) -> tuple[int, ...]:
    """Compute a text's ``COUNT_COLUMNS``. Only ASCII whitespace defines words and blank lines."""
    data = text.encode()

    def count_occurrences(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_occurrences(string.whitespace.encode()),
        count_occurrences(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_occurrences(_NON_LETTERS),
        count_occurrences(_CAPITALS),
    )


def _assign_cohorts(text_counts: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each (``lang``, ``source``) pair to a ``cohort``, pooling small groups by language."""
    group_id = F.xxhash64(F.to_json(F.struct(*_GROUP_KEYS)))
    sizes = text_counts.groupBy(*_GROUP_KEYS).agg(
        F.count_if(~F.col("base_failed")).alias("size")
    )
    is_large = F.col("size") >= min_cohort_size
    largest_cohort = F.max(
        F.when(is_large, F.struct("size", group_id.alias("cohort")))
    )["cohort"]
    is_pool_too_small = F.sum(F.when(~is_large, F.col("size"))) < min_cohort_size
    pool_id = F.coalesce(
        F.when(is_pool_too_small, largest_cohort),
        F.xxhash64(F.to_json(F.array("lang"))),
    )
    pools = sizes.groupBy("lang").agg(pool_id.alias("pool"))
    cohort = F.when(is_large, group_id).otherwise(F.col("pool"))
    return join_groups(sizes, pools, ["lang"]).select(
        *_GROUP_KEYS, cohort.alias("cohort")
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.get, trigrams), np.int32) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _compute_batch_counts(batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        counts = np.array(
            [compute_text_counts(text) for text in batch["text"].to_pylist()], np.int64
        )
        metadata = batch.drop_columns("text")
        yield pa.record_batch(
            [*metadata.columns, *counts.T], [*metadata.column_names, *COUNT_COLUMNS]
        )
