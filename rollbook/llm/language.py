"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over character n-grams, and each document as a mixture
in which every word comes from one language. Expectation-maximisation estimates the proportions.
Greedy forward selection starts from the best single language and tries the others in descending
order of proportion, adding each only if it improves the log-likelihood by more than a penalty. A
uniform background component absorbs words that fit none of the trained languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.batches import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    expand_ranges,
    slice_by_text_bytes,
)
from rollbook.llm.corpus import pack_rows, unpack_rows
from rollbook.llm.words import Words, is_letter

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Hashing n-grams caps a model at 512 KiB per language and 128 MiB total, regardless of input size.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
_CONVERGENCE_TOLERANCE = 0.01
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities with one row per n-gram bucket and one column per language.

    The last column is the uniform component. The last row is all zeros and represents no n-gram.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Languages whose texts contain no letters are omitted, and empty input
    produces a model with no languages.
    """
    labelled_df = pack_rows(docs, "lang").drop("row").filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The documents have more than {MAX_LANGUAGES} different languages."
        )
    ngram_counts = (
        labelled_df.mapInArrow(_count_ngrams, "lang string, bucket long, n double")
        .groupBy("lang", "bucket")
        .agg(
            F.struct(F.col("bucket").cast("int"), F.sum("n").cast("float")).alias(
                "entry"
            )
        )
        .groupBy("lang")
        .agg(F.collect_list("entry").alias("entries"))
        .toArrow()
        .sort_by("lang")
    )
    weights = np.zeros((_NUM_BUCKETS + 1, len(ngram_counts) + 1), np.float32)
    weights[:-1, -1] = -np.log(_NUM_BUCKETS)
    for lang_index, entries in enumerate(ngram_counts["entries"]):
        counts = np.bincount(*entries.values.flatten(), _NUM_BUCKETS)
        discounted_probs = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum()
        weights[:-1, lang_index] = np.log(
            discounted_probs + _SMOOTHING_WEIGHT / _NUM_BUCKETS
        )
    # A word's n-grams of different lengths are highly correlated, so average over the lengths.
    return LanguageModel(
        tuple(ngram_counts["lang"].to_pylist()), weights / MAX_NGRAM_LENGTH
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 25.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``languages`` and ``proportions`` per document.

    ``languages`` lists the selected languages by descending proportion of words, and ``lang_pred``
    is the top one. ``score`` is its proportion times its posterior probability against the
    unselected languages. Each additional language must improve the log-likelihood by more than
    ``penalty``. Predictions depend only on the text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated, and ties are broken by language name. Every row is
    scored regardless of its id. Empty input produces no rows, and other columns are ignored.
    """
    return _with_predictions(pack_rows(docs, "doc_id").drop("row"), model, penalty)


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4, penalty: float = 25.0
) -> DataFrame:
    """Keep documents that :func:`identify_languages` identifies with at least ``min_score``.

    All input columns are preserved. The default threshold accepts an even mix of two known
    languages.
    """
    predictions_df = _with_predictions(pack_rows(docs), model, penalty)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack_rows(predictions_df.filter(is_identified), docs)


def _with_predictions(df: DataFrame, model: LanguageModel, penalty: float) -> DataFrame:
    weights = df.sparkSession.sparkContext.broadcast(model.weights)
    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    return df.mapInArrow(
        partial(_predict_batches, model.languages, weights, penalty), schema
    )


def _ngram_buckets(words: Words, word_indices: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket at every position of the given padded words."""
    lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    positions = expand_ranges(words.starts[word_indices] - 1, lengths)
    remaining_chars = np.repeat(words.ends[word_indices], lengths) - positions
    hashes = np.zeros(len(positions), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        characters = words.characters.take(positions + offset, mode="clip")
        hashes = ((hashes ^ (hashes >> 15)) + characters + 1) * 0x9E3779B1
        is_valid = remaining_chars >= offset if offset else characters != 0
        yield np.where(is_valid, hashes >> (32 - BUCKET_BITS), _NUM_BUCKETS)


def _vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one occurrence index and the padded length per distinct word, and the inverse index."""
    unique_hashes, inverse = np.unique(words.hashes, return_inverse=True)
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[inverse] = np.arange(len(inverse))
    return (
        word_indices,
        words.ends[word_indices] - words.starts[word_indices] + 1,
        inverse,
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_BUCKETS + 1))
            for batch_slice in slice_by_text_bytes(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = Words(batch_slice["text"].to_pylist(), is_letter)
                word_indices, lengths, inverse = _vocabulary(words)
                frequencies = np.repeat(np.bincount(inverse).astype(float), lengths)
                for buckets in _ngram_buckets(words, word_indices):
                    counts += np.bincount(buckets, frequencies, len(counts))
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": counts[nonzero_buckets],
            }
        )


def _predict_batches(
    languages: tuple[str, ...], weights: Broadcast, penalty: float, batches: Batches
) -> Batches:
    types = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
    for batch in slice_by_text_bytes(
        batches, SLICE_BYTES // (1 + len(languages) // 16)
    ):
        texts = batch["text"].to_pylist()
        predictions = [(UNDETERMINED, 0.0, [], [])] * len(texts)
        scorable_indices = [
            index for index, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if languages and scorable_indices:
            words = Words([texts[index] for index in scorable_indices], is_letter)
            word_loglik = _word_log_likelihoods(words, weights.value)
            component_loglik = np.add.reduceat(word_loglik, words.bounds[:-1], axis=1)
            proportions = _select_mixtures(
                np.exp(word_loglik), words.bounds, component_loglik, penalty
            )
            for index, doc_proportions, doc_loglik in zip(
                scorable_indices, proportions.T, component_loglik.T
            ):
                predictions[index] = _build_prediction(
                    languages, doc_proportions[:-1], doc_loglik[:-1]
                )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, zip(*predictions), types)],
            [
                *passthrough.column_names,
                "lang_pred",
                "score",
                "languages",
                "proportions",
            ],
        )


def _word_log_likelihoods(words: Words, weights: np.ndarray) -> np.ndarray:
    """Return log-likelihoods by component and word, relative to each word's maximum.

    Values are clipped to prevent underflow.
    """
    word_indices, lengths, inverse = _vocabulary(words)
    position_loglik = sum(
        weights.take(buckets, axis=0) for buckets in _ngram_buckets(words, word_indices)
    )
    word_loglik = np.add.reduceat(
        position_loglik, lengths_to_offsets(lengths)[:-1]
    ).T.astype(float, order="C")
    return np.maximum(word_loglik - word_loglik.max(axis=0), -300).take(inverse, axis=1)


def _select_mixtures(
    likelihoods: np.ndarray,
    bounds: np.ndarray,
    component_loglik: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return proportions by component and text, 0 where not selected by penalised likelihood."""
    doc_indices = np.arange(len(bounds) - 1)
    proportions = np.eye(len(component_loglik))[:, component_loglik.argmax(axis=0)]
    loglik = component_loglik.max(axis=0)
    full_proportions, full_loglik = _fit_mixture_em(
        likelihoods, bounds, doc_indices, np.ones(component_loglik.shape, bool)
    )
    for candidate in np.argsort(-full_proportions, axis=0, kind="stable"):
        active = np.flatnonzero(
            (full_loglik - loglik > penalty)
            & (proportions[candidate, doc_indices] == 0)
        )
        component_mask = proportions[:, active] > 0
        component_mask[candidate[active], np.arange(len(active))] = True
        new_proportions, new_loglik = _fit_mixture_em(
            likelihoods, bounds, active, component_mask
        )
        improved = new_loglik - loglik[active] > penalty
        proportions[:, active[improved]], loglik[active[improved]] = (
            new_proportions[:, improved],
            new_loglik[improved],
        )
    return proportions


def _fit_mixture_em(
    likelihoods: np.ndarray,
    bounds: np.ndarray,
    doc_indices: np.ndarray,
    component_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the components in ``component_mask``; return proportions and log-likelihoods.

    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    proportions = component_mask / component_mask.sum(axis=0)
    loglik = np.full(len(doc_indices), -np.inf)
    active = np.arange(len(doc_indices))
    while len(active):
        lengths = np.diff(bounds)[doc_indices[active]]
        offsets = lengths_to_offsets(lengths)[:-1]
        joint = likelihoods.take(
            expand_ranges(bounds[doc_indices[active]], lengths), axis=1
        )
        joint *= np.repeat(proportions[:, active], lengths, axis=1)
        marginals = joint.sum(axis=0)
        proportions[:, active] = (
            np.add.reduceat(joint / marginals, offsets, axis=1) / lengths
        )
        previous_loglik, loglik[active] = loglik[active], np.add.reduceat(
            np.log(marginals), offsets
        )
        active = active[loglik[active] - previous_loglik > _CONVERGENCE_TOLERANCE]
    return proportions, loglik


def _build_prediction(
    languages: tuple[str, ...], proportions: np.ndarray, component_loglik: np.ndarray
) -> tuple[str, float, list[str], list[float]]:
    ranking = np.lexsort((-component_loglik, -proportions))
    top_index = ranking[0]
    selected = ranking[proportions[ranking] > 0]
    log_normaliser = np.logaddexp.reduce(
        component_loglik[proportions == 0], initial=component_loglik[top_index]
    )
    score = min(
        proportions[top_index] * np.exp(component_loglik[top_index] - log_normaliser),
        1.0,
    )
    return (
        languages[top_index],
        score,
        [languages[index] for index in selected],
        proportions[selected].tolist(),
    )
