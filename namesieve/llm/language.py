"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a binary classifier over byte n-grams that separates
the languages with that bit set from the rest. A text is assigned the language whose codeword is closest to the
predicted bits, which tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010):
for each language, a bit is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    TextBuffer,
    counts_to_offsets,
)
from namesieve.llm.documents import DEFAULT_KEEP_COLUMNS
from namesieve.llm.logistic import fit_logistic
from namesieve.llm.tasks import Columns, map_batches, map_texts, iter_shards
from namesieve.scratch import checkpoint

UNDETERMINED = "und"

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
# Sentinel bucket for n-grams that run past the end of their text. Its weight is zero.
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_NGRAMS_PER_BATCH = 2**15
# Pseudo-count of zero-weight n-grams added to each text when averaging, so short texts get lower confidence.
_SMOOTHING_NGRAMS = 60
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_RANDOM_CODE_TRIALS = 200


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``code`` (+1/-1) and ``loss_weights`` have one row per language and one column per classifier.

    ``usual_leads`` holds the median loss gap between the best and second-best codewords for each language's texts.
    """

    languages: list[str]
    code: np.ndarray
    loss_weights: np.ndarray
    gram_weights: np.ndarray
    biases: np.ndarray
    usual_leads: np.ndarray


def codeword_losses(
    margins: np.ndarray, codewords: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted logistic loss of every codeword for each row of per-bit log-odds."""
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    losses = np.empty((len(margins), len(codewords)))
    for language_id, (bits, weights) in enumerate(zip(codewords, loss_weights)):
        losses[:, language_id] = (
            np.where(bits > 0, positive_loss, negative_loss) * weights
        ).sum(axis=1)
    return losses


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return ((splits >> np.arange(num_languages)[:, None]) & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(8 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidate_codes = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_languages(
    docs: DataFrame, max_calibration_examples: int = 20_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``, ignoring rows with no label or no letters.

    Each classifier is naive Bayes over the n-gram counts of all documents, with languages weighted equally. Its
    calibration and per-language accuracy are estimated on a hash-based sample of up to ``max_calibration_examples``.
    """
    labelled_df = docs.select("text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    partial_counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, count bigint"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    doc_counts = dict(
        counts_df.filter(F.col("bucket") == _NO_NGRAM_BUCKET)
        .select("lang", "count")
        .collect()
    )
    languages = sorted(doc_counts)
    codewords = generate_codewords(len(languages))
    if len(languages) < 2:
        empty_classifier_params = np.zeros(
            (_NO_NGRAM_BUCKET + 1, 0), np.float32
        ), np.zeros(0)
        return LanguageModel(
            languages,
            codewords,
            codewords,
            *empty_classifier_params,
            np.zeros(len(codewords)),
        )

    language_id = (
        (F.array_position(F.lit(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("language")
    )
    weights = _log_likelihood_ratios(
        counts_df.filter(F.col("bucket") != _NO_NGRAM_BUCKET)
        .select(language_id, "bucket", "count")
        .toArrow(),
        codewords,
    )
    # Scale the sampling key by the language's document count to sample about as many examples from each language.
    sampling_key = (F.xxhash64("text") / 2.0**64 + 0.5) * F.lit(
        [doc_counts[name] for name in languages]
    )[language_id]

    def compute_raw_scores(texts: TextBuffer, _: pa.RecordBatch) -> Columns:
        return {"evidence": list(_mean_ngram_weights(texts, weights))}

    sampled_df = labelled_df.select(
        "text", language_id, sampling_key.alias("draw")
    ).filter(F.col("draw") <= max_calibration_examples / len(languages))
    scored_df = map_texts(
        sampled_df, compute_raw_scores, "evidence array<double>", ["language", "draw"]
    )
    return _calibrate_model(
        languages,
        codewords,
        weights,
        scored_df.orderBy("draw", "language").limit(max_calibration_examples),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_gap_ratio: float = 0.5,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Add each document's predicted language, ``lang_pred``, and a ``score`` from 0 to 1 for the codeword's fit.

    A prediction is ``ambiguous`` if its loss gap to the ``runner_up`` is below ``min_gap_ratio`` times the language's
    median gap. Ties are broken by language name. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Each row is classified independently, using only its text.
    """
    labels = np.array([*model.languages, UNDETERMINED, UNDETERMINED], object)

    def decode(texts: TextBuffer, batch: pa.RecordBatch) -> Columns:
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        losses = codeword_losses(
            _mean_ngram_weights(texts, model.gram_weights) + model.biases,
            model.code,
            model.loss_weights,
        )
        losses = np.pad(losses, ((0, 0), (0, 2)), constant_values=np.inf)
        top_two = np.argsort(losses, axis=1, kind="stable")[:, :2]
        best_loss, second_loss = np.take_along_axis(losses, top_two, axis=1).T
        predicted, runner_up = np.where(has_letter, labels[top_two].T, UNDETERMINED)
        is_ambiguous = has_letter & (
            second_loss
            < best_loss + min_gap_ratio * np.append(model.usual_leads, 0)[top_two[:, 0]]
        )
        return {
            "lang_pred": predicted,
            "score": np.exp(-best_loss) * has_letter,
            "runner_up": runner_up,
            "ambiguous": is_ambiguous,
        }

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return map_texts(docs, decode, schema, keep, [_has_letter().alias("has_letter")])


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}").eqNullSafe(True)


def _hash_ngrams(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets at each byte position of the lowercased words, and each text's offset into them.

    Every word is delimited by a single space on both sides, replacing the original separators.
    """
    lowercased = texts.lower()
    words = lowercased.runs(lowercased.letters())
    space_positions = np.concatenate(
        (
            counts_to_offsets(words.lengths)[1:],
            counts_to_offsets(texts.total(words.owners, words.lengths))[:-1],
        )
    )
    data = np.insert(
        lowercased.data[words.mask(len(lowercased.data))], space_positions, ord(" ")
    )
    offsets = counts_to_offsets(texts.total(words.owners, words.lengths + 1) + 1)
    byte_windows = TextBuffer(data, offsets).eight_bytes().astype(np.uint32)
    buckets = np.empty((len(data), len(_NGRAM_SIZES)), np.uint32)
    for column, size in enumerate(_NGRAM_SIZES):
        hashes = (byte_windows & np.uint32(BYTE_MASKS[size])) * np.uint32(
            GOLDEN_RATIO_64 >> np.uint64(32)
        )
        buckets[:, column] = hashes >> np.uint32(32 - _BUCKET_BITS)
        buckets[np.maximum(offsets[1:, None] - np.arange(1, size), 0), column] = (
            _NO_NGRAM_BUCKET
        )
    return buckets.ravel(), offsets * len(_NGRAM_SIZES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield n-gram bucket counts per batch and language. The sentinel bucket holds the document count."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(_hash_ngrams(texts)[0], minlength=_NO_NGRAM_BUCKET + 1)
                for texts, _ in iter_shards([language_batch])
            )
            counts[_NO_NGRAM_BUCKET] = len(language_batch)
            (buckets,) = np.nonzero(counts)
            yield {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }


def _log_likelihood_ratios(ngram_counts: pa.Table, codewords: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio of the +1 languages to the -1 languages for each bucket and bit."""
    language_ids, buckets, counts = (
        column.to_numpy() for column in ngram_counts.columns
    )
    frequencies = np.zeros((_NO_NGRAM_BUCKET + 1, len(codewords)), np.float32)
    frequencies[buckets, language_ids] = (
        counts / np.bincount(language_ids, counts)[language_ids]
    )
    positive_probs, negative_probs = (
        frequencies @ (mask / mask.sum(axis=0)).astype(np.float32)
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(
        (positive_probs + 1 / _NO_NGRAM_BUCKET)
        / (negative_probs + 1 / _NO_NGRAM_BUCKET)
    )


def _mean_ngram_weights(texts: TextBuffer, weights: np.ndarray) -> np.ndarray:
    """Compute the smoothed mean n-gram weight for each text and bit."""
    buckets, offsets = _hash_ngrams(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(_NGRAMS_PER_BATCH, np.float32)
    for row, (text_start, text_end) in zip(sums, pairwise(offsets.tolist())):
        for batch_start in range(text_start, text_end, _NGRAMS_PER_BATCH):
            batch_weights = weights.take(
                buckets[batch_start : min(batch_start + _NGRAMS_PER_BATCH, text_end)],
                axis=0,
            )
            row += ones[: len(batch_weights)] @ batch_weights
    return sums / (np.diff(offsets) + _SMOOTHING_NGRAMS)[:, None]


def _calibrate_model(
    languages: list[str],
    codewords: np.ndarray,
    weights: np.ndarray,
    examples: DataFrame,
) -> LanguageModel:
    """Calibrate each classifier's scores to log-odds and derive loss weights from its per-language accuracy."""
    table = examples.toArrow()
    language_ids = table["language"].to_numpy()
    raw_scores = (
        pc.list_flatten(table["evidence"])
        .to_numpy()
        .reshape(len(table), codewords.shape[1])
    )
    calibrators = [
        fit_logistic(raw_scores[:, [bit]], codewords[language_ids, bit] > 0)
        for bit in range(codewords.shape[1])
    ]
    slopes, biases = np.array(
        [(calibrator.weights[0], calibrator.bias) for calibrator in calibrators]
    ).T
    margins = raw_scores * slopes + biases
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, language_ids, margins * codewords[language_ids] > 0)
    loss_weights = correct_counts / correct_counts.sum(axis=1)[:, None]
    best_loss, second_loss = np.sort(
        codeword_losses(margins, codewords, loss_weights), axis=1
    )[:, :2].T
    median_gaps = [
        (
            np.median((second_loss - best_loss)[language_ids == i])
            if i in language_ids
            else 0
        )
        for i in range(len(codewords))
    ]
    return LanguageModel(
        languages,
        codewords,
        loss_weights,
        weights * slopes.astype(np.float32),
        biases,
        np.array(median_gaps),
    )
