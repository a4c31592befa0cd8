"""Toxicity scoring with a distance-weighted k-nearest-neighbours (k-NN) classifier.

Documents are TF-IDF vectors over a learned vocabulary (``toxic_terms``). Neighbours are ranked by exact cosine
similarity using a block-max index of the labelled examples (``block_max``). The index has a bounded size and is
sent to the executors. Documents are scanned twice, for document frequencies and for scoring, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    TextBuffer,
    build_list_array,
    flatten_list_array,
    counts_to_offsets,
)
from namesieve.llm.block_max import BlockMaxIndex
from namesieve.llm.documents import DEFAULT_KEEP_COLUMNS, sample_labels
from namesieve.llm.logistic import LogisticModel, calibrate
from namesieve.llm.tasks import Columns, map_texts, scan_texts
from namesieve.llm.toxic_terms import Vocabulary, TokenizedTexts, learn_vocabulary
from namesieve.scratch import checkpoint

# Votes are weighted by 1 / (cosine distance + _MIN_DISTANCE), so no single example decides the result.
_MIN_DISTANCE = 0.05
_MAX_EVIDENCE_EXAMPLES = 3
_RESULT_SCHEMA = "score double, words array<string>, evidence array<struct<doc_id bigint, label int, cosine double>>"


@dataclass(frozen=True)
class IndexedExamples:
    """Labelled examples, stored in the same order as their ``index``."""

    doc_ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float:
        """Return the distance-weighted fraction of neighbours with label 1, or 0 if there are no neighbours."""
        weights = 1 / (1 - cosines + _MIN_DISTANCE)
        return (
            float(weights @ self.labels[nearest] / weights.sum())
            if len(nearest)
            else 0.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``calibration`` converts a k-NN vote to a probability."""

    vocabulary: Vocabulary
    idf: np.ndarray
    examples: IndexedExamples
    neighbours: int
    calibration: LogisticModel


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, neighbours: int = 15
) -> ToxicityModel:
    """Fit a model on the ``docs`` that have ``labels`` (``doc_id``, ``toxic``), computing IDF over all documents.

    At most ``max_examples`` labels are sampled by hash, which bounds the model size. The number of terms is not
    capped, but ``learn_vocabulary`` drops terms with too few distinct examples to be statistically significant.
    Null labels are ignored, examples are deduplicated by text, and one text is kept per document ID.
    The calibration is fitted on leave-one-out votes from each example's nearest ``neighbours``.
    """
    texts = docs.select("doc_id", "text")
    labelled = texts.join(sample_labels(labels, texts, "toxic", max_examples), "doc_id")
    sample = checkpoint(
        labelled.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("label") >= 0.5).cast("int").alias("label"),
        )
    )
    vocabulary = learn_vocabulary(sample)
    idf = _compute_idf(texts, vocabulary)

    def count_terms(shard: TextBuffer, _: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts.of(shard)
        doc_indices, terms, counts = _compute_term_frequencies(
            tokens, vocabulary.numbers(tokens), vocabulary
        )
        return {
            "terms": build_list_array(shard.total(doc_indices), terms),
            "counts": build_list_array(shard.total(doc_indices), counts),
        }

    term_counts = map_texts(
        sample, count_terms, "terms array<int>, counts array<int>", ["doc_id", "label"]
    )
    table = (
        term_counts.withColumn("draw", F.xxhash64("doc_id")).toArrow().sort_by("draw")
    )
    examples, votes = _build_example_index(table, idf, neighbours)
    calibration = calibrate(votes[:, None], table["label"].to_numpy())
    return ToxicityModel(vocabulary, idf, examples, neighbours, calibration)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep_columns: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Add each document's toxicity probability (``score``), its indicative ``words`` and the ``evidence``.

    ``evidence`` lists the nearest few examples with their labels and cosine similarities. A text that is null or
    has no tokens has no neighbours and scores as if all its neighbours were non-toxic. If the model has no toxic
    examples, every text scores 0. Ties are broken deterministically, and each score depends only on the row's text.
    """
    return map_texts(docs, partial(_score, model), _RESULT_SCHEMA, keep_columns)


def _compute_term_frequencies(
    tokens: TokenizedTexts, term_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term ID and count, sorted by document and term."""
    vocab_size = vocabulary.common + 1
    flat_indices, counts = np.unique(
        tokens.places.owners * vocab_size + term_ids, return_counts=True
    )
    return *np.divmod(flat_indices, vocab_size), counts


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all ``docs``."""

    def count_doc_frequencies(texts: TextBuffer, _: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts.of(texts)
        terms, counts = np.unique(
            _compute_term_frequencies(tokens, vocabulary.numbers(tokens), vocabulary)[
                1
            ],
            return_counts=True,
        )
        return {
            "term": np.append(terms, -1),
            "documents": np.append(counts, len(texts)),
        }

    doc_frequencies = np.zeros(vocabulary.common + 2)
    partial_counts = scan_texts(
        docs.select("text"), count_doc_frequencies, "term int, documents bigint"
    )
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        doc_frequencies[term] = doc_count
    return np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1])) + 1


def _compute_normalized_tfidf(
    doc_indices: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]


def _iter_row_slices(doc_indices: np.ndarray, num_docs: int) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            counts_to_offsets(np.bincount(doc_indices, minlength=num_docs)).tolist()
        )
    )


def _search_neighbours(
    index: BlockMaxIndex,
    row_slices: Iterator[slice],
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each vector's ``k`` nearest examples. Results are cached because most texts have only the common term."""
    cache = {}
    for row_slice in row_slices:
        key = terms[row_slice].tobytes(), weights[row_slice].tobytes()
        if key not in cache:
            cache[key] = index.top(terms[row_slice], weights[row_slice], k)
        yield cache[key]


def _build_example_index(
    table: pa.Table, idf: np.ndarray, neighbours: int
) -> tuple[IndexedExamples, np.ndarray]:
    """Index the examples, ordered by most indicative term, and compute a leave-one-out vote per ``table`` row."""
    (doc_indices, terms), (_, counts) = (
        flatten_list_array(table[name].combine_chunks()) for name in ("terms", "counts")
    )
    terms = terms.to_numpy()
    weights = _compute_normalized_tfidf(doc_indices, terms, counts.to_numpy(), idf)
    top_terms = np.full(len(table), len(idf))
    np.minimum.at(top_terms, doc_indices, terms)
    order = np.argsort(top_terms, kind="stable")
    positions = np.argsort(order)
    index = BlockMaxIndex.of(positions[doc_indices], terms, weights, len(idf))
    examples = IndexedExamples(
        table["doc_id"].to_numpy()[order], table["label"].to_numpy()[order], index
    )
    search_results = _search_neighbours(
        index, _iter_row_slices(doc_indices, len(table)), terms, weights, neighbours + 1
    )
    votes = [
        examples.vote(
            nearest[nearest != position][:neighbours],
            cosines[nearest != position][:neighbours],
        )
        for position, (nearest, cosines) in zip(positions, search_results)
    ]
    return examples, np.array(votes)


def _score(model: ToxicityModel, texts: TextBuffer, _: pa.RecordBatch) -> Columns:
    tokens = TokenizedTexts.of(texts)
    examples = model.examples
    term_ids = model.vocabulary.numbers(tokens)
    doc_indices, terms, counts = _compute_term_frequencies(
        tokens, term_ids, model.vocabulary
    )
    weights = _compute_normalized_tfidf(doc_indices, terms, counts, model.idf)
    votes, evidence = [], []
    for nearest, cosines in _search_neighbours(
        examples.index,
        _iter_row_slices(doc_indices, len(texts)),
        terms,
        weights,
        model.neighbours,
    ):
        top_indices = nearest[:_MAX_EVIDENCE_EXAMPLES]
        votes.append(examples.vote(nearest, cosines))
        evidence.append(
            list(
                zip(
                    examples.doc_ids[top_indices].tolist(),
                    examples.labels[top_indices].tolist(),
                    cosines.tolist(),
                )
            )
        )

    indicative_spans = tokens.places[term_ids != model.vocabulary.common]
    words_by_doc = [set() for _ in votes]
    for doc_index, word in zip(
        indicative_spans.owners,
        tokens.texts.pieces(indicative_spans.starts, indicative_spans.lengths),
    ):
        words_by_doc[doc_index].add(word.decode())
    scores = (
        model.calibration.probabilities(np.array(votes)[:, None])
        * examples.labels.any()
    )
    return {
        "score": scores,
        "words": [sorted(words) for words in words_by_doc],
        "evidence": evidence,
    }
