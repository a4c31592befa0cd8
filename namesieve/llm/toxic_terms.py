"""Feature selection for toxicity scoring: a vocabulary of terms learned from labelled examples.

A few words can make a long text toxic, so nearest neighbours computed over all words would only reflect its
topic. The vocabulary therefore contains only words and word prefixes associated with the label. All other words
map to a single out-of-vocabulary (OOV) term.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    Ranges,
    TextBuffer,
    build_list_array,
    is_run_start,
    mix64,
)
from namesieve.llm.tasks import Columns, scan_texts

# Each word yields its 4- to 8-byte prefixes and itself as terms, so inflected and unseen forms still match.
_STEM_BYTES = range(4, 9)
_MIN_TOXIC_EXAMPLES = 2
# Multiple forms of a stem are stronger evidence than one, but counts above this cap only reflect text length.
_MAX_WORD_FORMS = 3
# Chi-squared critical value for p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# An example votes for the terms whose strength exceeds this fraction of its strongest term's.
_MIN_RELATIVE_STRENGTH = 0.4
# Size of the MinHash sketch over word bigrams, used to detect near-duplicate examples.
_SKETCH_SIZE = 15
_FILTER_BITS = 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased ``texts`` with the byte range of each word (``places``) and one column of term hashes per word."""

    texts: TextBuffer
    places: Ranges
    terms: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> TokenizedTexts:
        """Tokenize texts into runs of letters."""
        lowercased = texts.lower()
        word_spans = lowercased.runs(lowercased.letters())
        word_hashes = lowercased.hashes(word_spans.starts, word_spans.lengths)
        prefixes = lowercased.eight_bytes()[word_spans.starts]
        stem_hashes = [
            np.where(
                word_spans.lengths >= size,
                (prefixes & BYTE_MASKS[size]) * GOLDEN_RATIO_64,
                word_hashes,
            )
            for size in _STEM_BYTES
        ]
        return cls(
            lowercased, word_spans, np.stack((word_hashes, *stem_hashes)).view(np.int64)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes in descending order of strength. A term's id is its index, and the OOV id is ``len(terms)``."""

    terms: np.ndarray

    @property
    def common(self) -> int:
        """The term id shared by all out-of-vocabulary words."""
        return len(self.terms)

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.terms >> (64 - _FILTER_BITS)] = True
        return prefilter

    @cached_property
    def _by_hash(self) -> np.ndarray:
        return np.argsort(self.terms)

    def matches(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term id of every in-vocabulary term in ``words``."""
        term_kinds, word_indices = np.nonzero(
            self._may_be_known[words.terms >> (64 - _FILTER_BITS)]
        )
        query_hashes = words.terms[term_kinds, word_indices]
        candidate_ids = self._by_hash[
            np.searchsorted(self.terms, query_hashes, "right", self._by_hash) - 1
        ]
        is_known = self.terms[candidate_ids] == query_hashes
        return word_indices[is_known], candidate_ids[is_known]

    def numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Return the id of each word's strongest term, or the OOV id if none matches."""
        term_ids = np.full(words.terms.shape[1], self.common)
        np.minimum.at(term_ids, *self.matches(words))
        return term_ids


def learn_vocabulary(examples: DataFrame) -> Vocabulary:
    """Learn the predictive terms from a materialized, bounded sample of ``examples`` with ``text`` and ``label``.

    Terms are ranked by a chi-squared test for trend between their number of word forms per example and the label.
    A significant term is kept, regardless of co-occurring terms, if it appears mostly in toxic examples and in more
    distinct ones than expected by chance. With less evidence, it must be among the strongest terms of several toxic
    examples. This excludes spurious correlations and the benign words of heavily duplicated toxic texts.
    """
    sum_columns = ("forms", "squares", "toxic_forms")
    counts = scan_texts(
        examples, _count_terms, f"term bigint, {' int, '.join(sum_columns)} int"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).cast("double").alias(name) for name in sum_columns)
    )
    forms, squares, toxic_forms = map(F.col, sum_columns)
    # The base rate is the fraction of toxic examples, or their fraction of the bytes if they are longer on average.
    text_length = F.octet_length("text")
    length_weighted_rate = F.try_divide(
        F.sum(text_length * F.col("label")), F.sum(text_length)
    )
    n_examples, base_rate = examples.select(
        F.count("*"), F.greatest(F.avg("label"), length_weighted_rate, F.lit(0.0))
    ).first()
    excess = toxic_forms - forms * base_rate
    chi_square = F.try_divide(
        excess**2,
        (squares - forms**2 / max(n_examples, 1)) * base_rate * (1 - base_rate),
    )
    significant_terms = counts.filter(
        (toxic_forms >= _MIN_TOXIC_EXAMPLES)
        & (excess > 0)
        & (chi_square >= _CHI_SQUARE_THRESHOLD)
    )
    candidates = significant_terms.select(
        "term", chi_square.alias("strength")
    ).toArrow()
    ranked = candidates.sort_by([("strength", "descending"), ("term", "ascending")])
    terms, strengths = (column.to_numpy() for column in ranked.columns)

    term_votes = scan_texts(
        examples.filter("label = 1"),
        partial(_select_strong_terms, Vocabulary(terms), strengths),
        "number bigint",
    )
    strong_terms = (
        term_votes.groupBy("number")
        .count()
        .filter(F.col("count") >= _MIN_TOXIC_EXAMPLES)
    )
    selected_terms = strong_terms.select("number").union(
        _select_independent_terms(
            examples, Vocabulary(terms), base_rate, counts.count()
        )
    )
    return Vocabulary(terms[np.unique(selected_terms.toArrow()["number"].to_numpy())])


def _select_independent_terms(
    examples: DataFrame, candidates: Vocabulary, base_rate: float, n_terms_tested: int
) -> DataFrame:
    """Return the id (``number``) of each candidate whose examples are mostly toxic, significantly above ``base_rate``.

    A toxic example is skipped if earlier ones with the term cover most of its sketch, so near-duplicates count once.
    """
    keyed_examples = examples.select(
        "text", "label", F.xxhash64("text").alias("example")
    )
    schema = "number bigint, example bigint, sketch array<bigint>"
    toxic, non_toxic = (
        scan_texts(
            keyed_examples.filter(F.col("label") == label),
            partial(_extract_terms_with_sketches, candidates),
            schema,
        )
        for label in (1, 0)
    )
    minhashes = toxic.select("number", "example", F.explode("sketch").alias("pair"))
    first_examples = minhashes.groupBy("number", "pair").agg(
        F.min("example").alias("example")
    )
    distinct_toxic = (
        first_examples.groupBy("number", "example")
        .count()
        .filter(F.col("count") > _SKETCH_SIZE / 2)
    )
    term_labels = distinct_toxic.selectExpr("number", "1 AS label").union(
        non_toxic.selectExpr("number", "0")
    )
    term_stats = term_labels.groupBy("number").agg(
        F.count("*").alias("holders"), F.avg("label").alias("rate")
    )
    toxic_rate = F.col("rate")
    # Chernoff bound: the probability of such a rate arising by chance is at most exp(-holders * kl_divergence).
    kl_divergence = sum(
        F.coalesce(
            observed * F.log(F.try_divide(observed, F.lit(expected))), F.lit(0.0)
        )
        for observed, expected in (
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        )
    )
    is_significant = F.col("holders") * kl_divergence > F.log(F.lit(n_terms_tested))
    return term_stats.filter(
        (toxic_rate > max(base_rate, 0.5)) & is_significant
    ).select("number")


def _count_terms(texts: TextBuffer, rows: pa.RecordBatch) -> Columns:
    """For each term, sum the capped per-example counts of distinct word forms, their squares and the toxic counts."""
    words = TokenizedTexts.of(texts)
    text_term_keys = words.terms + mix64(words.places.owners).view(np.int64)
    distinct_indices = np.unique(text_term_keys[0], return_index=True)[1]
    is_distinct_term = (
        words.terms[:, distinct_indices] != words.terms[0, distinct_indices]
    )
    is_distinct_term[0] = True
    term_kinds, word_indices = np.nonzero(is_distinct_term)
    _, first_indices, form_counts = np.unique(
        text_term_keys[term_kinds, distinct_indices[word_indices]],
        return_index=True,
        return_counts=True,
    )
    term_kinds = term_kinds[first_indices]
    word_indices = distinct_indices[word_indices[first_indices]]
    form_counts = np.minimum(form_counts, _MAX_WORD_FORMS)
    terms, term_indices = np.unique(
        words.terms[term_kinds, word_indices], return_inverse=True
    )
    labels = rows["label"].to_numpy()[words.places.owners[word_indices]]
    values_to_sum = {
        "forms": form_counts,
        "squares": form_counts**2,
        "toxic_forms": form_counts * labels,
    }
    return {
        "term": terms,
        **{
            name: np.bincount(term_indices, values).astype(np.int32)
            for name, values in values_to_sum.items()
        },
    }


def _select_strong_terms(
    candidates: Vocabulary, strengths: np.ndarray, texts: TextBuffer, _: pa.RecordBatch
) -> Columns:
    words = TokenizedTexts.of(texts)
    vocab_size = candidates.common + 1
    row_indices, term_ids = np.divmod(
        np.unique(words.places.owners * vocab_size + candidates.numbers(words)),
        vocab_size,
    )
    term_strengths = np.append(strengths, 0)[term_ids]
    return {
        "number": term_ids[
            term_strengths
            > _MIN_RELATIVE_STRENGTH
            * term_strengths[np.searchsorted(row_indices, row_indices)]
        ]
    }


def _extract_terms_with_sketches(
    candidates: Vocabulary, texts: TextBuffer, rows: pa.RecordBatch
) -> Columns:
    """Return one row per candidate term in each example, with the MinHash sketch of the example's word bigrams."""
    words = TokenizedTexts.of(texts)
    word_hashes = words.terms[0]
    bigram_hashes = mix64(word_hashes).view(np.int64) + np.where(
        is_run_start(words.places.owners), 0, np.roll(word_hashes, 1)
    )
    sketches = np.full((_SKETCH_SIZE, len(texts)), np.iinfo(np.int64).max)
    for seed, minhashes in enumerate(sketches):
        np.minimum.at(
            minhashes, words.places.owners, mix64(bigram_hashes + seed).view(np.int64)
        )
    # Use all of a word's terms, since its strongest may be a stem shared with benign words.
    vocab_size, (word_indices, term_ids) = candidates.common + 1, candidates.matches(
        words
    )
    row_indices, term_ids = np.divmod(
        np.unique(words.places.owners[word_indices] * vocab_size + term_ids), vocab_size
    )
    sketch_column = build_list_array(
        np.full(len(row_indices), _SKETCH_SIZE), sketches.T[row_indices].ravel()
    )
    return {
        "number": term_ids,
        "example": rows["example"].take(row_indices),
        "sketch": sketch_column,
    }
