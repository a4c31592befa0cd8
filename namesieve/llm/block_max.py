"""Exact top-k dot product search for sparse queries, using a block-max inverted index.

Based on Ding and Suel (2011): vectors are split into blocks, and each term's posting list stores its maximum
weight per block. This gives an upper bound on each block's scores, so blocks are scored in descending order of
that bound until none of the remaining ones can enter the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from namesieve.llm.arrays import expand_counts, is_run_start

_BLOCK_SIZE = 64


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and vector. A *segment* holds the postings of one term in one block."""

    vectors: np.ndarray
    weights: np.ndarray
    segment_offsets: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> BlockMaxIndex:
        """Index (vector, term, weight) entries. Weights must be positive; similar vectors should have adjacent ids."""
        order = np.lexsort((vector_ids, terms))
        vector_ids = vector_ids[order]
        terms = terms[order]
        weights = weights[order]
        (starts,) = np.nonzero(is_run_start(terms, vector_ids // _BLOCK_SIZE))
        return cls(
            vector_ids,
            weights,
            segment_offsets=np.append(starts, len(vector_ids)),
            segment_blocks=vector_ids[starts] // _BLOCK_SIZE,
            segment_maxima=np.maximum.reduceat(weights, starts),
            term_offsets=np.searchsorted(terms[starts], np.arange(term_count + 1)),
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of the top ``k`` vectors sharing a query term. Ties go to the lowest id."""
        term_idx, offset_in_term = expand_counts(
            self.term_offsets[terms + 1] - self.term_offsets[terms]
        )
        segments = self.term_offsets[terms][term_idx] + offset_in_term
        query_weights = weights[term_idx]
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            in_batch = np.isin(blocks, pending[:batch_size])
            vector_ids, scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            top_ids = np.concatenate((top_ids, vector_ids))
            top_scores = np.concatenate((top_scores, scores))
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= top_scores[-1]]
        return top_ids, top_scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segment_idx, offset_in_segment = expand_counts(
            self.segment_offsets[segments + 1] - self.segment_offsets[segments]
        )
        postings = self.segment_offsets[segments][segment_idx] + offset_in_segment
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, query_weights[segment_idx] * self.weights[postings]
        )
