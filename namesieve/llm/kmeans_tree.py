"""Hierarchical k-means tree with best-bin-first traversal (based on Muja and Lowe, 2009).

The tree stores only centroids. It is fitted on a bounded sample, then used to assign vectors to leaves and to
choose which leaves to search for a query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    Using a single matrix product is fast, but the rounding error scales with the spread of the vectors.
    """
    left = left - right[:1].sum(axis=0)
    right = right - right[:1].sum(axis=0)
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


@dataclass(frozen=True)
class KMeansTree:
    """Stores the child centroids (``centres``) and child IDs (``children``) of each internal node. The root is node 0.

    Leaf i has ID ``~i``. Leaves are numbered from left to right, so each subtree covers a contiguous range.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int = 0
    ) -> KMeansTree:
        """Recursively cluster ``sample`` until each leaf holds at most ``leaf_size`` vectors, or only duplicates."""
        rng = np.random.default_rng(seed)
        centroids = []
        children = []
        num_leaves = 0
        stack: list[tuple[np.ndarray, list[int] | None]] = [
            (np.unique(sample, axis=0), None)
        ]
        while stack:
            vectors, siblings = stack.pop()
            node_centroids, assignments = _k_means(
                vectors,
                min(branching, math.ceil(len(vectors) / max(leaf_size, 1))),
                rng,
            )
            if siblings is not None and len(node_centroids) == 1:
                siblings.append(~num_leaves)
                num_leaves += 1
                continue
            if siblings is not None:
                siblings.append(len(centroids))
            centroids.append(node_centroids)
            children.append([])
            stack += [
                (vectors[assignments == child], children[-1])
                for child in reversed(range(len(node_centroids)))
            ]
        return cls(centroids, children, num_leaves)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector, following the nearest centroid at every level."""
        leaf_indices = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_indices[rows] = ~node
            elif len(rows):
                assignments = squared_distances(
                    vectors[rows], self.centres[node]
                ).argmin(axis=1)
                stack += [
                    (child, rows[assignments == cluster])
                    for cluster, child in enumerate(self.children[node])
                ]
        return leaf_indices

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf indices in best-bin-first order.

        Descends to the nearest leaf, pushing unexplored branches onto a priority queue keyed by centroid
        distance, then repeats from the nearest queued branch.
        """
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while node >= 0:
                distances = np.square(self.centres[node] - query).sum(axis=1)
                (_, node), *unexplored = sorted(
                    zip(distances.tolist(), self.children[node])
                )
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            yield ~node


def _k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``num_clusters`` non-empty clusters and each vector's cluster assignment."""
    centroids = rng.choice(vectors, num_clusters, replace=False)
    for _ in range(_LLOYD_ITERATIONS if num_clusters > 1 else 0):
        assignments = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = np.array(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    non_empty_clusters, assignments = np.unique(
        squared_distances(vectors, centroids).argmin(axis=1), return_inverse=True
    )
    return centroids[non_empty_clusters], assignments
