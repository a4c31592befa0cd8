"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

Each vector is assigned to a leaf of a k-means tree (``kmeans_tree``). Queries probe leaves in best-bin-first order,
and the probe count is calibrated on a sample of queries to reach the target recall. Adjacent leaves are grouped into
*cells*, so a query is shuffled once per cell that it probes and is compared only with the probed leaves in that cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    expand_counts,
    build_list_array,
    flatten_list_array,
    counts_to_offsets,
    is_run_start,
    slice_by_size,
)
from namesieve.llm.kmeans_tree import KMeansTree, squared_distances
from namesieve.llm.tasks import Columns, map_batches, map_tiles
from namesieve.scratch import checkpoint

_ROWS_PER_CELL = 1024
_ROWS_PER_TILE = 2 * _ROWS_PER_CELL
_MIN_SAMPLES_PER_LEAF = 16
_ELEMENTS_PER_BATCH = 2**21
_QUERIES_PER_BATCH = 64
# Relative to the squared norms; well above the rounding error of distances computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows`` (``vec_id``, ``vector``, ``leaf``), their k-means ``tree``, and the row count per leaf."""

    rows: DataFrame
    tree: KMeansTree
    leaf_rows: np.ndarray
    dimensions: int

    @property
    def cells(self) -> np.ndarray:
        """The cell id of each leaf."""
        return counts_to_offsets(self.leaf_rows)[:-1] // _ROWS_PER_CELL


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_rows: int = 128,
    max_sample_elements: int = 2**22,
) -> VectorIndex:
    """Index ``vectors`` (``vec_id``, ``embedding``) in a k-means tree with about ``leaf_rows`` rows per leaf.

    The tree is fitted on a hash-based sample of at most ``max_sample_elements`` vector components. If the sample is
    too small for that many leaves, larger leaves are used. Rows are dropped if the id is null or the vector is null,
    zero, non-finite or not of the most common length. Rows are deduplicated by id, keeping the smallest vector.
    """
    valid_df = checkpoint(_clean_vectors(vectors))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(F.size("vector") == dimensions)

    sample_size = max(max_sample_elements // dimensions, 1)
    normalized_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    sample_candidates = valid_df.filter(
        normalized_hash * num_rows <= 2 * sample_size + 20
    )
    sample = _to_matrix(
        sample_candidates.orderBy(normalized_hash)
        .limit(sample_size)
        .toArrow()["vector"],
        dimensions,
    )
    leaf_size = max(
        leaf_rows * len(sample) / max(num_rows, 1),
        min(leaf_rows, _MIN_SAMPLES_PER_LEAF),
    )
    tree = KMeansTree.fit(
        sample if len(sample) else np.zeros((1, dimensions)), branching, leaf_size
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            leaves = tree.assign(_to_matrix(batch["vector"], dimensions))
            yield {"vec_id": batch["vec_id"], "vector": batch["vector"], "leaf": leaves}

    indexed_df = checkpoint(
        map_batches(
            valid_df,
            assign_leaves,
            f"vec_id bigint, vector {_vector_type(valid_df)}, leaf int",
        )
    )
    rows_per_leaf = np.zeros(tree.leaves, np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        rows_per_leaf[leaf] = size
    return VectorIndex(indexed_df, tree, rows_per_leaf, dimensions)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    calibration_queries: int = 200,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``; ties go to the smaller id.
    The probe count is calibrated so that a hash-based sample of ``calibration_queries`` queries reaches the target
    ``recall`` against a brute-force search. Each query always probes enough leaves to fill its result list.
    Queries are filtered and deduplicated by the same rules as indexed vectors.
    """
    valid_queries = checkpoint(
        _clean_vectors(queries)
        .filter(F.size("vector") == index.dimensions)
        .toDF("query_id", "vector")
    )
    query_sample = (
        valid_queries.orderBy(F.xxhash64("query_id"))
        .limit(calibration_queries)
        .toArrow()
    )
    probe_count = _calibrate_probe_count(index, query_sample, count, recall)

    route = partial(
        _route_queries,
        index.tree,
        index.leaf_rows,
        index.cells,
        index.dimensions,
        probe_count,
        count,
    )
    schema = f"cell bigint, query_id bigint, vector {_vector_type(valid_queries)}, leaves array<int>"
    probes = map_batches(valid_queries, route, schema)
    cells = valid_queries.sparkSession.createDataFrame(
        pa.table({"leaf": np.arange(index.tree.leaves), "cell": index.cells})
    )
    entries = index.rows.join(F.broadcast(cells), "leaf")
    search = partial(_search_tiles, index.dimensions, count)
    candidates = map_tiles(
        entries, checkpoint(probes), "cell", _ROWS_PER_TILE, search, _NEIGHBOURS_SCHEMA
    )
    return _rank_top_k(candidates, count).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (F.size(F.array_compact("vector")) == F.size("vector"))
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _vector_type(df: DataFrame) -> str:
    return dict(df.dtypes)["vector"]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), dimensions)
    )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)


def _calibrate_probe_count(
    index: VectorIndex, query_sample: pa.Table, count: int, recall: float
) -> int:
    """Return the minimum number of leaves to probe for ``query_sample`` to reach the target ``recall``."""
    dimensions = index.dimensions
    query_ids = query_sample["query_id"].to_numpy()
    vectors = _to_matrix(query_sample["vector"], dimensions)

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidates = _to_matrix(batch["vector"], dimensions)
            yield _rerank_exact(
                query_ids,
                vectors,
                batch,
                candidates,
                squared_distances(vectors, candidates),
                count,
            )

    ground_truth = _rank_top_k(
        map_batches(index.rows, brute_force_search, _NEIGHBOURS_SCHEMA), count
    ).toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_leaves = ground_truth["leaf"].to_numpy()
    hits_per_probe = np.zeros(index.tree.leaves)
    for query_id, vector in zip(query_ids, vectors):
        hits_per_probe += np.bincount(
            truth_leaves[truth_query_ids == query_id], minlength=len(hits_per_probe)
        )[list(index.tree.best_bins(vector))]
    return int(np.searchsorted(hits_per_probe.cumsum(), recall * len(ground_truth))) + 1


def _route_queries(
    tree: KMeansTree,
    leaf_rows: np.ndarray,
    cells: np.ndarray,
    dimensions: int,
    visits: int,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Emit one row per query and probed cell, listing the ``leaves`` to probe in that cell."""

    def select_leaves(vector: np.ndarray) -> list[int]:
        leaves, num_rows = [], 0
        for leaf in tree.best_bins(vector):
            leaves.append(leaf)
            num_rows += leaf_rows[leaf]
            if len(leaves) >= visits and num_rows > count:
                break
        return sorted(leaves)

    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            chunk = batch[start : start + _QUERIES_PER_BATCH]
            routes = [
                select_leaves(vector)
                for vector in _to_matrix(chunk["vector"], dimensions)
            ]
            query_idx, leaves = expand_counts(
                np.array([len(route) for route in routes])
            )[0], np.concatenate(routes)
            (run_starts,) = np.nonzero(is_run_start(query_idx, cells[leaves]))
            yield {
                "cell": cells[leaves[run_starts]],
                "query_id": chunk["query_id"].take(query_idx[run_starts]),
                "vector": chunk["vector"].take(query_idx[run_starts]),
                "leaves": build_list_array(
                    np.diff(run_starts, append=len(leaves)), leaves
                ),
            }


def _search_tiles(
    dimensions: int, count: int, entries: pa.RecordBatch, probes: pa.RecordBatch
) -> Columns:
    results = [_search_tile(dimensions, count, entries[:0], probes[:0])]
    for tile in pc.unique(probes["group"]):
        tile_batches = (
            batch.filter(pc.equal(batch["group"], tile)) for batch in (entries, probes)
        )
        results.append(_search_tile(dimensions, count, *tile_batches))
    return {
        name: np.concatenate([columns[name] for columns in results])
        for name in results[0]
    }


def _search_tile(
    dimensions: int, count: int, entries: pa.RecordBatch, probes: pa.RecordBatch
) -> Columns:
    queries = _to_matrix(probes["vector"], dimensions)
    candidates = _to_matrix(entries["vector"], dimensions)
    probe_idx, probed_leaves = flatten_list_array(probes["leaves"])
    candidate_leaves = entries["leaf"].to_numpy()
    approx_distances = np.full((len(queries), len(candidates)), np.inf)
    for leaf in np.unique(candidate_leaves):
        query_idx = probe_idx[probed_leaves.to_numpy() == leaf]
        candidate_idx = np.flatnonzero(candidate_leaves == leaf)
        approx_distances[np.ix_(query_idx, candidate_idx)] = squared_distances(
            queries[query_idx], candidates[candidate_idx]
        )
    return _rerank_exact(
        probes["query_id"].to_numpy(),
        queries,
        entries,
        candidates,
        approx_distances,
        count,
    )


def _rerank_exact(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.RecordBatch,
    candidates: np.ndarray,
    approx_distances: np.ndarray,
    count: int,
) -> Columns:
    """Return each query's nearest ``entries`` by exact distance.

    Only pairs with a finite squared distance in ``approx_distances`` are considered.
    """
    candidate_ids = entries["vec_id"].to_numpy()
    approx_distances[query_ids[:, None] == candidate_ids] = np.inf
    kth_distance = (
        np.partition(approx_distances, count - 1, axis=1)[:, count - 1]
        if len(candidate_ids) >= count
        else np.inf
    )
    tolerance = _ROUNDING_TOLERANCE * (
        np.square(queries).sum(axis=1)
        + np.square(candidates).sum(axis=1).max(initial=0)
    )
    query_idx, candidate_idx = np.nonzero(
        np.isfinite(approx_distances)
        & (approx_distances <= (kth_distance + tolerance)[:, None])
    )
    scores = np.empty(len(query_idx))
    for chunk in slice_by_size(
        np.full(len(query_idx), queries.shape[1]), _ELEMENTS_PER_BATCH
    ):
        scores[chunk] = np.sqrt(
            np.square(queries[query_idx[chunk]] - candidates[candidate_idx[chunk]]).sum(
                axis=1
            )
        )
    top_k = np.lexsort((candidate_ids[candidate_idx], scores, query_idx))[
        expand_counts(np.bincount(query_idx))[1] < count
    ]
    leaves = entries["leaf"].to_numpy()[candidate_idx[top_k]]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": candidate_ids[candidate_idx[top_k]],
        "leaf": leaves,
        "score": scores[top_k],
    }
