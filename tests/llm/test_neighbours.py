import math
from collections import defaultdict

import numpy as np
import pytest

from namesieve.llm import queries
from namesieve.llm.kmeans_tree import KMeansTree
from namesieve.llm.neighbours import build_index, nearest_neighbours
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, frame


def find_exact_neighbours(vectors, query_id):
    candidate_ids = vectors.keys() - {query_id}
    return sorted(
        candidate_ids,
        key=lambda vec_id: (math.dist(vectors[query_id], vectors[vec_id]), vec_id),
    )[:10]


def compute_recall(neighbours_df, vectors, query_ids):
    """Validate all ranks and distances, then return recall@10 against the exact nearest neighbours."""
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(rows(neighbours_df)):
        hits_by_query[query_id].append((score, vec_id))
        assert rank == len(hits_by_query[query_id])
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), 1e-12
        )
    assert set(hits_by_query) == set(query_ids) and all(
        hits == sorted(hits) and len(hits) == 10 for hits in hits_by_query.values()
    )
    return np.mean(
        [
            np.isin(
                find_exact_neighbours(vectors, qid),
                [hit_id for _, hit_id in hits_by_query[qid]],
            )
            for qid in hits_by_query
        ]
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 12))[rng.integers(30, size=count)]
    return (centroids + rng.normal(0, 0.4, (count, 12))).astype("f4")


@pytest.mark.parametrize("offset", [0, 1e9])
def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves(offset):
    vectors = generate_clustered_vectors(2_000).astype(float) + offset
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20)
    assert tree.leaves >= 100
    for vector, assigned_leaf in zip(vectors[:20], tree.assign(vectors)):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_recall_holds_beyond_calibration_set_with_duplicate_vectors(spark):
    matrix = generate_clustered_vectors(7_500)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = frame(spark, EMBEDDINGS_SCHEMA, vectors.items())
    neighbours_df = nearest_neighbours(
        build_index(df, leaf_rows=40),
        df.filter("vec_id % 50 = 0"),
        calibration_queries=50,
    )
    assert compute_recall(neighbours_df, vectors, range(0, 7_500, 50)) >= 0.9
    assert_same_rows(
        neighbours_df.filter("query_id = 0"),
        [(0, rank, 3 * rank, 0.0) for rank in range(1, 11)],
    )


def test_ignores_invalid_vectors(in_small_pieces):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    df = frame(
        in_small_pieces,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10)],
    )
    assert_same_rows(
        nearest_neighbours(build_index(df), df),
        [
            (1, 1, 2, 2.0),
            (1, 2, 3, 2.0),
            (2, 1, 1, 2.0),
            (2, 2, 3, 4.0),
            (3, 1, 1, 2.0),
            (3, 2, 2, 4.0),
        ],
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, vectors):
    df = frame(spark, EMBEDDINGS_SCHEMA, vectors).selectExpr(
        "*", "'clash' AS vector", "'clash' AS leaf"
    )
    assert nearest_neighbours(build_index(df), df).count() == 0


def test_query_recall_on_sample_embeddings(spark, sample_folder, realistic):
    vectors = {row["vec_id"]: row["embedding"] for row in realistic("embeddings")}
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_folder), vectors, query_ids
        )
        >= 0.95
    )
