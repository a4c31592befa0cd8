import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namesieve.llm import queries
from namesieve.llm.hamming import (
    allocate_thresholds,
    choose_part_count,
    group_bits,
    find_spanning_edges,
)
from namesieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.helpers import assert_same_rows, columns, rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text


@given(st.text("aBÉé \t\n\x0b\x1f\xa0", max_size=40))
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    text = "one two " * 70_000
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


def generate_clustered_fingerprints():
    """Generate random walks that flip up to five bits per step, plus a dense cluster with half of its bits fixed."""
    rng, fingerprints = random.Random(3), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << 2 * bit for bit in rng.sample(range(32), 4)) for _ in range(900)
    }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    "distance, parts", [(3, None), (3, 3), (3, 2), (3, 6), (1, None), (4, None)]
)
def test_spanning_edge_components_match_brute_force(spark, distance, parts):
    fingerprints = generate_clustered_fingerprints()
    edges = rows(
        find_spanning_edges(
            columns(spark, value=fingerprints), distance, parts, tile_rows=200
        )
    )
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).exponential(size=(50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), np.add(allocation, 1)].sum(),
        )


def test_groups_correlated_bits_and_uses_fewer_parts_for_larger_corpora():
    correlations = 0.9 * (np.arange(64)[:, None] % 4 == np.arange(64) % 4)
    assert sorted(map(sorted, group_bits(correlations, 4))) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [choose_part_count(10**exponent, 3) for exponent in (4, 8, 11)] == [4, 3, 2]


def test_grouping_handles_nulls_and_duplicate_rows(in_small_pieces):
    text = generate_text(1, 900)
    other_text = generate_text(2, 30)
    original_hash = brute_force.simhash(text)
    variants = (f"{text} {generate_text(n, 2)}" for n in range(50))
    near_duplicate = next(
        variant
        for variant in variants
        if 0 < (brute_force.simhash(variant) ^ original_hash).bit_count() <= 3
    )
    input_rows = [
        (5, text),
        (5, text),
        (6, near_duplicate),
        (None, text),
        (None, other_text),
        (8, None),
        (9, " "),
        (9, generate_text(3, 9)),
    ]
    docs = documents(in_small_pieces, input_rows + [(n, text) for n in range(100, 150)])
    assert_same_rows(
        group_near_duplicates(docs).select("doc_id", "component_id", "component_size"),
        [(n, 5, 54) for n in (5, 5, 6, None, *range(100, 150))]
        + [(None, None, 1), (8, 8, 2), (9, 8, 2), (9, 9, 1)],
    )
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id", "text"),
        [input_rows[n] for n in (0, 4, 5, 7)],
    )


def test_near_duplicates_query_on_sample_corpus(spark, sample_folder, realistic):
    fingerprints = {
        doc["doc_id"]: brute_force.simhash(doc["text"])
        for doc in realistic("documents")
    }
    components = brute_force.connected_components(
        set(fingerprints.values()), brute_force.close_pairs(fingerprints.values(), 3)
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert len(min_doc_ids) < len(fingerprints)
    assert_same_rows(
        queries.near_duplicates(spark, sample_folder).drop("component_size"),
        [
            (doc_id, f"{value:016x}", min_doc_ids[components[value]])
            for doc_id, value in fingerprints.items()
        ],
    )
