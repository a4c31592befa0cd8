"""Tests for join, ranking and graph operators on skewed input, and for query plans on large tables."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from namesieve.operators.graphs import find_connected_components, shortest_paths
from namesieve.operators.joins import (
    checkpoint_with_stats,
    sized_join,
    salt_skewed_keys,
)
from namesieve.operators.ranking import with_rank
from namesieve.operators.screening import screen_customers
from namesieve.plans.payment_screening import payment_lookback
from namesieve.scratch import get_shared_dir
from namesieve.sources.inputs import Inputs
from tests.brute_force.list_queries import find_clusters, find_reachable
from tests.brute_force.world import group_by
from tests.helpers import assert_same_rows, columns, rows, session_with


def make_edges_df(spark, edges):
    sources, targets = zip(*edges)
    return columns(spark, source=sources, target=targets)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, how):
    fact_df = columns(
        as_if_huge,
        key=["hot"] * 20 + [None] * 8 + ["a", "b"],
        value=[n % 7 for n in range(30)],
    )
    lookup_df = columns(
        as_if_huge, key=["hot", "hot", "a", None, "c"], label=[1, 2, 3, 4, 5]
    )
    assert_same_rows(
        sized_join(fact_df, lookup_df, "key", how),
        rows(fact_df.join(lookup_df, "key", how)),
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, as_if_huge, capsys
):
    no_broadcast_session = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for session, is_broadcast in (
        (spark, True),
        (as_if_huge, False),
        (no_broadcast_session, False),
    ):
        sized_join(session.range(9), session.range(3), "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_hits_are_joined_back_without_shuffling_customers(spark, odd, capsys):
    tables = Inputs(spark, odd.folder)
    screen_customers(tables["customer_book"], tables.entities()).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<customer_id:string,customer_name:string>" in plan
    assert " Exchange" not in plan


def test_payment_screening_prunes_memo_column(spark, odd, capsys):
    payment_lookback(spark, odd.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [IsNotNull(counterparty_name)]" in plan and "memo:" not in plan
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.configure_mock(
        master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_shared_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_checkpoint_stats_include_string_bytes(spark):
    stats = checkpoint_with_stats(
        columns(spark, text=["é" * 5000, None]), longest=F.max(F.length("text"))
    )
    assert (stats.rows, stats.totals) == (2, {"longest": 5000})
    assert stats.size_bytes > 10_000


@pytest.mark.parametrize("detail", ["id", "0"], ids=["different_rows", "exact_copies"])
def test_salts_key_with_one_third_of_rows(spark, detail):
    fact_df = spark.range(9000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{detail} AS detail"
    )
    salted_df, replicated_df = salt_skewed_keys(
        fact_df, columns(spark, key=[-1, 1]), ["key"], rows_per_key=500, salt="salt"
    )
    assert max(Counter(rows(salted_df.select("key", "salt"))).values()) <= 1000
    assert_same_rows(replicated_df, [(1, 0), *((-1, salt) for salt in range(6))])


@pytest.mark.parametrize("copy_left", [True, False])
def test_salts_key_skewed_only_on_right_side(spark, copy_left):
    small_df, large_df = (
        spark.range(size).selectExpr("id % 1 AS key", f"id AS id{size}")
        for size in (40, 3000)
    )
    small_df, large_df = salt_skewed_keys(
        small_df,
        large_df,
        ["key"],
        500,
        pairs_per_key=8000,
        copy_left=copy_left,
        salt="salt",
    )
    joined = rows(small_df.join(large_df, ["key", "salt"]))
    assert len(joined) == len({row[2:] for row in joined}) == 40 * 3000
    assert max(Counter(row[1] for row in joined).values()) <= 3 * 8000


@pytest.mark.parametrize("within", [[], ["group"]])
def test_ranks_are_consecutive_across_range_partitions(as_if_huge, within):
    session = session_with(
        as_if_huge,
        {"spark.sql.adaptive.enabled": "false", "spark.namesieve.maxRowsPerKey": 3},
    )
    values = random.Random(1).sample(range(1000), 300)
    groups = ["hot" if value % 2 else f"g{value % 30}" for value in values]
    ranked = with_rank(
        columns(session, group=groups, value=values), [F.desc("value")], "rank", within
    )
    members = group_by(
        sorted(zip(groups, values), key=lambda row: -row[1]),
        lambda row: row[: len(within)],
    )
    assert_same_rows(
        ranked,
        [
            (*row, rank)
            for group in members.values()
            for rank, row in enumerate(group, 1)
        ],
    )


@pytest.mark.parametrize("node_type", [int, str])
def test_connected_components_of_long_chain_star_and_cycle(spark, node_type):
    nodes = list(map(node_type, random.Random(1).sample(range(1000), 400)))
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    # Disable partition coalescing so that no single task processes the whole graph.
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    expected = [
        (node, min(members)) for node, members in find_clusters(nodes, edges).items()
    ]
    assert_same_rows(find_connected_components(make_edges_df(session, edges)), expected)


def test_shortest_paths_on_cycle_with_shortcuts(spark):
    edges = [*pairwise(range(40)), (39, 0), (5, 20), (5, 20), (7, 7), (50, 3)]
    adjacency = {
        source: [target for _, target in out_edges]
        for source, out_edges in group_by(edges, lambda edge: edge[0]).items()
    }
    assert_same_rows(
        shortest_paths(make_edges_df(spark, edges)), find_reachable(adjacency)
    )


@pytest.mark.parametrize(
    ("edges", "pairs", "most_passes"),
    [
        (
            [(n, (2 * n + bit) % 600) for n in range(600) for bit in (0, 1)],
            600 * 599,
            10,
        ),
        (list(pairwise(range(200))), 100 * 199, 9),
    ],
    ids=["well_connected", "chain"],
)
def test_shortest_paths_bounds_join_output_and_iterations(
    spark, edges, pairs, most_passes
):
    join_row_counts = []

    def join_spy(*args):
        join_row_counts.append(sized_join(*args).count())
        return sized_join(*args)

    with patch("namesieve.operators.graphs.sized_join", join_spy):
        assert shortest_paths(make_edges_df(spark, edges)).count() == pairs
    assert sum(join_row_counts) <= 3 * pairs and len(join_row_counts) <= most_passes


@pytest.mark.parametrize(
    "wrapping", ["{}", "binary({})", "array({})", "map(1, {})", "struct({})"]
)
def test_large_value_of_any_type_counts_towards_broadcast_limit(spark, wrapping):
    value_expr = wrapping.format("repeat(string(id), 10000)")
    assert (
        checkpoint_with_stats(
            spark.range(3).selectExpr(f"{value_expr} AS value")
        ).size_bytes
        >= 30_000
    )
