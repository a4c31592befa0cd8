"""Tests for shuffle and broadcast behavior when both screening inputs are large. All names are synthetic."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

from namesieve import settings
from namesieve.operators.similarity_join import similarity_join
from namesieve.operators.tiles import plan_tiling
from namesieve.plans.catalog import QUERIES
from tests.helpers import assert_same_rows, columns, rows, session_with

SCREENING_QUERIES = [
    "screen_phonetic_blocked",
    "screen_regional_names",
    "screen_across_scripts",
    "screen_by_house_style",
    "screen_with_learned_variants",
    "customer_duplicate_clusters",
    "payment_lookback",
    "approx_score_quantiles",
    "screen_payments_as_of",
]


def capture_query_plans(spark, capsys, query):
    """Return the physical plans of the query result and of every intermediate checkpoint."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    with patch.object(df_class, "checkpoint", explain_and_checkpoint):
        query().explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", SCREENING_QUERIES)
def test_shuffles_keys_but_not_signatures(spark, odd, capsys, name):
    with patch("namesieve.operators.similarity_join.index_bytes", return_value=10**12):
        plan = capture_query_plans(
            spark, capsys, lambda: QUERIES[name](spark, odd.folder)
        )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*\b(signature|bucket|partner_summary)#", plan
    )
    assert "ShuffledHashJoin [task" in plan


def test_large_band_is_split_into_small_tiles_covering_each_pair_once(spark):
    session = session_with(spark, {settings.MAX_KEYS_PER_TILE.name: 30})
    probe_df, index_df = (
        columns(session, key=list(map(str, range(size))), band=[7] * size)
        for size in (150, 200)
    )
    tiling = plan_tiling(probe_df, index_df, [])
    probe_rows = rows(tiling.along_columns(probe_df))
    index_rows = rows(tiling.along_lines(index_df))
    pairs = [
        (key, index_key)
        for key, _, tile in probe_rows
        for index_key, _, index_tile in index_rows
        if tile == index_tile
    ]
    assert len(pairs) == len(set(pairs)) == 150 * 200
    assert max(Counter(tile for *_, tile in index_rows).values()) <= 2 * 30


@pytest.mark.parametrize("threshold", [75, 85])
@pytest.mark.parametrize(
    "blocks", [[*range(100), None], [-1]], ids=["shared_blocks", "no_shared_block"]
)
def test_tiled_join_matches_only_within_blocks(spark, threshold, blocks):
    probe_df = columns(spark, name=["Ola Brin"] * len(blocks), block=blocks)
    listed_df = columns(
        spark, listed_key=["BRIN OLE"] * 51, block=[*range(0, 100, 2), None]
    )
    with patch("namesieve.operators.similarity_join.index_bytes", return_value=10**12):
        matches = similarity_join(
            probe_df, "name", listed_df, threshold, ["block"]
        ).select("block", "match_score")
    assert_same_rows(
        matches, [(block, 87.5) for block in range(0, 100, 2) if block in blocks]
    )


@pytest.fixture
def long_lists():
    """Lower the single-task index limit so that two names exceed it."""
    with patch("namesieve.operators.similarity_join._KEYS_FOR_ONE_TASK", 1):
        yield


@pytest.mark.parametrize("name", ["near_miss_customers", "search_entities_top_k"])
def test_low_threshold_does_not_explode_name_pairs(
    spark, odd, capsys, long_lists, name
):
    plan = capture_query_plans(spark, capsys, lambda: QUERIES[name](spark, odd.folder))
    assert "posexplode(summaries" not in plan and "FlatMapGroupsInArrow [task" in plan


@pytest.mark.parametrize("customers", [0, 2])
def test_large_list_is_not_broadcast(spark, long_lists, customers):
    probe_df = columns(spark, name=["Ola Brin", "Mira Zolkova"]).limit(customers)
    listed_df = columns(
        spark, listed_key=["BRIN OLE", *(f"VESSEL {number}" for number in range(300))]
    )
    df_class = type(probe_df)
    broadcast_row_counts = []
    original_hint = df_class.hint

    def hint_spy(df, strategy="broadcast"):
        broadcast_row_counts.append(df.count() if strategy == "broadcast" else 0)
        return original_hint(df, strategy)

    with patch("pyspark.sql.functions.broadcast", hint_spy), patch.object(
        df_class, "hint", hint_spy
    ):
        matches = similarity_join(probe_df, "name", listed_df)
    assert (
        rows(matches.select("name", "listed_key"))
        == [("Ola Brin", "BRIN OLE")][:customers]
    )
    assert max(broadcast_row_counts) < 10
