"""Check that screening shuffle volume grows at most linearly with input size. All names are synthetic."""

import re
from unittest.mock import patch

import pytest

from namesieve import settings
from namesieve.operators.candidates import candidate_pairs
from namesieve.operators.signatures import Signatures
from namesieve.operators.tiles import Tiling
from namesieve.plans.catalog import QUERIES
from tests.helpers import assert_same_rows, columns, rows, session_with

SCREENING_QUERIES = [
    "screen_regional_names",
    "screen_across_scripts",
    "screen_by_house_style",
    "screen_with_learned_variants",
    "customer_duplicate_clusters",
    "payment_lookback",
    "approx_score_quantiles",
    "screen_payments_as_of",
]


@pytest.mark.parametrize("name", SCREENING_QUERIES)
def test_single_core_does_not_replicate_keys_across_tiles(spark, odd, name):
    session = session_with(spark, {settings.MAX_KEYS_PER_TILE.name: 12})
    original_shuffled = Tiling.shuffled
    shuffle_inputs = []

    def assert_unique_and_shuffle(tiling, tiled_df):
        if tiled_df not in shuffle_inputs:
            shuffle_inputs.append(tiled_df)
            keys = rows(tiled_df.drop("tile"))
            assert len(keys) == len(set(keys))
        return original_shuffled(tiling, tiled_df)

    with (
        patch("namesieve.operators.similarity_join.index_bytes", return_value=10**12),
        patch.object(type(spark.sparkContext), "defaultParallelism", 1),
        patch.object(Tiling, "shuffled", assert_unique_and_shuffle),
    ):
        result = QUERIES[name](session, odd.folder)
    assert len(shuffle_inputs) > 2
    assert_same_rows(result, rows(QUERIES[name](spark, odd.folder)))


@pytest.mark.parametrize("within", [[], ["block"]])
def test_probe_side_and_each_third_of_index_are_shuffled_once(spark, capsys, within):
    session = session_with(
        spark,
        {settings.MAX_KEYS_PER_TILE.name: 10, "spark.sql.adaptive.enabled": "false"},
    )
    probe_keys, index_keys = (
        [f"{word} {number}" for number in range(10, 40)]
        for word in ("VESSEL", "VASSEL")
    )
    probe_df, index_df = (
        columns(session, key=keys, block=[1] * 30) for keys in (probe_keys, index_keys)
    )
    candidate_pairs(
        probe_df, index_df, Signatures(85), within, broadcast=False
    ).explain()
    assert len(re.findall(r"- Exchange \S*task#", capsys.readouterr().out)) == 1 + 3
