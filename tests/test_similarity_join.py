"""Tests that the similarity join finds every match for any threshold and strategy. All names are synthetic."""

import random
from unittest.mock import patch

import pytest

from namesieve import settings
from namesieve.operators.signatures import LONGEST_SEGMENTED_KEY, Signatures
from namesieve.operators.similarity_join import (
    CachedListIndex,
    checkpoint_listed,
    similarity_join,
)
from tests.brute_force.values import key, score
from tests.helpers import (
    assert_same_rows,
    columns,
    rows,
    session_with,
    run_cases_concurrently,
)


def misspell_name(rng, name, edit_rate, edit_types):
    """Apply random insertions ("+") and/or deletions ("-") to a name, as selected by `edit_types`."""
    letters = list(name)
    for _ in range(round(len(name) * edit_rate)):
        if rng.choice(edit_types) == "+":
            letters.insert(rng.randint(0, len(letters)), rng.choice("AXYZЖ𠮟"))
        elif letters:
            del letters[rng.randrange(len(letters))]
    return "".join(letters)


def generate_name_variants(seed):
    """Generate names of varying lengths, plus variants that score above and below the tested thresholds."""
    rng = random.Random(seed)
    lengths = [
        *range(1, 36),
        63,
        64,
        120,
        LONGEST_SEGMENTED_KEY,
        LONGEST_SEGMENTED_KEY + 1,
    ]
    originals = [
        "".join(rng.choices(rng.sample("ABCDEFGHIKLMNOPRSTUÉЖ", 7), k=length))
        for length in lengths
    ]
    variants = [
        misspell_name(rng, name, edit_rate, edit_types)
        for name in originals
        for edit_rate in (0, 0.1, 0.26, 0.35, 0.45, 0.65)
        for edit_types in ("+", "-", "+-")
    ]
    return originals, [*variants, None, "", " \t"]


ORIGINALS, VARIANTS = generate_name_variants(seed=1)

# Join strategy -> (broadcast limit in bytes, subject names, listed names).
STRATEGIES = {
    "list_broadcast": (10**9, VARIANTS, ORIGINALS),
    "subjects_broadcast": (500_000, ORIGINALS, VARIANTS),
    "list_shuffled": (0, ORIGINALS, VARIANTS),
    "subjects_shuffled": (0, VARIANTS, ORIGINALS),
}
CASES = [
    *(
        ("list_broadcast", threshold)
        for threshold in (55, 70, 75, 80, 82.5, 85, 90, 96, 100)
    ),
    *(
        (strategy, threshold)
        for strategy in list(STRATEGIES)[1:]
        for threshold in (75, 85)
    ),
]


def make_listed_keys_df(spark, names):
    return columns(spark, listed_key=[key(name) for name in names if key(name)])


@pytest.fixture(scope="module")
def joined(request, spark):
    def run_join(strategy, threshold):
        max_bytes, subjects, listed = STRATEGIES[strategy]
        limits = {
            settings.MAX_BROADCAST_BYTES: max_bytes,
            settings.MAX_KEYS_PER_BUCKET: 8,
            settings.MAX_ROWS_PER_KEY: 4,
        }
        session = session_with(
            spark, {setting.name: value for setting, value in limits.items()}
        )
        matches_df = similarity_join(
            columns(session, name=subjects),
            "name",
            make_listed_keys_df(session, listed),
            threshold,
        )
        return rows(matches_df.select("name", "listed_key", "match_score"))

    return run_cases_concurrently(request, run_join)


@pytest.mark.parametrize(("strategy", "threshold"), CASES)
def test_join_matches_brute_force_results(joined, strategy, threshold):
    _, subjects, listed = STRATEGIES[strategy]
    scored_pairs = (
        (name, key(other), score(name, other, threshold))
        for name in set(subjects)
        for other in listed
    )
    assert_same_rows(
        joined[strategy, threshold].result(), [pair for pair in scored_pairs if pair[2]]
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_selects_join_strategy_from_input_sizes(spark, strategy):
    max_bytes, subjects, listed = STRATEGIES[strategy]
    session = session_with(spark, {settings.MAX_BROADCAST_BYTES.name: max_bytes})
    interrupt_patch = patch(
        "namesieve.operators.similarity_join.candidate_pairs",
        side_effect=InterruptedError,
    )
    with interrupt_patch as mock_candidate_pairs, pytest.raises(InterruptedError):
        similarity_join(
            columns(session, name=subjects),
            "name",
            make_listed_keys_df(session, listed),
        )
    _, indexed_df, _, _, broadcast = mock_candidate_pairs.call_args.args
    assert ("subject" in indexed_df.columns, broadcast) == (
        "subjects" in strategy,
        "broadcast" in strategy,
    )


def test_threshold_is_inclusive_regardless_of_edit_positions(spark):
    original = "ABCDEFGHIJKLMNOPQ"
    variants = [
        "XXXXXX" + original,
        original + "XXXXXX",
        "AXBCXDEFXGHIXJKLXMNOXPQ",
        "AXBCXDEFXGHIXJKLXMNOXPQX",
    ]
    matches_df = similarity_join(
        columns(spark, name=variants),
        "name",
        make_listed_keys_df(spark, [original]),
        85,
    )
    assert_same_rows(
        matches_df.select("name", "match_score"),
        [(name, 85.0) for name in variants[:3]],
    )


@pytest.mark.parametrize(
    ("threshold", "share"), [(70, 1.0), (75, 0.5), (80, 0.14), (85, 0.025)]
)
def test_candidate_count_is_bounded_with_no_duplicates_at_low_threshold(
    spark, sample, threshold, share
):
    customer_keys = {key(row.customer_name) for row in sample.world.customer_book} - {
        ""
    }
    listed_keys = {
        key(name) for record in sample.world.entities.values() for name in record.names
    } - {""}
    probe_df, indexed_df = (
        columns(spark, key=list(keys), length=list(map(len, keys)))
        for keys in (customer_keys, listed_keys)
    )
    signatures = Signatures(threshold)
    entries_df = signatures.entries(indexed_df).selectExpr(
        "key AS partner", "signature"
    )
    pair_counts_df = (
        signatures.probes(probe_df)
        .join(entries_df, "signature")
        .groupBy("key", "partner")
        .count()
    )
    total, max_per_pair = pair_counts_df.selectExpr("sum(count)", "max(count)").first()
    assert total <= share * len(customer_keys) * len(listed_keys) and (
        max_per_pair == 1 or threshold > 70
    )


def test_cached_list_index_is_built_once(spark):
    cached_list = CachedListIndex(
        **vars(
            checkpoint_listed(make_listed_keys_df(spark, ["Ole Brin", "Mira Zolkova"]))
        )
    )
    assert (
        similarity_join(columns(spark, name=["Ola Brin"]), "name", cached_list).count()
        == 1
    )
    with patch("namesieve.operators.candidates.checkpoint", side_effect=AssertionError):
        second_join_df = similarity_join(
            columns(spark, name=["Mira Zolkov"]), "name", cached_list
        )
    assert cached_list.index and rows(second_join_df.select("listed_key")) == [
        ("MIRA ZOLKOVA",)
    ]


def test_query_plan_uses_only_equi_joins(spark, capsys):
    similarity_join(
        columns(spark, name=VARIANTS), "name", make_listed_keys_df(spark, ORIGINALS), 70
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [bucket" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("threshold", [0, 100.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similarity_join(
            columns(spark, name=["A"]),
            "name",
            make_listed_keys_df(spark, ["A"]),
            threshold,
        )
