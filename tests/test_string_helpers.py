"""The two numpy helpers that run inside tasks. All strings are made up for the tests."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.functions.fingerprints import compute_batch_fingerprints
from namesieve.functions.subsequence import batch_lengths
from tests.brute_force.values import lcs_length

ALPHABET = "AAB ÉЖ𠮟\0"
TEXTS = st.text(ALPHABET, max_size=40)


def lengths(pairs):
    lefts, rights = (pa.array(side, pa.string()) for side in zip(*pairs))
    return batch_lengths(lefts, rights).to_pylist()


def compute_fingerprints(*texts):
    return pa.table(
        compute_batch_fingerprints(pa.array(texts), at_every_cut=True)
    ).to_pylist()


def hamming_distance(one, other):
    return ((one ^ other) % 2**64).bit_count()


def indel_distance(one, other):
    return len(one) + len(other) - 2 * lcs_length(one, other)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=60))
def test_common_length_equals_the_textbook_table(pairs):
    assert lengths(pairs) == [lcs_length(*pair) for pair in pairs]


def test_common_length_carries_across_machine_words():
    draw = random.Random(1)
    pairs = [
        (
            "".join(draw.choices(ALPHABET, k=size)),
            "".join(draw.choices(ALPHABET, k=draw.randrange(150))),
        )
        for size in (0, 1, 62, 63, 64, 125, 126, 127, 189)
        for _ in range(8)
    ]
    pairs += [
        ("A" * 189, "A" * 200),
        ("A" * 126 + "B", "BA"),
        ("A" + "B" * 130 + "C", "CA"),
    ]
    assert lengths(pairs * 300) == [lcs_length(*pair) for pair in pairs] * 300


def test_common_length_is_null_where_a_string_is():
    assert lengths([(None, "A"), ("A", None), ("", ""), ("AB", "B")]) == [
        None,
        None,
        0,
        1,
    ]


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_fingerprints_never_overstate_the_edits(one, other):
    ours, theirs = compute_fingerprints(one, other)
    assert sum(
        hamming_distance(ours[word], theirs[word]) for word in ("low", "high")
    ) <= indel_distance(one, other)
    half = len(other) // 2
    for cut in range(len(one) + 1):
        assert hamming_distance(
            ours["heads"][cut], theirs["heads"][half]
        ) <= indel_distance(one[:cut], other[:half])
        assert hamming_distance(
            ours["tails"][cut], theirs["tails"][half]
        ) <= indel_distance(one[cut:], other[half:])


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_fingerprints_do_not_depend_on_the_batch(texts):
    assert compute_fingerprints(*texts) == [
        compute_fingerprints(text)[0] for text in texts
    ]


def test_fingerprints_tell_up_to_four_repeats():
    ours, theirs = compute_fingerprints("BAAAA", "BC")
    assert (
        sum(hamming_distance(ours[word], theirs[word]) for word in ("low", "high")) == 5
    )
