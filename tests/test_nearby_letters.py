"""Check that the nearby-letter filter has no false negatives and few false positives. All names are synthetic."""

import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from namesieve.functions.nearby_letters import find_candidate_pairs
from namesieve.functions.subsequence import batch_lengths


@pytest.mark.parametrize("threshold", [30, 70, 75, 81])
@pytest.mark.parametrize(
    ("letters", "lengths", "is_exact"),
    [
        ("AB", [1, 2, 5, 6], True),
        ("AABC D", [9, 12, 31, 32, 33], True),
        ("ABaЖ𠮟", [40, 63, 64, 65, 90], False),
    ],
)
def test_candidate_pairs_include_every_match_exactly_once(
    threshold, letters, lengths, is_exact
):
    rng = random.Random(threshold)
    left, right = (
        ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(n)]
        for n in (40, 500)
    )
    lcs_lengths = (
        batch_lengths(*map(pa.array, zip(*product(left, right))))
        .to_numpy()
        .reshape(40, 500)
    )
    pairs = product(range(40), range(500))
    matches = {
        (a, b)
        for a, b in pairs
        if 200 * lcs_lengths[a, b] >= threshold * (len(left[a]) + len(right[b]))
    }
    batches = find_candidate_pairs(
        pa.array(left), pa.array(right), threshold / 200 - 1e-9, bucket_keys=100
    )
    candidates = [pair for batch in batches for pair in zip(*batch)]
    assert len(candidates) == len(set(candidates)) and matches <= set(candidates)
    assert len(candidates) == len(matches) or not is_exact


def test_peak_memory_is_bounded_for_many_long_keys():
    rng = random.Random(1)
    keys = pa.array(
        ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=240)) for _ in range(4000)]
    )
    tracemalloc.start()
    try:
        next(find_candidate_pairs(keys, keys, 0.35, bucket_keys=4096))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 1024**2
