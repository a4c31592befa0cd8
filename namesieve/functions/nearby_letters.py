"""Bit-parallel candidate filtering over the cross product of two batches of keys, 64 pairs per machine word.

If two keys meet the threshold, each has a bounded number of unmatched characters, so matched characters are at
similar positions in both. Counting the characters of one key that occur within that window in the other therefore
gives an upper bound on the longest common subsequence (LCS) length. Characters are compared by class only,
which can only raise the bound.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_NUM_CHAR_CLASSES = 32
_KEYS_PER_BATCH = 32_768
# The number of probes is quadratic in key length, so long keys are processed in smaller batches.
_POSITION_PAIRS_PER_BATCH = 2**24
# Arrays of this many machine words fit in the CPU cache.
_WORDS_PER_BATCH = 4096

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_candidate_pairs(
    left_keys: pa.Array, right_keys: pa.Array, min_lcs_ratio: float, bucket_keys: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for pairs whose LCS may reach ``min_lcs_ratio`` of their combined length."""
    buckets = list(_batch_by_length(right_keys, bucket_keys))
    for left_rows, left_classes in _batch_by_length(left_keys, _KEYS_PER_BATCH):
        probes, probe_ids = _build_position_probes(left_classes)
        for right_rows, right_classes in buckets:
            min_lcs = math.ceil(
                min_lcs_ratio * (len(left_classes) + len(right_classes))
            )
            if min_lcs > min(len(left_classes), len(right_classes)):
                continue
            bitsets = _compute_match_bitsets(
                probes, len(left_classes), right_classes, min_lcs
            )
            step = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
            chunks = (
                bitsets.take(probe_ids[:, i : i + step], axis=0)
                for i in range(0, len(left_rows), step)
            )
            candidates = np.concatenate(
                [_bits_with_min_count(list(chunk), min_lcs) for chunk in chunks]
            )
            for left_idx, right_idx in _filter_by_lcs(
                candidates, left_classes, right_classes, min_lcs
            ):
                yield left_rows[left_idx], right_rows[right_idx]


def _batch_by_length(
    keys: pa.Array, max_batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length keys as row indices and a character class matrix indexed by [position, key]."""
    lengths = pc.utf8_length(keys).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = min(
            max_batch_size, _POSITION_PAIRS_PER_BATCH // int(length) ** 2 + 1
        )
        for rows in np.array_split(
            same_length_rows, math.ceil(len(same_length_rows) / batch_size)
        ):
            chars = np.frombuffer(
                "".join(keys.take(rows).to_numpy(zero_copy_only=False)).encode(
                    "utf-32-le"
                ),
                "<u4",
            )
            yield rows, (chars % _NUM_CHAR_CLASSES).astype(np.uint8).reshape(
                -1, length
            ).T.copy()


def _build_position_probes(
    key_classes: np.ndarray,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the distinct (previous position of class, class, position) probes and each character's probe index."""
    length = len(key_classes)
    key_idx = np.arange(key_classes.shape[1])
    shape = (length + 1, _NUM_CHAR_CLASSES, length)
    prev_positions = np.full((_NUM_CHAR_CLASSES, len(key_idx)), length)
    probe_codes = np.empty(key_classes.shape, np.int64)
    for position, classes in enumerate(key_classes):
        probe_codes[position] = (
            prev_positions[classes, key_idx] * _NUM_CHAR_CLASSES + classes
        ) * length + position
        prev_positions[classes, key_idx] = position
    encoded = pc.dictionary_encode(probe_codes.ravel())
    return np.unravel_index(
        encoded.dictionary.to_numpy(), shape
    ), encoded.indices.to_numpy().reshape(key_classes.shape)


def _compute_match_bitsets(
    probes: tuple[np.ndarray, ...], left_length: int, right: np.ndarray, min_lcs: int
) -> np.ndarray:
    """Return, for each probe, a bitset of the right keys that contain its class within the match window.

    A key is excluded if its only occurrence of the class up to the end of the window was already counted.
    """
    prev_positions, classes, positions = probes
    padded = np.pad(
        right, ((1, 0), (0, -right.shape[1] % 64)), constant_values=_NUM_CHAR_CLASSES
    )
    is_class = padded[:, None] == np.arange(_NUM_CHAR_CLASSES, dtype=np.uint8)[:, None]
    masks = (
        np.packbits(is_class.ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(len(padded), _NUM_CHAR_CLASSES, -1)
    )
    seen_twice = np.bitwise_or.accumulate(
        masks[1:] & np.bitwise_or.accumulate(masks[:-1])
    )
    max_lag = left_length - min_lcs
    max_lead = len(right) - min_lcs
    in_window = np.zeros((left_length + 1, *masks.shape[1:]), np.uint64)
    for shift in range(-max_lag, max_lead + 1):
        start = max(-shift, 0)
        stop = min(left_length, len(right) - shift)
        in_window[start:stop] |= masks[start + shift + 1 : stop + shift + 1]
    is_new = (
        seen_twice[np.minimum(positions + max_lead, len(right) - 1), classes]
        | ~in_window[prev_positions, classes]
    )
    return in_window[positions, classes] & is_new


def _bits_with_min_count(bitsets: list[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits set in at least ``min_count`` of the ``bitsets``, using in-place bit-sliced addition."""
    meets_min = ~np.uint64(0)
    while bitsets:
        sum_bits, carries = bitsets.pop(), []
        while bitsets:
            addend = bitsets.pop()
            carry = sum_bits & addend
            sum_bits ^= addend
            if bitsets:
                carry |= np.bitwise_and(sum_bits, bitsets[-1], addend)
                sum_bits ^= bitsets.pop()
            carries.append(carry)
        meets_min = meets_min & sum_bits if min_count & 1 else meets_min | sum_bits
        bitsets, min_count = carries, min_count >> 1
    return meets_min


def _filter_by_lcs(
    candidates: np.ndarray, left: np.ndarray, right: np.ndarray, min_lcs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs whose LCS length over character classes is at least ``min_lcs``.

    If the right keys are too long for a 64-bit mask, all candidates are yielded unfiltered.
    """
    dtype = np.uint32 if len(right) <= 32 else np.uint64
    offsets = np.arange(right.shape[1]) * _NUM_CHAR_CLASSES
    masks = np.zeros(right.shape[1] * _NUM_CHAR_CLASSES, dtype)
    for position, classes in enumerate(right[:64]):
        masks[offsets + classes] |= dtype(1 << position)
    nonzero_idx = np.flatnonzero(candidates != 0)
    for start in range(0, len(nonzero_idx), _WORDS_PER_BATCH):
        word_idx = nonzero_idx[start : start + _WORDS_PER_BATCH]
        bit_idx = np.flatnonzero(
            np.unpackbits(
                candidates.take(word_idx).view(np.uint8), bitorder="little"
            ).view(bool)
        )
        left_idx, right_idx = np.divmod(
            word_idx[bit_idx >> 6] * 64 + (bit_idx & 63), candidates.shape[1] * 64
        )
        if len(right) <= 64:
            state = np.full(len(left_idx), ~dtype(0))
            pair_offsets = right_idx * _NUM_CHAR_CLASSES
            for classes in left:
                matched = state & masks.take(pair_offsets + classes.take(left_idx))
                state = (state + matched) | (state ^ matched)
            meets_min = np.bitwise_count(~state) >= min_lcs
            left_idx = left_idx[meets_min]
            right_idx = right_idx[meets_min]
        if len(left_idx):
            yield left_idx, right_idx
