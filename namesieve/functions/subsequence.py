"""Longest common subsequence (LCS) lengths for one Arrow batch of string pairs.

Uses the bit-vector recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001): the state has
one bit per character of the left string, is updated once per character of the right string, and
ends with one zero bit per character of the subsequence.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The 64th bit of each machine word is reserved for the carry into the next word.
_WORD_BITS = 63
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)
_WORDS_PER_BATCH = 4096
# Below this many pairs per word, Python integers are faster than NumPy.
_MIN_VECTORIZED_PAIRS = 32

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the LCS length of each pair in code points, or null where either string is null."""
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    left_strings, right_strings = (
        side.fill_null("").to_numpy(zero_copy_only=False) for side in (left, right)
    )
    word_counts = _string_lengths(left_strings) // _WORD_BITS + 1
    sorted_idx = np.argsort(-_string_lengths(right_strings))

    lengths = np.zeros(len(left_strings), np.int32)
    for num_words in np.unique(word_counts):
        group_idx = sorted_idx[word_counts[sorted_idx] == num_words]
        for pair_idx in np.array_split(
            group_idx, len(group_idx) * num_words // _WORDS_PER_BATCH + 1
        ):
            if len(pair_idx) < _MIN_VECTORIZED_PAIRS * num_words:
                lengths[pair_idx] = list(
                    map(
                        _lcs_length_bigint,
                        left_strings[pair_idx],
                        right_strings[pair_idx],
                    )
                )
            else:
                lengths[pair_idx] = _lcs_lengths_vectorized(
                    left_strings[pair_idx], right_strings[pair_idx], num_words
                )
    return pa.array(lengths, mask=null_mask)


def _string_lengths(strings: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _lcs_length_bigint(left: str, right: str) -> int:
    masks: dict[str, int] = {}
    for position, character in enumerate(left):
        masks[character] = masks.get(character, 0) | 1 << position
    state = all_ones = (1 << len(left)) - 1
    for character in right:
        matched = state & masks.get(character, 0)
        state = ((state + matched) | (state - matched)) & all_ones
    return len(left) - state.bit_count()


def _lcs_lengths_vectorized(
    left_strings: np.ndarray, right_strings: np.ndarray, num_words: int
) -> np.ndarray:
    """Compute the LCS lengths of all pairs at once.

    Pairs must be sorted by descending right string length, so that the active pairs always form a prefix.
    """
    left_lengths = _string_lengths(left_strings)
    right_lengths = _string_lengths(right_strings)
    encoded = pc.dictionary_encode(
        np.frombuffer(
            "".join([*left_strings, *right_strings]).encode("utf-32-le"), "<u4"
        )
    )
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [left_lengths.sum()])
    right_offsets = np.cumsum(right_lengths) - right_lengths

    # masks[word, mask_offsets[pair] + code] marks the positions of that character in the pair's left string.
    mask_offsets = np.arange(len(left_strings)) * len(encoded.dictionary)
    masks = np.zeros(
        (num_words, len(left_strings) * len(encoded.dictionary)), np.uint64
    )
    positions = np.arange(len(left_codes)) - np.repeat(
        np.cumsum(left_lengths) - left_lengths, left_lengths
    )
    word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
    np.add.at(
        masks,
        (word_idx, np.repeat(mask_offsets, left_lengths) + left_codes),
        (1 << bit_idx).astype(np.uint64),
    )

    states = np.full((num_words, len(left_strings)), _WORD_MASK)
    for step in range(right_lengths[0]):
        active = slice(np.count_nonzero(right_lengths > step))
        mask_idx = mask_offsets[active] + right_codes[right_offsets[active] + step]
        carry = 0
        for state, word_masks in zip(states[:, active], masks):
            matched = state & word_masks[mask_idx]
            total = state + matched + carry
            state[:] = (total | (state - matched)) & _WORD_MASK
            carry = total >> _WORD_BITS
    return np.bitwise_count(states ^ _WORD_MASK).sum(axis=0)
