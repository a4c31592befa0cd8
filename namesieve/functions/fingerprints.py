"""Bitwise fingerprints that summarize the character frequencies of a string.

Characters are hashed into 32 classes, each with a small counter that flips exactly one bit per increment.
The Hamming distance between two fingerprints is therefore a lower bound on the insertion/deletion
edit distance between their strings, and Spark's ``bit_count`` computes it in a few nanoseconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_NUM_CHAR_CLASSES = 32

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_fingerprints(
    df: DataFrame, text_col: str, at_every_cut: bool = False
) -> DataFrame:
    """Add ``low`` and ``high``, the two halves of the 128-bit fingerprint of a non-null string column.

    If ``at_every_cut`` is set, also add the arrays ``heads`` and ``tails``. At index p, they hold the
    64-bit fingerprints of the prefix of length p and of the remaining suffix, respectively.
    """
    new_fields = [
        StructField(name, LongType(), nullable=False) for name in ("low", "high")
    ]
    if at_every_cut:
        new_fields += [
            StructField(name, ArrayType(LongType(), False), nullable=False)
            for name in ("heads", "tails")
        ]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute_batch_fingerprints(batch[text_col], at_every_cut)
            yield pa.record_batch(
                [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
            )

    return df.mapInArrow(add_columns, StructType([*df.schema, *new_fields]))


def compute_batch_fingerprints(
    texts: pa.Array, at_every_cut: bool
) -> dict[str, pa.Array]:
    """Compute the columns added by ``with_fingerprints`` for one Arrow batch."""
    # Pad each string with one zero-bit position to represent the split point at its end.
    padded_lengths = pc.utf8_length(texts).to_numpy() + 1
    offsets = np.concatenate([[0], np.cumsum(padded_lengths)])
    end_positions = offsets[1:] - 1
    utf32_bytes = " ".join([*texts.to_numpy(zero_copy_only=False), ""]).encode(
        "utf-32-le"
    )
    class_bits = np.int64(1) << (np.frombuffer(utf32_bytes, "<u4") % _NUM_CHAR_CLASSES)
    class_bits[end_positions] = 0

    low, high = _compute_prefix_counters(np.roll(class_bits, 1), padded_lengths)
    columns = {
        "low": pa.array(low[end_positions]),
        "high": pa.array(high[end_positions]),
    }
    if at_every_cut:
        reverse_fingerprints = np.bitwise_xor(
            *_compute_prefix_counters(class_bits[::-1], padded_lengths[::-1])
        )
        columns["heads"] = pa.ListArray.from_arrays(offsets, low ^ high)
        columns["tails"] = pa.ListArray.from_arrays(offsets, reverse_fingerprints[::-1])
    return columns


def _compute_prefix_counters(
    class_bits: np.ndarray, padded_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high words for every prefix. Each string must start with its padding position.

    Successive occurrences of a class flip its four counter bits in turn: two in the low word, two in the high word.
    """
    start_offsets = np.repeat(
        np.cumsum(padded_lengths) - padded_lengths, padded_lengths
    )

    def compute_prefix_xor(flips: np.ndarray) -> np.ndarray:
        cumulative_xor = np.bitwise_xor.accumulate(flips)
        return cumulative_xor ^ cumulative_xor[start_offsets]

    flips = np.where(
        compute_prefix_xor(class_bits) & class_bits,
        class_bits,
        class_bits << _NUM_CHAR_CLASSES,
    )
    low_flips = compute_prefix_xor(flips) & flips
    return compute_prefix_xor(low_flips), compute_prefix_xor(flips ^ low_flips)
