"""Feature extraction for the two disjoint views used by the quality classifiers.

The *content* view has word-level features: hashed word frequencies, word lengths and repetition rates.
The *page* view has no word-level features. It uses the declared source, language and length, plus layout features:
line statistics, the fractions of markup, uppercase letters and digits, and the compression ratio.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    Ranges,
    TextBuffer,
    build_byte_lookup,
    is_run_start,
    mix64,
)

_WORD_BUCKETS = 64
_FIELD_BUCKETS = 32
_NUM_WORD_STATISTICS = 9
_NUM_PAGE_STATISTICS = 11
# Per-feature ridge penalties. A hash bucket needs far more evidence than a summary statistic to gain weight.
PENALTIES = {
    "content": np.repeat([0.3, 100.0], [_NUM_WORD_STATISTICS, _WORD_BUCKETS]),
    "page": np.repeat([0.3, 100.0], [_NUM_PAGE_STATISTICS, _FIELD_BUCKETS]),
}

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_IS_WHITESPACE = build_byte_lookup(string.whitespace.encode())
_IS_LETTER = build_byte_lookup(
    string.ascii_letters.encode() + bytes(range(0x80, 0x100))
)
_IS_SENTENCE_END = build_byte_lookup(b'.!?"')
_IS_MARKUP = build_byte_lookup(
    bytes(
        byte
        for byte in string.punctuation.encode()
        if chr(byte) not in _PROSE_PUNCTUATION
    )
)
# Category of each byte value: 1 = whitespace, 2 = markup, 3 = uppercase, 4 = digit, 0 = other.
_BYTE_CATEGORIES = np.select(
    [
        _IS_WHITESPACE,
        _IS_MARKUP,
        build_byte_lookup(string.ascii_uppercase.encode()),
        build_byte_lookup(string.digits.encode()),
    ],
    [1, 2, 3, 4],
).astype(np.uint8)
_OWNER_SHIFT = np.uint64(40)


def page_fields(docs: DataFrame) -> Column:
    """Build the ``page`` struct column from document metadata. Missing columns are treated as null."""
    source, lang, n_chars = (
        F.col(name) if name in docs.columns else F.lit(None)
        for name in ("source", "lang", "n_chars")
    )
    return F.struct(
        F.pmod(F.xxhash64(F.lit("source"), source), F.lit(_FIELD_BUCKETS)).alias(
            "source"
        ),
        F.pmod(F.xxhash64(F.lit("lang"), lang), F.lit(_FIELD_BUCKETS)).alias("lang"),
        F.greatest(
            F.coalesce(n_chars.try_cast("bigint"), F.octet_length("text")), F.lit(0)
        ).alias("n_chars"),
    ).alias("page")


def extract_view_features(
    texts: TextBuffer, pages: pa.StructArray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a float16 feature matrix per view and a mask of the texts that contain words."""
    words = texts.runs(~_IS_WHITESPACE.take(texts.data))
    features = {
        "content": _extract_content_features(texts.ascii_lower(), words),
        "page": _extract_page_features(texts, pages),
    }
    return {
        view: matrix.astype(np.float16) for view, matrix in features.items()
    }, texts.total(words.owners) > 0


def _extract_content_features(texts: TextBuffer, words: Ranges) -> np.ndarray:
    text_idx = words.owners
    hashes = texts.hashes(words.starts, words.lengths)
    word_counts = np.maximum(texts.total(text_idx), 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return texts.total(text_idx, values) / word_counts

    has_previous_word = ~is_run_start(text_idx)
    is_trigram_end = has_previous_word & np.roll(has_previous_word, 1)
    trigram_hashes = mix64(
        hashes + np.roll(hashes, 1) * np.uint64(3) + np.roll(hashes, 2) * np.uint64(9)
    )
    statistics = [
        np.log(word_counts),
        np.log1p(mean(words.lengths)),
        mean(words.lengths == 1),
        mean((words.lengths == 2) | (words.lengths == 3)),
        mean(_IS_LETTER[texts.data[words.starts]]),
        mean(_IS_LETTER[texts.data[words.ends - 1]]),
        mean(has_previous_word & (hashes == np.roll(hashes, 1))),
        _count_duplicate_hashes(texts, text_idx, hashes) / word_counts,
        _count_duplicate_hashes(
            texts, text_idx[is_trigram_end], trigram_hashes[is_trigram_end]
        )
        / word_counts,
    ]
    flat_idx = text_idx * _WORD_BUCKETS + (hashes % np.uint64(_WORD_BUCKETS)).astype(
        np.int64
    )
    bucket_counts = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return np.column_stack((*statistics, np.sqrt(bucket_counts / word_counts[:, None])))


def _count_duplicate_hashes(
    texts: TextBuffer, text_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(
        (text_idx.astype(np.uint64) << _OWNER_SHIFT)
        | (hashes >> (np.uint64(64) - _OWNER_SHIFT))
    )
    return texts.total(text_idx, ~is_run_start(keys))


def _extract_page_features(texts: TextBuffer, pages: pa.StructArray) -> np.ndarray:
    source, lang, n_chars = (field.to_numpy() for field in pages.flatten())
    n_bytes = np.maximum(texts.lengths, 1)
    categories = _BYTE_CATEGORIES.take(texts.data)
    lines = texts.runs((texts.data != ord("\n")) & (texts.data != ord("\r")))
    line_counts = np.maximum(texts.total(lines.owners), 1)
    codec = pa.Codec("lz4_raw")
    category_fractions = [
        np.diff(np.searchsorted(np.flatnonzero(categories == category), texts.offsets))
        / n_bytes
        for category in range(1, 5)
    ]
    compression_ratio = np.minimum(
        np.array([codec.compress(text).size for text in texts]) / n_bytes, 1
    )
    statistics = [
        np.log1p(n_chars),
        np.log(line_counts),
        np.log(n_bytes / line_counts),
        texts.total(lines.owners, _IS_SENTENCE_END[texts.data[lines.ends - 1]])
        / line_counts,
        texts.total(lines.owners, ~_IS_LETTER[texts.data[lines.starts]]) / line_counts,
        *category_fractions,
        compression_ratio,
        np.log(compression_ratio),
    ]
    one_hot = np.eye(_FIELD_BUCKETS)
    return np.column_stack((*statistics, one_hot[source] + one_hot[lang]))
