"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Only distinct fingerprints are compared, so exact duplicates add no matching cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.arrays import TextBuffer
from namesieve.llm.documents import (
    DOCUMENT_KEY,
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    document_key,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.llm.hamming import BITS, find_spanning_edges
from namesieve.llm.tasks import Columns, map_texts
from namesieve.operators.graphs import find_connected_components
from namesieve.operators.joins import sized_join
from namesieve.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds ``fingerprint``, ``component_id`` (the group's minimum ``doc_id``), ``component_size`` (its row count)
    and ``is_first`` (whether the document is the first in its group).

    Null and blank texts have fingerprint zero and are matched normally. Null ids sort last, and a group with
    only null ids has a null ``component_id``. Rows with the same id and text get the same result.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: TextBuffer, _: pa.RecordBatch) -> Columns:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    keyed_docs = docs.select(
        "text",
        F.struct(*document_key(), "doc_id").alias("document"),
        pack_passthrough_columns(keep),
    )
    fingerprinted = checkpoint(
        map_texts(
            keyed_docs,
            compute_fingerprints,
            "fingerprint bigint",
            ["document", PASSTHROUGH_COLUMN],
        )
    )
    fingerprint_stats = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("rows")
        )
    )
    grouped = sized_join(
        fingerprinted,
        _find_non_singleton_groups(fingerprint_stats, max_distance),
        "fingerprint",
        "left",
    )
    first_doc = F.coalesce("first", "document")
    result_columns = {
        "component_id": first_doc["doc_id"],
        "component_size": F.coalesce("rows", F.lit(1)),
        "is_first": first_doc == F.col("document"),
    }
    return unpack_passthrough_columns(
        grouped.withColumns(result_columns), ["fingerprint", *result_columns]
    )


def _find_non_singleton_groups(
    fingerprint_stats: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row group, with the group's ``first`` document and size (``rows``)."""
    components = find_connected_components(
        find_spanning_edges(fingerprint_stats.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    members = checkpoint(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter("root IS NOT NULL OR rows > 1")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    return sized_join(members.select("fingerprint", "root"), groups, "root").drop(
        "root"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest ``doc_id``, preserving all columns."""
    keyed_docs = docs.select("doc_id", "text", *document_key())
    representatives = group_near_duplicates(
        keyed_docs, shingle_words, max_distance, DOCUMENT_KEY
    ).filter("is_first")
    dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        F.xxhash64(F.col(PASSTHROUGH_COLUMN).cast("string"))
    )
    ranked = docs.select(
        *document_key(), pack_passthrough_columns(docs.columns)
    ).withColumn("n", F.row_number().over(dedup_window))
    return unpack_passthrough_columns(
        ranked.filter("n = 1").join(
            representatives.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_semi"
        )
    )
