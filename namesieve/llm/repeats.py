"""Exact substring deduplication using a suffix array built with prefix-free parsing.

Identical windows contain the same first trigger, so the suffix array can be partitioned by trigger, and a
trigger that occurs only once needs no sorting. Each step scans the texts once:

1. Set aside exact duplicates of earlier texts, since all of their windows are duplicates.
2. Shuffle each phrase's trigger hash to find the phrases whose trigger recurs outside those exact duplicates.
3. Shuffle only those phrases' bytes to the task that sorts the trigger's suffixes and finds duplicate windows.
4. Join the duplicate windows back to their documents and remove them.

A skewed trigger is salted across several tasks. Each task reports its first occurrence of every window, and
the earliest of those is retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    Ranges,
    TextBuffer,
    flatten_list_array,
    counts_to_offsets,
    is_run_start,
    mix64,
)
from namesieve.llm.documents import (
    DOCUMENT_KEY,
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    document_key,
    align_column_order,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.llm.prefix_free import PrefixFreeParser
from namesieve.llm.tasks import Columns, map_groups, map_texts, scan_texts
from namesieve.operators.joins import sized_join
from namesieve.scratch import checkpoint

_KEY_SCHEMA = "id bigint, variant bigint"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>, kept binary"
_MAX_UTF8_CHAR_BYTES = 4


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    phrases_per_trigger: int = 1024,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never cross documents,
    and are always matched against the original input. Adds ``n_bytes``, ``n_removed``, the merged
    ``removed_spans`` and the ``kept`` bytes. ``whole_characters`` expands the spans so that ``kept`` stays valid
    UTF-8. Triggers with more than ``phrases_per_trigger`` occurrences are salted, which does not affect results.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    parser = PrefixFreeParser(length)
    texts = docs.select(*document_key(), "text")
    exact_duplicates = _find_exact_duplicates(texts, length)
    shared_phrases = _find_shared_phrases(texts, parser, phrases_per_trigger)
    marks = _find_duplicate_windows(
        texts, shared_phrases, exact_duplicates, parser
    ).unionByName(exact_duplicates)
    marks_by_doc = marks.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end", "spared")).alias("marks")
    )
    marked_docs = docs.select(
        *document_key(), "text", pack_passthrough_columns(keep)
    ).join(marks_by_doc, DOCUMENT_KEY, "left")
    deduplicated = map_texts(
        marked_docs,
        partial(_cut, parser, whole_characters),
        _RESULT_SCHEMA,
        [PASSTHROUGH_COLUMN],
        ["marks"],
    )
    return unpack_passthrough_columns(deduplicated, deduplicated.columns[1:])


def deduplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that become blank as a result."""
    other_columns = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id",
        "text",
        F.isnull("text").alias("had_no_text"),
        pack_passthrough_columns(other_columns),
    )
    deduplicated = remove_duplicate_spans(
        packed, length, whole_characters=True, keep=["had_no_text", PASSTHROUGH_COLUMN]
    )
    decoded = deduplicated.withColumn(
        "text", F.when(~F.col("had_no_text"), F.col("kept").cast("string"))
    )
    became_blank = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return align_column_order(
        unpack_passthrough_columns(decoded.filter(~became_blank), ["text"]), docs
    )


def _checkpoint_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the much larger upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _find_exact_duplicates(texts: DataFrame, length: int) -> DataFrame:
    """Return a ``start``/``end`` range covering all windows of each document that duplicates an earlier one."""
    n_windows = F.octet_length("text") - length + 1
    digest = F.unhex(F.sha2("text", 256))
    hashed = checkpoint(
        texts.filter(n_windows > 0).select(
            *DOCUMENT_KEY, n_windows.alias("end"), digest.alias("digest")
        )
    )
    originals = hashed.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicates = sized_join(
        hashed, originals.filter("original < last"), "digest"
    ).filter("id > original")
    return checkpoint(
        duplicates.selectExpr(
            *DOCUMENT_KEY, "0 AS start", "end", "false AS spared"
        ).distinct()
    )


def _find_shared_phrases(
    texts: DataFrame, parser: PrefixFreeParser, phrases_per_trigger: int
) -> DataFrame:
    """Return, per document, the ``starts`` of phrases with a recurring trigger and some skewed (``crowded``) triggers."""
    # Sort so that a retried task builds the same shards and emits the same rows.
    sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY)
    triggers = scan_texts(
        sorted_texts,
        partial(_count_triggers, parser),
        f"trigger bigint, weight int, {_KEY_SCHEMA}, start int",
    )
    by_trigger = Window.partitionBy("trigger")
    in_multiple_texts = F.min("variant").over(by_trigger) != F.max("variant").over(
        by_trigger
    )
    trigger_stats = triggers.select(
        "*",
        (
            in_multiple_texts
            | (F.max("weight").over(by_trigger) > 1)
            | (F.col("weight") == 0)
        ).alias("is_shared"),
        F.ceil(F.sum("weight").over(by_trigger) / phrases_per_trigger).alias("pieces"),
    )
    skewed_triggers = F.collect_set(
        F.when(F.col("pieces") > 1, F.struct("trigger", "pieces"))
    ).alias("crowded")
    starts = F.collect_set("start").alias("starts")
    return _checkpoint_and_free_shuffle(
        trigger_stats.filter("is_shared")
        .groupBy(DOCUMENT_KEY)
        .agg(starts, skewed_triggers)
    )


def _count_triggers(
    parser: PrefixFreeParser, texts: TextBuffer, rows: pa.RecordBatch
) -> Columns:
    """Put each trigger's shard count on its first phrase. The rest are known to be shared and get arbitrary shuffle keys."""
    phrases, _ = parser.parse(texts)
    _, first_indices, counts = np.unique(
        phrases.trigger_hashes, return_index=True, return_counts=True
    )
    weights = np.zeros(len(phrases.trigger_hashes), np.int32)
    weights[first_indices] = counts
    locations = _to_document_offsets(texts, rows, phrases.windows)
    scatter_keys = mix64(
        locations["variant"].to_numpy() + np.arange(len(weights))
    ).view(np.int64)
    return {
        **locations,
        "trigger": np.where(weights, phrases.trigger_hashes, scatter_keys),
        "weight": weights,
    }


def _to_document_offsets(
    texts: TextBuffer, rows: pa.RecordBatch, ranges: Ranges
) -> Columns:
    keys = {name: rows[name].take(ranges.owners) for name in DOCUMENT_KEY}
    return {**keys, "start": ranges.starts - texts.offsets[ranges.owners]}


def _find_duplicate_windows(
    texts: DataFrame,
    shared_phrases: DataFrame,
    exact_duplicates: DataFrame,
    parser: PrefixFreeParser,
) -> DataFrame:
    """Return the offset ranges where duplicate windows start, plus the first occurrences to retain (``spared``)."""
    candidate_docs = texts.join(
        shared_phrases.drop("crowded").join(
            exact_duplicates, DOCUMENT_KEY, "left_anti"
        ),
        DOCUMENT_KEY,
    )
    phrases = scan_texts(
        candidate_docs,
        partial(_extract_phrase_contexts, parser),
        f"trigger bigint, {_KEY_SCHEMA}, start int, lead int, context binary",
    )
    skewed_triggers = shared_phrases.select(F.inline("crowded")).distinct()
    matches = _checkpoint_and_free_shuffle(
        map_groups(
            sized_join(phrases, skewed_triggers, "trigger", "left"),
            F.xxhash64("trigger", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "pieces")),
            partial(_find_duplicates_in_phrases, parser),
            f"{_KEY_SCHEMA}, start int, end int, window binary",
        )
    )
    first_occurrences = (
        matches.dropna(subset="window")
        .groupBy("window")
        .agg(F.min(F.struct(matches.columns[:-1])).alias("first"))
    )
    marks = matches.filter("window IS NULL").selectExpr(
        "* EXCEPT (window)", "false AS spared"
    )
    return marks.union(first_occurrences.selectExpr("first.*", "true"))


def _extract_phrase_contexts(
    parser: PrefixFreeParser, texts: TextBuffer, rows: pa.RecordBatch
) -> Columns:
    phrases, _ = parser.parse(texts)
    row_indices, starts = flatten_list_array(rows["starts"])
    is_first_row = is_run_start(*(rows[name].to_numpy() for name in DOCUMENT_KEY))
    shared_starts = (texts.offsets[row_indices] + starts.to_numpy())[
        is_first_row[row_indices]
    ]
    phrases = phrases[np.searchsorted(phrases.windows.starts, shared_starts)]
    return {
        **_to_document_offsets(texts, rows, phrases.windows),
        "trigger": phrases.trigger_hashes,
        "lead": phrases.trigger_starts - phrases.windows.starts,
        "context": parser.contexts(texts, phrases).to_arrow(),
    }


def _find_duplicates_in_phrases(
    parser: PrefixFreeParser, phrases: pa.RecordBatch
) -> Columns:
    """Return the start ranges of duplicate windows and, for skewed triggers, each first occurrence with its ``window`` bytes."""
    ids, variants, starts, leads = (
        phrases[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "lead")
    )
    corpus_order = np.lexsort((starts, variants, ids))
    corpus_ranks = np.empty(len(ids), np.int64)
    corpus_ranks[corpus_order] = np.cumsum(
        is_run_start(ids[corpus_order], variants[corpus_order], starts[corpus_order])
    )

    # Sort only the earliest phrase per context, skipping non-skewed triggers that have a single distinct context.
    is_earliest = _is_group_min(
        corpus_ranks, phrases["context"].dictionary_encode().indices.to_numpy()
    )
    is_skewed = phrases["pieces"].is_valid().to_numpy(zero_copy_only=False)
    triggers = phrases["trigger"].dictionary_encode().indices.to_numpy()
    (indices_to_sort,) = np.nonzero(
        is_earliest & (is_skewed | (np.bincount(triggers, is_earliest)[triggers] > 1))
    )
    suffix_order = parser.sort_suffixes(
        TextBuffer.of(phrases["context"].take(indices_to_sort)), leads[indices_to_sort]
    )
    phrase_indices = indices_to_sort[suffix_order.contexts]
    is_first = _is_group_min(corpus_ranks[phrase_indices], suffix_order.window_ranks)

    contexts = TextBuffer.of(phrases["context"])
    windows = Ranges(
        np.arange(len(ids)),
        contexts.offsets[:-1],
        contexts.offsets[1:] - parser.length + 1,
    )
    suffix_starts = contexts.offsets[phrase_indices] + suffix_order.offsets
    is_duplicate = windows[~is_earliest | is_skewed].mask(len(contexts.data))
    is_duplicate[suffix_starts[~is_first]] = True
    duplicates = contexts.runs(is_duplicate)
    first_occurrences = Ranges(phrase_indices, suffix_starts, suffix_starts + 1)[
        is_first & is_skewed[phrase_indices]
    ]

    phrase_indices = np.concatenate((duplicates.owners, first_occurrences.owners))
    offset_shifts = starts[phrase_indices] - contexts.offsets[phrase_indices]
    window_bytes = contexts.padded(
        first_occurrences.starts,
        np.full(len(first_occurrences.starts), parser.length),
        parser.length,
    )
    window_array = TextBuffer(
        window_bytes.ravel(), np.arange(len(window_bytes) + 1) * parser.length
    ).to_arrow()
    return {
        "id": ids[phrase_indices],
        "variant": variants[phrase_indices],
        "start": offset_shifts
        + np.concatenate((duplicates.starts, first_occurrences.starts)),
        "end": offset_shifts
        + np.concatenate((duplicates.ends, first_occurrences.ends)),
        "window": pa.concat_arrays(
            [pa.nulls(len(duplicates.owners), window_array.type), window_array]
        ),
    }


def _is_group_min(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, groups, values)
    return values == group_mins[groups]


def _cut(
    parser: PrefixFreeParser,
    whole_characters: bool,
    texts: TextBuffer,
    rows: pa.RecordBatch,
) -> Columns:
    row_indices, marks = flatten_list_array(rows["marks"])
    starts, ends, is_retained = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten()
    )
    marked_ranges = Ranges(
        row_indices,
        texts.offsets[row_indices] + starts,
        texts.offsets[row_indices] + ends,
    )
    is_duplicate = marked_ranges.mask(len(texts.data)) | parser.parse(texts)[1].mask(
        len(texts.data)
    )
    is_duplicate[marked_ranges.starts[is_retained]] = False
    duplicates = texts.runs(is_duplicate)
    byte_ranges = Ranges(
        duplicates.owners, duplicates.starts, duplicates.ends + parser.length - 1
    )
    spans = (
        _expand_to_char_boundaries(texts, byte_ranges)
        if whole_characters
        else byte_ranges
    ).merged()
    n_removed = texts.total(spans.owners, spans.lengths).astype(np.int64)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed_spans": spans.per_text(texts.offsets),
        "kept": TextBuffer(
            texts.data[~spans.mask(len(texts.data))],
            counts_to_offsets(texts.lengths - n_removed),
        ).to_arrow(),
    }


def _expand_to_char_boundaries(texts: TextBuffer, spans: Ranges) -> Ranges:
    """Expand both ends of each span to the nearest UTF-8 character boundary."""
    is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation_byte[texts.offsets] = False
    starts, ends = spans.starts, spans.ends
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return Ranges(spans.owners, starts, ends)
