"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array for one shard of documents at a time and binary-searches it for
every suffix of every benchmark item: word by word up to the window size, then with doubling step sizes.
This gives the longest exact match of each suffix and all its occurrences.

Items are sent to the tasks in blocks of bounded size. Hits from all earlier blocks are joined into the
final scan, so the documents are shuffled only if those hits are too large to broadcast.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    Ranges,
    TextBuffer,
    build_byte_lookup,
    expand_counts,
    build_list_array,
    flatten_list_array,
    counts_to_offsets,
    is_run_start,
)
from namesieve.llm.documents import (
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.llm.suffix_arrays import (
    MatchExtender,
    batch_binary_search,
    build_suffix_array,
)
from namesieve.llm.tasks import Columns, map_texts, scan_texts
from namesieve.operators.joins import sized_join
from namesieve.scratch import checkpoint

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 2**20

_SHARD_BYTES = 4 * 2**20
_IS_WORD_BYTE = build_byte_lookup(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
# Marks document ends and out-of-vocabulary words. Items end with a different sentinel, so the two never match.
_BREAK_SENTINEL = -1
_END_OF_ITEM = -2
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_HITS_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, longest_match bigint, new_items array<string>"
_RESULT_COLUMNS = ["n_words", "n_hit", "hit_spans", "longest_match", "item_ids"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Flag the words in each document covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than the window must match in full. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``longest_match`` (among qualifying matches) and the
    matched ``item_ids`` (sorted distinct strings). The documents are scanned once per ``block_bytes`` of items.

    Documents and items whose text is null or has no words never match. Rows are evaluated independently,
    regardless of id. Items that share an id are reported as one, and a null item id becomes the empty string.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_bytes)
    rows = _with_accumulated_hits(
        docs.select("text", pack_passthrough_columns(keep)), earlier_blocks, window
    )
    return unpack_passthrough_columns(
        _with_hits(rows, last_block, window, PASSTHROUGH_COLUMN), _RESULT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    results = find_contamination(
        docs.select("text", pack_passthrough_columns(docs.columns)),
        benchmark,
        window,
        keep=[PASSTHROUGH_COLUMN],
    )
    return unpack_passthrough_columns(results.filter("n_hit = 0"))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the length in ``words`` and the location of the longest match per ``item_id``, with no minimum length.

    Ties go to the lowest ``doc_id``; ``doc_start`` and ``item_start`` are word offsets. Items that
    share no word with any document are omitted.
    """
    schema = "item_id string, words bigint, doc_id bigint, doc_start bigint, item_start bigint"
    shard_matches = [
        checkpoint(
            scan_texts(
                docs.select("doc_id", "text"),
                partial(_find_longest_in_shard, _BenchmarkBlock.of(block)),
                schema,
                _SHARD_BYTES,
            )
        )
        for block in _partition_benchmark(benchmark, block_bytes)
    ]
    best_match = F.expr(
        "min(struct(-words AS fewer, doc_id IS NULL, doc_id, doc_start, item_start)) AS best"
    )
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("item_id")
        .agg(best_match)
        .selectExpr(
            "item_id",
            "-best.fewer AS words",
            "best.doc_id",
            "best.doc_start",
            "best.item_start",
        )
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks with a target size of ``block_bytes``."""
    items = checkpoint(
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "text"
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block)
        for block in range(num_blocks)
    ]


def _with_hits(
    rows: DataFrame, block: DataFrame, window: int, passthrough_col: str
) -> DataFrame:
    """Merge this block's hits with each row's existing hits, preserving ``passthrough_col``."""
    accumulate = partial(_accumulate_hits, _BenchmarkBlock.of(block), window)
    hits = map_texts(
        rows,
        accumulate,
        _HITS_SCHEMA,
        [passthrough_col, "item_ids"],
        ["hit_spans", "longest_match"],
        _SHARD_BYTES,
    )
    return hits.withColumn(
        "item_ids", F.sort_array(F.array_union("item_ids", "new_items"))
    )


def _with_accumulated_hits(
    rows: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add each row's hits across ``blocks``. Checkpoints only the hits, deduplicated by text digest, never the text."""
    empty_hits = {
        "hit_spans": F.array().cast(_SPANS_TYPE),
        "longest_match": F.lit(0).cast("bigint"),
        "item_ids": F.array().cast("array<string>"),
    }
    if not blocks:
        return rows.withColumns(empty_hits)
    hashed_rows = rows.withColumn("digest", F.sha2("text", 256))
    scans = (
        _with_hits(hashed_rows.withColumns(empty_hits), block, window, "digest")
        for block in blocks
    )
    block_hits = [
        checkpoint(scan.filter("n_hit > 0").select("digest", *empty_hits).distinct())
        for scan in scans
    ]
    hits = (
        reduce(DataFrame.union, block_hits)
        .groupBy("digest")
        .agg(
            F.flatten(F.collect_list("hit_spans")).alias("hit_spans"),
            F.max("longest_match").alias("longest_match"),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        )
    )
    joined = sized_join(hashed_rows, hits, "digest", "left")
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in empty_hits.items()}
    )


def _tokenize(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    lowercased = texts.ascii_lower()
    word_mask = _IS_WORD_BYTE.take(lowercased.data)
    words = lowercased.runs(word_mask)
    return TextBuffer(
        lowercased.data[word_mask], counts_to_offsets(words.lengths)
    ).to_arrow(), texts.total(words.owners)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of items encoded as one sequence of ``vocabulary`` indices, with a sentinel after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: DataFrame) -> _BenchmarkBlock:
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        words, counts = _tokenize(TextBuffer.of(texts))
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), _END_OF_ITEM)
        return cls(ids, encoded.dictionary, symbols, counts)


@dataclass(frozen=True)
class _ShardIndex:
    """A shard of documents encoded as one sequence using the benchmark vocabulary, with its suffix array."""

    symbols: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, items: _BenchmarkBlock) -> _ShardIndex:
        words, counts = _tokenize(texts)
        word_ids = (
            pc.index_in(words, items.vocabulary).fill_null(_BREAK_SENTINEL).to_numpy()
        )
        symbols = np.insert(word_ids, np.cumsum(counts), _BREAK_SENTINEL)
        return cls(symbols, counts_to_offsets(counts + 1), build_suffix_array(symbols))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def search(
        self, items: _BenchmarkBlock, max_words: int
    ) -> Iterator[tuple[int, Ranges]]:
        """Yield each length from 1 to ``max_words`` with the suffix array ranges that match that many words.

        The ranges' ``owners`` are the start positions of the matching item suffixes.
        """
        (starts,) = np.nonzero(items.symbols != _END_OF_ITEM)
        ranges = Ranges(
            starts, np.zeros_like(starts), np.full_like(starts, len(self.suffixes))
        )
        for depth in range(max_words):
            targets = items.symbols[ranges.owners + depth]
            low, high = (
                self._first_at_least(symbol, ranges, depth)
                for symbol in (targets, targets + 1)
            )
            ranges = Ranges(ranges.owners, low, high)[low < high]
            yield depth + 1, ranges

    def _first_at_least(
        self, targets: np.ndarray, ranges: Ranges, depth: int
    ) -> np.ndarray:
        return batch_binary_search(
            ranges.starts,
            ranges.ends,
            lambda query_idx, ranks: self.symbols[self.suffixes[ranks] + depth]
            >= targets[query_idx],
        )


def _accumulate_hits(
    items: _BenchmarkBlock, window: int, texts: TextBuffer, rows: pa.RecordBatch
) -> Columns:
    """Find this block's hits in a shard and merge them with the hits from previous blocks."""
    shard = _ShardIndex.of(texts, items)
    item_indices = expand_counts(items.counts + 1)[0]
    item_count = max(len(items.counts), 1)
    min_lengths = np.minimum(items.counts, window)[item_indices]
    match_lengths = np.zeros(len(shard.suffixes), np.int64)
    doc_item_keys = [np.zeros(0, np.int64)]
    for depth, ranges in shard.search(items, window):
        hit_ranges = ranges[min_lengths[ranges.owners] == depth]
        item_suffixes, ranks = _expand_ranges(
            hit_ranges, item_indices[hit_ranges.owners]
        )
        match_lengths[ranks] = depth
        doc_item_keys.append(
            np.unique(
                shard.owners(shard.suffixes[ranks]) * item_count
                + item_indices[item_suffixes]
            )
        )
    is_full_window = match_lengths == window
    extender = MatchExtender.of(
        shard.symbols,
        shard.suffixes[is_full_window],
        items.symbols,
        ranges.owners,
        window,
    )
    match_lengths[is_full_window] = extender.lengths

    starts, lengths = (
        shard.suffixes[match_lengths > 0],
        match_lengths[match_lengths > 0],
    )
    max_lengths = rows["longest_match"].to_numpy().copy()
    np.maximum.at(max_lengths, shard.owners(starts), lengths)
    previous_doc_indices, previous_spans = flatten_list_array(rows["hit_spans"])
    starts, ends = (
        np.concatenate(
            (current, shard.offsets[previous_doc_indices] + previous.to_numpy())
        )
        for current, previous in zip(
            (starts, starts + lengths), previous_spans.flatten()
        )
    )
    spans = Ranges(shard.owners(starts), starts, ends).merged()
    matched_docs, matched_items = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), item_count
    )
    return {
        "n_words": np.diff(shard.offsets) - 1,
        "n_hit": texts.total(spans.owners, spans.lengths).astype(np.int64),
        "hit_spans": spans.per_text(shard.offsets),
        "longest_match": max_lengths,
        "new_items": build_list_array(
            texts.total(matched_docs), items.ids.take(matched_items)
        ),
    }


def _expand_ranges(
    ranges: Ranges, groups: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel owner and position arrays, keeping only the first of a group's duplicate ranges."""
    ranges = ranges[
        np.unique(
            ranges.starts + groups * ranges.ends.max(initial=0), return_index=True
        )[1]
    ]
    range_idx, offset_in_range = expand_counts(ranges.lengths)
    return ranges.owners[range_idx], ranges.starts[range_idx] + offset_in_range


def _find_longest_in_shard(
    items: _BenchmarkBlock, texts: TextBuffer, rows: pa.RecordBatch
) -> Columns:
    """Return each item's longest match in this shard, breaking ties by ``doc_id`` and then position."""
    shard = _ShardIndex.of(texts, items)
    item_indices, item_start = expand_counts(items.counts + 1)
    match_lengths, low, high = np.zeros((3, len(items.symbols)), np.int64)
    for depth, ranges in shard.search(items, WINDOW_WORDS):
        match_lengths[ranges.owners], low[ranges.owners], high[ranges.owners] = (
            depth,
            ranges.starts,
            ranges.ends,
        )
    extender = MatchExtender.of(
        items.symbols,
        ranges.owners,
        shard.symbols,
        shard.suffixes[_expand_ranges(ranges)[1]],
        depth,
    )
    match_lengths[ranges.owners] = extender.lengths
    low[ranges.owners], high[ranges.owners] = np.add(
        extender.ranges(), len(shard.suffixes)
    )
    positions = np.concatenate((shard.suffixes, extender.held_starts))

    max_lengths = np.ones(len(items.counts), np.int64)
    np.maximum.at(max_lengths, item_indices, match_lengths)
    is_longest = match_lengths == max_lengths[item_indices]
    item_suffixes, position_idx = _expand_ranges(
        Ranges(np.arange(len(match_lengths)), low, high)[is_longest],
        item_indices[is_longest],
    )
    doc_indices = shard.owners(positions[position_idx])
    starts = positions[position_idx] - shard.offsets[doc_indices]
    doc_id_ranks = pc.rank(rows["doc_id"], tiebreaker="dense").to_numpy()
    order = np.lexsort(
        (item_suffixes, starts, doc_id_ranks[doc_indices], item_indices[item_suffixes])
    )
    best_idx = order[is_run_start(item_indices[item_suffixes[order]])]
    return {
        "item_id": items.ids.take(item_indices[item_suffixes[best_idx]]),
        "words": match_lengths[item_suffixes[best_idx]],
        "doc_id": rows["doc_id"].take(doc_indices[best_idx]),
        "doc_start": starts[best_idx],
        "item_start": item_start[item_suffixes[best_idx]],
    }
