"""Exact token counts, updated incrementally as documents are edited.

``count_tokens`` encodes each document once and builds a segment tree of counts (see ``token_trees``) to store
alongside the text. ``apply_edits`` then re-encodes only the region around each edit. Neither requires a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import TextBuffer
from namesieve.llm.documents import DEFAULT_KEEP_COLUMNS
from namesieve.llm.tasks import Columns, map_texts
from namesieve.llm.token_trees import LeafSplitter, TokenTree

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by byte-level BPE vocabularies.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead overflows the tokenizer's stack on very long whitespace runs, so they are encoded separately.
_LONG_WHITESPACE_THRESHOLD = 10_000
_SPACE = r"[^\S\x1c-\x1f]"
_NOT_SPACE = r"[\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_THRESHOLD},}})(?!{_NOT_SPACE})"
)
_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars array<int>, tokens array<int>>"
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by the contents of a ``ranks`` file and a target leaf size for token trees.

    The contents are serialized with each task, so executors do not need access to the file.
    """

    ranks: bytes
    leaf_chars: int = 256

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` into token ids, treating special tokens as ordinary text."""
        if len(text) < _LONG_WHITESPACE_THRESHOLD:
            return self._splitting.encode_ordinary(text)
        tokens = []
        for index, part in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            tokens += (self._whole if index % 2 else self._splitting).encode_ordinary(
                part
            )
        return tokens

    @property
    def cutter(self) -> LeafSplitter:
        """A ``LeafSplitter`` that counts tokens with this tokenizer."""
        return LeafSplitter(self.encode, self.leaf_chars)

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(_PRE_TOKENIZER_PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "counting", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add each text's total ``n_tokens`` and the ``token_tree`` required by ``apply_edits``.

    Null text is treated as empty. Rows are counted independently, regardless of id.
    """

    def count_shard(texts: TextBuffer, _: pa.RecordBatch) -> Columns:
        return _trees_to_columns(
            [
                TokenTree.over(*tokenizer.cutter.leaves(text.decode(errors="replace")))
                for text in texts
            ]
        )

    return map_texts(docs, count_shard, _TOKEN_COUNT_SCHEMA, keep)


def with_edits(counted_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Attach each document's edits as an ``edits`` array column, sorted by ``edit_id``.

    ``edits`` must have ``doc_id``, ``edit_id``, ``start``, ``length`` and ``replacement`` columns. Its rows are
    deduplicated, and edits with a null or unmatched ``doc_id`` are ignored.
    """
    edit = F.struct("edit_id", "start", "length", "replacement")
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )
    return counted_docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    counted_docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and ``token_tree``, which must use the same vocabulary as ``tokenizer``.

    An edit replaces ``length`` characters at ``start`` with ``replacement``. Offsets are zero-based and refer to
    the text after all preceding edits. Returns the updated ``text``, ``n_tokens`` and ``token_tree``, which can
    be edited again, plus the number of characters re-encoded as ``n_chars_encoded``.

    Ranges are clamped to the text bounds. A null text, edit list, length or replacement is treated as empty.
    Null edits and edits with a null start are skipped.
    """

    def edit_shard(texts: TextBuffer, rows: pa.RecordBatch) -> Columns:
        trees = [TokenTree(**tree) for tree in rows["token_tree"].to_pylist()]
        edit_results = [
            _apply_text_edits(
                text.decode(errors="replace"), tree, edits or [], tokenizer.cutter
            )
            for text, tree, edits in zip(texts, trees, rows["edits"].to_pylist())
        ]
        return {
            **dict(zip(("text", "n_chars_encoded"), zip(*edit_results))),
            **_trees_to_columns(trees),
        }

    return map_texts(
        counted_docs,
        edit_shard,
        f"text string, {_TOKEN_COUNT_SCHEMA}, n_chars_encoded bigint",
        keep,
        ["token_tree", "edits"],
    )


def _apply_text_edits(
    text: str, tree: TokenTree, edits: list[dict | None], splitter: LeafSplitter
) -> tuple[str, int]:
    n_chars_encoded = 0
    for edit in edits:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            n_chars_encoded += tree.replace(
                text, start, end, edit["replacement"] or "", splitter
            )
            text = text[:start] + (edit["replacement"] or "") + text[end:]
    return text, n_chars_encoded


def _trees_to_columns(trees: list[TokenTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "token_tree": [vars(tree) for tree in trees],
    }
