"""A segment tree of token counts that supports edits without re-encoding the whole text.

A BPE tokenizer first splits text into pre-tokens and never merges across them. Each leaf covers a run of whole
pre-tokens, and leaves are split only where the two adjacent characters guarantee a boundary in any context.
The leaf counts therefore sum to the text's token count, and an edit affects only the leaves that overlap its
range extended by one character on each side.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

# Guaranteed pre-token boundaries: whitespace after non-whitespace, and common punctuation after a letter or digit.
_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:/。，、]")


@dataclass(frozen=True)
class LeafSplitter:
    """Splits text into leaves of about ``leaf_chars`` characters and counts their tokens with ``encode``."""

    encode: Callable[[str], list[int]]
    leaf_chars: int

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Split ``text`` into leaves and return their character counts and token counts."""
        char_counts, token_counts, start = [], [], 0
        while start < len(text):
            boundary = _BOUNDARY_PATTERN.search(
                text, start + self.leaf_chars, len(text) - self.leaf_chars // 2
            )
            end = boundary.start() if boundary else len(text)
            char_counts.append(end - start)
            token_counts.append(len(self.encode(text[start:end])))
            start = end
        return char_counts, token_counts


@dataclass
class TokenTree:
    """Segment tree of character and token counts in heap order: node 1 is the root and the second half holds the leaves.

    Leaves may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, char_counts: list[int], token_counts: list[int]) -> TokenTree:
        """Build a tree from per-leaf character and token counts."""
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    def replace(
        self, text: str, start: int, end: int, replacement: str, splitter: LeafSplitter
    ) -> int:
        """Update counts for replacing ``text[start:end]`` with ``replacement``. Return the number of characters re-encoded."""
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_leaf_start + self.chars[last_leaf]]
        )
        for sums, leaves in zip((self.chars, self.tokens), splitter.leaves(region)):
            _replace_leaves(sums, first_leaf, last_leaf + 1, leaves)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    _update_ancestor_sums(sums, capacity, 2 * capacity - 1)
    return sums


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    """Recompute the ancestor sums of leaves ``first`` through ``last``, inclusive."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _replace_leaves(sums: list[int], start: int, end: int, leaves: list[int]) -> None:
    """Replace the leaves in ``[start, end)`` with ``leaves``, rebuilding the tree if they do not fit."""
    if len(leaves) <= end - start:
        sums[start:end] = leaves + [0] * (end - start - len(leaves))
        _update_ancestor_sums(sums, start, end - 1)
    else:
        sums[:] = _build_sum_tree(
            [
                leaf
                for leaf in (*sums[len(sums) // 2 : start], *leaves, *sums[end:])
                if leaf
            ]
        )
