"""Prefix-free parsing and suffix sorting (based on Boucher et al., 2019).

A *trigger* is a fixed-length string whose minimum 8-byte rolling hash is at its first or last position
(a closed syncmer; Edgar, 2021). Triggers are independent of the surrounding text, and every *window* of
``length`` bytes contains one. A *phrase* runs from just after one trigger's start to the end of the
next trigger.

Every suffix of a text is therefore a phrase suffix followed by the rest of the parse, starting at that phrase's
trigger. Because a phrase suffix contains a trigger only at its end, none is a prefix of another. Suffixes can thus
be ordered by the suffix array of the dictionary of distinct phrases, with ties broken by the text bytes starting
at the trigger. The parse is never materialized as a sequence of dictionary ranks and has no suffix array: suffixes
are only compared up to ``length`` bytes, so sorting those bytes directly is exact. Repeated text does not grow the
dictionary, but each occurrence of a phrase still carries a context of at least ``length`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from namesieve.llm.arrays import (
    GOLDEN_RATIO_64,
    Ranges,
    TextBuffer,
    expand_counts,
    counts_to_offsets,
    is_run_start,
)

_HASHED_BYTES = 8


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences, each with its range of window start positions and its closing trigger."""

    windows: Ranges
    trigger_starts: np.ndarray
    trigger_hashes: np.ndarray

    def __getitem__(self, index: np.ndarray) -> Phrases:
        return Phrases(
            self.windows[index], self.trigger_starts[index], self.trigger_hashes[index]
        )


@dataclass(frozen=True)
class SuffixOrder:
    """Sorted suffixes, each with its context index, offset and window rank. Equal windows share a rank."""

    contexts: np.ndarray
    offsets: np.ndarray
    window_ranks: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that their suffixes can be sorted by their first ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < _HASHED_BYTES:
            raise ValueError(
                f"The length must be at least {_HASHED_BYTES} bytes, not {self.length}"
            )

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that guarantees every window contains a trigger."""
        return (self.length + _HASHED_BYTES + 1) // 2

    def parse(self, texts: TextBuffer) -> tuple[Phrases, Ranges]:
        """Parse ``texts`` and return the deduplicated phrases and the window start ranges of the duplicates.

        A phrase is a duplicate if its context equals that of the previous phrase with the same trigger in the same
        text, so all its windows are repeats. In periodic text, which can have a trigger at every byte, nearly all
        phrases are duplicates.
        """
        triggers = self._triggers(texts)
        text_idx = texts.owners(triggers)
        starts = np.maximum(
            np.concatenate(([0], triggers + 1))[:-1], texts.offsets[text_idx]
        )
        ends = np.minimum(triggers, texts.offsets[text_idx + 1] - self.length) + 1
        windows = Ranges(text_idx, starts, ends)[starts < ends]
        triggers = triggers[starts < ends]
        hashes = texts.hashes(
            triggers, np.full(len(triggers), self.trigger_bytes)
        ).view(np.int64)
        phrases = Phrases(windows, triggers, hashes)
        is_duplicate = self._echoes(texts, phrases)
        return phrases[~is_duplicate], windows[is_duplicate]

    def contexts(self, texts: TextBuffer, phrases: Phrases) -> TextBuffer:
        """Return the bytes covered by each phrase's windows: the phrase and the start of the text that follows."""
        return texts.pieces(
            phrases.windows.starts, phrases.windows.lengths + self.length - 1
        )

    def sort_suffixes(
        self, contexts: TextBuffer, trigger_offsets: np.ndarray
    ) -> SuffixOrder:
        """Sort the suffixes that start in the phrases, given their ``contexts`` and the trigger offset in each."""
        suffix_ranks, phrase_offsets = self._dictionary_ranks(contexts, trigger_offsets)
        parse_ranks, prefix_classes = self._parse_ranks(contexts, trigger_offsets)
        context_idx, offsets = expand_counts(contexts.lengths - self.length + 1)
        dictionary_ranks = suffix_ranks[phrase_offsets[context_idx] + offsets]
        order = np.argsort(dictionary_ranks * len(contexts) + parse_ranks[context_idx])
        context_idx = context_idx[order]
        offsets = offsets[order]
        parse_classes = prefix_classes[
            trigger_offsets[context_idx] - offsets, parse_ranks[context_idx]
        ]
        return SuffixOrder(
            context_idx,
            offsets,
            np.cumsum(is_run_start(dictionary_ranks[order], parse_classes)) - 1,
        )

    def _triggers(self, texts: TextBuffer) -> np.ndarray:
        hashes = ((texts.eight_bytes() * GOLDEN_RATIO_64) >> np.uint64(32)).astype(
            np.uint32
        )
        span = self.trigger_bytes - _HASHED_BYTES + 1
        rolling_min = hashes
        width = 1
        while width < span:
            step = min(width, span - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[span - 1 :])
        )

    def _echoes(self, texts: TextBuffer, phrases: Phrases) -> np.ndarray:
        order = np.argsort(phrases.trigger_hashes, kind="stable")
        windows = phrases.windows[order]
        (candidates,) = np.nonzero(
            ~is_run_start(
                phrases.trigger_hashes[order], windows.owners, windows.lengths
            )
        )
        context_sizes = windows.lengths[candidates] + self.length - 1
        max_context_size = 2 * self.length - self.trigger_bytes
        words = texts.eight_bytes()
        is_match = np.ones(len(candidates), bool)
        starts = windows.starts[candidates]
        previous_starts = windows.starts[candidates - 1]
        for step in range(0, max_context_size, 8):
            offsets = np.minimum(step, context_sizes - 8)
            is_match &= words[starts + offsets] == words[previous_starts + offsets]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[candidates[is_match]]] = True
        return is_duplicate

    def _dictionary_ranks(
        self, contexts: TextBuffer, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix ranks of all distinct phrases, and the offset of each context's phrase in that array."""
        starts = contexts.offsets[:-1]
        sizes = trigger_offsets + self.trigger_bytes
        phrase_keys = _to_sort_keys(contexts.padded(starts, sizes, self.length))
        _, unique_idx, phrase_ids = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        entry_idx, offsets = expand_counts(trigger_offsets[unique_idx] + 1)
        suffixes = contexts.padded(
            starts[unique_idx][entry_idx] + offsets,
            sizes[unique_idx][entry_idx] - offsets,
            self.length,
        )
        return (
            np.unique(_to_sort_keys(suffixes), return_inverse=True)[1],
            counts_to_offsets(trigger_offsets[unique_idx] + 1)[phrase_ids],
        )

    def _parse_ranks(
        self, contexts: TextBuffer, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank the parse suffix that starts at each trigger, in bytewise order.

        Also returns a lookup table whose row d maps two ranks to the same class if their first ``length - d`` bytes
        match. These are the bytes covered by a window that starts d bytes before the trigger.
        """
        suffix_bytes = contexts.padded(
            contexts.offsets[:-1] + trigger_offsets,
            contexts.lengths - trigger_offsets,
            self.length,
        )
        order = np.argsort(_to_sort_keys(suffix_bytes))
        mismatches = suffix_bytes[order] != suffix_bytes[np.roll(order, 1)]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.length
        )
        prefix_lengths = self.length - np.arange(self.length - self.trigger_bytes + 1)
        return np.argsort(order), np.cumsum(
            lcp_lengths < prefix_lengths[:, None], axis=1
        )


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a single key that sorts bytewise."""
    return rows.view(f"V{rows.shape[1]}").ravel()
