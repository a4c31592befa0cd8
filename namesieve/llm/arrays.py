"""Array helpers for executor-side code: text buffers, ranges and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Entry n keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Index arrays are many times larger than the bytes they address, so build them in batches to limit memory use.
_BYTES_PER_BATCH = 2**18


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit avalanche mixer. It is bijective, so distinct values never collide."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and value of every list element. Null lists are treated as empty."""
    return (
        expand_counts(pc.list_value_length(lists).fill_null(0).to_numpy())[0],
        lists.flatten(),
    )


@dataclass(frozen=True)
class Ranges:
    """Half-open ranges over concatenated texts. ``owners`` holds the text index of each range."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> Ranges:
        return Ranges(self.owners[indexer], self.starts[indexer], self.ends[indexer])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each range."""
        return self.ends - self.starts

    def merged(self) -> Ranges:
        """Merge overlapping or adjacent ranges within each text and return them sorted by start."""
        ordered = self[np.argsort(self.starts, kind="stable")]
        max_ends = np.maximum.accumulate(ordered.ends)
        is_start = is_run_start(ordered.owners)
        is_start[1:] |= ordered.starts[1:] > max_ends[:-1]
        return Ranges(
            ordered.owners[is_start],
            ordered.starts[is_start],
            max_ends[np.roll(is_start, -1)],
        )

    def mask(self, size: int) -> np.ndarray:
        """Return a mask of length ``size`` that is true at positions covered by a range."""
        runs = self.merged()
        boundaries = np.concatenate(
            ([0], np.column_stack((runs.starts, runs.ends)).ravel(), [size])
        )
        return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))

    def per_text(self, offsets: np.ndarray) -> pa.Array:
        """Return one list of (``start``, ``end``) spans per text, relative to that text's offset."""
        base_offsets = offsets[self.owners]
        spans = pa.StructArray.from_arrays(
            [self.starts - base_offsets, self.ends - base_offsets], ["start", "end"]
        )
        return build_list_array(
            np.bincount(self.owners, minlength=len(offsets) - 1), spans
        )


@dataclass(frozen=True)
class TextBuffer:
    """Texts in a contiguous byte buffer: text i is ``data[offsets[i]:offsets[i + 1]]``. Nulls are stored as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a buffer from an Arrow string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> TextBuffer:
        """Return the texts with only ASCII letters lowercased."""
        return TextBuffer(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def lower(self) -> TextBuffer:
        """Return the texts with Unicode lowercasing applied. Invalid UTF-8 bytes are dropped."""
        return TextBuffer.of(
            pc.utf8_lower(
                pa.array(
                    [text.decode(errors="ignore") for text in self], pa.large_string()
                )
            )
        )

    def letters(self) -> np.ndarray:
        """Return a mask of letter bytes: A-Z, a-z and all non-ASCII except common punctuation. Requires valid UTF-8."""
        is_letter = (self.data >= 0x80) | ((self.data | 0x20) - np.uint8(ord("a")) < 26)
        # These are the lead bytes of U+0080 to U+00BF and U+2000 to U+2FFF, which contain symbols, quotes and dashes.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            is_letter[
                np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(width)
            ] = False
        return is_letter

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def total(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` per text, or count the entries per text if ``values`` is omitted."""
        return np.bincount(text_indices, values, len(self))

    def runs(self, mask: np.ndarray) -> Ranges:
        """Return the maximal runs of bytes selected by ``mask``, such as words. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Ranges(
            self.owners(starts), starts, np.flatnonzero(mask & ~continues_run[1:]) + 1
        )

    def pieces(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Copy the given byte ranges into a new buffer, one text per range."""
        offsets = counts_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for batch in slice_by_size(lengths, _BYTES_PER_BATCH):
            positions = np.arange(offsets[batch.start], offsets[batch.stop])
            data[positions] = self.data[
                positions + np.repeat(starts[batch] - offsets[batch], lengths[batch])
            ]
        return TextBuffer(data, offsets)

    def padded(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Return the given byte ranges as matrix rows, truncated or zero-padded to ``width``."""
        data = np.concatenate((self.data, np.zeros(width, np.uint8)))
        rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
        rows *= np.tri(width + 1, width, -1, np.uint8)[np.minimum(lengths, width)]
        return rows

    def eight_bytes(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte position, zero-padded past the end of the buffer."""
        data = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", data, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        words = self.eight_bytes()
        hashes = np.empty(len(starts), np.uint64)
        for batch in slice_by_size(lengths, _BYTES_PER_BATCH):
            counts = (lengths[batch] + 7) // 8
            range_idx, chunk_idx = expand_counts(counts)
            chunks = (
                words[starts[batch][range_idx] + 8 * chunk_idx]
                & BYTE_MASKS[np.minimum(lengths[batch][range_idx] - 8 * chunk_idx, 8)]
            )
            hashes[batch] = np.add.reduceat(
                mix64(chunks + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
                counts_to_offsets(counts)[:-1],
            )
        return hashes
