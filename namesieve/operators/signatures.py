"""Blocking keys for the similarity join: two name keys that meet the threshold always share a signature.

Transforming one key into the other takes one *edit* per character outside their longest common
subsequence (LCS). At threshold T, a match needs T / (200 - 2T) common characters per edit, so the
two lengths bound the number of insertions and deletions. Every signature therefore includes the
length *band* of the indexed key, and a key probes only the bands that can contain a match.

The indexed key is split into numbered segments, one more than the maximum number of edits. Some segment
i is then unchanged and has exactly i edits before it, which leaves only a few possible positions for it
in the probe key (after Li, Deng, Wang and Feng, "Pass-Join", 2011). The signature is a hash of the band,
segment number and segment text. Keys of all lengths are split at the same offsets, as if they were
padded with the same sequence of distinct characters.

At low thresholds, segments shrink to single characters and a pair would share several by chance.
In that case the band alone is used as the signature, which avoids duplicate candidate pairs.

The probe count is quadratic in key length. Overlong keys, which are misplaced free text rather than
names, use the prefix filter of Chaudhuri, Ganti and Kaushik (2006) instead: with characters sorted in
descending order, the first character of the LCS must be among the first few of both keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

_FIRST_OVERLONG_BAND = 32
LONGEST_SEGMENTED_KEY = _FIRST_OVERLONG_BAND**2 // 4 - 1

_WIDEST_SEGMENT = 8
# Below this mean width (thresholds under 73), segments generate more candidate pairs than they prune.
_NARROWEST_SEGMENT = 1.35
# Widths are integers. They average to the ideal width over this many segments and are rounded up after that.
_BALANCED_SEGMENTS = 4
# Relative tolerance on the threshold, so that rounding errors cannot drop a pair that only just meets it.
_EPSILON = 1e-9


def _length_band(length: str) -> str:
    """Return the SQL expression for a length's band. Bands are about sqrt(length) wide: 9-12, 13-15, 16-20, etc."""
    return f"int(sqrt(4D * {length}))"


def _min_band_length(band: str) -> str:
    return f"int(ceil(({band}) * ({band}) / 4D))"


@dataclass(frozen=True)
class Signatures:
    """Lossless signature scheme: no false negatives at or above ``threshold``.

    ``entries`` and ``probes`` take rows with a ``key`` and its ``length``, and explode them to one row
    per ``signature``. Rows that already have a ``band`` get signatures for that band only.
    """

    threshold: float
    is_lossless: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 100:
            raise ValueError(
                f"The threshold must be above 0 and at most 100, not {self.threshold}"
            )

    @property
    def edit_share(self) -> float:
        """Maximum edit distance as a fraction of the combined length of both keys."""
        return 1 - self.threshold / 100 * (1 - _EPSILON)

    @property
    def length_ratio(self) -> float:
        """Minimum length of a matching key, and of the LCS, as a fraction of a key's own length."""
        return (1 - self.edit_share) / (1 + self.edit_share)

    @property
    def common_per_edit(self) -> float:
        """Common characters required per edit. A key has at most ``length / common_per_edit + 1`` index entries."""
        return (1 - self.edit_share) / (2 * self.edit_share)

    def filed_bands(self, keys: DataFrame) -> DataFrame:
        """Add the ``band`` that each key is indexed in."""
        return keys.selectExpr("*", f"{_length_band('length')} AS band")

    def probed_bands(self, keys: DataFrame) -> DataFrame:
        """Explode each key to one row per ``band`` that can contain a match."""
        min_len, max_len = self._partner_lengths()
        return keys.selectExpr(
            "*",
            f"explode(sequence({_length_band(min_len)}, {_length_band(max_len)})) AS band",
        )

    def entries(self, keys: DataFrame) -> DataFrame:
        """Generate the index signatures for each key."""
        banded = keys if "band" in keys.columns else self.filed_bands(keys)
        return self._signed(
            banded, keys.columns, self._segment_count(), segment="choice", shift="0"
        )

    def probes(self, keys: DataFrame) -> DataFrame:
        """Generate the probe signatures for each key: one per band, segment and possible shift."""
        min_len, max_len = self._partner_lengths()
        shortest = f"greatest({_min_band_length('band')}, {min_len})"
        longest = f"least({_min_band_length('band + 1')} - 1, {max_len})"

        def max_edits(key_len: str, match_len: str) -> str:
            return f"greatest({key_len} - int(ceil({(1 - self.edit_share) / 2}D * (length + {match_len}))), 0)"

        banded = (
            keys if "band" in keys.columns else self.probed_bands(keys)
        ).selectExpr(
            "*",
            f"{longest} AS longest",
            f"{max_edits('length', shortest)} AS insertions",
            f"{max_edits(longest, longest)} AS deletions",
        )
        return self._signed(banded, keys.columns, *self._moves())

    def _partner_lengths(self) -> tuple[str, str]:
        return (
            f"int(ceil(length * {self.length_ratio}D))",
            f"int(length / {self.length_ratio}D)",
        )

    def _segment_count(self) -> str:
        return f"int(length / {self.common_per_edit}D) + 1"

    def _moves(self) -> tuple[str, str, str]:
        """Return SQL for the probe count and, per ``choice``, the segment (null if it cannot match) and shift."""
        inserted = "choice % (insertions + 1)"
        deleted = "int(choice div (insertions + 1))"
        edits = f"({inserted} + {deleted})"
        max_lcs_len = f"least(length - {inserted}, longest - {deleted})"
        segment = (
            f"if({edits} * {self.common_per_edit}D <= {max_lcs_len}, {edits}, NULL)"
        )
        return "(insertions + 1) * (deletions + 1)", segment, f"{inserted} - {deleted}"

    def _cut(self) -> tuple[str, str]:
        """Return SQL for the start offset and width of a ``segment``.

        The first few segments are one character narrower because they are probed least often.
        """
        mean_width = min(self.common_per_edit, _WIDEST_SEGMENT)
        width = math.ceil(mean_width)
        num_narrow = round((width - mean_width) * _BALANCED_SEGMENTS)
        return (
            f"segment * {width} - least(segment, {num_narrow})",
            f"if(segment < {num_narrow}, {width - 1}, {width})",
        )

    def _signed(
        self,
        banded: DataFrame,
        columns: list[str],
        num_choices: str,
        segment: str,
        shift: str,
    ) -> DataFrame:
        """Emit one signature per segment and shift or, in overlong bands, per prefix filter character."""
        if self.common_per_edit < _NARROWEST_SEGMENT:
            return banded.selectExpr(*columns, "xxhash64(band) AS signature")
        is_overlong, (start, width) = f"band >= {_FIRST_OVERLONG_BAND}", self._cut()
        prefix_chars = f"slice(sort_array(split(key, ''), false), 1, int(length * {1 - self.length_ratio}D) + 1)"
        segment_hash = f"xxhash64(band, segment, substr(key, start + 1, {width}), int(greatest(start - length, 0)))"
        return (
            banded.selectExpr(
                "*",
                f"if({is_overlong}, array_distinct({prefix_chars}), NULL) AS greatest",
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, if({is_overlong}, size(greatest), {num_choices}) - 1)) AS choice",
            )
            .selectExpr(
                "*", f"int({segment}) AS segment", f"{start} + {shift} AS start"
            )
            .filter(f"{is_overlong} OR segment IS NOT NULL")
            .selectExpr(
                *columns,
                f"if({is_overlong}, xxhash64(band, greatest[choice]), {segment_hash}) AS signature",
            )
        )


@dataclass(frozen=True)
class CoarseSignatures(Signatures):
    """Lossy scheme with fewer, wider segments for long keys, trading some recall for far fewer false positives.

    Segment width grows with the band, so that a key has at least ``segments`` segments. A pair is found if it differs
    in fewer locations than that, whatever the size of each difference (e.g. a few typos or an added word). Where
    coarse segments would be no wider than lossless ones (e.g. below 16 characters at threshold 85), no pair is lost.
    """

    segments: int = 4
    is_lossless: ClassVar[bool] = False

    def _segment_count(self) -> str:
        return self._if_coarse(self._coarse_count(), super()._segment_count())

    def _moves(self) -> tuple[str, str, str]:
        shifts = "(insertions + deletions + 1)"
        coarse = (
            f"{self._coarse_count()} * {shifts}",
            f"int(choice div {shifts})",
            f"choice % {shifts} - deletions",
        )
        return tuple(map(self._if_coarse, coarse, super()._moves()))

    def _cut(self) -> tuple[str, str]:
        return tuple(
            map(
                self._if_coarse,
                (f"segment * {self._coarse_width()}", self._coarse_width()),
                super()._cut(),
            )
        )

    def _coarse_width(self) -> str:
        return f"least(greatest(int({_min_band_length('band')} div {self.segments}), 1), {_WIDEST_SEGMENT})"

    def _coarse_count(self) -> str:
        return f"int({_min_band_length('band')} div {self._coarse_width()})"

    def _if_coarse(self, coarse: str, exact: str) -> str:
        return f"if({self._coarse_width()} > {math.ceil(self.common_per_edit)}, {coarse}, {exact})"
