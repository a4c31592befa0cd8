"""Hamming-distance similarity join on 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m parts, each with a threshold of at least -1, such that the thresholds sum to d - m + 1.
Any two fingerprints within distance d are then within the threshold in at least one part. Each fingerprint is
indexed by its part values and probes all values within each part's threshold; a threshold of -1 skips the part.

Thresholds are allocated per fingerprint to minimise the number of candidates. Correlated bits are grouped into
the same part, so for a given fingerprint some parts are highly selective and others are worth skipping.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import expand_counts, slice_by_size
from namesieve.llm.tasks import Columns, map_batches, map_tiles
from namesieve.operators.joins import checkpoint_with_stats
from namesieve.scratch import checkpoint

BITS = 64

# Shuffling one probe costs about as much as comparing this many candidates.
_PROBE_COST = 64
_MAX_HISTOGRAM_BITS = 16
_FINGERPRINTS_PER_TASK = 1_000_000
_ROWS_PER_BATCH = 2**20


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a single column of distinct values. Every matching pair is found and verified, but
    each task emits only a spanning forest of its pairs, so even a dense cluster yields no more edges than rows.
    ``num_parts`` defaults to the lowest-cost choice for the row count, and ``tile_rows`` is the size at which a
    bucket is split. Neither affects the resulting components.
    """
    if not 0 <= max_distance < BITS // 2 or not 2 <= (num_parts or 2) <= BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS // 2 - 1} and the parts from 2 to {BITS}"
        )
    checkpointed = checkpoint_with_stats(fingerprints.toDF("fingerprint"))
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    coalesced_df = checkpointed.frame.coalesce(
        max(parallelism, checkpointed.rows // _FINGERPRINTS_PER_TASK)
    )
    bit_groups = group_bits(
        _compute_bit_correlations(coalesced_df, checkpointed.rows),
        num_parts or choose_part_count(checkpointed.rows, max_distance),
    )
    parts_df = coalesced_df.select(
        "fingerprint",
        F.expr(f"array({', '.join(map(_part_value_expr, bit_groups))})").alias("parts"),
    )
    estimator = _CandidateEstimator.fit(
        parts_df, [len(group) for group in bit_groups], checkpointed.rows, max_distance
    )

    entries = parts_df.selectExpr("fingerprint", "posexplode(parts) AS (part, value)")
    entries = entries.selectExpr("fingerprint", f"value * {BITS} + part AS bucket")
    probes = checkpoint(
        map_batches(
            parts_df,
            partial(_generate_probes, estimator),
            "fingerprint bigint, bucket bigint",
        )
    )
    verify = partial(_verify_candidates, max_distance)
    return map_tiles(
        entries, probes, "bucket", tile_rows, verify, "source bigint, target bigint"
    )


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Narrow parts need fewer probes, while wide parts keep buckets small. At distance 3, the result drops from 4
    to 2 as the number of fingerprints grows.
    """

    def estimate_cost(num_parts: int) -> float:
        widths = [len(bits) for bits in np.array_split(np.arange(BITS), num_parts)]
        budgets = [
            len(chunk)
            for chunk in np.array_split(np.arange(max_distance + 1), num_parts)
        ]
        return sum(
            _hamming_ball_size(width, budget - 1)
            * (_PROBE_COST + num_fingerprints / 2**width)
            for width, budget in zip(widths, budgets)
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into parts of near-equal size.

    Each part is seeded with the most correlated unassigned bit, then filled with the bits most correlated with it.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), num_parts):
        group = [
            unassigned.pop(
                int(
                    abs_correlations[np.ix_(unassigned, unassigned)]
                    .max(axis=1)
                    .argmax()
                )
            )
        ]
        while len(group) < len(slots):
            group.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each fingerprint, using dynamic programming over the parts.

    ``costs[f, p, t + 1]`` is the cost of threshold t in part p of fingerprint f, for t from -1 to the max distance.
    """
    num_fingerprints, num_parts, num_levels = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_fingerprints, num_levels, num_levels), np.inf)
        for budget in range(num_levels):
            total_costs[:, budget:, budget] = (
                min_costs[:, : num_levels - budget] + costs[:, part, budget, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    budgets = np.empty((num_fingerprints, num_parts), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for part in range(num_parts - 1, 0, -1):
        budgets[:, part] = backpointers[part - 1][
            np.arange(num_fingerprints), remaining
        ]
        remaining -= budgets[:, part]
    budgets[:, 0] = remaining
    return budgets - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _generate_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_subsets = (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.int64)


def _part_value_expr(bits: list[int]) -> str:
    return " | ".join(
        f"shiftleft(bigint(getbit(fingerprint, {bit})), {position})"
        for position, bit in enumerate(bits)
    )


def _compute_bit_correlations(fingerprints: DataFrame, row_count: int) -> np.ndarray:
    """Compute the pairwise bit correlation matrix over all fingerprints."""

    def count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield {"cell": np.arange(BITS**2), "count": cooccurrences.ravel()}

    joint_probs = np.zeros((BITS, BITS))
    partial_counts_df = map_batches(
        fingerprints, count_cooccurrences, "cell int, count double"
    )
    for cell, total in partial_counts_df.groupBy("cell").sum("count").collect():
        joint_probs.flat[cell] = total / max(row_count, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(std, std)


@dataclass(frozen=True)
class _CandidateEstimator:
    """Estimates candidate counts from histograms. Wide parts are split into segments, assumed to be independent.

    ``shares[part, start_bit, width][value, d]`` is the fraction of fingerprints at distance d from ``value``.
    """

    widths: list[int]
    count: int
    max_distance: int
    shares: dict[tuple[int, int, int], np.ndarray]

    @classmethod
    def fit(
        cls, parts_df: DataFrame, widths: list[int], row_count: int, max_distance: int
    ) -> _CandidateEstimator:
        segments = [
            (part, int(bits[0]), len(bits))
            for part, width in enumerate(widths)
            for bits in np.array_split(
                np.arange(width), math.ceil(width / _MAX_HISTOGRAM_BITS)
            )
        ]
        segment_exprs = ", ".join(
            f"shiftright(parts[{part}], {start_bit}) & {2**width - 1}"
            for part, start_bit, width in segments
        )
        counts_df = (
            parts_df.selectExpr(f"posexplode(array({segment_exprs})) AS (piece, value)")
            .groupBy("piece", "value")
            .count()
        )
        segment_ids, values, counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        histograms = {}
        for segment_id, (part, start_bit, width) in enumerate(segments):
            histogram = np.zeros((2**width, max_distance + 1), np.float32)
            histogram[values[segment_ids == segment_id], 0] = counts[
                segment_ids == segment_id
            ] / max(row_count, 1)
            for bit in range(width):
                histogram[:, 1:] += histogram[np.arange(2**width) ^ (1 << bit), :-1]
            histograms[part, start_bit, width] = histogram
        return cls(widths, row_count, max_distance, histograms)

    def costs(self, part_values: np.ndarray) -> np.ndarray:
        """Estimate the combined probe and candidate cost for each fingerprint, part and threshold."""
        num_levels = self.max_distance + 1
        distance_probs = np.zeros((*part_values.shape, num_levels))
        distance_probs[:, :, 0] = 1
        for (part, start_bit, width), histogram in self.shares.items():
            segment_probs = histogram[
                (part_values[:, part] >> start_bit) & (2**width - 1)
            ]
            prev_probs = distance_probs[:, part].copy()
            for distance in range(num_levels):
                distance_probs[:, part, distance] = (
                    prev_probs[:, : distance + 1] * segment_probs[:, distance::-1]
                ).sum(axis=1)
        probe_counts = np.array(
            [
                [_hamming_ball_size(width, radius) for radius in range(num_levels)]
                for width in self.widths
            ]
        )
        return np.pad(
            self.count * distance_probs.cumsum(axis=2) + _PROBE_COST * probe_counts,
            ((0, 0), (0, 0), (1, 0)),
        )


def _generate_probes(
    estimator: _CandidateEstimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        part_values = batch["parts"].flatten().to_numpy().reshape(len(batch), -1)
        thresholds = allocate_thresholds(estimator.costs(part_values))
        for part, width in enumerate(estimator.widths):
            for threshold in np.setdiff1d(thresholds[:, part], [-1]):
                flip_masks = _generate_flip_masks(width, threshold)
                probe_rows = np.flatnonzero(thresholds[:, part] == threshold)
                for chunk in slice_by_size(
                    np.full(len(probe_rows), len(flip_masks)), _ROWS_PER_BATCH
                ):
                    buckets = (
                        part_values[probe_rows[chunk], part, None] ^ flip_masks
                    ) * BITS + part
                    yield {
                        "fingerprint": fingerprints[probe_rows[chunk]].repeat(
                            len(flip_masks)
                        ),
                        "bucket": buckets.ravel(),
                    }


def _verify_candidates(
    max_distance: int, entries: pa.RecordBatch, probes: pa.RecordBatch
) -> Columns:
    """Compare each probe with its tile's entries and link each match to the smallest fingerprint in its component."""
    entry_fingerprints = entries["fingerprint"].to_numpy()
    probe_fingerprints = probes["fingerprint"].to_numpy()
    tile_ids = entries["group"].to_numpy()
    starts, ends = (
        np.searchsorted(tile_ids, probes["group"].to_numpy(), side)
        for side in ("left", "right")
    )
    nodes = np.union1d(entry_fingerprints, probe_fingerprints)
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(ends - starts, _ROWS_PER_BATCH):
        probe_indices, offsets = expand_counts(ends[chunk] - starts[chunk])
        queries = probe_fingerprints[chunk][probe_indices]
        candidates = entry_fingerprints[starts[chunk][probe_indices] + offsets]
        is_match = (queries > candidates) & (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        )
        pairs = roots[np.searchsorted(nodes, [queries[is_match], candidates[is_match]])]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
    (leaves,) = np.nonzero(roots != np.arange(len(nodes)))
    return {"source": nodes[leaves], "target": nodes[roots[leaves]]}
