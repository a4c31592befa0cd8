"""Exact similarity join on names, used by every screening job.

1. Deduplicate each side, so a name shared by millions of rows is matched once.
2. Index one side by its ``signatures`` and probe the index with the other side in an equi-join.
3. Prune the joined pairs by length and fingerprint to a small set of ``candidates``.
4. Score the candidates.

No step drops a pair that meets the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.names import name_key
from namesieve.functions.scores import ALERT_THRESHOLD, filter_pairs_by_score
from namesieve.operators.candidates import candidate_pairs, index_bytes
from namesieve.operators.joins import (
    SizedFrame,
    repartition_across_cores,
    can_broadcast,
    checkpoint_with_stats,
    sized_join,
)
from namesieve.operators.signatures import Signatures

# Up to this many keys, indexing in a single task is faster than repartitioning first.
_KEYS_FOR_ONE_TASK = 20_000


@dataclass(frozen=True)
class CachedListIndex(SizedFrame):
    """The listed side of a join, with its ``index`` cached for reuse across joins, e.g. in streaming micro-batches."""

    index: dict[tuple, DataFrame] = field(default_factory=dict)


def similarity_join(
    subjects: DataFrame,
    name_col: str,
    listed: DataFrame | SizedFrame,
    threshold: float = ALERT_THRESHOLD,
    within: Sequence[str] = (),
    scheme: type[Signatures] = Signatures,
    one_way: bool = False,
) -> DataFrame:
    """Join the distinct rows of ``subjects`` to the rows of ``listed`` that their ``name_col`` matches.

    ``listed`` must have a non-empty ``listed_key``; to reuse it across joins, pass the result of
    ``checkpoint_listed``. Columns named in ``within`` must be equal on both sides. Returns the columns
    of both sides and ``match_score``. Null and tokenless names never match.

    With ``one_way``, a name matches only listed keys that sort before its own, so a self-join
    returns each pair of distinct keys once.

    If either side's index is small enough, it is broadcast and probed by the other side. Otherwise the
    larger side is indexed, since a key has fewer index entries than probes. Only the keys of both
    sides are then shuffled into tiles, and the few matches are joined back to their full rows.
    """
    signatures = scheme(threshold)
    listed_side = (
        listed if isinstance(listed, SizedFrame) else checkpoint_listed(listed)
    )
    listed_keys = listed_side.frame.selectExpr(*within, "listed_key AS key").distinct()
    if listed_side.rows > _KEYS_FOR_ONE_TASK:
        listed_keys = repartition_across_cores(listed_keys)
    subject_keys = repartition_across_cores(subjects.distinct()).select(
        *within, name_key(name_col).alias("key"), F.struct("*").alias("subject")
    )

    index_listed = broadcast = _can_broadcast_index(listed_side, signatures)
    if not broadcast:
        subject_side = _checkpoint_keys(subject_keys, "key")
        subject_keys = subject_side.frame
        broadcast = _can_broadcast_index(subject_side, signatures)
        index_listed = not broadcast and listed_side.rows >= subject_side.rows

    if index_listed:
        index_cache = (
            listed_side.index if isinstance(listed_side, CachedListIndex) else None
        )
        pairs = candidate_pairs(
            subject_keys, listed_keys, signatures, within, broadcast, kept=index_cache
        )
        pairs = pairs.withColumnRenamed("partner_key", "listed_key")
    else:
        pairs = candidate_pairs(
            listed_keys, subject_keys, signatures, within, broadcast
        ).withColumnRenamed("key", "listed_key")
        pairs = pairs.withColumnsRenamed(
            {"partner_subject": "subject", "partner_key": "key"}
        )
    if one_way:
        pairs = pairs.filter("listed_key < key")
    if broadcast:
        scored = filter_pairs_by_score(
            pairs.select("subject", "key", "listed_key").distinct(),
            "key",
            "listed_key",
            threshold,
        )
    else:
        # False positives grow with the product of both sides' sizes, so filter by score before the distinct shuffle.
        scored = filter_pairs_by_score(pairs, "key", "listed_key", threshold).distinct()
        scored = sized_join(subject_keys, scored, [*within, "key"], may_broadcast=False)

    matches = scored.select("subject.*", "listed_key", "match_score")
    join_keys = [*within, "listed_key"]
    if broadcast and index_listed:
        return sized_join(matches, listed_side, join_keys)
    return sized_join(listed_side.frame, matches, join_keys, may_broadcast=broadcast)


def checkpoint_listed(listed: DataFrame) -> SizedFrame:
    """Checkpoint the listed side of a similarity join and collect the statistics used to choose the join strategy."""
    return _checkpoint_keys(listed, "listed_key")


def _checkpoint_keys(df: DataFrame, key_col: str) -> SizedFrame:
    return checkpoint_with_stats(df, characters=F.sum(F.length(key_col)))


def _can_broadcast_index(side: SizedFrame, signatures: Signatures) -> bool:
    """Return whether this side's index is small enough to broadcast.

    Broadcasts go through the driver, so an index too large for one task is only worth broadcasting if it is cached.
    """
    if side.rows > _KEYS_FOR_ONE_TASK and not isinstance(side, CachedListIndex):
        return False
    size_bytes = side.size_bytes + index_bytes(
        side.rows, side.totals["characters"], signatures
    )
    return can_broadcast(side.frame.sparkSession, size_bytes)
