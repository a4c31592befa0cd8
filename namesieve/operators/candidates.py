"""Candidate generation: find the key pairs to score without dropping any that reach the threshold.

Keys are equi-joined on their signatures. Most of the resulting pairs are false positives, which
increasingly strict length and fingerprint filters prune inside Spark's generated code. The first
filter handles by far the most pairs, so it reads one 64-bit word per indexed key from a per-signature
array (a *bucket*). This is much cheaper than producing a joined row for each key.

A small index is broadcast. Otherwise the keys are shuffled into ``tiles`` and signatures are generated
after the shuffle. At low thresholds, where signatures prune little, tiles use ``nearby_letters`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve import settings
from namesieve.functions.fingerprints import with_fingerprints
from namesieve.functions.nearby_letters import find_candidate_pairs
from namesieve.operators.signatures import Signatures
from namesieve.operators.tiles import Tiling, plan_tiling
from namesieve.scratch import checkpoint

# Signatures are hashed into at most 2^20 buckets to bound the index size.
_BUCKET_BITS = 20
_BYTES_PER_BUCKET = 80
_BYTES_PER_ENTRY = 8
_BYTES_PER_KEY = 48

# Below this threshold, many unrelated names have similar letters, so their halves are also compared.
_LOW_THRESHOLD = 82
# The largest edit count that split fingerprints can detect.
_MAX_ENCODED_EDITS = 36


def index_bytes(num_keys: int, num_chars: int, signatures: Signatures) -> float:
    """Return an upper bound on a broadcast index's size in bytes, excluding the indexed rows themselves."""
    num_entries = num_keys + num_chars / signatures.common_per_edit
    return (
        num_keys * _BYTES_PER_KEY
        + num_entries * _BYTES_PER_ENTRY
        + min(num_entries, 2**_BUCKET_BITS) * _BYTES_PER_BUCKET
    )


def candidate_pairs(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    signatures: Signatures,
    within: Sequence[str],
    broadcast: bool,
    kept: dict[tuple, DataFrame] | None = None,
) -> DataFrame:
    """Pair each ``probe_df`` row with the ``indexed_df`` rows its ``key`` may match. Pairs may be duplicated.

    Columns in ``within`` are equi-join keys. The other indexed columns are prefixed with ``partner_``.
    Without ``broadcast``, only ``key``, ``partner_key`` and the ``within`` columns are returned.
    ``kept`` is an optional cache that joins against the same indexed rows can share to build the index only once.
    """

    def get_or_checkpoint(name: str, df: DataFrame) -> DataFrame:
        if kept is None:
            return df
        if (name, signatures, *within) not in kept:
            kept[name, signatures, *within] = checkpoint(df)
        return kept[name, signatures, *within]

    if not broadcast:
        return _find_tiled_candidates(
            probe_df, indexed_df, signatures, within, get_or_checkpoint
        )
    use_split_filter = signatures.threshold < _LOW_THRESHOLD
    probe_df, indexed_df = (
        _summarize_keys(df, signatures, use_split_filter)
        for df in (probe_df, indexed_df)
    )
    if use_split_filter:
        indexed_df = indexed_df.selectExpr(
            "* EXCEPT (heads, tails)",
            "heads[length div 2] AS head",
            "tails[length div 2] AS tail",
        )
    candidates = _probe_index(
        probe_df,
        get_or_checkpoint("keys", indexed_df),
        signatures,
        within,
        get_or_checkpoint,
    )
    return _filter_by_split_fingerprints(candidates) if use_split_filter else candidates


def _summarize_keys(
    keys: DataFrame, signatures: Signatures, include_splits: bool
) -> DataFrame:
    """Add each key's ``length``, its fingerprints and its ``summary``."""
    fingerprinted = with_fingerprints(
        keys.selectExpr("*", "length(key) AS length"), "key", include_splits
    )
    return _with_summary(fingerprinted, signatures)


def _with_summary(fingerprinted: DataFrame, signatures: Signatures) -> DataFrame:
    """Add the packed 64-bit ``summary`` used by the first filter.

    The upper 56 bits hold the fingerprint. The low byte holds the key's edit budget in quarter-edits.
    """
    edit_budget = f"least(ceil(length * {4 * signatures.edit_share}D), 255)"
    return fingerprinted.selectExpr(
        "*", f"((low ^ high) << 8) | {edit_budget} AS summary"
    )


def _probe_index(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    signatures: Signatures,
    within: Sequence[str],
    get_or_checkpoint: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    shuffled_by: Sequence[str] = (),
) -> DataFrame:
    """Join probes to buckets of summaries, look up the indexed rows for close summaries and filter the pairs.

    The index is broadcast unless both sides are partitioned by ``shuffled_by``; then each task builds its own.
    """
    join_hint = "shuffle_hash" if shuffled_by else "broadcast"
    join_keys = [*shuffled_by, *within]
    bucket = (
        F.xxhash64("signature", *within)
        .bitwiseAND(2**_BUCKET_BITS - 1)
        .cast("int")
        .alias("bucket")
    )
    buckets = (
        signatures.entries(indexed_df)
        .groupBy(*shuffled_by, bucket)
        .agg(F.collect_set("summary").alias("summaries"))
    )
    partners = indexed_df.withColumnsRenamed(
        {
            name: f"partner_{name}"
            for name in indexed_df.columns
            if name not in join_keys
        }
    )
    probes = signatures.probes(probe_df).select("*", bucket)
    bucket_hits = probes.join(
        get_or_checkpoint("buckets", buckets).hint(join_hint), [*shuffled_by, "bucket"]
    )
    return (
        _match_bucket_summaries(bucket_hits, signatures)
        .join(partners.hint(join_hint), [*join_keys, "partner_summary"])
        .selectExpr(
            "*", f"{signatures.edit_share}D * (length + partner_length) AS edits"
        )
        .filter(
            "bit_count(low ^ partner_low) + bit_count(high ^ partner_high) <= edits"
        )
        .filter("abs(length - partner_length) <= edits")
    )


def _find_tiled_candidates(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    signatures: Signatures,
    within: Sequence[str],
    get_or_checkpoint: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Find candidate pairs among the distinct keys, without shuffling signatures or candidates."""
    probe_keys, indexed_keys = (
        df.selectExpr(*within, "key", "length(key) AS length").dropna()
        for df in (probe_df, indexed_df)
    )
    use_positional_filter = (
        signatures.threshold < _LOW_THRESHOLD and signatures.is_lossless
    )
    tiling = plan_tiling(
        signatures.probed_bands(probe_keys),
        signatures.filed_bands(indexed_keys),
        within,
        streamed=not use_positional_filter,
    )
    probe_keys, indexed_keys = probe_keys.distinct(), indexed_keys.distinct()
    if use_positional_filter:
        return _find_positional_candidates(probe_keys, indexed_keys, signatures, tiling)

    # Every pass reads these rows the same way, so Spark reuses a single shuffle exchange.
    probes = tiling.along_columns(
        signatures.probed_bands(with_fingerprints(probe_keys, "key"))
    )

    def find_pass_candidates(pass_index: int) -> DataFrame:
        keys = get_or_checkpoint(
            f"pass {pass_index} of {tiling.passes}",
            with_fingerprints(tiling.in_pass(indexed_keys, pass_index), "key"),
        )
        # The buckets and the indexed rows share a shuffle only if they need the same columns and filters.
        has_join_keys = reduce(and_, map(F.isnotnull, [*within, "tile"]))
        tiled_keys = (
            tiling.along_lines(signatures.filed_bands(keys))
            .drop("band")
            .filter(has_join_keys)
        )
        join_inputs = (
            _with_summary(tiling.shuffled(df), signatures)
            for df in (probes, tiled_keys)
        )
        return _probe_index(
            *join_inputs, signatures, [*within, "tile"], shuffled_by=["task"]
        ).select(*within, "key", "partner_key")

    return reduce(DataFrame.union, map(find_pass_candidates, range(tiling.passes)))


def _find_positional_candidates(
    probe_df: DataFrame, indexed_df: DataFrame, signatures: Signatures, tiling: Tiling
) -> DataFrame:
    """Find the key pairs in each tile that share enough letters at nearby positions."""
    within = list(tiling.within)
    overlap_ratio = (1 - signatures.edit_share) / 2
    max_bucket_keys = settings.MAX_KEYS_PER_BUCKET.get(indexed_df.sparkSession)

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(
            [batch.select([*within, "key", "is_indexed"]) for batch in batches]
        )
        is_indexed = tile["is_indexed"].to_numpy(zero_copy_only=False)
        probe_rows = tile.drop_columns("is_indexed").filter(~is_indexed)
        indexed_keys = tile["key"].filter(is_indexed)
        for probe_indices, partner_indices in find_candidate_pairs(
            probe_rows["key"], indexed_keys, overlap_ratio, max_bucket_keys
        ):
            yield probe_rows.take(probe_indices).append_column(
                "partner_key", indexed_keys.take(partner_indices)
            )

    tiled_keys = tiling.along_columns(signatures.probed_bands(probe_df)).withColumn(
        "is_indexed", F.lit(False)
    )
    tiled_keys = tiled_keys.union(
        tiling.along_lines(signatures.filed_bands(indexed_df)).withColumn(
            "is_indexed", F.lit(True)
        )
    )
    by_tile = tiling.shuffled(tiled_keys.drop("length", "band")).groupBy(
        "task", "tile", *within
    )
    return by_tile.applyInArrow(
        find_tile_pairs,
        tiled_keys.selectExpr(*within, "key", "key AS partner_key").schema,
    )


def _match_bucket_summaries(probes: DataFrame, signatures: Signatures) -> DataFrame:
    """Pair each probe with the summaries in its bucket (and their ``slot``) that are close in fingerprint and length."""
    probe_budget = "int(summary & 255)"
    partner_budget = "(partner_summary & 255)"
    return probes.selectExpr(
        "*", "posexplode(summaries) AS (slot, partner_summary)"
    ).filter(
        f"4 * bit_count((summary ^ partner_summary) >>> 8) - {probe_budget} <= {partner_budget}"
        f" AND least({probe_budget}, {partner_budget}) >= {signatures.length_ratio}D * (greatest({probe_budget}, {partner_budget}) - 1D)"
    )


def _filter_by_split_fingerprints(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose key can be split into a prefix and suffix that are close to the partner key's halves.

    Only the first of several consecutive matching split points is kept, to limit duplicate pairs.
    """

    def is_close_at(split_pos: str) -> str:
        return f"bit_count(heads[{split_pos}] ^ partner_head) + bit_count(tails[{split_pos}] ^ partner_tail) <= edits"

    exceeds_edit_limit = f"edits > {_MAX_ENCODED_EDITS}"
    return pairs.selectExpr(
        "*", f"posexplode(if({exceeds_edit_limit}, array(0L), heads)) AS (cut, head)"
    ).filter(
        f"{exceeds_edit_limit} OR {is_close_at('cut')} AND if(cut = 0, true, NOT {is_close_at('cut - 1')})"
    )
