"""Mix sources to target weights with exact word counts, using only built-in Spark functions.

Each source's documents are ordered pseudo-randomly by hash. The mix takes full epochs of the source, then fills
the remaining word budget in that order. The hashes are uniform, so equal-width hash ranges partition even the
largest source without skew. A document's word offset is a running sum within its range plus the total of all
preceding ranges, which is computed the same way over blocks of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve import settings
from namesieve.llm.documents import (
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    align_column_order,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.ranking import with_rank
from namesieve.scratch import checkpoint

MAX_EPOCHS = 3

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_RANGES_PER_PARTITION = 8
_RANGES_PER_BLOCK = 64
_RESULT_COLUMNS = ["size", "source_size", "target", "taken"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Compute how many words each document contributes to a mix of ``share`` times the corpus size.

    The total is allocated to sources in proportion to ``weights`` (``source``, ``weight``). Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed. Adds the document's ``size`` in words, its
    ``source_size`` and ``target``, and the number of words ``taken`` across all epochs. Per source, ``taken`` sums
    to the rounded target and at most one document is truncated. Sampling is deterministic for a given ``seed``.

    Null text counts as zero words, and a null source is treated as its own source. Sources without a positive
    weight contribute nothing. Rows are not deduplicated or filtered by id.
    """
    sized_docs = checkpoint_with_stats(
        docs.select(
            _source_join_key(),
            F.coalesce(
                F.regexp_count("text", F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
            )
            .cast("bigint")
            .alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
            pack_passthrough_columns(keep),
        ),
        words=F.sum("size"),
    )
    targets = _compute_source_targets(
        sized_docs.frame, weights, share * sized_docs.totals["words"], max_epochs
    )
    with_offsets = _with_word_offsets(sized_docs.frame, targets, sized_docs.rows)
    epoch_size = F.greatest("source_size", F.lit(1))
    budget = F.round("target").cast("bigint")
    partial_epoch_words = F.least(
        "size", F.greatest(budget % epoch_size - F.col("words_before"), F.lit(0))
    )
    words_taken = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return unpack_passthrough_columns(
        with_offsets.withColumn("taken", words_taken), _RESULT_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by ``plan_mix``, with one row per sampled document and 1-based ``epoch``.

    Keeps the input columns and adds ``n_words``, the number of words each row contributes. The ``text`` of the
    document that exhausts a source's budget is truncated to fit.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id", "source", "text", pack_passthrough_columns(passthrough_cols)
    )
    planned = plan_mix(
        packed, weights, share, max_epochs, seed, keep=["text", PASSTHROUGH_COLUMN]
    ).filter("taken > 0")
    exploded = planned.selectExpr(
        "*", "explode(sequence(1, int(ceil(taken / size)))) AS epoch"
    ).selectExpr("*", "least(size, taken - (epoch - 1) * size) AS n_words")
    words = F.split("text", f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    prefix = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    truncated = exploded.withColumn(
        "text",
        F.when(F.col("n_words") < F.col("size"), prefix).otherwise(F.col("text")),
    )
    return align_column_order(
        unpack_passthrough_columns(truncated, ["text", "epoch", "n_words"]), docs
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, total_words: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_rows``, ``source_size`` and ``target`` for each source.

    Uses water-filling: the words per unit of weight are increased until no additional source reaches its cap.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(F.nanvl("weight", F.lit(0.0))).alias("weight")
    )
    sizes = docs.groupBy("source_key").agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    sources = checkpoint(
        sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (total_words - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            return sources.withColumn(
                "target", F.least(cap, level * F.col("weight"))
            ).drop("weight")
        level = next_level


def _with_word_offsets(docs: DataFrame, sources: DataFrame, num_rows: int) -> DataFrame:
    """Join ``sources`` and add ``words_before``, each row's word offset within its source in hash order."""
    spark = docs.sparkSession
    target_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_range = min(
        num_rows // target_ranges + 1, settings.MAX_ROWS_PER_KEY.get(spark)
    )
    normalized_hash = F.col("draw") / 2.0**64 + 0.5
    with_ranges = sized_join(docs, sources, "source_key").withColumn(
        "range",
        F.floor(normalized_hash * F.ceil(F.col("source_rows") / rows_per_range)),
    )
    block_keys = ["source_key", "block"]
    range_keys = ["source_key", "range"]
    ranges = checkpoint(
        _sum_sizes(with_ranges, range_keys).withColumn(
            "block", F.floor(F.col("range") / _RANGES_PER_BLOCK)
        )
    )
    block_offsets = _sum_sizes(ranges, block_keys).select(
        *block_keys, _exclusive_running_sum(["source_key"], "block").alias("offset")
    )
    range_offsets = sized_join(ranges, block_offsets, block_keys).select(
        *range_keys,
        (F.col("offset") + _exclusive_running_sum(block_keys, "range")).alias("offset"),
    )
    offset_in_range = _exclusive_running_sum(
        range_keys, "draw", F.xxhash64(F.col(PASSTHROUGH_COLUMN).cast("string"))
    )
    return sized_join(with_ranges, range_offsets, range_keys).withColumn(
        "words_before", F.col("offset") + offset_in_range
    )


def _sum_sizes(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy(group_cols).agg(F.sum("size").alias("size"))


def _exclusive_running_sum(
    partition_cols: list[str], *order_cols: Column | str
) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")
