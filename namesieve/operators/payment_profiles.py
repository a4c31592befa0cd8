"""Payment data profiling for capacity planning and tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.dates import to_utc_date
from namesieve.functions.names import tokenize_key, name_key
from namesieve.operators.joins import checkpoint_with_stats

# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def estimate_distinct_counterparties(payments: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct counterparty keys, using one HyperLogLog sketch per day."""
    counterparty_key = F.nullif(name_key("counterparty_name"), F.lit(""))
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("booking_date"))
    return (
        payments.groupBy(to_utc_date("booked_at").alias("booking_date"))
        .agg(F.hll_sketch_agg(counterparty_key, _SKETCH_BITS).alias("sketch"))
        .select(
            "booking_date",
            F.hll_sketch_estimate("sketch").alias("names_that_day"),
            F.hll_sketch_estimate(cumulative_sketch).alias("names_to_date"),
        )
    )


def score_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate match score percentiles per program, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "match_score", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        hits.groupBy("program")
        .agg(F.count("*").alias("hit_count"), quantiles.alias("score_at"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("program", "hit_count", F.inline(F.arrays_zip("pct", "score_at")))
        .select("program", "pct", "hit_count", "score_at")
    )


def find_frequent_tokens(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return tokens that occur in the counterparty name of at least ``min_share`` of the payments.

    Payments are counted per name before tokenization, which makes exact counts affordable:
    the cost is dominated by deduplication rather than token counting.
    """
    name_counts = checkpoint_with_stats(
        payments.select("payment_id", "counterparty_name")
        .distinct()
        .groupBy("counterparty_name")
        .count(),
        payments=F.sum("count"),
    )
    return (
        name_counts.frame.select(
            F.explode(tokenize_key(name_key("counterparty_name"))).alias("token"),
            "count",
        )
        .filter(F.col("token") != "")
        .groupBy("token")
        .agg(F.sum("count").alias("estimated_count"))
        .filter(
            F.try_divide("estimated_count", F.lit(name_counts.totals["payments"]))
            >= min_share
        )
    )
