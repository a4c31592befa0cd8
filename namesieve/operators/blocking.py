"""Blocked and approximate screening that trades recall for speed, with cost and recall reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.names import name_key, sound_codes
from namesieve.functions.scores import ALERT_THRESHOLD, SCORE_BANDS, score_band
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.joins import sized_join
from namesieve.operators.screening import (
    ALERT_KEY_COLUMNS,
    find_best_matches,
    best_scores,
    customer_keys,
    customer_names,
    screen,
)
from namesieve.operators.signatures import CoarseSignatures
from namesieve.operators.similarity_join import checkpoint_listed, similarity_join
from namesieve.scratch import checkpoint

# Maps each scheme to a function that returns the blocking keys for a name key.
BLOCKING_SCHEMES: dict[str, Callable[[Column | str], Column]] = {
    "first_letter": lambda key: F.array(F.substring(key, 1, 1)),
    "phonetic": sound_codes,
}


def blocked_alerts(
    customers: DataFrame,
    entities: DataFrame,
    scheme: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return alerts for names that share a blocking key under ``scheme``, one of ``BLOCKING_SCHEMES``.

    The blocking key only narrows the similarity join, so even a very large block avoids an all-pairs comparison.
    """
    names = customer_names(customers)
    block_fn = BLOCKING_SCHEMES[scheme]
    customer_blocks = (
        names.select("customer_name")
        .distinct()
        .withColumn("block", F.explode(block_fn(name_key("customer_name"))))
    )
    listed_blocks = get_listed_keys(entities).withColumn(
        "block", F.explode(block_fn("listed_key"))
    )
    matches = find_best_matches(
        customer_blocks, "customer_name", listed_blocks, threshold, within=["block"]
    )
    return best_scores(sized_join(names, matches, "customer_name"), *ALERT_KEY_COLUMNS)


def approximate_alerts(
    customers: DataFrame, entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return a high-recall subset of ``customer_alerts``, with exact scores.

    A coarse pass selects customers with at least one match, and only those are fully screened.
    A customer therefore gets either all of their alerts or none, and is missed only if every
    match is a long name that differs in at least four positions.
    """
    names = customer_names(customers)
    listed = checkpoint_listed(get_listed_keys(entities))
    coarse_matches = similarity_join(
        names.drop("customer_id"),
        "customer_name",
        listed,
        threshold,
        scheme=CoarseSignatures,
    )
    candidates = sized_join(
        names, coarse_matches.select("customer_name").distinct(), "customer_name"
    )
    names = checkpoint(
        sized_join(names, candidates.select("customer_id").distinct(), "customer_id")
    )
    return best_scores(
        screen(names, "customer_name", listed, threshold), *ALERT_KEY_COLUMNS
    )


def block_sizes(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """Count distinct customer and listed keys per scheme and block, with each block's share of comparisons."""
    keys = (
        customer_keys(customers)
        .selectExpr("name_key AS key", "true AS is_customer")
        .union(get_listed_keys(entities).selectExpr("listed_key", "false"))
        .distinct()
    )
    scheme_blocks = (
        F.struct(F.lit(name).alias("scheme"), block_fn("key").alias("blocks"))
        for name, block_fn in BLOCKING_SCHEMES.items()
    )
    # The alphabet bounds the number of blocks, so the window partitions stay small.
    total_comparisons = F.sum(F.col("comparisons").cast("double")).over(
        Window.partitionBy("scheme")
    )
    return (
        keys.select("is_customer", F.inline(F.array(*scheme_blocks)))
        .select("is_customer", "scheme", F.explode("blocks").alias("block_key"))
        .groupBy("scheme", "block_key")
        .agg(
            F.expr("count_if(is_customer) AS customer_keys"),
            F.expr("count_if(NOT is_customer) AS listed_keys"),
        )
        .withColumn("comparisons", F.col("customer_keys") * F.col("listed_keys"))
        .withColumn("work_share", F.try_divide("comparisons", total_comparisons))
    )


def recall_report(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute recall relative to full screening for each blocking scheme and score band.

    A scheme finds exactly the matches whose keys share a block, so one full screening run is enough.
    """
    names = customer_names(customers)
    shares_block = {
        scheme: F.arrays_overlap(
            block_fn(name_key("customer_name")), block_fn("listed_key")
        )
        for scheme, block_fn in BLOCKING_SCHEMES.items()
    }
    matches = similarity_join(
        names.select("customer_name"), "customer_name", get_listed_keys(entities)
    )
    alerts = (
        sized_join(
            names, matches.withColumns(shares_block).drop("listed_key"), "customer_name"
        )
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(
            score_band(F.max("match_score")).alias("score_band"),
            *(F.bool_or(s).alias(s) for s in BLOCKING_SCHEMES),
        )
    )
    all_bands = customers.sparkSession.range(1).select(
        F.explode(F.lit(list(SCORE_BANDS))).alias("score_band")
    )
    return (
        alerts.unionByName(all_bands, allowMissingColumns=True)
        .unpivot("score_band", list(BLOCKING_SCHEMES), "scheme", "is_found")
        .groupBy("scheme", "score_band")
        .agg(
            F.count("is_found").alias("full_alerts"),
            F.count_if("is_found").alias("found"),
        )
        .selectExpr(
            "*",
            "full_alerts - found AS missed",
            "try_divide(found, full_alerts) AS recall",
        )
    )
