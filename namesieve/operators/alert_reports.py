"""Alert reports for tuning screening and planning analyst workload.

Unless stated otherwise, ``alerts`` has one row per customer_id and entity_id, with its match_score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.names import has_tokens
from namesieve.functions.scores import score_band
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.identity import clean_nationality
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.screening import ALERT_KEY_COLUMNS, customer_names, screen
from namesieve.scratch import checkpoint


def summarize_by_program(alerts: DataFrame) -> DataFrame:
    """Aggregate counts and match scores by ``program`` and ``entity_type``, without deduplicating alerts."""
    return alerts.groupBy("program", "entity_type").agg(
        F.count("*").alias("alert_count"),
        F.count_distinct(F.nullif("customer_id", F.lit(""))).alias("customer_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.max("match_score").alias("max_score"),
        F.avg("match_score").alias("mean_score"),
    )


def rate_by_nationality(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count total, unscreenable (no usable name) and alerted customers per nationality, with the alert rate."""
    customer_nationalities = checkpoint(
        customers.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", clean_nationality("nationality").alias("nationality"))
        .agg((F.count_if(has_tokens("customer_name")) > 0).alias("has_name"))
    )
    unscreenable = (
        customer_nationalities.groupBy("customer_id")
        .agg(F.bool_or("has_name").alias("has_name"))
        .filter("NOT has_name")
    )
    # A customer without a usable name cannot raise an alert, so the statuses are mutually exclusive.
    statuses = unscreenable.selectExpr("customer_id", "'unscreenable' AS mark").union(
        alerts.selectExpr("customer_id", "'alerted'").distinct()
    )
    return (
        sized_join(customer_nationalities, statuses, "customer_id", "left")
        .groupBy("nationality")
        .agg(
            F.count("*").alias("customer_count"),
            *(
                F.count_if(F.col("mark") == status).alias(status)
                for status in ("unscreenable", "alerted")
            ),
        )
        .withColumn("alert_rate", F.col("alerted") / F.col("customer_count"))
    )


def top_alerting_names(evidence: DataFrame, limit: int = 50) -> DataFrame:
    """Return the listed names that raise the most alerts. ``evidence`` holds alerts with ``matched_on``."""
    name_counts = checkpoint_with_stats(
        evidence.groupBy("entity_id", "matched_on").agg(
            F.count("*").alias("alert_count"),
            F.count_if(F.col("match_score") == 100).alias("exact_count"),
        ),
        alerts=F.sum("alert_count"),
    )
    order = [F.desc("alert_count"), "entity_id", "matched_on"]
    alert_share = F.try_divide(
        "alert_count", F.lit(name_counts.totals["alerts"])
    ).alias("alert_share")
    top_names = name_counts.frame.orderBy(*order).limit(limit)
    return top_names.select(
        F.row_number().over(Window.orderBy(*order)).alias("noise_rank"),
        "*",
        alert_share,
    )


def find_delisted_alerts(alerts: DataFrame, delisted: DataFrame) -> DataFrame:
    """Return alerts on delisted entities, with each customer's count of remaining live alerts."""
    enriched_alerts = checkpoint(
        sized_join(
            alerts, delisted.select("entity_id", "delisted_at"), "entity_id", "left"
        )
    )
    live_counts = enriched_alerts.groupBy("customer_id").agg(
        F.count_if(F.isnull("delisted_at")).alias("live_alerts")
    )
    stale_alerts = sized_join(
        enriched_alerts.filter(F.isnotnull("delisted_at")), live_counts, "customer_id"
    )
    return stale_alerts.select(
        *ALERT_KEY_COLUMNS, "match_score", "delisted_at", "live_alerts"
    )


def summarize_by_list_version(customers: DataFrame, change_log: DataFrame) -> DataFrame:
    """Count the alerts raised, cleared and open at each version of ``change_log``.

    Every name ever listed is matched once. A match is valid from its record's version until the
    entity's next version, so a match that carries over to the next record nets to zero there.
    """
    next_version = F.lead("version").over(
        Window.partitionBy("entity_id").orderBy("version")
    )
    records = change_log.withColumn("next_version", next_version).filter(
        "change_type <> 'delete'"
    )
    transitions = (
        screen(
            customer_names(customers),
            "customer_name",
            get_listed_keys(records, "version", "next_version"),
        )
        .selectExpr(
            *ALERT_KEY_COLUMNS,
            "stack(2, version, 1, next_version, -1) AS (version, step)",
        )
        .filter("version IS NOT NULL")
        .groupBy(*ALERT_KEY_COLUMNS, "version")
        .agg(F.expr("min(step) > 0 AS raised"), F.expr("max(step) < 0 AS cleared"))
    )
    # The unpartitioned window is safe because there is only one row per version.
    open_alerts = F.sum(F.col("raised") - F.col("cleared")).over(
        Window.orderBy("version")
    )
    return (
        transitions.unionByName(
            change_log.select("version", "changed_at"), allowMissingColumns=True
        )
        .groupBy("version")
        .agg(
            F.max("changed_at").alias("changed_at"),
            *(F.count_if(flag).alias(flag) for flag in ("raised", "cleared")),
        )
        .withColumn("open_alerts", open_alerts)
    )


def flag_new_alerts(matches: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true for customer-entity pairs that are not already in ``alerts``."""
    return matches.join(
        alerts.selectExpr(*ALERT_KEY_COLUMNS, "false AS is_new"),
        ALERT_KEY_COLUMNS,
        "left",
    ).fillna(True, ["is_new"])


def review_sample(alerts: DataFrame, per_band: int = 25, seed: int = 0) -> DataFrame:
    """Draw a sample stratified by score band, with sampling weights. It is deterministic for a given seed.

    Spark keeps only ``per_band`` rows per band and task before the shuffle.
    """
    banded = checkpoint(
        alerts.withColumn("score_band", score_band(F.col("match_score")))
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_band))
    sample_window = Window.partitionBy("score_band").orderBy(
        F.xxhash64(F.lit(seed), *ALERT_KEY_COLUMNS), *ALERT_KEY_COLUMNS
    )
    sampled = banded.withColumn("place", F.row_number().over(sample_window)).filter(
        F.col("place") <= per_band
    )
    weighted = sampled.join(
        banded.groupBy("score_band").agg(weight.alias("sample_weight")), "score_band"
    )
    return weighted.select(
        *ALERT_KEY_COLUMNS, "match_score", "score_band", "sample_weight"
    )


def threshold_sweep(alerts: DataFrame, min_threshold: int) -> DataFrame:
    """Count alerts, customers and entities at each integer threshold, given the alerts at ``min_threshold``."""
    count_conditions = {
        "alert_count": "customer_id IS NOT NULL AND entity_id IS NOT NULL",
        "customer_count": "customer_id IS NOT NULL AND entity_id IS NULL",
        "entity_count": "customer_id IS NULL AND entity_id IS NOT NULL",
    }
    max_thresholds = alerts.groupingSets(
        [ALERT_KEY_COLUMNS, ["customer_id"], ["entity_id"]], *ALERT_KEY_COLUMNS
    ).agg(F.floor(F.max("match_score")).alias("threshold"))
    all_thresholds = alerts.sparkSession.range(
        min_threshold, 101, numPartitions=1
    ).toDF("threshold")
    cumulative_window = Window.orderBy(F.desc("threshold"))
    return (
        max_thresholds.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            F.col("threshold").cast("int"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in count_conditions
            ),
        )
    )
