"""Screen payments and aggregate the amounts of those with hits.

The feed can contain exact duplicates. Only payments to matched names are deduplicated, and this happens
before the join to entities, so shuffle size does not grow with the product of payments and entities.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.dates import to_micros, period_index
from namesieve.functions.names import has_tokens
from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.joins import SizedFrame, checkpoint_with_stats, sized_join
from namesieve.operators.screening import ALERT_KEY_COLUMNS, find_best_matches
from namesieve.operators.similarity_join import similarity_join
from namesieve.operators.time_travel import is_in_period
from namesieve.scratch import checkpoint

CASE_GAP = timedelta(hours=168)


def total_cents(condition: Column | None = None) -> Column:
    """Sum the signed amounts, optionally filtered by ``condition``. Returns 0 instead of null."""
    amount = F.col("amount_cents")
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )


def screen_at_booking_time(
    payments: DataFrame, entity_history: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Match each payment's counterparty against the entities listed as of its booking time.

    ``entity_history`` holds entity records with ``valid_from`` and ``valid_to``. Every name that
    was ever listed is matched once, and the hits are then filtered by validity period.
    Both sides of the final join are checkpointed, so the result can be reused without persisting it.
    """
    listed_keys = get_listed_keys(
        entity_history, "valid_from", "valid_to", "entity_name_clean", "program"
    )
    hits = checkpoint_with_stats(
        find_best_matches(payments, "counterparty_name", listed_keys, threshold)
    )
    payees = payments.select("payment_id", "booked_at", "counterparty_name")
    candidates = sized_join(
        payees,
        hits.frame.select("counterparty_name").distinct(),
        "counterparty_name",
        "left_semi",
    )
    return (
        sized_join(
            checkpoint(candidates.distinct()),
            hits,
            "counterparty_name",
            where=is_in_period("booked_at"),
        )
        .withColumnRenamed("entity_name_clean", "matched_entity_name")
        .select(
            "payment_id",
            "booked_at",
            "entity_id",
            "matched_entity_name",
            "program",
            "match_score",
        )
    )


def screen_lookback(
    payments: DataFrame, entity_history: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Aggregate, per payer and entity, the payments that match the current list but did not match when booked.

    Payments are pre-aggregated to limit fan-out, as a common name joins all its payments to all its entities.
    """
    with_first_listed = entity_history.withColumn(
        "first_listed_at", F.min("valid_from").over(Window.partitionBy("entity_id"))
    )
    listed_keys = get_listed_keys(
        with_first_listed, "first_listed_at", "valid_from", "valid_to"
    )
    # The collected set is bounded: an entity has at most one validity period per load.
    current_hits = checkpoint_with_stats(
        similarity_join(
            payments.select("counterparty_name"),
            "counterparty_name",
            listed_keys,
            threshold,
        )
        .groupBy("counterparty_name", "entity_id", "first_listed_at")
        .agg(F.collect_set(F.struct("valid_from", "valid_to")).alias("matched"))
        .filter("exists(matched, p -> p.valid_to IS NULL)")
    )
    matched_at_booking = F.expr(
        "exists(matched, p -> p.valid_from <= earliest AND coalesce(earliest < p.valid_to, true))"
    )
    totals = _totals_between_changes(payments, current_hits.frame)
    return (
        sized_join(totals, current_hits, "counterparty_name", where=~matched_at_booking)
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum("cents").alias("total_cents"),
            F.min("earliest").alias("first_booked_at"),
            F.max("latest").alias("last_booked_at"),
            F.expr(
                "sum(if(earliest < first_listed_at, payments, 0)) AS before_listing"
            ),
        )
    )


def _totals_between_changes(payments: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate payments by payer, name and interval between changes to its ``hits``; each group screens identically."""
    change_time = F.expr(
        "explode(concat(matched.valid_from, matched.valid_to, array(first_listed_at))) AS moment"
    )
    # The collected set is bounded: a name's hits change at most once per load.
    changes = (
        hits.select("counterparty_name", change_time)
        .groupBy("counterparty_name")
        .agg(F.collect_set("moment").alias("moments"))
    )
    payment_columns = [
        "payment_id",
        "customer_id",
        "counterparty_name",
        "amount_cents",
        "booked_at",
    ]
    return (
        sized_join(payments.select(payment_columns), changes, "counterparty_name")
        .selectExpr(
            *payment_columns,
            "aggregate(moments, 0, (passed, at) -> passed + int(at <= booked_at)) AS changes_before",
        )
        .distinct()
        .groupBy("customer_id", "counterparty_name", "changes_before")
        .agg(
            F.count("*").alias("payments"),
            total_cents().alias("cents"),
            F.min("booked_at").alias("earliest"),
            F.max("booked_at").alias("latest"),
        )
    )


def compute_exposure(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Total each alerted customer's payments, overall and since the earliest ``first_seen_at`` of a matched entity."""
    alerted_customers = checkpoint_with_stats(
        alerts.groupBy("customer_id").agg(
            F.count_distinct("entity_id").alias("entity_count"),
            F.max("match_score").alias("best_score"),
            F.min("first_seen_at").alias("listed_since"),
        )
    )
    payment_columns = ["payment_id", "customer_id", "amount_cents", "booked_at"]
    booked_since_listing = F.col("booked_at") >= F.col("listed_since")
    totals = (
        sized_join(payments.select(payment_columns), alerted_customers, "customer_id")
        .select(*payment_columns, "listed_since")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("payment_count"),
            total_cents().alias("total_cents"),
            F.count_if(booked_since_listing).alias("payments_since"),
            total_cents(booked_since_listing).alias("cents_since"),
        )
    )
    return alerted_customers.frame.join(totals, "customer_id", "left").fillna(0)


def add_decisions(
    payments: DataFrame,
    listed_keys: DataFrame | SizedFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Screen payments against ``listed_keys``, adding the ``decision``, hit count and best match to each."""
    match_summary = (
        find_best_matches(payments, "counterparty_name", listed_keys, threshold)
        .groupBy("counterparty_name")
        .agg(
            F.count("*").cast("int").alias("hit_count"),
            F.min_by("entity_id", F.struct(-F.col("match_score"), "entity_id")).alias(
                "entity_id"
            ),
            F.max("match_score").alias("match_score"),
        )
    )
    decision = (
        F.when(F.col("hit_count") > 0, "hold")
        .when(has_tokens("counterparty_name"), "release")
        .otherwise("unscreenable")
    )
    screened_payments = sized_join(
        payments, match_summary, "counterparty_name", "left"
    ).fillna(0, ["hit_count"])
    return screened_payments.withColumn("decision", decision)


def window_totals(
    decisions: DataFrame,
    length: timedelta = timedelta(hours=24),
    step: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Aggregate screened payments over sliding windows. ``length`` must be a multiple of ``step``.

    Payments are pre-aggregated per step, so only those totals are replicated across the overlapping windows.
    """
    if length % step:
        raise ValueError(f"Windows of {length} cannot start every {step}")
    slide_duration, window_duration = (
        f"{to_micros(duration)} microseconds" for duration in (step, length)
    )
    is_held = F.col("decision") == "hold"
    step_totals = decisions.groupBy(
        F.window("booked_at", slide_duration).getField("start").alias("step_start")
    ).agg(
        F.count("*").alias("payment_count"),
        F.count_if(is_held).alias("held_count"),
        total_cents(is_held).alias("held_cents"),
    )
    window_start = F.window("step_start", window_duration, slide_duration).getField(
        "start"
    )
    return combine_window_totals(step_totals.withColumn("window_start", window_start))


def combine_window_totals(totals: DataFrame) -> DataFrame:
    """Sum partial ``window_totals`` results into one row per window."""
    metric_columns = ("payment_count", "held_count", "held_cents")
    return totals.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def single_payment_cases(decisions: DataFrame) -> DataFrame:
    """Create one case per held payment, as input to ``combine_cases``."""
    return decisions.filter(F.col("decision") == "hold").selectExpr(
        *ALERT_KEY_COLUMNS,
        "booked_at AS opened_at",
        "booked_at AS last_hit_at",
        "1L AS payment_count",
        "coalesce(amount_cents, 0) AS total_cents",
    )


def combine_cases(cases: DataFrame, gap: timedelta = CASE_GAP) -> DataFrame:
    """Sessionize cases per customer and entity, merging those that are at most ``gap`` apart.

    Cases opened in the same time bucket of length ``gap`` always merge. Pre-aggregating them limits
    the window to one row per bucket, regardless of how many payments a payer has made.
    """
    aggregates = [
        F.min("opened_at").alias("opened_at"),
        F.max("last_hit_at").alias("last_hit_at"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_cents").alias("total_cents"),
    ]
    case_window = Window.partitionBy(ALERT_KEY_COLUMNS).orderBy("opened_at")
    previous_hit_at = F.max("last_hit_at").over(
        case_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cases.groupBy(
            *ALERT_KEY_COLUMNS, period_index("opened_at", gap).alias("period")
        )
        .agg(*aggregates)
        .withColumn(
            "after_gap",
            F.unix_micros("opened_at") - F.unix_micros(previous_hit_at)
            > to_micros(gap),
        )
        .withColumn("case_no", F.count_if("after_gap").over(case_window))
        .groupBy(*ALERT_KEY_COLUMNS, "case_no")
        .agg(*aggregates)
        .drop("case_no")
    )
