"""Screening queries over the payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import memos, payment_profiles, payments, screening
from namesieve.operators.change_log import build_change_log, build_record_periods
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.time_travel import validity_periods, with_version_at
from namesieve.sources.inputs import Inputs


def screen_payments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each payment against the list as of its booking time, and report the list version used.

    Returns one row per payment and matching entity. Payments booked before the first load never match.
    """
    tables = Inputs(spark, data_dir)
    change_log = build_change_log(tables["list_rows"])
    hits = payments.screen_at_booking_time(
        tables["payments"], validity_periods(change_log)
    )
    return with_version_at(hits, "booked_at", change_log).select(
        "payment_id",
        "entity_id",
        "list_version",
        "matched_entity_name",
        "program",
        "match_score",
    )


def payment_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments to counterparties that match the current list but did not at booking time.

    Returns one row per payer and entity. ``before_listing`` counts payments made before the entity was
    first listed; the rest were missed because it was listed under different names at the time.
    """
    tables = Inputs(spark, data_dir)
    return payments.screen_lookback(
        tables["payments"], build_record_periods(tables["list_rows"])
    )


def screen_payment_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed names and aliases mentioned anywhere in a payment memo, in any token order.

    Returns one row per payment and entity, with the token position of the first mention. Single-token
    names are excluded because they are too common in free text.
    """
    tables = Inputs(spark, data_dir)
    return memos.find_mentions(tables["payments"], tables.entities())


def alerted_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each alerted customer's outgoing payments, overall and since the matching entity was listed.

    Reversals are subtracted, and each payment is counted once even if its customer has multiple alerts.
    """
    tables = Inputs(spark, data_dir)
    names = screening.customer_names(tables["customer_book"])
    alerts = screening.screen(
        names, "customer_name", get_listed_keys(tables.entities(), "first_seen_at")
    )
    return payments.compute_exposure(tables["payments"], alerts)


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct counterparty names to screen.

    Returns one row per UTC booking date. The estimates are usually within 1%.
    """
    return payment_profiles.estimate_distinct_counterparties(
        Inputs(spark, data_dir)["payments"]
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment hit score quantiles per program, to show the impact of a stricter threshold.

    Returns four rows per program: the 10th, 50th, 90th and 99th percentiles.
    """
    tables = Inputs(spark, data_dir)
    hits = payments.screen_at_booking_time(
        tables["payments"], build_record_periods(tables["list_rows"])
    )
    return payment_profiles.score_quantiles(hits)


def approx_frequent_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tokens in counterparty names, which make poor blocking keys and inflate scores.

    A token is reported if it occurs in the counterparty name of at least 0.5% of payments.
    """
    return payment_profiles.find_frequent_tokens(Inputs(spark, data_dir)["payments"])
