"""Reports for triaging alerts and tuning screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import alert_reports, identity, screening
from namesieve.operators.change_log import build_change_log
from namesieve.operators.entities import find_delisted_entities, get_listed_keys
from namesieve.scratch import checkpoint
from namesieve.sources.inputs import Inputs


def alerts_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert counts and match scores by listing program and entity type."""
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"].select("customer_id", "customer_name")
    listed = get_listed_keys(tables.entities(), "program", "entity_type")
    return alert_reports.summarize_by_program(
        screening.screen(customers, "customer_name", listed)
    )


def alert_rate_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report screening coverage and alert rate by nationality.

    A customer with multiple nationalities is counted under each. ``unscreenable`` customers have no
    usable name.
    """
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"]
    return alert_reports.rate_by_nationality(
        customers, screening.customer_alerts(customers, tables.entities())
    )


def noisiest_listed_names(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the listed names and aliases that raise the most alerts, to prioritize tuning.

    Each row has the name's alert count, exact match count and share of all alerts.
    """
    tables = Inputs(spark, data_dir)
    evidence = screening.alerts_with_evidence(
        tables["customer_book"], tables.entities()
    )
    return alert_reports.top_alerting_names(evidence, count)


def alerts_with_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each alert with whether the customer's birth date and nationality match the entity's.

    ``dob_check`` is same_date, same_year or different, and ``nationality_check`` is same or different.
    Each is unknown if either side lacks the value. The checks support triage and never drop an alert.
    """
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"]
    entities = checkpoint(tables.entities())
    alerts = screening.customer_alerts(customers, entities)
    return identity.check_alerts(alerts, customers, entities).drop("place_check")


def alerts_on_delisted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that persist only because delisted entities are retained in the table.

    A customer whose ``live_alerts`` is 0 matches no entity in the latest load and could be cleared.
    """
    tables = Inputs(spark, data_dir)
    entities = checkpoint(tables.entities())
    alerts = screening.customer_alerts(tables["customer_book"], entities)
    return alert_reports.find_delisted_alerts(
        alerts, find_delisted_entities(entities, tables["list_rows"])
    )


def alerts_by_list_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts raised and cleared by each list version, to measure its review workload."""
    tables = Inputs(spark, data_dir)
    return alert_reports.summarize_by_list_version(
        tables["customer_book"], build_change_log(tables["list_rows"])
    )


def alert_review_sample(
    spark: SparkSession, data_dir: str, per_band: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of alerts, stratified by score band.

    ``sample_weight`` is the number of alerts in the band that a sampled alert represents, for extrapolation.
    """
    tables = Inputs(spark, data_dir)
    alerts = screening.customer_alerts(tables["customer_book"], tables.entities())
    return alert_reports.review_sample(alerts, per_band, seed)


def threshold_sweep(spark: SparkSession, data_dir: str, lowest: int = 80) -> DataFrame:
    """Report alert volume at each integer threshold from ``lowest`` to 100.

    Returns one row per threshold, with counts of alerts, distinct customers and distinct entities.
    """
    tables = Inputs(spark, data_dir)
    alerts = screening.customer_alerts(
        tables["customer_book"], tables.entities(), lowest
    )
    return alert_reports.threshold_sweep(alerts, lowest)
