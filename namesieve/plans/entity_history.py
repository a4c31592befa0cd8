"""Change log and time travel queries for the entity table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import timestamp_literal
from namesieve.operators import time_travel
from namesieve.operators.change_log import (
    build_change_log,
    build_record_periods,
    build_listing_periods,
)
from namesieve.scratch import new_work_dir
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.inputs import Inputs
from namesieve.sources.parquet_table import ParquetTable

DEFAULT_MOMENT = datetime(2025, 2, 15, tzinfo=timezone.utc)


def _build_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_change_log(Inputs(spark, data_dir)["list_rows"])


def entity_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change log of entities inserted or updated by each load, with the run ID.

    Returns one row per version and changed entity, with its new values. Versions are consecutive from 0.
    """
    table = EntityTable(spark, new_work_dir(spark))
    table.upsert(Inputs(spark, data_dir)["list_rows"])
    return table.changes.read().drop("_updated_at")


def entity_table_history(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most recent versions of the entity table, newest first.

    Each row has the run ID, the inserted and updated row counts, and the resulting table size.
    """
    return time_travel.version_history(_build_change_log(spark, data_dir), limit).drop(
        "deleted"
    )


def entities_at_previous_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the entity table at ``version``, which defaults to the one before the latest."""
    change_log = _build_change_log(spark, data_dir)
    return time_travel.at_version(
        change_log,
        time_travel.latest_version(change_log) - 1 if version is None else version,
    )


def entities_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return a full snapshot of the entity table as of ``moment``, e.g. for a regulatory request.

    Loads ingested exactly at ``moment`` are included. Each row has the ``version`` that last changed it.
    """
    rows_as_of = Inputs(spark, data_dir)["list_rows"].filter(
        F.col("ingested_at") <= timestamp_literal(moment)
    )
    return time_travel.latest_state(build_change_log(rows_as_of))


def entity_version_diff(
    spark: SparkSession,
    data_dir: str,
    old_version: int = 0,
    new_version: int | None = None,
) -> DataFrame:
    """Return a field-level diff between two versions, by default the first and the latest.

    All fields of a new entity are reported as added. Changes reverted between the versions are omitted.
    """
    change_log = _build_change_log(spark, data_dir)
    end_version = (
        time_travel.latest_version(change_log) if new_version is None else new_version
    )
    return time_travel.version_diff(change_log, old_version, end_version)


def entity_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the entity history as SCD Type 2 records for point-in-time joins.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. ``confirmations`` counts the loads that
    contained the record.
    """
    table = ParquetTable(spark, new_work_dir(spark))
    table.replace(build_record_periods(Inputs(spark, data_dir)["list_rows"]))
    return table.read()


def entity_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's continuous listing periods, with a separate row for each relisting."""
    return build_listing_periods(Inputs(spark, data_dir)["list_rows"])


def lookup_entities_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of point-in-time entity lookups for auditing.

    ``status`` is listed, delisted (absent from the load in effect at that time), unknown (not yet listed)
    or invalid (the lookup lacks a valid entity ID or timestamp).
    """
    tables = Inputs(spark, data_dir)
    raw_rows = tables["list_rows"]
    return time_travel.lookup_as_of(
        tables["list_lookups"],
        build_change_log(raw_rows),
        build_listing_periods(raw_rows),
    )
