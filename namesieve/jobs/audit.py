"""Audit queries on the stored entity table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.time_travel import version_diff
from namesieve.sources.entity_table import EntityTable


def history(spark: SparkSession, entity_path: str, limit: int = 10) -> DataFrame:
    """Return the latest versions of the entity table, each with its run, changed row counts and timestamp."""
    return EntityTable(spark, entity_path).history(limit)


def entities(
    spark: SparkSession,
    entity_path: str,
    version: int | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Return the current entities, or a snapshot as of a version or timestamp."""
    if version is not None and moment is not None:
        raise ValueError("Give a version or a moment, not both")
    table = EntityTable(spark, entity_path)
    if version is not None:
        return table.at_version(version)
    return table.read() if moment is None else table.at_time(moment)


def diff(
    spark: SparkSession, entity_path: str, old_version: int, new_version: int
) -> DataFrame:
    """Return the fields that differ between two versions of the entity table."""
    return version_diff(
        EntityTable(spark, entity_path).changes.read(), old_version, new_version
    )
