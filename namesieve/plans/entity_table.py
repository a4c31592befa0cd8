"""Queries that clean the list and maintain the entity table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import timestamp_literal
from namesieve.jobs.merge import merge_each_load_twice, merge_entities, restore_entities
from namesieve.operators import entities, time_travel
from namesieve.schemas import ENTITY_VALUES, RECORD_FIELDS
from namesieve.scratch import new_work_dir
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.inputs import Inputs


def clean_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each load to one typed record per entity, the input to all merges and audits.

    ``raw_rows`` counts the record's source rows, including duplicate and conflicting ones.
    """
    records = entities.deduplicate_per_load(Inputs(spark, data_dir)["list_rows"])
    return records.select(
        "ingested_at", "entity_id", *entities.expand_record_columns(), "raw_rows"
    )


def clean_and_merge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job over the raw history and return the current record of every entity ever listed.

    ``_updated_at`` is the time of the last load that changed the entity, not the last that contained it.
    """
    path = new_work_dir(spark)
    merge_entities(spark, Inputs(spark, data_dir).path("list_rows"), path)
    return (
        EntityTable(spark, path)
        .read()
        .select("entity_id", *ENTITY_VALUES, "_updated_at")
    )


def merge_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest load into a table built from all earlier loads, and return each entity's outcome.

    The outcome is inserted, updated, unchanged, or retained if the entity is absent from the load.
    """
    earlier_loads, latest_load = entities.split_latest_load(
        Inputs(spark, data_dir)["list_rows"]
    )
    table = EntityTable(spark, new_work_dir(spark))
    table.upsert(earlier_loads)
    previous_commit = table.last_commit()
    table.upsert(latest_load)
    return time_travel.merge_outcomes(
        table.read(), latest_load, table.changes.read(after=previous_commit)
    )


def merge_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that merging a load is idempotent.

    Each load is upserted into a stored table twice in a row. Returns one row per load and attempt, with
    the changes that upsert committed; the second attempt must be a no-op.
    """
    return merge_each_load_twice(
        EntityTable(spark, new_work_dir(spark)), Inputs(spark, data_dir)["list_rows"]
    )


def restore_entity_table(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 2, 15, tzinfo=timezone.utc),
    restored_at: datetime = datetime(2025, 2, 27, tzinfo=timezone.utc),
) -> DataFrame:
    """Roll back the entity table after bad loads, resume merging, and return the change log.

    Merges the loads before ``restored_at``, restores the table to its state at ``moment`` as a new
    version flagged ``is_restore``, then merges the remaining loads.
    """
    raw_rows = Inputs(spark, data_dir)["list_rows"]
    path = new_work_dir(spark)
    table = EntityTable(spark, path)
    is_before_restore = F.col("ingested_at") < timestamp_literal(restored_at)
    table.upsert(raw_rows.filter(is_before_restore))
    restore_entities(spark, path, moment=moment, restored_at=restored_at)
    table.upsert(raw_rows.filter(~is_before_restore))
    change_log = table.changes.read().fillna(False, ["is_restore"])
    return change_log.select(
        "version",
        "entity_id",
        "change_type",
        "is_restore",
        "changed_at",
        *RECORD_FIELDS,
    )


def merge_with_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load as a full snapshot and return the change log, including deletes.

    Delete records contain the removed values, and a relisted entity is recorded as a new insert.
    """
    table = EntityTable(spark, new_work_dir(spark))
    table.upsert(Inputs(spark, data_dir)["list_rows"], delist=True)
    table.compact()
    return table.changes.read().select(
        "version", "entity_id", "change_type", "changed_at", *RECORD_FIELDS
    )


def delisted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that the upsert retains but that are absent from the latest load.

    ``delisted_at`` is the time of the first load after the entity's last appearance.
    """
    raw_rows = Inputs(spark, data_dir)["list_rows"]
    return entities.find_delisted_entities(
        entities.get_current_entities(raw_rows), raw_rows
    ).select(
        "entity_id",
        "entity_name_clean",
        "program",
        F.col("last_seen_at").alias("last_listed_at"),
        "delisted_at",
    )


def entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name an entity is screened under, with the number of entities that share it.

    ``name_no`` 0 is the primary name; aliases follow in the order they appear in the remarks.
    """
    return entities.count_entities_per_name(Inputs(spark, data_dir).entities())


def entity_aliases_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract aliases and former names in any notation, flagging those that the standard rule misses."""
    return entities.extract_extended_aliases(Inputs(spark, data_dir).entities())


def entity_remark_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract birth dates and nationalities from the remarks, normalized for comparison with customer data.

    Returns one row per entity and distinct birth_date, birth_year or nationality. Invalid dates are
    dropped.
    """
    return entities.extract_remark_facts(Inputs(spark, data_dir).entities())
