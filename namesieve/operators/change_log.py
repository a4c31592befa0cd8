"""Change data capture (CDC) for the entity table, over any number of loads at once.

*Changes* have the columns entity_id, change_type, changed_at, _updated_at and record. ``assign_versions``
turns them into the *change log*, in which loads with at least one change get consecutive version numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.operators.entities import (
    clean_rows,
    expand_record_columns,
    deduplicate_per_load,
    loads,
)
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.schemas import RECORD_FIELDS
from namesieve.scratch import checkpoint


def build_change_log(raw: DataFrame) -> DataFrame:
    """Build the change log produced by upserting every load in ``raw`` into an empty table."""
    return assign_versions(upsert_changes(raw), raw)


def upsert_changes(raw: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """Return the inserts and updates from upserting the loads into ``entities`` in chronological order."""
    records = deduplicate_per_load(raw).drop("raw_rows")
    if entities is not None:
        records = records.unionByName(_to_records(entities), allowMissingColumns=True)
    changed_records = with_change_type(records).filter(
        "change_type IS NOT NULL AND ingested_at IS NOT NULL"
    )
    return _to_change_rows(changed_records)


def with_change_type(records: DataFrame) -> DataFrame:
    """Add ``change_type``: insert, update, or null if the record equals the entity's previous one."""
    previous_record = F.lag("record").over(
        Window.partitionBy("entity_id").orderBy(F.asc_nulls_first("ingested_at"))
    )
    return (
        records.withColumn("before", previous_record)
        .withColumn("change_type", _change_type())
        .drop("before")
    )


def mirror_changes(raw: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    """Return the changes that sync the table to each load in turn, deleting entities missing from the load."""
    load_sequence = checkpoint_with_stats(loads(raw).select("ingested_at", "load_no"))
    records = sized_join(
        deduplicate_per_load(raw), load_sequence, "ingested_at"
    ).select("entity_id", "record", "load_no")
    if entities is not None:
        records = records.unionByName(
            _to_records(entities).withColumn("load_no", F.lit(0))
        )

    entity_window = Window.partitionBy("entity_id").orderBy("load_no")
    load_no = F.col("load_no")
    window_columns = {
        "before": F.when(
            F.lag(load_no).over(entity_window) == load_no - 1,
            F.lag("record").over(entity_window),
        ),
        "stays": F.lead(load_no).over(entity_window).eqNullSafe(load_no + 1),
    }
    upsert_event = F.struct(load_no, _change_type().alias("change_type"))
    delete_event = F.struct(
        (load_no + 1).alias("load_no"),
        F.when(~F.col("stays"), "delete").alias("change_type"),
    )
    events = (
        records.withColumns(window_columns)
        .select("entity_id", "record", F.inline(F.array(upsert_event, delete_event)))
        .filter(F.isnotnull("change_type"))
    )
    # The join also drops events before the first load and after the last.
    return _to_change_rows(sized_join(events, load_sequence, "load_no"))


def compute_corrections(
    history: DataFrame, entities: DataFrame, delist: bool = False
) -> DataFrame:
    """Return the changes that reconcile ``entities`` with a replay of ``history``, dated at the latest load."""
    replayed = (mirror_changes if delist else upsert_changes)(history)
    target_state = (
        replayed.groupBy("entity_id")
        .agg(F.max(F.struct("_updated_at", "change_type", "record")).alias("last"))
        .filter("last.change_type <> 'delete'")
        .select(
            "entity_id", F.struct("last._updated_at", "last.record").alias("wanted")
        )
    )
    is_changed = F.expr("wanted IS DISTINCT FROM stored")
    return _diff_states(
        target_state,
        entities,
        is_changed,
        history.select(F.max("ingested_at")).scalar(),
    )


def compute_rollback_changes(
    snapshot: DataFrame, entities: DataFrame, changed_at: Column
) -> DataFrame:
    """Return the changes that roll ``entities`` back to an earlier ``snapshot``."""
    is_changed = F.expr("wanted.record IS DISTINCT FROM stored.record")
    return _diff_states(
        _to_state_structs(snapshot, "wanted"), entities, is_changed, changed_at
    )


def _to_state_structs(entities: DataFrame, alias: str) -> DataFrame:
    return entities.select(
        "entity_id",
        F.struct("_updated_at", F.struct(*RECORD_FIELDS).alias("record")).alias(alias),
    )


def _diff_states(
    target_state: DataFrame, entities: DataFrame, is_changed: Column, changed_at: Column
) -> DataFrame:
    change_type = (
        F.when(F.isnull("stored"), "insert")
        .when(F.isnull("wanted"), "delete")
        .otherwise("update")
    )
    return (
        target_state.join(_to_state_structs(entities, "stored"), "entity_id", "full")
        .filter(is_changed)
        .withColumns(
            {"change_type": change_type, "row": F.coalesce("wanted", "stored")}
        )
        .withColumn("changed_at", changed_at)
        .select("entity_id", "change_type", "changed_at", "row.*")
    )


def assign_versions(
    changes: DataFrame, raw: DataFrame, first_version: int = 0
) -> DataFrame:
    """Assign consecutive versions to loads that have changes, and add each load's ingestion ``run_id``."""
    changes = checkpoint(changes)
    # The unpartitioned window is safe because there is only one row per load.
    version = F.row_number().over(Window.orderBy("changed_at")).cast("bigint") + (
        first_version - 1
    )
    versions = (
        changes.selectExpr("changed_at", "true AS has_changes")
        .unionByName(
            raw.selectExpr("ingested_at AS changed_at", "run_id"),
            allowMissingColumns=True,
        )
        .groupBy("changed_at")
        .agg(
            F.max("run_id").alias("run_id"),
            F.bool_or("has_changes").alias("has_changes"),
        )
        .filter("has_changes")
        .select("changed_at", "run_id", version.alias("version"))
    )
    return sized_join(changes, versions, "changed_at").select(
        "version",
        "entity_id",
        "change_type",
        "changed_at",
        "run_id",
        *expand_record_columns(),
        "_updated_at",
    )


def build_record_periods(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each record's validity period and the number of loads that contained it."""
    entity_window = Window.partitionBy("entity_id").orderBy("ingested_at")
    remaining_observations = F.col("sightings") - F.col("sighting_no") + 1
    observations_until_change = F.lead("sighting_no").over(entity_window) - F.col(
        "sighting_no"
    )
    return (
        with_change_type(deduplicate_per_load(raw))
        .withColumn("sighting_no", F.row_number().over(entity_window))
        .withColumn("sightings", F.count("*").over(Window.partitionBy("entity_id")))
        .filter(F.isnotnull("change_type"))
        .withColumn("valid_to", F.lead("ingested_at").over(entity_window))
        .select(
            "entity_id",
            F.col("ingested_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
            *expand_record_columns(),
            F.coalesce(observations_until_change, remaining_observations).alias(
                "confirmations"
            ),
        )
    )


def build_listing_periods(raw: DataFrame) -> DataFrame:
    """Return one row per run of consecutive loads that list an entity. ``delisted_at`` is null for open periods."""
    entity_loads = clean_rows(raw).select("entity_id", "ingested_at").distinct()
    loads_missed = F.col("load_no") - F.row_number().over(
        Window.partitionBy("entity_id").orderBy("load_no")
    )
    return (
        sized_join(entity_loads, loads(raw), "ingested_at")
        .withColumn("loads_missed", loads_missed)
        .groupBy("entity_id", "loads_missed")
        .agg(
            F.min("ingested_at").alias("listed_at"),
            F.max_by("next_load_at", "load_no").alias("delisted_at"),
            F.count("*").alias("load_count"),
        )
        .drop("loads_missed")
    )


def _to_records(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", F.struct(*RECORD_FIELDS).alias("record"))


def _to_change_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "entity_id",
        "change_type",
        "ingested_at AS changed_at",
        "ingested_at AS _updated_at",
        "record",
    )


def _change_type() -> Column:
    return F.when(F.isnull("before"), "insert").when(
        ~F.col("before").eqNullSafe(F.col("record")), "update"
    )
