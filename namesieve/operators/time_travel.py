"""Time travel queries over the change log: entity table snapshots, version history and merge outcomes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions import entity_numbers
from namesieve.functions.dates import timestamp_literal, to_micros, period_index
from namesieve.operators.entities import deduplicate_per_load
from namesieve.operators.joins import sized_join
from namesieve.schemas import ENTITY_VALUES, RECORD_FIELDS

_DAY = timedelta(days=1)


def latest_state(change_log: DataFrame) -> DataFrame:
    """Reconstruct the entity table from the change log, with the version that last modified each row."""
    row = F.struct(*ENTITY_VALUES, "version", "_updated_at", "change_type")
    return (
        change_log.groupBy("entity_id")
        .agg(F.max_by(row, "version").alias("row"))
        .select("entity_id", "row.*")
        .filter(F.col("change_type") != "delete")
        .drop("change_type")
    )


def latest_version(change_log: DataFrame) -> Column:
    """Return the latest version in the change log as a scalar subquery."""
    return change_log.select(F.max("version")).scalar()


def at_version(change_log: DataFrame, version: int | Column) -> DataFrame:
    """Return the table snapshot as of ``version``."""
    return latest_state(change_log.filter(F.col("version") <= version))


def at_time(change_log: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the table snapshot as of ``timestamp``, including any load at exactly that time."""
    return latest_state(
        change_log.filter(F.col("changed_at") <= timestamp_literal(timestamp))
    )


def version_history(change_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest versions, newest first, with their run id, change counts and table row count."""
    net_change = F.col("inserted") - F.col("deleted")
    return (
        change_log.groupBy("version", "changed_at", "run_id")
        .agg(*_change_counts())
        .withColumn(
            "operation", F.when(F.col("version") == 0, "WRITE").otherwise("MERGE")
        )
        .withColumn("entity_count", F.sum(net_change).over(Window.orderBy("version")))
        .select(
            "version",
            "changed_at",
            "run_id",
            "operation",
            "inserted",
            "updated",
            "deleted",
            "entity_count",
        )
        .orderBy(F.desc("version"))
        .limit(limit)
    )


def merge_counts(change_log: DataFrame, load_times: DataFrame) -> DataFrame:
    """Return the inserted, updated and post-merge row counts for each ``ingested_at`` in ``load_times``."""
    net_change = F.col("inserted") - F.col("deleted")
    return (
        change_log.selectExpr("changed_at AS ingested_at", "change_type")
        .unionByName(load_times.select("ingested_at"), allowMissingColumns=True)
        .groupBy("ingested_at")
        .agg(*_change_counts())
        .withColumn(
            "entity_count", F.sum(net_change).over(Window.orderBy("ingested_at"))
        )
        .drop("deleted")
    )


def _change_counts() -> list[Column]:
    aliases = {"insert": "inserted", "update": "updated", "delete": "deleted"}
    return [
        F.count_if(F.col("change_type") == change_type).alias(alias)
        for change_type, alias in aliases.items()
    ]


def version_diff(
    change_log: DataFrame, old_version: int | Column, new_version: int | Column
) -> DataFrame:
    """Return a field-level diff between two versions, including all four fields of added or removed entities."""

    def get_latest_record(flag_col: str) -> Column:
        return F.max_by("record", F.when(F.col(flag_col), F.col("version")))

    fields = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("old")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in RECORD_FIELDS
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        change_log.withColumn(
            "record", F.when(F.col("change_type") != "delete", F.struct(*RECORD_FIELDS))
        )
        .withColumns(
            {
                "in_old": F.col("version") <= old_version,
                "in_new": F.col("version") <= new_version,
            }
        )
        .groupBy("entity_id")
        .agg(
            get_latest_record("in_old").alias("old"),
            get_latest_record("in_new").alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
        .select(
            "entity_id", change_type.alias("change_type"), F.inline(F.array(*fields))
        )
        .filter("change_type <> 'changed' OR old_value IS DISTINCT FROM new_value")
        .select("entity_id", "field_name", "change_type", "old_value", "new_value")
    )


def validity_periods(change_log: DataFrame) -> DataFrame:
    """Return SCD Type 2 records with ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null if current)."""
    valid_to = F.lead("changed_at").over(
        Window.partitionBy("entity_id").orderBy("version")
    )
    periods = change_log.withColumn("valid_to", valid_to).withColumnRenamed(
        "changed_at", "valid_from"
    )
    return periods.filter(F.col("change_type") != "delete")


def is_in_period(
    time_col: str, start_col: str = "valid_from", end_col: str = "valid_to"
) -> Column:
    """Check whether a timestamp falls in the half-open interval [start, end). A null end is unbounded."""
    return (F.col(start_col) <= F.col(time_col)) & (
        F.isnull(end_col) | (F.col(time_col) < F.col(end_col))
    )


def with_version_at(
    facts: DataFrame, time_col: str, change_log: DataFrame
) -> DataFrame:
    """Add ``list_version``, the table version as of each fact's ``time_col``, or null before the first version.

    Version validity intervals are split at midnight, which turns the range join into an equi-join on
    the day. The unpartitioned window processes only one row per version and one per day.
    """
    day = period_index(time_col, _DAY)
    day_starts = facts.select(F.timestamp_micros(day * to_micros(_DAY)).alias("_since"))
    time_window = Window.orderBy("_since")
    intervals = (
        change_log.selectExpr("changed_at AS _since", "version")
        .unionByName(day_starts, allowMissingColumns=True)
        .groupBy("_since")
        .agg(F.max("version").alias("version"))
        .select(
            period_index("_since", _DAY).alias("_day"),
            "_since",
            F.lead("_since").over(time_window).alias("_until"),
            F.max("version").over(time_window).alias("list_version"),
        )
    )
    in_interval = is_in_period(time_col, "_since", "_until")
    joined = sized_join(
        facts.withColumn("_day", day), intervals, "_day", "left", where=in_interval
    )
    return joined.drop("_day", "_since", "_until")


def lookup_as_of(
    lookups: DataFrame, change_log: DataFrame, listing_periods: DataFrame
) -> DataFrame:
    """Return the point-in-time record and listing status for each lookup's ``ent_num`` and ``as_of``."""
    queries = lookups.select(
        "lookup_id", entity_numbers.entity_id("ent_num").alias("entity_id"), "as_of"
    )
    record_cols = ["version", "entity_name_clean", "program"]
    periods = validity_periods(change_log).select(
        "entity_id", "valid_from", "valid_to", *record_cols
    )
    with_record = sized_join(
        queries, periods, "entity_id", "left", where=is_in_period("as_of")
    )
    in_listing_period = is_in_period("as_of", "listed_at", "delisted_at")
    status = (
        F.when(F.isnull("entity_id") | F.isnull("as_of"), "invalid")
        .when(F.isnull("version"), "unknown")
        .when(F.isnull("listed_at"), "delisted")
        .otherwise("listed")
    )
    results = sized_join(
        with_record, listing_periods, "entity_id", "left", where=in_listing_period
    )
    return results.select(
        "lookup_id", "entity_id", status.alias("status"), *record_cols
    )


def merge_outcomes(
    entities: DataFrame, load: DataFrame, changes: DataFrame
) -> DataFrame:
    """Label each entity with the outcome of merging one load, given that merge's change log rows."""
    source_ids = deduplicate_per_load(load).selectExpr("entity_id", "true AS offered")
    outcome = (
        F.when(F.col("change_type") == "insert", "inserted")
        .when(F.col("change_type") == "update", "updated")
        .when(F.col("offered"), "unchanged")
        .otherwise("retained")
    )
    return (
        entities.join(source_ids, "entity_id", "left")
        .join(changes.select("entity_id", "change_type"), "entity_id", "left")
        .select("entity_id", *ENTITY_VALUES, "_updated_at", outcome.alias("outcome"))
    )
