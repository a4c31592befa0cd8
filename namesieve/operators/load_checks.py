"""Data quality checks on the raw table: growth, column drift, duplicate or truncated loads, and conflicting records.

Each check aggregates to a few rows per load before applying an ordered window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.dates import to_utc_date
from namesieve.operators.entities import clean_rows, loads
from namesieve.operators.joins import sized_join
from namesieve.schemas import FEED_COLUMNS, RECORD_FIELDS


def growth_by_date(raw: DataFrame) -> DataFrame:
    """Count the loads and rows ingested per UTC date, with a running total of rows."""
    return (
        raw.groupBy("ingested_at")
        .count()
        .groupBy(to_utc_date("ingested_at").alias("ingestion_date"))
        .agg(F.count("*").alias("load_count"), F.sum("count").alias("row_count"))
        .withColumn(
            "running_total", F.sum("row_count").over(Window.orderBy("ingestion_date"))
        )
        .orderBy("ingestion_date")
    )


def profile_column_completeness(raw: DataFrame) -> DataFrame:
    """Count non-null values per load and column, and flag columns that vanished or appeared since the previous load."""
    non_null_count = F.col("filled_rows")
    previous_count = F.lag(non_null_count).over(
        Window.partitionBy("column_name").orderBy("ingested_at")
    )
    drift = F.when((previous_count > 0) & (non_null_count == 0), "vanished").when(
        (previous_count == 0) & (non_null_count > 0), "appeared"
    )
    return (
        raw.groupBy("ingested_at")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count(name).alias(name) for name in FEED_COLUMNS),
        )
        .unpivot(
            ["ingested_at", "row_count"],
            list(FEED_COLUMNS),
            "column_name",
            "filled_rows",
        )
        .select(
            "ingested_at",
            "column_name",
            "row_count",
            non_null_count,
            drift.alias("drift"),
        )
    )


def find_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Flag loads that duplicate an earlier load. A duplicate is stale if it differs from the preceding load."""
    first_ingested_at = F.min("ingested_at").over(Window.partitionBy("content"))
    matches_previous = (
        F.lag("content")
        .over(Window.orderBy("ingested_at"))
        .eqNullSafe(F.col("content"))
    )
    return (
        raw.select("ingested_at", _row_hash(FEED_COLUMNS))
        .groupBy("ingested_at")
        .agg(F.count("*").alias("row_count"), _content_checksum())
        .withColumn("follows_twin", matches_previous)
        .withColumn(
            "same_as",
            F.when(first_ingested_at < F.col("ingested_at"), first_ingested_at),
        )
        .selectExpr(
            "ingested_at",
            "row_count",
            "same_as",
            "same_as IS NOT NULL AND NOT follows_twin AS is_stale",
        )
    )


def compute_turnover(raw: DataFrame) -> DataFrame:
    """Count the retained, new, returning and dropped entities in each load relative to the previous load."""
    previously_seen_at = F.lag("ingested_at").over(
        Window.partitionBy("entity_id").orderBy("ingested_at")
    )
    entity_counts = (
        clean_rows(raw)
        .select("entity_id", "ingested_at")
        .distinct()
        .withColumn("seen_before", previously_seen_at)
        .groupBy("ingested_at", "seen_before")
        .count()
    )
    conditions = {
        "entity_count": "true",
        "kept": "seen_before = previous_load_at",
        "first_seen": "seen_before IS NULL",
        "returned": "seen_before < previous_load_at",
    }
    previous_count = F.lag("entity_count", default=0).over(
        Window.orderBy("ingested_at")
    )
    return (
        loads(raw)
        .join(entity_counts, "ingested_at", "left")
        .groupBy("ingested_at")
        .agg(
            *(
                F.expr(f"coalesce(sum(if({condition}, count, 0)), 0) AS {metric}")
                for metric, condition in conditions.items()
            )
        )
        .withColumn("dropped", previous_count - F.col("kept"))
        .withColumn("dropped_share", F.try_divide("dropped", previous_count))
    )


def find_conflicting_keys(raw: DataFrame) -> DataFrame:
    """Return entities with conflicting records within a load, along with the fields that differ."""

    def flag_conflict(field_name: str) -> Column:
        # Wrap the field in a struct so that min and max do not skip nulls.
        value = F.struct(F.col("record")[field_name])
        return F.when(~F.min(value).eqNullSafe(F.max(value)), field_name)

    return (
        clean_rows(raw)
        .groupBy("ingested_at", "entity_id", "record")
        .count()
        .groupBy("ingested_at", "entity_id")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *map(flag_conflict, RECORD_FIELDS)).alias(
                "differing_fields"
            ),
        )
        .filter("variants > 1")
    )


def build_publication_history(raw: DataFrame) -> DataFrame:
    """For each appearance of an entity, report whether its raw text changed and how many loads it was absent from."""
    content_columns = [name for name in FEED_COLUMNS if name != "ent_num"]
    appearances = (
        clean_rows(raw)
        .groupBy("entity_id", "ingested_at", _row_hash(content_columns))
        .agg(F.max("source_name").alias("source_name"))
        .groupBy("entity_id", "ingested_at")
        .agg(F.max("source_name").alias("source_name"), _content_checksum())
    )
    entity_window = Window.partitionBy("entity_id").orderBy("load_no")
    previous_checksum = F.lag("content").over(entity_window)
    status = (
        F.when(previous_checksum.isNull(), "first")
        .when(previous_checksum == F.col("content"), "same")
        .otherwise("changed")
    )
    loads_missed = F.coalesce(
        F.col("load_no") - F.lag("load_no").over(entity_window) - 1, F.lit(0)
    )
    return (
        sized_join(appearances, loads(raw), "ingested_at")
        .withColumns({"status": status, "loads_missed": loads_missed.cast("bigint")})
        .select("entity_id", "ingested_at", "source_name", "status", "loads_missed")
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Compute a row's SHA-256. Values are length-prefixed to distinguish nulls, empty strings and field boundaries."""
    length_prefixed = ", ".join(
        f"coalesce(concat(octet_length({name}), ':', {name}), '')" for name in columns
    )
    return F.expr(f"sha2(concat_ws(',', {length_prefixed}), 256)").alias("digest")


def _content_checksum() -> Column:
    """Compute an order-independent checksum by summing each of three 60-bit segments of a group's row digests.

    This allows groups of any size to be compared without collecting their rows.
    """
    segments = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28)")
        for start in (1, 16, 31)
    )
    return F.array(*map(F.sum, segments)).alias("content")
