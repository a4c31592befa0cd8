"""Lineage reports over the daily run's tables: raw, quarantine, change log, entities and alerts.

Each metric is read from the table that stores it, without rerunning the merge or screening.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions import entity_numbers
from namesieve.operators.entities import get_listed_keys, get_listed_names
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.screening import ALERT_KEY_COLUMNS, score_pairs


def summarize_loads(
    raw: DataFrame,
    quarantine: DataFrame,
    change_log: DataFrame,
    entities: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Count each load's raw rows, quarantined rows, changes, the entities it last updated and their alerts."""
    alert_counts = (
        _cast_entity_id(alerts)
        .groupBy("entity_id")
        .agg(F.count("*").alias("alert_rows"))
    )
    count_dfs = [
        raw.selectExpr("ingested_at", "1L AS raw_rows"),
        quarantine.selectExpr("ingested_at", "1L AS quarantined_rows"),
        change_log.selectExpr(
            "changed_at AS ingested_at",
            "bigint(change_type = 'insert') AS inserted",
            "bigint(change_type = 'update') AS updated",
        ),
        sized_join(
            entities.select("entity_id", "_updated_at"),
            alert_counts,
            "entity_id",
            "left",
        ).selectExpr(
            "_updated_at AS ingested_at", "1L AS current_entities", "alert_rows"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    _, *count_columns = combined.columns
    # The unpartitioned window processes only one row per load.
    running_total = (
        F.sum("raw_rows").over(Window.orderBy("ingested_at")).alias("running_total")
    )
    return (
        combined.groupBy("ingested_at")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
        .filter("raw_rows > 0")
        .select("ingested_at", "raw_rows", running_total, *count_columns[1:])
    )


def trace_alert_lineage(
    alerts: DataFrame, entities: DataFrame, change_log: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the best name pair per alerted customer and entity, with the listed name's start version and source.

    Ties on score are broken by primary name first, then alias order, then customer name in ascending order.
    """
    alerted_names = (
        _cast_entity_id(alerts)
        .filter("customer_id IS NOT NULL")
        .select(*ALERT_KEY_COLUMNS, "customer_name")
        .distinct()
    )
    alerted_entity_ids = checkpoint_with_stats(
        _cast_entity_id(alerts).select("entity_id").distinct()
    )

    def filter_to_alerted(df: DataFrame) -> DataFrame:
        return sized_join(df, alerted_entity_ids, "entity_id", "left_semi")

    best_matches = (
        score_pairs(
            sized_join(
                alerted_names,
                get_listed_names(filter_to_alerted(entities)),
                "entity_id",
            )
        )
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(-score AS negated, name_no, customer_name, listed_name, listed_key)) AS best"
            )
        )
        .selectExpr(*ALERT_KEY_COLUMNS, "best.*")
    )
    sources = (
        filter_to_alerted(_publications(raw))
        .groupBy("entity_id", F.col("ingested_at").alias("_updated_at"))
        .agg(F.max("source_name").alias("source_name"))
    )
    key_lineage = _get_key_start_versions(filter_to_alerted(change_log)).join(
        sources, ["entity_id", "_updated_at"], "left"
    )
    return sized_join(
        checkpoint_with_stats(best_matches).frame,
        key_lineage,
        ["entity_id", "listed_key"],
    ).selectExpr(
        *ALERT_KEY_COLUMNS,
        "customer_name",
        "listed_name AS matched_on",
        "-negated AS match_score",
        "version AS since_version",
        "changed_at AS published_at",
        "source_name",
    )


def build_entity_profiles(
    entities: DataFrame, raw: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Enrich ``entities`` with first and last publication times, load count and alerted customer count."""
    entity_ids = checkpoint_with_stats(entities.select("entity_id"))
    publication_stats = (
        sized_join(
            _publications(raw).drop("source_name"), entity_ids, "entity_id", "left_semi"
        )
        .groupBy("entity_id")
        .agg(
            F.min("ingested_at").alias("first_published_at"),
            F.max("ingested_at").alias("last_published_at"),
            F.count_distinct("ingested_at").alias("load_count"),
        )
    )
    alert_stats = (
        sized_join(
            _cast_entity_id(alerts).select(ALERT_KEY_COLUMNS),
            entity_ids,
            "entity_id",
            "left_semi",
        )
        .groupBy("entity_id")
        .agg(F.count_distinct("customer_id").alias("alerted_customers"))
    )
    profiles = entities.join(publication_stats, "entity_id", "left").join(
        alert_stats, "entity_id", "left"
    )
    return profiles.fillna(0, ["load_count", "alerted_customers"])


def _cast_entity_id(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("entity_id", F.col("entity_id").try_cast("bigint"))


def _publications(raw: DataFrame) -> DataFrame:
    return raw.select(
        entity_numbers.entity_id("ent_num").alias("entity_id"),
        "ingested_at",
        "source_name",
    )


def _get_key_start_versions(change_log: DataFrame) -> DataFrame:
    """For each entity and name key, return the first version of the latest consecutive run containing that key."""
    numbered_changes = change_log.withColumn(
        "change_no",
        F.row_number().over(Window.partitionBy("entity_id").orderBy("version")),
    )
    version_columns = ["version", "changed_at", "_updated_at"]
    key_history = get_listed_keys(
        numbered_changes.filter("change_type <> 'delete'"),
        "change_no",
        *version_columns,
    ).distinct()
    island_id = F.col("change_no") - F.row_number().over(
        Window.partitionBy("entity_id", "listed_key").orderBy("version")
    )
    return (
        key_history.withColumn("missed", island_id)
        .groupBy("entity_id", "listed_key")
        .agg(F.min(F.struct(-F.col("missed"), *version_columns)).alias("since"))
        .select(
            "entity_id", "listed_key", *(f"since.{name}" for name in version_columns)
        )
    )
