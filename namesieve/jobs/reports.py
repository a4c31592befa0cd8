"""Read-only reconciliation, lineage and lookup reports on the tables written by a daily run."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.operators import lineage
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.load_checks import growth_by_date
from namesieve.scratch import checkpoint
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.inputs import read_table
from namesieve.sources.parquet_table import ParquetTable
from namesieve.sources.published_folder import PublishedFolder
from namesieve.sources.raw_table import raw_table, read_raw

logger = logging.getLogger(__name__)


def raw_growth(spark: SparkSession, raw_path: str) -> DataFrame:
    """Count the loads and rows added to the raw table per date, with a running total."""
    return growth_by_date(read_raw(spark, raw_path))


def reconcile(
    spark: SparkSession,
    raw_path: str,
    entity_path: str,
    alert_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that the raw table is append-only and all stored tables reconcile; return their row counts per load.

    Logs raw row counts per date and an error for each violated invariant. If ``strict``, violations fail the job.
    The quarantine table defaults to the one belonging to the entity table.
    """
    raw = raw_table(spark, raw_path)
    table = EntityTable(spark, entity_path)
    quarantine = (
        ParquetTable(spark, quarantine_path) if quarantine_path else table.quarantine
    ).read()
    change_log = table.changes.read()
    entities = table.read()
    alerts = PublishedFolder(spark, alert_path).read()
    load_counts = lineage.summarize_loads(
        raw.read(), quarantine, change_log, entities, alerts
    )
    summary = checkpoint_with_stats(
        load_counts, **{name: F.sum(name) for name in load_counts.columns[1:]}
    )
    for day in raw_growth(spark, raw_path).collect():
        logger.info(
            "Raw rows of %s: %d, in all %d",
            day.ingestion_date,
            day.row_count,
            day.running_total,
        )

    entity_count = entities.count()
    deleted_count = change_log.filter("change_type = 'delete'").count()
    invariants = {
        "raw_rows": ("rows were landed", sum(commit.rows for commit in raw.commits())),
        "quarantined_rows": ("rows are in quarantine", quarantine.count()),
        "inserted": (
            "entities are stored or were deleted",
            entity_count + deleted_count,
        ),
        "current_entities": ("entities are stored", entity_count),
        "alert_rows": ("alerts are published", alerts.count()),
    }
    violations = [
        f"{name} sums to {summary.totals[name]}, but {expected} {description}"
        for name, (description, expected) in invariants.items()
        if summary.totals[name] != expected
    ]
    for violation in violations:
        logger.error("The stored tables disagree: %s", violation)
    if violations and strict:
        raise ValueError(f"The stored tables disagree: {'; '.join(violations)}")
    return summary.frame


def trace_alerts(
    spark: SparkSession, raw_path: str, entity_path: str, alert_path: str
) -> DataFrame:
    """Trace each published alert to the matched watchlist name, the version that introduced it and its publisher.

    Returns one row per customer and entity. Alerts without a customer id are excluded.
    """
    table = EntityTable(spark, entity_path)
    alerts = PublishedFolder(spark, alert_path).read()
    return lineage.trace_alert_lineage(
        alerts, table.read(), table.changes.read(), read_raw(spark, raw_path)
    )


def dossiers(
    spark: SparkSession,
    raw_path: str,
    entity_path: str,
    alert_path: str,
    name: str | None = None,
    lookups_path: str | None = None,
) -> DataFrame:
    """Return full profiles of the entities whose primary name exactly matches ``name`` or a name in a lookup table.

    Matching ignores case and surrounding spaces. Entity files whose name range cannot contain a match are skipped.
    """
    if (name is None) == (lookups_path is None):
        raise ValueError("Give either a name or a table of lookups")
    if lookups_path:
        lookups = read_table(spark, lookups_path, "list_lookups")
    else:
        lookups = spark.createDataFrame(
            pa.table({"lookup_id": [0], "search_name": [name]})
        )
    lookup_keys = lookups.selectExpr(
        "lookup_id", "upper(trim(search_name)) AS entity_name_clean"
    )
    lookup_keys = lookup_keys.filter("entity_name_clean <> ''")
    scan = EntityTable(spark, entity_path).named(
        lookup_keys.select("entity_name_clean").distinct()
    )
    logger.info("The names needed %d of %d entity files", scan.files_read, scan.files)

    entities = checkpoint(
        scan.entities.select(
            "entity_id", "entity_name_clean", "aliases", "entity_type", "program"
        )
    )
    profiles = lineage.build_entity_profiles(
        entities, read_raw(spark, raw_path), PublishedFolder(spark, alert_path).read()
    )
    return sized_join(lookup_keys, profiles, "entity_name_clean").select(
        "lookup_id", *profiles.columns
    )
