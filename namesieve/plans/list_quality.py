"""Data quality checks for the completeness and schema of list loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.jobs.merge import quarantine_rows
from namesieve.operators import landing, load_checks
from namesieve.scratch import new_work_dir
from namesieve.sources.inputs import Inputs
from namesieve.sources.parquet_table import ParquetTable


def malformed_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines in the list files, which would otherwise be ingested silently.

    ``problem`` is the first that applies of unknown_file, blank, repeated_header, bad_quotes,
    too_few_fields and too_many_fields.
    """
    tables = Inputs(spark, data_dir)
    return landing.malformed_lines(tables["list_files"], tables["list_lines"])


def list_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or moved between consecutive files, and whether cleaning requires them.

    A renamed column appears as a removal and an addition. Positions are 1-based.
    """
    return landing.header_drift(Inputs(spark, data_dir)["list_files"])


def raw_growth_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows ingested per day, with a running total that must never decrease."""
    return load_checks.growth_by_date(Inputs(spark, data_dir)["list_rows"])


def raw_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated rows per load and column. A column that becomes empty was probably renamed.

    ``drift`` is vanished or appeared when a column has become empty or populated since the previous load.
    """
    return load_checks.profile_column_completeness(Inputs(spark, data_dir)["list_rows"])


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate loads, including stale snapshots re-ingested after newer ones.

    Returns one row per load. ``same_as`` is the first load with the same rows, ignoring order. ``is_stale``
    flags a duplicate that reverts the changes of an intervening load.
    """
    return load_checks.find_duplicate_loads(Inputs(spark, data_dir)["list_rows"])


def load_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load with the previous one; a spike in dropped entities suggests a truncated download.

    A load's entities are ``kept``, ``first_seen`` or ``returned``; ``dropped`` counts those removed since
    the previous load.
    """
    return load_checks.compute_turnover(Inputs(spark, data_dir)["list_rows"])


def quarantine_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows without a valid entity ID, and return their lineage and rejection reason.

    The ``reason`` is missing, not_a_number or out_of_range.
    """
    path = new_work_dir(spark)
    quarantine_rows(spark, Inputs(spark, data_dir).path("list_rows"), path)
    quarantined = ParquetTable(spark, path).read()
    return quarantined.select(
        "ent_num", "sdn_name", "source_name", "run_id", "ingested_at", "reason"
    )


def conflicting_list_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with conflicting records in a single load, which deduplication must choose between.

    Returns one row per load and entity, with the number of ``variants`` and the fields that differ.
    """
    return load_checks.find_conflicting_keys(Inputs(spark, data_dir)["list_rows"])


def entity_publication_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's full publication history, including raw changes that cleaning hides.

    ``status`` is first, changed or same, and ``loads_missed`` counts the loads that omitted the entity
    since its previous appearance.
    """
    return load_checks.build_publication_history(Inputs(spark, data_dir)["list_rows"])
