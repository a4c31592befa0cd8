"""The stored entity table: a change log with every version, and a compacted snapshot for reads."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import timestamp_literal, to_micros
from namesieve.operators import change_log, time_travel
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.search import find_matching_ranges
from namesieve.sources.parquet_table import ParquetTable, rebalance_for_write

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class LookupResult:
    """The matching ``entities``, with the number of compacted files read out of the total ``files``."""

    entities: DataFrame
    files_read: int
    files: int


class EntityTable:
    """A versioned entity table backed by four Parquet tables under one path.

    ``changes`` is the append-only source of truth. ``compacted`` is a snapshot as of one of its commits,
    clustered by name, and ``name_ranges`` holds the min and max name of each snapshot file.
    ``quarantine`` holds the raw rows that could not be merged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.changes = ParquetTable(spark, f"{path}/changes")
        self.compacted = ParquetTable(spark, f"{path}/compacted")
        self.name_ranges = ParquetTable(spark, f"{path}/name_ranges")
        self.quarantine = ParquetTable(spark, f"{path}/quarantine")

    def exists(self) -> bool:
        """Return whether any load has been merged, even an empty one."""
        return self.changes.head() is not None

    def last_commit(self) -> int:
        """Return the latest commit number of ``changes``. A commit can hold any number of versions."""
        head = self.changes.head()
        if head is None:
            raise FileNotFoundError(f"There is no table at {self.changes.path}")
        return head.number

    def version(self) -> int:
        """Return the latest version, or -1 if there is none."""
        return self.changes.notes().get("version", -1)

    def count(self) -> int:
        """Return the entity count from commit metadata, without scanning the data."""
        return self.changes.notes().get("entity_count", 0)

    def read(self) -> DataFrame:
        """Read the current entities: the compacted snapshot plus any later changes."""
        if self._compacted_through() is None:
            return time_travel.latest_state(self.changes.read())
        return self._brought_up_to_date(self.compacted.read())

    def named(self, names: DataFrame) -> LookupResult:
        """Look up current entities by primary name, given distinct ``entity_name_clean`` values in ``names``.

        Compacted files whose name range contains none of the requested names are skipped.
        """
        lookup_names = checkpoint_with_stats(names)
        join_key = "entity_name_clean"
        if self._compacted_through() is None:
            return LookupResult(
                sized_join(self.read(), lookup_names, join_key, "left_semi"), 0, 0
            )
        has_current_ranges = (
            self.name_ranges.notes().get("compacted_commit")
            == self.compacted.head().number
        )
        # A compaction interrupted between its two commits leaves no stored ranges for its files.
        file_ranges = (
            self.name_ranges.read() if has_current_ranges else self._scan_name_ranges()
        ).collect()
        file_indices = find_matching_ranges(
            lookup_names.frame,
            [(bytes(row.least), bytes(row.greatest)) for row in file_ranges],
        )
        pruned_df = self.compacted.read().filter(
            F.col("_metadata.file_name").isin(
                [file_ranges[i].file_name for i in file_indices]
            )
        )
        matched_df = sized_join(
            self._brought_up_to_date(pruned_df), lookup_names, join_key, "left_semi"
        )
        return LookupResult(matched_df, len(file_indices), len(file_ranges))

    def _scan_name_ranges(self) -> DataFrame:
        """Compute each compacted file's min and max name as bytes. A file with no names gets an empty range."""
        name = F.col("entity_name_clean").cast("binary")
        min_name = F.coalesce(F.min(name), F.lit(b"\xff"))
        max_name = F.coalesce(F.max(name), F.lit(b""))
        by_file = self.compacted.read().groupBy(
            F.col("_metadata.file_name").alias("file_name")
        )
        return by_file.agg(
            min_name.alias("least"), max_name.alias("greatest")
        ).withMetadata("file_name", {})

    def _brought_up_to_date(self, snapshot_df: DataFrame) -> DataFrame:
        if self.is_compacted():
            return snapshot_df
        base_df = snapshot_df.withColumn("change_type", F.lit("insert"))
        changes_df = self.changes.read(self._compacted_through())
        return time_travel.latest_state(
            base_df.unionByName(changes_df.select(base_df.columns))
        )

    def at_version(self, version: int) -> DataFrame:
        """Return the entities as of ``version``."""
        return time_travel.at_version(self.changes.read(), version)

    def at_time(self, timestamp: datetime) -> DataFrame:
        """Return the entities as of ``timestamp``."""
        return time_travel.at_time(self.changes.read(), timestamp)

    def history(self, limit: int = 10) -> DataFrame:
        """Return the latest ``limit`` versions, newest first."""
        return time_travel.version_history(self.changes.read(), limit)

    def upsert(self, raw_df: DataFrame, delist: bool = False, **notes: Any) -> None:
        """Upsert the loads in ``raw_df`` in one commit. They must not predate any load already merged.

        Creates the table if it does not exist. Each load that changes something becomes a version.
        With ``delist``, entities missing from a load are deleted.
        """
        compute_changes = (
            change_log.mirror_changes if delist else change_log.upsert_changes
        )
        self._record(
            compute_changes(raw_df, self.read() if self.exists() else None),
            raw_df,
            notes,
        )

    def restate(self, history: DataFrame, delist: bool = False, **notes: Any) -> None:
        """Reconcile the table with the full raw ``history``, adding at most one version.

        This applies late-arriving rows for earlier loads without rewriting existing versions.
        Time ranges rolled back by ``restore`` are excluded.
        """
        for start_micros, end_micros in self._undone():
            history = history.filter(
                ~F.col("ingested_at").between(
                    timestamp_literal(start_micros + 1), timestamp_literal(end_micros)
                )
            )
        self._record(
            change_log.compute_corrections(history, self.read(), delist), history, notes
        )

    def restore(self, target: int | datetime, restored_at: datetime) -> None:
        """Roll back to a version or timestamp by adding at most one version, flagged with ``is_restore``."""
        if isinstance(target, datetime):
            target_df = self.at_time(target)
            target_micros = to_micros(target)
        elif 0 <= target <= self.version():
            target_df = self.at_version(target)
            (target_micros,) = (
                self.changes.read()
                .filter(F.col("version") == target)
                .select(F.unix_micros("changed_at"))
                .first()
            )
        else:
            raise ValueError(f"{self.changes.path} has no version {target}")
        lineage = timestamp_literal(restored_at).alias("ingested_at"), F.lit(
            "restore"
        ).alias("run_id")
        run_df = self.changes.spark.range(1).select(*lineage)
        rollback_df = change_log.compute_rollback_changes(
            target_df, self.read(), timestamp_literal(restored_at)
        )
        current_notes = self.changes.notes()
        log_df = change_log.assign_versions(
            rollback_df, run_df, self.version() + 1
        ).withColumn("is_restore", F.lit(True))
        rolled_back_ranges = [
            *self._undone(),
            [target_micros, current_notes.get("raw_through") or to_micros(restored_at)],
        ]
        notes = (
            current_notes
            | _running_totals(self.version(), self.count())
            | {"undone": rolled_back_ranges}
        )
        self.changes.append(rebalance_for_write(log_df), **notes)

    def rebuild(self, raw_df: DataFrame, **notes: Any) -> None:
        """Rebuild the table from ``raw_df``, replacing its history and restarting at version 0."""
        log_df = change_log.assign_versions(change_log.upsert_changes(raw_df), raw_df)
        self.changes.overwrite(
            rebalance_for_write(log_df), **_running_totals(-1, 0), **notes
        )

    def is_compacted(self) -> bool:
        """Return whether the compacted snapshot includes every change."""
        return self._compacted_through() == self.last_commit()

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Rewrite the current entities into files range-partitioned by name, without creating a version."""
        last_commit = self.last_commit()
        num_files = max(1, math.ceil(self.size_bytes() / target_file_bytes))
        # Including the ID lets a very common name span several files.
        sort_columns = ["entity_name_clean", "entity_id"]
        clustered_df = (
            self.read()
            .repartitionByRange(num_files, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        commit = self.compacted.replace(clustered_df, changes_through=last_commit)
        self.name_ranges.replace(
            rebalance_for_write(self._scan_name_ranges()),
            compacted_commit=commit.number,
        )

    def size_bytes(self) -> int:
        """Return the total size of the files that ``read`` scans."""
        compacted_through = self._compacted_through()
        if compacted_through is None:
            return self.changes.size_bytes()
        return self.compacted.size_bytes() + self.changes.size_bytes(compacted_through)

    def _compacted_through(self) -> int | None:
        """Return the last change commit in the snapshot, or None if not compacted since the last rebuild."""
        head = self.changes.head()
        compacted_through = self.compacted.notes().get("changes_through", -1)
        return compacted_through if head and compacted_through >= head.first else None

    def _record(
        self, changes_df: DataFrame, raw_df: DataFrame, notes: dict[str, Any]
    ) -> None:
        version = self.version()
        log_df = change_log.assign_versions(
            changes_df, raw_df, first_version=version + 1
        )
        self.changes.append(
            rebalance_for_write(log_df),
            **_running_totals(version, self.count()),
            undone=self._undone(),
            **notes,
        )

    def _undone(self) -> list[list[int]]:
        """Return the time ranges (start exclusive, end inclusive) whose loads were rolled back."""
        return self.changes.notes().get("undone", [])


def _running_totals(version: int, entity_count: int) -> dict[str, Any]:
    count_delta = F.expr(
        "count_if(change_type = 'insert') - count_if(change_type = 'delete')"
    )
    return {
        "version": F.coalesce(F.max("version"), F.lit(version)),
        "entity_count": count_delta + entity_count,
        "inserted": F.expr("count_if(change_type = 'insert')"),
        "updated": F.expr("count_if(change_type = 'update')"),
    }
