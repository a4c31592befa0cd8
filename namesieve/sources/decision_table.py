"""Payment decision storage, laid out so that deduplicating a batch stays fast as the table grows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import period_index
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.sources.parquet_table import ParquetTable, select_commits_to_compact


class DecisionTable:
    """Payment decisions clustered by booking hour.

    A duplicate payment has the same booking time as the original, so only that hour is searched.

    Small commits are compacted and sorted by booking hour, so Parquet statistics can skip all other hours.
    At most ``max_commits`` small commits are kept. A commit that has reached ``settled_rows`` is never
    rewritten, and is read only when a payment's booking hour falls within its range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_commits: int = 8,
        settled_rows: int = 100_000_000,
    ) -> None:
        self.stored = ParquetTable(spark, path)
        self._max_commits = max_commits
        self._settled_rows = settled_rows

    def undecided(self, payments: DataFrame) -> DataFrame:
        """Return the ``payments`` that have no stored decision."""
        nonempty_commits = [commit for commit in self.stored.commits() if commit.rows]
        if not nonempty_commits:
            return payments
        batch_keys = checkpoint_with_stats(
            payments.select("payment_id", _booked_hour()).distinct(),
            hours=F.collect_set("booked_hour"),
        )
        hours = sorted(batch_keys.totals["hours"] or [])
        if not hours:
            return payments
        decisions = self.stored.read_commits(
            commit
            for commit in nonempty_commits
            if bisect_left(hours, commit.notes["first_hour"])
            < bisect_right(hours, commit.notes["last_hour"])
        )
        existing_ids = decisions.filter(
            f"booked_hour IN ({', '.join(map(str, hours))})"
        ).select("payment_id")
        return sized_join(
            payments,
            sized_join(existing_ids, batch_keys, "payment_id"),
            "payment_id",
            "left_anti",
        )

    def add(self, decisions: DataFrame, **notes: Any) -> None:
        """Append decisions for previously undecided payments, with ``notes`` as commit metadata."""
        small_commits = [
            commit
            for commit in self.stored.commits()
            if commit.rows < self._settled_rows
        ]
        if commits_to_compact := select_commits_to_compact(
            small_commits, self._max_commits
        ):
            sorted_df = self.stored.read_commits(commits_to_compact).orderBy(
                "booked_hour", "payment_id"
            )
            self.stored.fold(
                commits_to_compact,
                sorted_df,
                **self.stored.notes() | _hour_range_aggregates(),
            )
        self.stored.append(
            decisions.select("*", _booked_hour()).sortWithinPartitions("booked_hour"),
            **notes,
            **_hour_range_aggregates(),
        )

    def last_added(self) -> DataFrame:
        """Return the decisions written by the last completed ``add``."""
        return self.stored.read_commits([self.stored.head()])


def _booked_hour() -> Column:
    return period_index("booked_at", timedelta(hours=1)).alias("booked_hour")


def _hour_range_aggregates() -> dict[str, Column]:
    return {"first_hour": F.min("booked_hour"), "last_hour": F.max("booked_hour")}
