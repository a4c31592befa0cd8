"""Streaming customer screening on open, rename and close events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators.customers import deciding_states, update_states
from namesieve.operators.joins import SizedFrame, sized_join
from namesieve.operators.screening import ALERT_KEY_COLUMNS, find_best_matches
from namesieve.scratch import checkpoint
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.upsert_table import UpsertTable
from namesieve.streaming.batches import is_batch_pending, start_micro_batches
from namesieve.streaming.current_list import CurrentList


class CustomerAlertStream:
    """Maintains the alerts for each customer's latest update.

    An update with no alerts is stored as a tombstone row with a null entity. The tombstone supersedes
    earlier alerts and prevents an older, late-arriving update from raising them again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._outcomes = UpsertTable(spark, path, _filter_latest_update)

    def start(
        self,
        updates: DataFrame,
        entities: EntityTable | DataFrame,
        threshold: float = ALERT_THRESHOLD,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Screen the ``updates`` stream against the entities current when each update arrives."""
        current_list = CurrentList(entities)

        def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_pending(self._outcomes.stored, batch_id):
                self._outcomes.upsert(
                    _outcomes(batch_df, current_list.keys(), threshold),
                    batch_id=batch_id,
                )

        return start_micro_batches(
            update_states(updates),
            self._outcomes.stored.path,
            screen_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the alerts that have not been superseded by a later update."""
        alerts = self._outcomes.read().filter(F.isnotnull("entity_id"))
        return alerts.select(
            *ALERT_KEY_COLUMNS, "update_id", "customer_name", "match_score"
        )


def _outcomes(
    states: DataFrame, listed_keys: SizedFrame, threshold: float
) -> DataFrame:
    active_name = F.when(~F.col("is_closed"), F.col("customer_name"))
    latest_df = checkpoint(
        deciding_states(states).withColumn("customer_name", active_name)
    )
    screened_df = sized_join(
        latest_df,
        find_best_matches(latest_df, "customer_name", listed_keys, threshold),
        "customer_name",
        "left",
    )
    return screened_df.select(
        *ALERT_KEY_COLUMNS, "changed_at", "update_id", "customer_name", "match_score"
    )


def _filter_latest_update(outcomes: DataFrame) -> DataFrame:
    """Return the distinct rows of each customer's latest update.

    Each window partition holds at most one update per stored batch.
    """
    newest_first = Window.partitionBy("customer_id").orderBy(
        F.desc("changed_at"), F.desc("update_id")
    )
    return (
        outcomes.withColumn("age", F.rank().over(newest_first))
        .filter("age = 1")
        .drop("age")
        .distinct()
    )
