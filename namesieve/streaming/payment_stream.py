"""Streaming payment screening: one decision per payment, plus incrementally updated summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators import payments
from namesieve.sources.decision_table import DecisionTable
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.upsert_table import UpsertTable
from namesieve.streaming.batches import is_batch_pending, start_micro_batches
from namesieve.streaming.current_list import CurrentList


@dataclass(frozen=True)
class Summary:
    """An incremental summary of decisions: ``contribute`` computes partial aggregates and ``combine`` merges them."""

    name: str
    contribute: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


HIT_WINDOWS = Summary("windows", payments.window_totals, payments.combine_window_totals)
CASES = Summary("cases", payments.single_payment_cases, payments.combine_cases)


class PaymentStream:
    """Records one decision per payment and maintains the configured summary tables, all under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summaries: Sequence[Summary] = (HIT_WINDOWS, CASES),
    ) -> None:
        self._path = path
        self._decisions = DecisionTable(spark, f"{path}/decisions")
        self._summaries = {
            summary: UpsertTable(spark, f"{path}/{summary.name}", summary.combine)
            for summary in summaries
        }

    def start(
        self,
        payments_df: DataFrame,
        entities: EntityTable | DataFrame,
        threshold: float = ALERT_THRESHOLD,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Screen the ``payments_df`` stream against the entities current when each payment first arrives."""
        current_list = CurrentList(entities)

        def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_pending(self._decisions.stored, batch_id):
                screened_df = payments.add_decisions(
                    self._decisions.undecided(batch_df), current_list.keys(), threshold
                )
                self._decisions.add(
                    screened_df.drop("counterparty_name").distinct(), batch_id=batch_id
                )
            latest_decisions = self._decisions.last_added()
            for summary, table in self._summaries.items():
                if is_batch_pending(table.stored, batch_id):
                    table.upsert(
                        summary.contribute(latest_decisions), batch_id=batch_id
                    )

        projected_df = payments_df.select(
            "payment_id",
            "customer_id",
            "counterparty_name",
            "amount_cents",
            "booked_at",
        )
        return start_micro_batches(
            projected_df, self._path, screen_batch, trigger_interval
        )

    def decisions(self) -> DataFrame:
        """Return one row per payment with its decision (hold, release or unscreenable) and best hit."""
        return self._decisions.stored.read().select(
            "payment_id", "decision", "hit_count", "entity_id", "match_score"
        )

    def hit_windows(self) -> DataFrame:
        """Return the payment count, held count and hold rate for each sliding window."""
        totals = self._summaries[HIT_WINDOWS].read()
        return totals.withColumn(
            "hold_rate", F.col("held_count") / F.col("payment_count")
        )

    def cases(self) -> DataFrame:
        """Return one case per burst of held payments from a customer to the same entity."""
        return self._summaries[CASES].read()
