"""Streaming jobs that ingest list lines, merge raw rows into entities and screen customers against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators import entities
from namesieve.operators.joins import sized_join
from namesieve.operators.landing import LineReader
from namesieve.operators.screening import ALERT_KEY_COLUMNS, customer_names
from namesieve.operators.similarity_join import similarity_join
from namesieve.schemas import CLEANED_FEED_COLUMNS
from namesieve.scratch import checkpoint
from namesieve.sources.parquet_table import ParquetTable, rebalance_for_write
from namesieve.sources.raw_table import RAW_PARTITION, raw_table
from namesieve.sources.upsert_table import UpsertTable
from namesieve.streaming.batches import (
    start_table_stream,
    is_outdated,
    is_batch_pending,
    start_micro_batches,
)


class RawRowStream:
    """Appends incoming lines from known list files to the raw table at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._raw = raw_table(spark, path)

    def start(
        self, lines: DataFrame, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest the ``lines`` stream, parsing each line with its file's header from the static ``files``."""
        reader = LineReader(files)

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_pending(self._raw, batch_id):
                raw_df = reader.raw_rows(batch_df, f"batch-{batch_id}")
                self._raw.append(
                    rebalance_for_write(raw_df, RAW_PARTITION), batch_id=batch_id
                )

        return start_micro_batches(
            lines.select("file_id", "line_text"),
            self._raw.path,
            ingest_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the raw rows ingested so far."""
        return self._raw.read()


class EntityStream:
    """Maintains each entity's latest record from a stream of raw rows, by load time rather than arrival order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._entities = UpsertTable(
            spark, f"{path}/entities", entities.combine_sightings
        )
        self.quarantine = ParquetTable(spark, f"{path}/quarantine")

    def start(
        self,
        raw_df: DataFrame,
        trigger_interval: str | None = None,
        source: ParquetTable | None = None,
    ) -> StreamingQuery:
        """Upsert the valid rows of the ``raw_df`` stream and quarantine the rest.

        If the stream reads from ``source``, both output tables are reset whenever that table is overwritten.
        """
        quarantine = self.quarantine
        entity_table = self._entities

        def merge_batch(batch_df: DataFrame, batch_id: int, generation: int) -> None:
            if is_batch_pending(quarantine, batch_id):
                write = (
                    quarantine.overwrite
                    if is_outdated(quarantine, generation)
                    else quarantine.append
                )
                write(
                    rebalance_for_write(entities.get_rejected_rows(batch_df)),
                    batch_id=batch_id,
                    generation=generation,
                )
            if is_batch_pending(entity_table.stored, batch_id):
                write = (
                    entity_table.restart
                    if is_outdated(entity_table.stored, generation)
                    else entity_table.upsert
                )
                write(
                    entities.get_observations(batch_df),
                    batch_id=batch_id,
                    generation=generation,
                )

        return start_table_stream(
            raw_df, source, self._path, merge_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current entities, each with the first and last load that listed it."""
        return entities.entities_from_observations(self._entities.read())


class ListMatchStream:
    """Records when each customer first and last matched each entity in a stream of raw rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._matches = UpsertTable(
            spark,
            path,
            lambda matches: _aggregate_match_spans(matches, *ALERT_KEY_COLUMNS),
        )

    def start(
        self,
        raw_df: DataFrame,
        customers: DataFrame,
        threshold: float = ALERT_THRESHOLD,
        trigger_interval: str | None = None,
        source: ParquetTable | None = None,
    ) -> StreamingQuery:
        """Screen the static ``customers`` against every valid row of the ``raw_df`` stream.

        If the stream reads from ``source``, the matches are reset whenever that table is overwritten.
        """
        names = checkpoint(customer_names(customers))
        match_table = self._matches

        def screen_batch(batch_df: DataFrame, batch_id: int, generation: int) -> None:
            if is_batch_pending(match_table.stored, batch_id):
                hits = similarity_join(
                    names.drop("customer_id"),
                    "customer_name",
                    _published_keys(batch_df),
                    threshold,
                )
                name_matches = _aggregate_match_spans(
                    hits.withColumnRenamed("match_score", "best_score"),
                    "customer_name",
                    "entity_id",
                )
                matches = sized_join(names, name_matches, "customer_name").drop(
                    "customer_name"
                )
                write = (
                    match_table.restart
                    if is_outdated(match_table.stored, generation)
                    else match_table.upsert
                )
                write(matches, batch_id=batch_id, generation=generation)

        return start_table_stream(
            raw_df.select(*CLEANED_FEED_COLUMNS, "ingested_at"),
            source,
            match_table.stored.path,
            screen_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per customer-entity pair that has ever matched."""
        return self._matches.read()


def _published_keys(raw_df: DataFrame) -> DataFrame:
    """Return the match keys of each distinct record, with its first and last ingestion time."""
    span_aggregates = {
        "first_matched_at": F.min("ingested_at"),
        "last_matched_at": F.max("ingested_at"),
    }
    records = entities.clean_rows(raw_df)
    distinct_records = records.groupBy("entity_id", "record").agg(
        *(expr.alias(name) for name, expr in span_aggregates.items())
    )
    return entities.get_listed_keys(
        distinct_records.select(
            "entity_id", *entities.expand_record_columns(), *span_aggregates
        ),
        *span_aggregates,
    )


def _aggregate_match_spans(matches: DataFrame, *group_columns: str) -> DataFrame:
    return matches.groupBy(*group_columns).agg(
        F.min("first_matched_at").alias("first_matched_at"),
        F.max("last_matched_at").alias("last_matched_at"),
        F.max("best_score").alias("best_score"),
    )
