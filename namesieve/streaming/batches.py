"""Helpers for exactly-once micro-batch processing.

After a restart, Spark replays the in-flight batch. Each table therefore records the batch ID
in the same commit as the rows and skips batches it has already committed. State is kept in the
tables with no watermark, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namesieve.schemas import COMMIT_COLUMN
from namesieve.sources.parquet_table import ParquetTable


def start_micro_batches(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a ``trigger_interval`` such as "1 minute".

    If the interval is None, the query processes all available data and stops.
    The checkpoint is stored under the output ``path`` so that the two stay in sync.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/_stream"
    )
    return writer.trigger(**trigger).start()


def start_table_stream(
    stream_df: DataFrame,
    source: ParquetTable | None,
    path: str,
    process_batch: Callable[[DataFrame, int, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Wrap ``start_micro_batches`` for a stream that may read the files of a stored ``source`` table.

    Rows from commits superseded by an overwrite are filtered out. ``process_batch`` also receives the
    source's *generation*: the number of the first commit since its last overwrite.
    """
    if source is None:
        return start_micro_batches(
            stream_df,
            path,
            lambda batch_df, batch_id: process_batch(batch_df, batch_id, 0),
            trigger_interval,
        )

    def process_active_rows(batch_df: DataFrame, batch_id: int) -> None:
        generation = head.first if (head := source.head()) else 0
        process_batch(
            batch_df.filter(F.col(COMMIT_COLUMN) >= generation).drop(COMMIT_COLUMN),
            batch_id,
            generation,
        )

    commit_number = F.regexp_extract(
        "_metadata.file_path", rf".*/{COMMIT_COLUMN}=(\d+)/", 1
    ).try_cast("bigint")
    return start_micro_batches(
        stream_df.withColumn(COMMIT_COLUMN, F.coalesce(commit_number, F.lit(0))),
        path,
        process_active_rows,
        trigger_interval,
    )


def is_outdated(table: ParquetTable, generation: int) -> bool:
    """Return whether the table was built from a superseded generation of its source."""
    return table.notes().get("generation", generation) != generation


def is_batch_pending(table: ParquetTable, batch_id: int) -> bool:
    """Return whether this micro-batch has yet to be committed to the table."""
    return table.notes().get("batch_id", -1) < batch_id
