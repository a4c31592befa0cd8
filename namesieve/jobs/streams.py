"""Entry points for streaming jobs that read directories to which other jobs append Parquet files.

Each job runs on a trigger interval such as ``every="5 minutes"``. Without ``every``, it processes all
available data and stops. Restarting with the same output path resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.sources.customer_file import read_customers
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.inputs import read_stream, read_table
from namesieve.sources.raw_table import raw_table, stream_raw
from namesieve.streaming.customer_stream import CustomerAlertStream
from namesieve.streaming.list_streams import EntityStream, ListMatchStream, RawRowStream
from namesieve.streaming.payment_stream import PaymentStream


def land_lines(
    spark: SparkSession,
    lines_path: str,
    files_path: str,
    raw_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming lines from known watchlist files to a raw table."""
    lines = read_stream(spark, lines_path, "list_lines")
    files = read_table(spark, files_path, "list_files")
    return RawRowStream(spark, raw_path).start(lines, files, every)


def merge_rows(
    spark: SparkSession, raw_path: str, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one current record per entity as the raw table is appended to or rebuilt."""
    raw = stream_raw(spark, raw_path)
    return EntityStream(spark, output_path).start(
        raw, every, raw_table(spark, raw_path)
    )


def screen_rows(
    spark: SparkSession,
    raw_path: str,
    customers_path: str,
    output_path: str,
    threshold: float = ALERT_THRESHOLD,
    multiline: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Screen the customer file against watchlist rows as they are ingested."""
    raw = stream_raw(spark, raw_path)
    customers = read_customers(spark, customers_path, multiline)
    return ListMatchStream(spark, output_path).start(
        raw, customers, threshold, every, raw_table(spark, raw_path)
    )


def screen_updates(
    spark: SparkSession,
    updates_path: str,
    entity_path: str,
    output_path: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Screen new and renamed customers, and retract alerts that no longer apply."""
    updates = read_stream(spark, updates_path, "customer_updates")
    return CustomerAlertStream(spark, output_path).start(
        updates, EntityTable(spark, entity_path), threshold, every
    )


def screen_payments(
    spark: SparkSession,
    payments_path: str,
    entity_path: str,
    output_path: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Hold or release incoming payments, and keep hold rates and cases up to date."""
    payments = read_stream(spark, payments_path, "payments")
    return PaymentStream(spark, output_path).start(
        payments, EntityTable(spark, entity_path), threshold, every
    )
