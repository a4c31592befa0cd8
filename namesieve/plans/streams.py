"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.landing import with_fixed_columns
from namesieve.scratch import new_work_dir
from namesieve.sources.inputs import Inputs
from namesieve.streaming.customer_stream import CustomerAlertStream
from namesieve.streaming.list_streams import EntityStream, ListMatchStream, RawRowStream
from namesieve.streaming.payment_stream import (
    CASES,
    HIT_WINDOWS,
    PaymentStream,
    Summary,
)


def stream_ingest_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest list file lines as they arrive, with exactly-once semantics."""
    tables = Inputs(spark, data_dir)
    job = RawRowStream(spark, new_work_dir(spark))
    job.start(tables.stream("list_lines"), tables["list_files"]).awaitTermination()
    return with_fixed_columns(job.read())


def stream_merge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert entities from the raw table; late-arriving rows never overwrite newer ones."""
    job = EntityStream(spark, new_work_dir(spark))
    job.start(Inputs(spark, data_dir).stream("list_rows")).awaitTermination()
    return job.read()


def stream_rescreen_on_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the customer book against list rows as they are ingested.

    Returns one row per customer and entity, with the first and last matching load. Matches are never retracted.
    """
    tables = Inputs(spark, data_dir)
    job = ListMatchStream(spark, new_work_dir(spark))
    job.start(tables.stream("list_rows"), tables["customer_book"]).awaitTermination()
    return job.read()


def stream_screen_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen customers as they are added or renamed, and retract alerts that no longer apply."""
    tables = Inputs(spark, data_dir)
    job = CustomerAlertStream(spark, new_work_dir(spark))
    job.start(tables.stream("customer_updates"), tables.entities()).awaitTermination()
    return job.read()


def _screened_payments(
    spark: SparkSession, data_dir: str, *summaries: Summary
) -> PaymentStream:
    tables = Inputs(spark, data_dir)
    job = PaymentStream(spark, new_work_dir(spark), summaries)
    job.start(tables.stream("payments"), tables.entities()).awaitTermination()
    return job


def stream_screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold or release each incoming payment by screening its counterparty against the current list.

    Returns one row per payment. Holds include the best hit, and payments without a usable name are unscreenable.
    """
    return _screened_payments(spark, data_dir).decisions()


def stream_payment_hit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment hold rate over sliding one-day windows, to detect alert spikes.

    Windows slide every six hours. Late-arriving payments are assigned to windows by booking time.
    """
    return _screened_payments(spark, data_dir, HIT_WINDOWS).hit_windows()


def stream_hit_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize held payments by customer and entity into cases that are each reviewed once.

    A case closes after a one-week inactivity gap. A late-arriving payment can merge two cases.
    """
    return _screened_payments(spark, data_dir, CASES).cases()
