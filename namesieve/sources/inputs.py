"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.entities import get_current_entities
from namesieve.schemas import INPUT_SCHEMAS

DEFAULT_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class Inputs:
    """``Inputs(spark, folder)["payments"]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def entities(self) -> DataFrame:
        """Derive the current entities directly from the raw list history."""
        return get_current_entities(self["list_rows"])

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        return read_stream(self.spark, self.path(name), name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the declared schema for ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream the Parquet file or growing directory at ``path`` with the declared schema for ``table_name``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
        maxBytesPerTrigger=batch_bytes, **options
    )
    # The streaming file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)
