"""Library-specific Spark settings. They affect execution plans but never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``spark.conf.set`` or ``--conf``."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of data to broadcast to the executors.
MAX_BROADCAST_BYTES = Setting("spark.namesieve.maxBroadcastBytes", 256 * 1024**2)
# Skew threshold for shuffle joins: a key with more rows than this is split across tasks.
MAX_ROWS_PER_KEY = Setting("spark.namesieve.maxRowsPerKey", 100_000)
# Approximate maximum number of names indexed per tile in a shuffled similarity join.
MAX_KEYS_PER_TILE = Setting("spark.namesieve.maxKeysPerTile", 500_000)
# Maximum bucket size when comparing a tile's equal-length names at low similarity thresholds.
MAX_KEYS_PER_BUCKET = Setting("spark.namesieve.maxKeysPerBucket", 4096)
