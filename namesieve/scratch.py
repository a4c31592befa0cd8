"""Checkpoints and intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = r"local(-cluster)?(\[.*\])?"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(_LOCAL_MASTER_PATTERN, sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    """Create a local temporary directory that is removed on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="namesieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for one run's tables."""
    return f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
