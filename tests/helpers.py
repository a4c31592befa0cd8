"""Helpers for building input tables and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from namesieve.schemas import INPUT_SCHEMAS

SCENARIOS = ("odd_rows", "realistic_rows", "no_rows", "without_broadcasts")

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(table_name, data):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    fields = [column.split() for column in INPUT_SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(data), pa.schema([(column, _TYPES[dtype]) for column, dtype in fields])
    )


def frame(spark, table_name, data):
    return spark.createDataFrame(arrow_table(table_name, data))


def columns(spark, **values):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(values))


def write_table(path, table_name, data):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, data), path)


def rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df):
    return df.toArrow().to_pylist()


def write_lines(path, *lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def session_with(spark, conf):
    """Create an isolated session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_cases_concurrently(request, run_case):
    """Call ``run_case`` for each selected case of the requesting test and return futures keyed by parameter tuple.

    Cases run concurrently because a single small query leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {tuple(case.values()): pool.submit(run_case, **case) for case in cases}


def _comparable(value):
    if isinstance(value, float):
        return float(np.float32(round(value, 10)))
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates and ignoring order. Floats are compared in single precision."""
    actual_counts = Counter(
        map(_comparable, actual if isinstance(actual, list) else rows(actual))
    )
    expected_counts = Counter(map(_comparable, expected))
    if actual_counts != expected_counts:
        raise AssertionError(
            f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
        )
