"""Tests for checks, explanations and lookups on tables written by daily runs. All names are synthetic."""

import logging
import shutil

import pyarrow.parquet as pq
import pytest
from namesieve.sources.entity_table import EntityTable
from tests.helpers import columns, rows, utc
from tests.test_tables import load, names

LOAD_TIMESTAMPS = [utc(f"2025-01-0{day} 06:00") for day in (1, 2, 3)]


def test_lookup_does_not_open_pruned_files(spark, tmp_path):
    table = EntityTable(spark, tmp_path)
    table.upsert(load(spark, 1, {number: f"NAME {number:03}" for number in range(300)}))
    table.compact(target_file_bytes=table.size_bytes() // 6)
    _, *pruned_files = sorted(tmp_path.glob("compacted/*/*.parquet"))
    for file in pruned_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(bytes(file.stat().st_size))
    result = table.named(columns(spark, entity_name_clean=["NAME 000"]))
    assert (names(result.entities), result.files_read, result.files) == (
        {0: "NAME 000"},
        1,
        len(pruned_files) + 1,
    )


def test_lookup_ignores_stale_name_ranges_from_earlier_compaction(spark, tmp_path):
    table = EntityTable(spark, tmp_path)
    table.upsert(load(spark, 1, {1: "ARN"}))
    table.compact()
    table.upsert(load(spark, 2, {2: "BEL"}))
    table.compacted.replace(table.read(), changes_through=table.last_commit())
    assert names(
        table.named(columns(spark, entity_name_clean=["ARN", "BEL"])).entities
    ) == {1: "ARN", 2: "BEL"}
