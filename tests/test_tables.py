"""Tests for ParquetTable, DecisionTable and EntityTable. All names are synthetic."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from namesieve.sources.decision_table import DecisionTable
from namesieve.sources.entity_table import EntityTable
from namesieve.sources.files import FileSystemClient
from namesieve.sources.parquet_table import ParquetTable
from tests.helpers import assert_same_rows, columns, frame, rows, utc


def load(spark, day, names_by_id):
    list_rows = (
        {"ent_num": str(entity_id), "sdn_name": name}
        for entity_id, name in names_by_id.items()
    )
    lineage = {"run_id": f"run-{day}", "ingested_at": utc(f"2025-01-{day:02}")}
    return frame(spark, "list_rows", [row | lineage for row in list_rows])


def names(entities_df):
    return dict(rows(entities_df.select("entity_id", "entity_name_clean")))


def test_append_evolves_schema(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    table.append(columns(spark, a=["old"]))
    table.append(columns(spark, b=["new"]), longest=F.max(F.length("b")), step=2)
    reopened = ParquetTable(spark, tmp_path)
    assert_same_rows(reopened.read(), [("old", None), (None, "new")])
    assert reopened.notes() == {"longest": 3, "step": 2}
    with pytest.raises(ValueError, match="must stay string"):
        table.append(columns(spark, a=[1]))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(40, numPartitions=4).selectExpr(
                "if(id = 39, raise_error('disk full'), id) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_reader_snapshot_is_isolated_from_overwrite(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    ParquetTable(spark, tmp_path).replace(spark.range(0))
    assert (snapshot_df.count(), table.read().count(), table.read().columns) == (
        2,
        0,
        ["id"],
    )


def test_rejects_table_creation_over_unrelated_files(spark, tmp_path):
    (tmp_path / "report.txt").write_text("keep me")
    with pytest.raises(ValueError, match="other data"):
        ParquetTable(spark, tmp_path).append(spark.range(1))
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, tmp_path).read()


def test_payment_deduplication_reads_bounded_file_count_across_batches(
    spark, tmp_path, monkeypatch
):
    table = DecisionTable(spark, tmp_path, max_commits=4, settled_rows=60)
    rng = random.Random(1)
    file_counts = []
    read_commits = table.stored.read_commits

    def read_and_count_files(commits):
        file_counts.append(len((df := read_commits(commits)).inputFiles()))
        return df

    monkeypatch.setattr(table.stored, "read_commits", read_and_count_files)
    # Five payments are booked every hour. Each arrives twice, up to eight hours late.
    arrivals = [
        (payment_id // 5 + rng.randrange(9), payment_id)
        for payment_id in range(165)
        for _ in range(2)
    ]
    for hour in range(41):
        payment_ids = ", ".join(
            str(payment_id)
            for arrival_hour, payment_id in arrivals
            if arrival_hour == hour
        )
        batch_df = spark.sql(
            f"SELECT explode(cast(array({payment_ids}) AS array<bigint>)) AS payment_id"
        )
        table.add(
            table.undecided(
                batch_df.selectExpr(
                    "*", "timestamp_seconds(payment_id * 720) AS booked_at"
                )
            ).distinct()
        )
    assert max(file_counts) <= 6
    assert_same_rows(
        table.stored.read().select("payment_id"),
        [(payment_id,) for payment_id in range(165)],
    )


def test_supports_time_travel_and_creates_versions_only_on_change(spark, tmp_path):
    table = EntityTable(spark, tmp_path)
    table.upsert(load(spark, 1, {1: "Arn", 2: "Bel"}))
    table.compact()
    updates_df = load(spark, 2, {2: "Belle", 3: "Cor"})
    table.upsert(updates_df)
    table.upsert(updates_df)

    assert (table.version(), table.count()) == (1, 3)
    assert names(table.read()) == {1: "ARN", 2: "BELLE", 3: "COR"}
    assert (
        names(table.at_version(0))
        == names(table.at_time(utc("2025-01-01 23:59")))
        == {1: "ARN", 2: "BEL"}
    )
    assert rows(table.history()) == [
        (1, utc("2025-01-02"), "run-2", "MERGE", 1, 1, 0, 3),
        (0, utc("2025-01-01"), "run-1", "WRITE", 2, 0, 0, 2),
    ]


def test_delisting_removes_entities_from_later_versions_only(spark, tmp_path):
    table = EntityTable(spark, tmp_path)
    snapshots = [{1: "ARN", 2: "BEL"}, {2: "BEL"}, {1: "ARN", 3: "COR"}]
    for day, snapshot in enumerate(snapshots, 1):
        table.upsert(load(spark, day, snapshot), delist=True)
    assert [names(table.at_version(version)) for version in range(3)] == snapshots
    assert rows(table.history().select("deleted", "entity_count")) == [
        (1, 2),
        (1, 1),
        (0, 2),
    ]
    assert table.count() == 2


def test_compaction_range_partitions_by_name_and_survives_interruption(
    spark, tmp_path, monkeypatch
):
    table = EntityTable(spark, tmp_path)
    names_by_id = {
        i: "COMMON" if i % 3 == 0 else f"NAME {i * 37 % 300}" for i in range(300)
    }
    table.upsert(load(spark, 1, names_by_id))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(FileSystemClient, "rename", raise_interrupt)
        table.compact()
    assert names(table.read()) == names_by_id

    table.compact(target_file_bytes=table.size_bytes() // 4)
    names_per_file = [
        pq.read_table(path)["entity_name_clean"].to_pylist()
        for path in table.read().inputFiles()
    ]
    name_ranges = sorted(
        (min(entity_names), max(entity_names)) for entity_names in names_per_file
    )
    assert len(name_ranges) >= 4
    assert all(previous[1] <= current[0] for previous, current in pairwise(name_ranges))
    assert (names(table.read()), table.version()) == (names_by_id, 0)
