"""Atomic writes to a Parquet directory.

Spark writes each batch to a hidden staging directory, which a single rename then publishes as
``commit=<n>``. A job that fails mid-write leaves the table unchanged, and nothing is ever deleted.
Like Structured Streaming checkpoints, this requires a single writer and atomic renames.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesieve.schemas import COMMIT_COLUMN
from namesieve.sources.files import FileSystemClient

_COMMIT_MANIFEST = "_commit.json"


@dataclasses.dataclass(frozen=True)
class Commit:
    """A published write. Its snapshot consists of the ``kept`` commits plus ``first`` through ``number``."""

    number: int
    first: int
    rows: int
    schema: dict[str, Any]
    notes: dict[str, Any]
    kept: Sequence[int] = ()
    partition_by: Sequence[str] = ()


class ParquetTable:
    """A table supporting append and replace, with metadata (``notes``) committed atomically with the rows.

    Jobs record their progress in the notes so they can resume exactly where they stopped. A note is a
    JSON value, or an aggregate column that is evaluated over the rows as they are written.
    ``partition_by`` takes effect when the table is created or replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self._partition_by = partition_by
        self.path = str(path).rstrip("/")
        self._files = FileSystemClient(spark, self.path)
        self._known: dict[int, Commit] = {}

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist yet."""
        number = max(self._known, default=-1)
        if not self._files.exists(self._folder(number)):
            number = max(self._listed_numbers(), default=-1)
        while self._files.exists(self._folder(number + 1)):
            number += 1
        return self._commit(number) if number >= 0 else None

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's metadata."""
        head = self.head()
        return head.notes if head else {}

    def commits(self, after: int = -1) -> list[Commit]:
        """Return the active commits, oldest first, optionally only those after the given commit."""
        return list(self.newest_first(after))[::-1]

    def newest_first(self, after: int = -1) -> Iterator[Commit]:
        """Yield ``commits`` in reverse order, loading each manifest lazily."""
        if head := self.head():
            yield from map(
                self._commit, range(head.number, max(head.first - 1, after), -1)
            )
            yield from (
                self._commit(number) for number in reversed(head.kept) if number > after
            )

    def read(self, after: int = -1) -> DataFrame:
        """Read the table's rows, optionally only those written after the given commit."""
        return self.read_commits(self.commits(after))

    def read_commits(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the given commits. Columns added after a row was written are read as null."""
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        commit_dirs = (self._folder(commit.number) for commit in commits)
        schema = StructType.fromJson(head.schema)
        if not head.partition_by:
            return self.spark.read.schema(schema).parquet(*commit_dirs)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
            .drop(COMMIT_COLUMN)
        )

    def size_bytes(self, after: int = -1) -> int:
        """Return the total size of the files that ``read`` would scan."""
        return sum(
            self._files.size_bytes(self._folder(commit.number))
            for commit in self.commits(after)
        )

    def append(self, rows: DataFrame, **notes: Any) -> Commit:
        """Append rows, merging any new columns into the table schema."""
        head = self.head()
        if head is None:
            if any(name[0] not in "_." for name in self._files.names_in(self.path)):
                raise ValueError(
                    f"{self.path} holds other data, which a new table there would hide"
                )
            return self.replace(rows, **notes)
        fields_by_name = {
            field.name: field for field in StructType.fromJson(head.schema)
        }
        for field in rows.schema:
            expected_type = fields_by_name.setdefault(
                field.name, field
            ).dataType.simpleString()
            if expected_type != field.dataType.simpleString():
                raise ValueError(
                    f"Column {field.name} of {self.path} must stay {expected_type}"
                )
        merged_schema = StructType(list(fields_by_name.values())).jsonValue()
        return self._publish(
            rows,
            dataclasses.replace(
                head, number=head.number + 1, schema=merged_schema, notes=notes
            ),
        )

    def replace(self, rows: DataFrame, **notes: Any) -> Commit:
        """Replace the table's contents atomically. Readers see the old rows until the write commits."""
        head = self.head()
        number = head.number + 1 if head else 0
        return self._publish(
            rows,
            Commit(
                number,
                number,
                0,
                rows.schema.jsonValue(),
                notes,
                (),
                self._partition_by,
            ),
        )

    def overwrite(self, rows: DataFrame, **notes: Any) -> Commit:
        """``replace`` the table, then hide the superseded commits from plain Parquet readers too.

        Unlike ``replace``, this causes jobs that are still reading the old rows to fail.
        """
        commit = self.replace(rows, **notes)
        for number in set(self._listed_numbers()) - {commit.number}:
            self._files.rename(self._folder(number), self._hidden_folder(number))
        return commit

    def fold(
        self, latest_commits: Sequence[Commit], rows: DataFrame, **notes: Any
    ) -> Commit:
        """Compact ``latest_commits`` into a single commit of ``rows``, which must have the table's columns."""
        retained_numbers = [
            commit.number for commit in self.commits() if commit not in latest_commits
        ]
        number = self.head().number + 1
        pending_commit = dataclasses.replace(
            self.head(), number=number, first=number, notes=notes, kept=retained_numbers
        )
        return self._publish(rows, pending_commit)

    def _publish(self, rows: DataFrame, pending_commit: Commit) -> Commit:
        """Write ``rows`` and publish ``pending_commit`` with the observed row count and evaluated notes."""
        aggregates = [
            note.alias(name)
            for name, note in pending_commit.notes.items()
            if isinstance(note, Column)
        ]
        observation = Observation()
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        rows.observe(
            observation, F.count("*").alias("rows"), *aggregates
        ).write.partitionBy(*pending_commit.partition_by).parquet(staging_dir)
        metrics = observation.get
        commit = dataclasses.replace(
            pending_commit,
            rows=metrics.pop("rows"),
            notes={**pending_commit.notes, **metrics},
        )
        self._files.write_text(
            f"{staging_dir}/{_COMMIT_MANIFEST}", json.dumps(dataclasses.asdict(commit))
        )
        self._files.rename(staging_dir, self._folder(commit.number))
        return commit

    def _hidden_folder(self, number: int) -> str:
        return f"{self.path}/_superseded-{number}"

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={number}"

    def _listed_numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._files.names_in(self.path))
        return [
            int(number) for column, _, number in name_parts if column == COMMIT_COLUMN
        ]

    def _commit(self, number: int) -> Commit:
        if number not in self._known:
            self._known[number] = Commit(
                **json.loads(
                    self._files.read_text(f"{self._folder(number)}/{_COMMIT_MANIFEST}")
                )
            )
        return self._known[number]


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance partitions to avoid writing very small or very large files."""
    return rows.hint("rebalance", *partition_by)


def select_commits_to_compact(
    commits: Sequence[Commit], max_commits: int
) -> Sequence[Commit]:
    """Select the latest commits to compact once the commit count reaches ``max_commits``.

    An older commit is included only if the newer ones total at least half its row count. Each row is therefore
    rewritten about once per doubling of the table, and a large base is untouched while small batches accumulate.
    """
    if len(commits) < max_commits:
        return []
    start = len(commits) - 2
    while start > 0 and commits[start - 1].rows <= 2 * sum(
        commit.rows for commit in commits[start:]
    ):
        start -= 1
    return commits[start:]
