"""Partitioning of a large similarity join into tiles that each fit in one task's memory.

A tile holds a subset of one length band's indexed keys and a subset of the keys that probe that band. Two keys that
can match share exactly one tile, so a key is shuffled once per band and grid row or column, not once per signature.

Each additional grid row replicates every probe key. When probe keys are streamed through a tile, a larger index is
therefore processed in more *passes* over the same grid, all of which reuse the probe side's shuffle output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve import settings
from namesieve.operators.joins import TASKS_PER_CORE, get_target_parallelism

# Both sides are hash-partitioned on the equi-join columns into this many groups, without replicating keys.
_NUM_GROUPS = 64
# Probe keys need no index, so a tile can hold this many times more of them than indexed keys.
_PROBING_PER_INDEXED = 4
_GRID_COLUMNS = ("_group", "band", "_first", "_lines", "_columns")


@dataclass(frozen=True)
class Tiling:
    """A partitioning plan: one tile grid per group and band, and the number of tasks that process them per pass."""

    grids: DataFrame
    tasks: int
    within: Sequence[str]
    passes: int

    def in_pass(self, index_keys: DataFrame, pass_number: int) -> DataFrame:
        """Filter the indexed keys to those assigned to the given 0-based pass."""
        return index_keys.filter(
            f"pmod(xxhash64(key, 'pass'), {self.passes}) = {pass_number}"
        )

    def along_lines(self, index_keys: DataFrame) -> DataFrame:
        """Replicate each indexed key to every ``tile`` in one row of its grid."""
        return self._dealt(
            index_keys, "pmod(xxhash64(key), _lines) * _columns", "_columns", "1"
        )

    def along_columns(self, probe_keys: DataFrame) -> DataFrame:
        """Replicate each probe key to every ``tile`` in one column of its grid."""
        return self._dealt(
            probe_keys, "pmod(xxhash64(key), _columns)", "_lines", "_columns"
        )

    def shuffled(self, tiled_keys: DataFrame) -> DataFrame:
        """Repartition by each tile's ``task``, so grouping or joining on keys that include it needs no new shuffle."""
        return tiled_keys.withColumn(
            "task", F.col("tile") % self.tasks
        ).repartitionById(self.tasks, F.col("task"))

    def _dealt(
        self, keys: DataFrame, offset: str, num_copies: str, stride: str
    ) -> DataFrame:
        return (
            keys.select("*", _hash_group(self.within))
            .join(F.broadcast(self.grids), ["_group", "band"])
            .selectExpr("*", f"explode(sequence(0, {num_copies} - 1)) AS _copy")
            .selectExpr(
                *keys.columns, f"int(_first + {offset} + _copy * {stride}) AS tile"
            )
        )


def plan_tiling(
    probe_keys: DataFrame,
    index_keys: DataFrame,
    within: Sequence[str],
    streamed: bool = False,
) -> Tiling:
    """Plan enough tiles to use every core, each small enough for a task's memory. Both inputs need a ``band`` column.

    With ``streamed``, probe keys use no memory, so key replication is bounded by core count rather than table size.
    Only two counts per group and band are collected to the driver.
    """
    spark = index_keys.sparkSession
    probe_bands, index_bands = (
        side.select(_hash_group(within), "band") for side in (probe_keys, index_keys)
    )
    counts = (
        probe_bands.withColumn("is_indexed", F.lit(False))
        .union(index_bands.withColumn("is_indexed", F.lit(True)))
        .groupBy(F.col("_group").alias("group"), "band")
        .agg(
            F.expr("count_if(NOT is_indexed) AS probing"),
            F.expr("count_if(is_indexed) AS indexed"),
        )
        .filter("indexed > 0")
        .collect()
    )
    max_keys = settings.MAX_KEYS_PER_TILE.get(spark)
    tasks = get_target_parallelism(spark)
    passes, parallelism = 1, tasks
    if streamed:
        passes = math.ceil(max((row.indexed for row in counts), default=1) / max_keys)
        parallelism = max(
            spark.sparkContext.defaultParallelism, tasks // TASKS_PER_CORE
        )
    counts = [row for row in counts if row.probing]
    max_pairs = max(
        sum(row.probing * row.indexed for row in counts) / parallelism, max_keys
    )

    grids, tiles, buffered_keys = [], 0, 0
    for row in sorted(
        counts, key=lambda row: (-row.probing * row.indexed, row.group, row.band)
    ):
        index_size = row.indexed / passes
        probe_weight = row.probing / _PROBING_PER_INDEXED
        target_tiles = row.probing * index_size / max_pairs
        if streamed:
            grid_rows, grid_cols = _cheapest_grid(
                math.ceil(target_tiles), probe_weight, index_size
            )
            buffered_keys += index_size * grid_cols
        else:
            grid_rows = math.ceil(
                index_size
                / min(max_keys, max(math.sqrt(max_pairs), max_pairs / row.probing))
            )
            grid_cols = math.ceil(
                max(probe_weight / max_keys, target_tiles / grid_rows)
            )
            buffered_keys += max(index_size * grid_cols, probe_weight * grid_rows)
        grids.append(
            dict(zip(_GRID_COLUMNS, (row.group, row.band, tiles, grid_rows, grid_cols)))
        )
        tiles += grid_rows * grid_cols
    table = pa.Table.from_pylist(
        grids, pa.schema([(name, pa.int32()) for name in _GRID_COLUMNS])
    )
    return Tiling(
        spark.createDataFrame(table),
        max(min(tasks, tiles), math.ceil(buffered_keys / max_keys), 1),
        within,
        passes,
    )


def _cheapest_grid(
    min_tiles: int, row_cost: float, column_cost: float
) -> tuple[int, int]:
    """Return the lowest-cost (rows, columns) grid shape with at least ``min_tiles`` tiles."""
    shapes = (
        (grid_rows, math.ceil(min_tiles / grid_rows))
        for grid_rows in range(1, min_tiles + 1)
    )
    return min(shapes, key=lambda shape: shape[0] * row_cost + shape[1] * column_cost)


def _hash_group(within: Sequence[str]) -> Column:
    return F.pmod(F.hash("band", *within), F.lit(_NUM_GROUPS)).alias("_group")
