"""Equi-joins that broadcast based on measured size, and otherwise salt skewed keys.

Spark's size estimates for derived tables are unreliable, and adaptive query execution corrects them
only after the large side has been shuffled. Measuring the small side first avoids that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from namesieve import settings
from namesieve.scratch import checkpoint

_SALT = "_salt"
_FIELD_BYTES = 16
TASKS_PER_CORE = 3
# Writing this many joined rows takes about as long as fetching and sorting one input row.
_PAIRS_PER_ROW = 16


def can_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit. Always false if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= settings.MAX_BROADCAST_BYTES.get(spark)


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame with its measured size."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame can be broadcast."""
        return can_broadcast(self.frame.sparkSession, self.size_bytes)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast or sort-merge join hint, depending on its size."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def checkpoint_with_stats(df: DataFrame, **aggregates: Column) -> SizedFrame:
    """Checkpoint ``df``, computing its size and the named aggregates in the same pass. Null results become 0."""
    size_exprs = F.expr("count(*) AS rows"), F.expr(
        f"sum({_row_size_sql(df.schema)}) AS size_bytes"
    )
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation,
            *size_exprs,
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )
    metrics = {
        name: 0 if value is None else value for name, value in observation.get.items()
    }
    return SizedFrame(
        checkpointed, metrics.pop("rows"), metrics.pop("size_bytes"), metrics
    )


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in a hash table, erring on the high side."""
    terms = [f"{_FIELD_BYTES * (len(schema) + 2)}L"]
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            terms.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
        if isinstance(field.dataType, (ArrayType, MapType)):
            terms.append(f"{2 * _FIELD_BYTES}L * greatest(size(`{field.name}`), 0)")
    return " + ".join(terms)


def sized_join(
    facts: DataFrame,
    side: DataFrame | SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts``, which may be large and skewed, to a ``side`` table that is usually much smaller.

    ``side`` is measured first. If it is small, it is broadcast and ``facts`` is never shuffled. Otherwise
    both are shuffled, salting keys that are skewed in either. ``how`` must be an inner or any left join
    type, and ``where`` is an additional join condition on columns other than ``on``. Set
    ``may_broadcast=False`` to shuffle even a small side, which keeps it off the driver.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    side = side if isinstance(side, SizedFrame) else checkpoint_with_stats(side)
    if may_broadcast and side.is_small:
        right = F.broadcast(side.frame)
    else:
        max_rows = settings.MAX_ROWS_PER_KEY.get(facts.sparkSession)
        facts, right = salt_skewed_keys(
            facts,
            side.frame,
            join_keys,
            max_rows,
            max_rows * _PAIRS_PER_ROW,
            copy_left=how == "inner",
        )
        right, join_keys = right.hint("merge"), [*join_keys, _SALT]
    if where is None:
        return facts.join(right, join_keys, how).drop(_SALT)
    key_aliases = {key: f"_side_{key}" for key in join_keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = facts.join(
        right.withColumnsRenamed(key_aliases), [*conditions, where], how
    )
    return joined.drop(_SALT, *key_aliases.values())


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_key: int,
    pairs_per_key: int | None = None,
    copy_left: bool = True,
    salt: str = _SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join, so that each matching pair of rows shares exactly one salt.

    A key with more than ``rows_per_key`` rows on either side, or more than ``pairs_per_key`` pairs, gets a
    grid of salts. Each left record is replicated across one grid row, each right record across one grid column.
    With ``copy_left=False``, which outer joins require, the grid has a single column.

    Records are assigned by a hash of their values and source partition ID, so exact duplicates
    are also distributed and task retries are deterministic.
    """
    key_hash = F.xxhash64(*on)
    skewed_keys = checkpoint_with_stats(
        _compute_salt_grids(
            left.select(key_hash),
            right.select(key_hash),
            rows_per_key,
            pairs_per_key,
            copy_left,
        )
    )
    if skewed_keys.rows == 0:
        return left.withColumn(salt, F.lit(0)), right.withColumn(salt, F.lit(0))

    grid_rows, grid_columns = (
        F.coalesce(name, F.lit(1)) for name in ("_lines", "_columns")
    )

    def add_salt(
        df: DataFrame, start: Column, count: Column, step: Column
    ) -> DataFrame:
        hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
        hashed = df.withColumn(
            "_row_hash", F.xxhash64(F.spark_partition_id(), *hashable_columns)
        )
        salts = F.sequence(start, start + (count - 1) * step, step)
        with_grid = hashed.join(
            skewed_keys.hinted(), key_hash == F.col("_key_hash"), "left"
        )
        return with_grid.select(*df.columns, F.explode(salts).alias(salt))

    return (
        add_salt(
            left, F.pmod("_row_hash", grid_rows) * grid_columns, grid_columns, F.lit(1)
        ),
        add_salt(right, F.pmod("_row_hash", grid_columns), grid_rows, grid_columns),
    )


def _compute_salt_grids(
    left_keys: DataFrame,
    right_keys: DataFrame,
    max_rows: int,
    max_pairs: int | None,
    copy_left: bool,
) -> DataFrame:
    """Return the salt grid dimensions (``_lines``, ``_columns``) for each ``_key_hash`` too large for one task."""
    max_pairs = float(max_pairs or max_rows**2)
    tagged_keys = [
        keys.toDF("_key_hash").withColumn("is_left", F.lit(is_left))
        for keys, is_left in ((left_keys, True), (right_keys, False))
    ]
    left_count, right_count = (
        F.greatest(F.count_if(condition), F.lit(1))
        for condition in (F.col("is_left"), ~F.col("is_left"))
    )

    def count_buckets(
        row_count: Column, other_count: Column, min_rows: float
    ) -> Column:
        return F.ceil(
            row_count
            / F.least(
                F.lit(max_rows), F.greatest(F.lit(min_rows), max_pairs / other_count)
            )
        )

    sqrt_max_pairs = math.sqrt(max_pairs)
    grid_rows = count_buckets(
        left_count, right_count, sqrt_max_pairs if copy_left else 1
    )
    grid_columns = (
        count_buckets(right_count, left_count, sqrt_max_pairs)
        if copy_left
        else F.lit(1).cast("bigint")
    )
    grids = (
        tagged_keys[0]
        .union(tagged_keys[1])
        .groupBy("_key_hash")
        .agg(grid_rows.alias("_lines"), grid_columns.alias("_columns"))
    )
    return grids.filter("_lines > 1 OR _columns > 1")


def repartition_across_cores(distinct_rows: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, as Spark would otherwise use only a few tasks."""
    return distinct_rows.repartition(
        get_target_parallelism(distinct_rows.sparkSession),
        F.xxhash64(*distinct_rows.columns),
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        num_tasks = min(num_tasks, num_cores * TASKS_PER_CORE)
    return num_tasks
