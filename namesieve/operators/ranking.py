"""Row numbering that avoids shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve import settings
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.scratch import checkpoint


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, which must have no ties.

    The grouping columns, ``within``, must not be null. Small inputs use a single window. Larger ones are
    range-partitioned and numbered per partition, then offset by the group's row count in preceding partitions.
    """
    sized = checkpoint_with_stats(df)
    if sized.rows <= settings.MAX_ROWS_PER_KEY.get(df.sparkSession):
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        return sized.frame.withColumn(rank_col, rank.cast("bigint"))

    keys = [*within, "_range"]
    ranged = checkpoint(
        sized.frame.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("count")
    offsets = (
        ranged.groupBy(keys)
        .count()
        .select(*keys, preceding_rows.alias("_offset"))
        .filter("_offset > 0")
    )
    numbered = ranged.withColumn(
        "_place", F.row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    )
    return sized_join(numbered, offsets, keys, "left").selectExpr(
        *df.columns, f"_place + coalesce(_offset, 0) AS {rank_col}"
    )
