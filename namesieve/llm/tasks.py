"""Helpers for applying vectorized functions to a DataFrame in batches of bounded size.

Each function takes Arrow data and returns a dict mapping every column of the output schema to a sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesieve.llm.arrays import TextBuffer, slice_by_size
from namesieve.llm.documents import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.operators.joins import salt_skewed_keys

SHARD_BYTES = 2**20

Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return its output as a DataFrame."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema.names,
            )

    return df.mapInArrow(process_partition, schema)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    return values if values.type == data_type else values.cast(data_type)


def iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[tuple[TextBuffer, pa.RecordBatch]]:
    """Split batches at row boundaries and yield ``(texts, rows)`` shards with about ``shard_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), shard_bytes
        ):
            yield TextBuffer.of(batch["text"][row_slice]), batch[row_slice]


def scan_texts(
    df: DataFrame,
    func: Callable[[TextBuffer, pa.RecordBatch], Columns],
    schema: str | StructType,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``func`` to each shard, producing any number of output rows per shard."""
    return map_batches(
        df,
        lambda batches: (func(*shard) for shard in iter_shards(batches, shard_bytes)),
        schema,
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBuffer, pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str],
    input_columns: Sequence[Column | str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns plus the columns ``func`` computes from ``text`` and ``input_columns``."""
    input_df = docs.select("text", *input_columns, pack_passthrough_columns(keep))
    result_schema = StructType.fromDDL(schema)

    def apply_with_passthrough(texts: TextBuffer, shard: pa.RecordBatch) -> Columns:
        return {**func(texts, shard), PASSTHROUGH_COLUMN: shard[PASSTHROUGH_COLUMN]}

    result_df = scan_texts(
        input_df,
        apply_with_passthrough,
        StructType([input_df.schema[PASSTHROUGH_COLUMN], *result_schema]),
        shard_bytes,
    )
    return unpack_passthrough_columns(result_df, result_schema.names)


def map_groups(
    df: DataFrame,
    key: Column,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the added ``group`` column and then by ``order_by``.

    ``key`` is a hash identifying each row's group. The caller must split large groups beforehand.
    """

    def process_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            last_group_start = int(np.searchsorted(groups, groups[-1]))
            if last_group_start:
                yield func(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield func(pa.concat_batches(buffered))

    grouped = (
        df.withColumn("group", key)
        .repartition("group")
        .sortWithinPartitions("group", *order_by)
    )
    return map_batches(grouped, process_complete_groups, schema)


def map_tiles(
    entries: DataFrame,
    probes: DataFrame,
    join_key: str,
    tile_rows: int,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup each probe with every entry sharing its ``join_key`` exactly once, without materializing the pairs.

    ``func`` receives entries and probes sorted by ``group`` and should compare them within each group (a *tile*).
    A skewed key is salted into a grid of tiles with about ``tile_rows`` rows from each side.
    """

    def process_tiles(tiles: pa.RecordBatch) -> Columns:
        return func(
            tiles.filter(pc.invert(tiles["is_probe"])), tiles.filter(tiles["is_probe"])
        )

    entries, probes = salt_skewed_keys(
        entries, probes, [join_key], tile_rows, salt="salt"
    )
    combined = entries.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    return map_groups(combined, F.xxhash64(join_key, "salt"), process_tiles, schema)
