"""Shared helpers for document operators: document keys, passthrough columns and label sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.scratch import checkpoint

DEFAULT_KEEP_COLUMNS = ("doc_id",)
PASSTHROUGH_COLUMN = "_kept"
DOCUMENT_KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Return a non-null composite key that identifies and orders documents, even if ``doc_id`` is null or duplicated.

    Null ids sort last. Rows with the same id but different texts are distinct documents, ordered by text hash;
    rows with the same id and text are the same document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [doc_id.alias("id"), F.xxhash64("text").alias("variant")]


def pack_passthrough_columns(keep: Sequence[str]) -> Column:
    """Pack the ``keep`` columns into a struct so their names cannot collide with an operator's columns."""
    return F.struct(*map(_quote_identifier, keep)).alias(PASSTHROUGH_COLUMN)


def unpack_passthrough_columns(
    df: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the passthrough columns followed by ``result_cols``, which replace any of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_cols),
        *result_cols,
    )


def align_column_order(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Reorder the columns of ``df`` to match ``reference_df``, with any extra columns last."""
    positions = {name: position for position, name in enumerate(reference_df.columns)}
    return df.select(
        *map(
            _quote_identifier,
            sorted(df.columns, key=lambda name: positions.get(name, len(positions))),
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(
    labels: DataFrame, docs: DataFrame, label_col: str, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` of the ``docs`` by hash, returning ``doc_id`` and a 0/1 ``label`` with a broadcast hint.

    Rows with a null id or label are ignored. Conflicting labels are resolved by majority vote, with ties going to 1.
    """
    votes = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("vote")
    ).dropna()
    majority_labels = votes.groupBy("doc_id").agg(
        (F.avg("vote") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return F.broadcast(
        checkpoint(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples)
        )
    )
