"""Match scores for pairs of name keys: 200 * longest common subsequence (LCS) length / combined key length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from namesieve.functions.subsequence import batch_lengths

# Minimum match score (out of 100) that raises an alert.
ALERT_THRESHOLD = 85.0
SCORE_BANDS = (85, 90, 95, 100)


def lcs_length(left: Column | str, right: Column | str) -> Column:
    """Compute the longest common subsequence length for strings of any length.

    The result is deterministic, but the UDF is marked nondeterministic to stop the optimizer from
    inlining it into a filter on the score and evaluating it twice.
    """
    return F.arrow_udf(batch_lengths, IntegerType()).asNondeterministic()(left, right)


def score_from_lcs_length(
    lcs_len: Column, left: Column | str, right: Column | str
) -> Column:
    """Compute the match score of two keys. It is symmetric, ranges from 0 to 100, and is 100 only for equal keys."""
    return F.try_divide(lcs_len * 200.0, F.length(left) + F.length(right))


def filter_pairs_by_score(
    pairs: DataFrame, left_col: str, right_col: str, threshold: float
) -> DataFrame:
    """Add ``match_score`` to pairs of non-empty keys and keep the rows that meet the threshold.

    Scoring and filtering happen in the same step, so Spark does not buffer the many rows below the threshold.
    """

    def score_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lcs_lengths = batch_lengths(batch[left_col], batch[right_col])
            combined_lengths = pc.add(
                pc.utf8_length(batch[left_col]), pc.utf8_length(batch[right_col])
            )
            scores = pc.divide(pc.multiply(lcs_lengths, 200.0), combined_lengths)
            yield batch.append_column("match_score", scores).filter(
                pc.greater_equal(scores, threshold)
            )

    output_schema = StructType(
        [*pairs.schema, StructField("match_score", DoubleType())]
    )
    return pairs.mapInArrow(score_and_filter, output_schema)


def score_band(score: Column) -> Column:
    """Return the highest value in ``SCORE_BANDS`` that is less than or equal to the score."""
    return F.greatest(*(F.when(score >= band, band) for band in SCORE_BANDS))
