"""Tune alert thresholds using analyst verdicts.

``scored_reviews`` has one row per review, with ``score`` and ``is_match``. The reviews are aggregated into a
histogram of integer scores first, so every window partition has about a hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators.joins import sized_join


def _compute_confusion_matrix(
    scored_reviews: DataFrame, min_threshold: int, *group_cols: str
) -> DataFrame:
    """Compute the confusion matrix for each group and integer threshold from ``min_threshold`` to 100."""

    def count_expr(condition: str) -> str:
        return f"aggregate(histogram, 0L, (sum, bin) -> sum + if({condition}, bin.count, 0))"

    return (
        scored_reviews.filter(F.isnotnull("is_match"))
        .groupBy(
            *group_cols,
            "is_match",
            F.coalesce(F.floor("score"), F.lit(-1)).alias("whole_score"),
        )
        .count()
        .groupBy(*group_cols)
        .agg(
            F.collect_list(F.struct("is_match", "whole_score", "count")).alias(
                "histogram"
            )
        )
        .selectExpr("*", f"explode(sequence({min_threshold}, 100)) AS threshold")
        .selectExpr(
            *group_cols,
            "threshold",
            f"{count_expr('bin.is_match AND bin.whole_score >= threshold')} AS true_positives",
            f"{count_expr('NOT bin.is_match AND bin.whole_score >= threshold')} AS false_positives",
            f"{count_expr('bin.is_match AND bin.whole_score < threshold')} AS false_negatives",
            f"{count_expr('NOT bin.is_match AND bin.whole_score < threshold')} AS true_negatives",
        )
        .withColumn(
            "alert_recall",
            F.expr("try_divide(true_positives, true_positives + false_negatives)"),
        )
    )


def precision_recall(scored_reviews: DataFrame, min_threshold: int = 50) -> DataFrame:
    """Return the confusion matrix, precision and recall at each threshold."""
    matrix = _compute_confusion_matrix(scored_reviews, min_threshold)
    precision_expr = "try_divide(true_positives, true_positives + false_positives) AS alert_precision"
    return matrix.selectExpr("* EXCEPT (alert_recall)", precision_expr, "alert_recall")


def tune_thresholds_by_program(
    scored_reviews: DataFrame,
    entities: DataFrame,
    max_false_positive_rate: float = 0.2,
    min_threshold: int = 70,
    min_non_matches: int = 10,
) -> DataFrame:
    """Return each program's lowest threshold that stays within ``max_false_positive_rate``.

    Falls back to 100 if none qualifies. Programs with too few non-matches keep the default threshold.
    """
    programs = entities.selectExpr("string(entity_id) AS entity_id", "program")
    non_matches = F.col("false_positives") + F.col("true_negatives")
    is_acceptable = F.when(
        non_matches < min_non_matches, F.col("threshold") >= ALERT_THRESHOLD
    ).otherwise(
        (F.col("false_positive_rate") <= max_false_positive_rate)
        | (F.col("threshold") == 100)
    )
    return (
        _compute_confusion_matrix(
            sized_join(scored_reviews, programs, "entity_id"), min_threshold, "program"
        )
        .withColumn("false_positive_rate", F.try_divide("false_positives", non_matches))
        .withColumn(
            "review_count",
            non_matches + F.col("true_positives") + F.col("false_negatives"),
        )
        .filter(is_acceptable)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("program").orderBy("threshold")),
        )
        .filter("place = 1")
        .select(
            "program",
            "review_count",
            "threshold",
            "false_positive_rate",
            "alert_recall",
        )
    )
