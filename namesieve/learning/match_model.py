"""Classify alerts as true matches or false positives with a model trained on analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.dates import validate_iso_date
from namesieve.functions.names import extract_words
from namesieve.learning.classifier import Classifier
from namesieve.operators import identity
from namesieve.operators.ranking import with_rank
from namesieve.operators.screening import ALERT_KEY_COLUMNS, score_pairs, with_name_key

# The score is encoded as piecewise linear features because its effect is highly nonlinear.
_FEATURES = {
    "name_missing": "score IS NULL",
    "score_40_to_70": "least(greatest(score - 40, 0), 30) / 30",
    "score_70_to_85": "least(greatest(score - 70, 0), 15) / 15",
    "score_85_to_100": "greatest(score - 85, 0) / 15",
    "words_contained": "shared_words > 1 AND shared_words = least(size(ours), size(theirs))",
    "words_shared": "shared_words / greatest(size(ours), size(theirs), 1)",
    "same_word_count": "size(ours) = size(theirs)",
    "same_birth_date": "dob_check = 'same_date'",
    "same_birth_year": "dob_check = 'same_year'",
    "other_birth_year": "dob_check = 'different'",
    "same_nationality": "nationality_check = 'same'",
    "other_nationality": "nationality_check = 'different'",
    "same_place": "nationality_check = 'unknown' AND place_check = 'same'",
    "other_place": "nationality_check = 'unknown' AND place_check = 'different'",
}


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add features derived from ``customer_name``, ``listed_name``, ``score`` and the identity checks."""
    word_columns = {
        alias: F.array_distinct(extract_words(F.coalesce(name_col, F.lit(""))))
        for alias, name_col in {
            "ours": "customer_name",
            "theirs": "listed_name",
        }.items()
    }
    return (
        pairs.withColumns(word_columns)
        .withColumn("shared_words", F.size(F.array_intersect("ours", "theirs")))
        .selectExpr(
            "*", *(f"double({expr}) AS {name}" for name, expr in _FEATURES.items())
        )
    )


def build_review_features(reviews: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each review with its raw name ``score`` and features. No feature depends on a verdict."""
    pairs = score_pairs(reviews).withColumn(
        "entity_id", F.col("entity_id").try_cast("bigint")
    )
    checked_pairs = identity.check_rows(pairs, entities)
    return _with_features(checked_pairs).select(
        "review_id", "reviewed_at", "is_match", "score", *_FEATURES
    )


def train(reviews: DataFrame) -> Classifier:
    """Fit the model on the labelled rows returned by ``build_review_features``."""
    return Classifier.fit(
        reviews.filter(F.isnotnull("is_match")), list(_FEATURES), "is_match"
    )


def predict_match_probabilities(model: Classifier, features: DataFrame) -> DataFrame:
    """Add ``match_probability`` and drop the feature columns."""
    return features.withColumn("match_probability", model.probability()).drop(
        *_FEATURES
    )


def build_review_queue(
    model: Classifier, evidence: DataFrame, customers: DataFrame, entities: DataFrame
) -> DataFrame:
    """Rank all alerts in ``evidence`` by descending match probability."""
    pairs = evidence.selectExpr(
        *ALERT_KEY_COLUMNS,
        "customer_name",
        "matched_on AS listed_name",
        "match_score AS score",
    )
    features = _with_features(identity.check_alerts(pairs, customers, entities))
    predictions = predict_match_probabilities(
        model,
        features.selectExpr(*ALERT_KEY_COLUMNS, "score AS match_score", *_FEATURES),
    )
    return with_rank(
        predictions, [F.desc("match_probability"), *ALERT_KEY_COLUMNS], "queue_rank"
    )


def find_conflicting_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each (entity, customer name, birth date) group with conflicting verdicts, and its latest verdict."""
    return (
        with_name_key(reviews.filter("is_match IS NOT NULL"), "customer_name")
        .groupBy("entity_id", "name_key", validate_iso_date("dob").alias("birth_date"))
        .agg(
            F.expr("count_if(is_match) AS matches"),
            F.expr("count_if(NOT is_match) AS non_matches"),
            F.expr("max_by(is_match, struct(reviewed_at, review_id)) AS last_verdict"),
            F.expr("max(reviewed_at) AS last_reviewed_at"),
        )
        .filter("matches > 0 AND non_matches > 0")
    )


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of the raw name score on the labelled reviews.

    Ties count as 0.5. Both predictors are rounded to six decimals, which bounds the window partition size.
    """
    cumulative_non_matches = F.sum("non_matches").over(
        Window.partitionBy("predictor").orderBy("value")
    )
    return (
        predictions.filter(F.isnotnull("is_match"))
        .selectExpr(
            "is_match",
            "match_probability AS model",
            "round(coalesce(score, 0) / 100, 6) AS name_score",
        )
        .unpivot("is_match", ["model", "name_score"], "predictor", "value")
        .groupBy("predictor", "value")
        .agg(
            F.expr("count_if(is_match) AS matches"),
            F.expr("count_if(NOT is_match) AS non_matches"),
        )
        .withColumn(
            "wins",
            F.col("matches") * (cumulative_non_matches - F.col("non_matches") / 2),
        )
        .groupBy("predictor")
        .agg(*(F.sum(name).alias(name) for name in ("matches", "non_matches", "wins")))
        .selectExpr(
            "* EXCEPT (wins)",
            "try_divide(wins, double(matches) * non_matches) AS area_under_roc",
        )
    )
