"""Threshold tuning and machine learning queries based on analyst verdicts and list data."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import timestamp_literal
from namesieve.learning import match_model, party_type, spelling_variants, thresholds
from namesieve.learning.classifier import Classifier
from namesieve.operators import screening
from namesieve.operators.respelling import respelled_matches
from namesieve.scratch import checkpoint, new_work_dir
from namesieve.sources.inputs import Inputs

logger = logging.getLogger(__name__)

HELD_OUT_FROM = datetime(2025, 3, 10, tzinfo=timezone.utc)


def threshold_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate false positives and false negatives at each integer threshold, using analyst verdicts.

    Returns one row per threshold from 50 to 100, with its confusion matrix, precision and recall.
    """
    return thresholds.precision_recall(
        screening.score_pairs(Inputs(spark, data_dir)["match_reviews"])
    )


def tune_threshold_by_program(
    spark: SparkSession, data_dir: str, tolerance: float = 0.2
) -> DataFrame:
    """Tune each program's threshold to a maximum false positive rate.

    Selects the lowest threshold of at least 70 that stays within ``tolerance``. Programs with fewer than
    ten labeled non-matches keep the default threshold.
    """
    tables = Inputs(spark, data_dir)
    scored = screening.score_pairs(tables["match_reviews"])
    return thresholds.tune_thresholds_by_program(scored, tables.entities(), tolerance)


def conflicting_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with conflicting analyst verdicts, which should be resolved before training."""
    return match_model.find_conflicting_verdicts(
        Inputs(spark, data_dir)["match_reviews"]
    )


def _score_holdout(
    tables: Inputs, held_out_from: datetime, model_path: str | None
) -> DataFrame:
    reviews = checkpoint(
        match_model.build_review_features(tables["match_reviews"], tables.entities())
    )
    is_holdout = F.col("reviewed_at") >= timestamp_literal(held_out_from)
    model = match_model.train(reviews.filter(~is_holdout))
    if model_path:
        model.save(tables.spark, model_path)
        logger.info("Stored the match model at %s", model_path)
    return match_model.predict_match_probabilities(model, reviews.filter(is_holdout))


def learn_match_classifier(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train the match model on earlier verdicts, save it, and score the holdout set.

    The model uses name, birth date and nationality features. Its holdout ROC AUC is logged alongside
    that of the baseline name score.
    """
    predictions = _score_holdout(
        Inputs(spark, data_dir), held_out_from, model_path or new_work_dir(spark)
    )
    for row in match_model.evaluate_auc(predictions).take(2):
        logger.info(
            "Held-out area under the ROC curve, %s: %s",
            row.predictor,
            row.area_under_roc,
        )
    return predictions.select("review_id", "is_match", "match_probability")


def match_classifier_quality(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Compare the holdout ROC AUC of the match model and the baseline name score."""
    return match_model.evaluate_auc(
        _score_holdout(Inputs(spark, data_dir), held_out_from, None)
    )


def rank_alerts_learned(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank current alerts into one review queue by descending match probability, without suppressing any.

    Loads the match model from ``model_path`` if given; otherwise trains one on all verdicts.
    """
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"]
    entities = checkpoint(tables.entities())
    if model_path:
        model = Classifier.load(spark, model_path)
    else:
        model = match_model.train(
            match_model.build_review_features(tables["match_reviews"], entities)
        )
    evidence = screening.alerts_with_evidence(customers, entities)
    return match_model.build_review_queue(model, evidence, customers, entities)


def learn_party_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer name as a person or a company, since the customer data has no party type.

    The model is trained only on the list. ``has_dob`` is included with each prediction as a sanity check.
    """
    tables = Inputs(spark, data_dir)
    return party_type.classify_customers(
        party_type.train(tables.entities()), tables["customer_book"]
    )


def learn_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn abbreviations and character substitutions from confirmed matches and listed aliases.

    Returns one row per rule, such as LIMITED to LTD or PH to F, with the number of supporting entities.
    """
    tables = Inputs(spark, data_dir)
    pairs = spelling_variants.get_matched_name_pairs(
        tables["match_reviews"], tables.entities()
    )
    return spelling_variants.learn_variants(pairs)


def screen_with_learned_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all standard alerts, plus those added by normalizing learned variants (flagged ``is_new``)."""
    tables = Inputs(spark, data_dir)
    normalize_spelling = spelling_variants.build_respelling(
        learn_spelling_variants(spark, data_dir)
    )
    return respelled_matches(
        tables["customer_book"],
        tables.entities(),
        normalize_spelling,
        also_as_written=True,
    )
