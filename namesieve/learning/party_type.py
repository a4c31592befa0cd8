"""Classify names as people or companies with naive Bayes, trained on the watchlist's entity types.

The model is a table with one row per term, so training and scoring scale as aggregations and joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.names import extract_words
from namesieve.learning.classifier import probability
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.screening import with_name_key

# Pseudocount added to every term, split between the classes in proportion to their priors.
_SMOOTHING = 4.0


@dataclass(frozen=True)
class PartyTypeModel:
    """The prior log odds that a name belongs to a person, and the ``weight`` that each ``term`` adds."""

    prior: float
    weights: DataFrame


def _with_terms(names: DataFrame) -> DataFrame:
    """Explode each name into its distinct words, which capture legal forms and industries, plus a name shape term."""
    shape_expr = (
        "concat_ws(':', least(size(words), 5), array_min(transform(words, w -> length(w))) <= 3, "
        "name_key RLIKE '[0-9]')"
    )
    tokenized = names.withColumn(
        "words", extract_words(F.translate("name_key", ".", ""))
    )
    return tokenized.selectExpr(
        *names.columns,
        f"explode(array_append(array_distinct(words), {shape_expr})) AS term",
    )


def train(entities: DataFrame) -> PartyTypeModel:
    """Train on the names and aliases of people and companies. If either class is missing, all log odds are zero."""
    labelled = entities.withColumn("kind", F.trim("entity_type")).filter(
        "kind IN ('individual', 'entity')"
    )
    examples = get_listed_keys(labelled, "kind").selectExpr(
        "listed_key AS name_key", "kind = 'individual' AS is_person"
    )
    names = checkpoint_with_stats(examples.distinct(), people=F.count_if("is_person"))
    person_count = names.totals["people"]
    company_count = names.rows - names.totals["people"]
    by_term = _with_terms(names.frame).groupBy("term")
    if not (person_count and company_count):
        return PartyTypeModel(0.0, by_term.agg(F.lit(0.0).alias("weight")))

    prior = math.log(person_count / company_count)
    smoothed_person_count = (
        F.count_if("is_person") + _SMOOTHING * person_count / names.rows
    )
    smoothed_company_count = (
        F.count_if(~F.col("is_person")) + _SMOOTHING * company_count / names.rows
    )
    return PartyTypeModel(
        prior,
        by_term.agg(
            (F.log(smoothed_person_count / smoothed_company_count) - prior).alias(
                "weight"
            )
        ),
    )


def classify_customers(model: PartyTypeModel, customers: DataFrame) -> DataFrame:
    """Return ``person_probability`` for each distinct customer name key, with ``has_dob`` for validation."""
    name_keys = (
        with_name_key(customers, "customer_name")
        .groupBy("name_key")
        .agg(F.expr("count(dob) > 0 AS has_dob"))
    )
    log_odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + model.prior
    weighted_terms = sized_join(_with_terms(name_keys), model.weights, "term", "left")
    return weighted_terms.groupBy("name_key", "has_dob").agg(
        probability(log_odds).alias("person_probability")
    )
