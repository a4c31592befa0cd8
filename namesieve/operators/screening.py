"""Name screening against entity names and aliases.

Matching runs once per distinct name. The small set of matches is then joined back to the input rows
by name, so the large table is normally scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.names import has_tokens, name_key
from namesieve.functions.scores import (
    ALERT_THRESHOLD,
    lcs_length,
    score_from_lcs_length,
)
from namesieve.operators.entities import (
    extract_extended_aliases,
    get_listed_keys,
    get_listed_names,
)
from namesieve.operators.joins import SizedFrame, checkpoint_with_stats, sized_join
from namesieve.operators.similarity_join import similarity_join
from namesieve.scratch import checkpoint

ALERT_KEY_COLUMNS = ["customer_id", "entity_id"]


def with_name_key(df: DataFrame, name_col: str) -> DataFrame:
    """Filter to rows whose name has tokens and add a ``name_key`` column."""
    return df.filter(has_tokens(name_col)).withColumn("name_key", name_key(name_col))


def customer_names(customers: DataFrame) -> DataFrame:
    """Return the id and name of customers with a non-null id. A customer can have multiple names."""
    return customers.filter("customer_id IS NOT NULL").select(
        "customer_id", "customer_name"
    )


def customer_keys(customers: DataFrame) -> DataFrame:
    """Return ``customer_names`` normalized to non-empty name keys."""
    return with_name_key(customer_names(customers), "customer_name").drop(
        "customer_name"
    )


def best_scores(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Return the maximum ``match_score`` per group."""
    return matches.groupBy(*group_cols).agg(F.max("match_score").alias("match_score"))


def aggregate_per_customer(
    names: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate the ``matches`` for the customers' ``names`` to one row per ``customer_id`` and ``keys``.

    ``agg_funcs`` maps each value column to a duplicate-insensitive aggregate, such as ``min``. A common name fans out
    to every combination of its customers and entities, so matches are pre-aggregated per name. Only customers with
    multiple matching names need a second aggregation, so only their pairs are shuffled.
    """
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    per_name = checkpoint_with_stats(
        matches.groupBy("customer_name", *keys).agg(*agg_exprs)
    )
    matched = sized_join(names, per_name, "customer_name", "left_semi").distinct()
    matched = checkpoint(
        matched.withColumn(
            "_names", F.count("*").over(Window.partitionBy("customer_id"))
        )
    )
    single_name, multi_name = (
        sized_join(matched.filter(condition), per_name, "customer_name").select(
            "customer_id", *keys, *agg_funcs
        )
        for condition in ("_names = 1", "_names > 1")
    )
    return single_name.union(multi_name.groupBy("customer_id", *keys).agg(*agg_exprs))


def find_best_matches(
    df: DataFrame,
    name_col: str,
    listed: DataFrame | SizedFrame,
    threshold: float = ALERT_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the matching entities for each distinct name, with the best score across each entity's keys.

    ``listed`` is the output of ``get_listed_keys``; its additional columns are preserved.
    """
    matches = similarity_join(
        df.select(name_col, *within), name_col, listed, threshold, within
    )
    excluded_cols = {"listed_key", "match_score", *within}
    return best_scores(
        matches, *(column for column in matches.columns if column not in excluded_cols)
    )


def screen(
    df: DataFrame,
    name_col: str,
    listed: DataFrame | SizedFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return one row per input row and matching entity, with the columns from ``find_best_matches``."""
    return sized_join(df, find_best_matches(df, name_col, listed, threshold), name_col)


def screen_customers(
    customers: DataFrame, entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Build the alert table, with one row per customer row and matching entity."""
    listed = get_listed_keys(entities, "entity_name_clean", "program")
    return screen(
        customers.select("customer_id", "customer_name"),
        "customer_name",
        listed,
        threshold,
    ).selectExpr(
        "nullif(customer_id, '') AS customer_id",
        "customer_name",
        "string(entity_id) AS entity_id",
        "entity_name_clean AS matched_entity_name",
        "program",
        "float(match_score) AS match_score",
    )


def sort_for_review(alerts: DataFrame) -> DataFrame:
    """Sort by customer, then descending score. The partition id acts as a salt to spread duplicates across tasks."""
    return alerts.orderBy(
        "customer_id", F.desc("match_score"), "entity_id", F.spark_partition_id()
    )


def customer_alerts(
    customers: DataFrame, entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per customer and matching entity, with the best score across all their name pairs."""
    names = customer_names(customers)
    matches = find_best_matches(
        names, "customer_name", get_listed_keys(entities), threshold
    )
    return aggregate_per_customer(names, matches, ["entity_id"], match_score=F.max)


def alerts_with_evidence(
    customers: DataFrame, entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return ``customer_alerts`` with the name pair that produced each score.

    Ties are broken by preferring the primary name, then the earliest alias, then the customer name that sorts first.
    """
    names = customer_names(customers)
    matches = similarity_join(
        names.select("customer_name"),
        "customer_name",
        get_listed_names(entities),
        threshold,
    )
    return (
        sized_join(names, matches.drop("listed_key"), "customer_name")
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(-match_score AS negated, name_no, customer_name, listed_name)) AS best"
            )
        )
        .selectExpr(
            *ALERT_KEY_COLUMNS,
            "best.customer_name",
            "best.listed_name AS matched_on",
            "best.name_no > 0 AS via_alias",
            "-best.negated AS match_score",
        )
    )


def extended_alias_matches(
    customers: DataFrame, entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the best match per customer and entity on aliases and former names that the standard rule misses.

    ``is_new`` flags matches that standard screening does not find. The standard names go through the same join.
    """
    names = customer_names(customers)
    new_aliases = with_name_key(
        extract_extended_aliases(entities).filter("is_new").drop("is_new"), "alias_name"
    )
    listed = get_listed_keys(entities).unionByName(
        new_aliases.withColumnRenamed("name_key", "listed_key"),
        allowMissingColumns=True,
    )
    matches = similarity_join(
        names.select("customer_name"), "customer_name", listed, threshold
    )
    evidence = "if(alias_name IS NULL, NULL, struct(-match_score AS negated, alias_kind, alias_name))"
    return (
        sized_join(names, matches.drop("listed_key"), "customer_name")
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(
            F.expr(f"min({evidence}) AS best"),
            F.expr("every(alias_name IS NOT NULL) AS is_new"),
        )
        .filter("best IS NOT NULL")
        .selectExpr(
            *ALERT_KEY_COLUMNS,
            "best.alias_kind",
            "best.alias_name",
            "-best.negated AS match_score",
            "is_new",
        )
    )


def find_near_misses(
    customers: DataFrame,
    entities: DataFrame,
    min_score: float = 75.0,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return customers whose best score is at least ``min_score`` but below ``threshold``, with the nearest entity."""
    names = customer_names(customers)
    nearest_per_name = (
        similarity_join(
            names.select("customer_name"),
            "customer_name",
            limit_entities_per_key(entities, 1),
            min_score,
        )
        .groupBy("customer_name")
        .agg(
            F.expr(
                "min(struct(-match_score AS negated, entity_id, entity_name_clean)) AS nearest"
            )
        )
    )
    return (
        sized_join(names, nearest_per_name, "customer_name")
        .groupBy("customer_id")
        .agg(F.min("nearest").alias("nearest"))
        .selectExpr(
            "customer_id",
            "nearest.entity_id",
            "nearest.entity_name_clean",
            "-nearest.negated AS best_score",
        )
        .filter(F.col("best_score") < threshold)
    )


def limit_entities_per_key(entities: DataFrame, top_k: int) -> DataFrame:
    """Keep the ``top_k`` entities with the lowest ids for each listed key.

    Entities that share a key get the same score for it, so no others can rank in the top k through that key.
    Spark applies this rank limit in each task before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy("listed_key").orderBy("entity_id"))
    ranked = get_listed_keys(entities, "entity_name_clean").withColumn("place", rank)
    return ranked.filter(F.col("place") <= top_k).drop("place")


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add the name keys for ``customer_name`` and ``listed_name``, their LCS length and their ``score``."""
    keys = {
        f"{side}_key": F.when(has_tokens(f"{side}_name"), name_key(f"{side}_name"))
        for side in ("customer", "listed")
    }
    return (
        pairs.withColumns(keys)
        .withColumn("common_length", lcs_length(*keys))
        .withColumn("score", score_from_lcs_length(F.col("common_length"), *keys))
    )


def rescreen(
    alerts: DataFrame,
    customers: DataFrame,
    changed_entities: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Incrementally update ``customer_alerts`` by screening against only ``changed_entities``."""
    unaffected = sized_join(
        alerts, changed_entities.select("entity_id"), "entity_id", "left_anti"
    )
    return customer_alerts(customers, changed_entities, threshold).unionByName(
        unaffected
    )


def diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Compare ``customer_alerts`` from two runs and label each alert as raised, cleared, rescored or kept."""
    status = (
        F.when(F.isnull("old_score"), "raised")
        .when(F.isnull("new_score"), "cleared")
        .when(F.col("old_score") != F.col("new_score"), "rescored")
        .otherwise("kept")
    )
    old_scores = old_alerts.selectExpr(*ALERT_KEY_COLUMNS, "match_score AS old_score")
    new_scores = new_alerts.selectExpr(*ALERT_KEY_COLUMNS, "match_score AS new_score")
    return old_scores.join(new_scores, ALERT_KEY_COLUMNS, "full").withColumn(
        "status", status
    )
