"""Entity resolution: similar entities, explicit entity links and duplicate customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions import remarks
from namesieve.functions.dates import validate_iso_date
from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.operators.entities import clean_rows, get_listed_keys
from namesieve.operators.graphs import find_connected_components, shortest_paths
from namesieve.operators.joins import sized_join
from namesieve.operators.screening import find_best_matches, with_name_key
from namesieve.operators.similarity_join import checkpoint_listed, similarity_join
from namesieve.scratch import checkpoint


def find_similar_entities(
    entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return pairs of distinct entities with matching names or aliases, with the lower id first."""
    listed = checkpoint_listed(get_listed_keys(entities, "program"))
    others = listed.frame.selectExpr(
        "entity_id AS other_entity_id", "program AS other_program", "listed_key AS name"
    )
    matches = find_best_matches(others, "name", listed, threshold)
    return (
        sized_join(
            others, matches, "name", where=F.col("entity_id") < F.col("other_entity_id")
        )
        .groupBy("entity_id", "other_entity_id")
        .agg(
            F.max("match_score").alias("match_score"),
            F.expr("count_if(program = other_program) > 0 AS same_program"),
        )
    )


def cluster_entities(
    entities: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Assign each entity to a cluster: its connected component in the name similarity graph."""
    names = get_listed_keys(entities).selectExpr(
        "entity_id AS node", "listed_key AS name_key"
    )
    nodes = entities.selectExpr("entity_id AS node")
    return _assign_clusters(
        nodes, _build_name_edges(names, [], threshold)
    ).withColumnRenamed("node", "entity_id")


def cluster_customers(
    customers: DataFrame, alerts: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Cluster duplicate customers by transitively linking ids with the same birth date and a similar name."""
    with_id = customers.filter(F.isnotnull("customer_id")).withColumnRenamed(
        "customer_id", "node"
    )
    with_dob = with_id.withColumn("birth_date", validate_iso_date("dob")).filter(
        F.isnotnull("birth_date")
    )
    names = with_name_key(with_dob, "customer_name").select(
        "node", "birth_date", "name_key"
    )
    nodes = (
        with_id.selectExpr("node", "false AS is_alerted")
        .union(alerts.selectExpr("customer_id", "true"))
        .groupBy("node")
        .agg(F.bool_or("is_alerted").alias("is_alerted"))
    )
    edges = _build_name_edges(names, ["birth_date"], threshold)
    clusters = _assign_clusters(
        nodes, edges, F.bool_or("is_alerted").alias("cluster_alerted")
    )
    return clusters.drop("is_alerted").withColumnRenamed("node", "customer_id")


def _build_name_edges(
    names: DataFrame, within: Sequence[str], threshold: float
) -> DataFrame:
    """Build a sparse edge list that connects nodes with similar names.

    The lowest node id per key is its representative. Other nodes link to it, and only representatives are
    compared with each other, so the edge count is linear rather than quadratic in the nodes sharing a name.
    """
    names = checkpoint(names.withColumnRenamed("name_key", "listed_key"))
    join_keys = [*within, "listed_key"]
    is_shared = F.expr("min(node) < max(node) AS is_shared")
    representatives = checkpoint_listed(
        names.groupBy(join_keys).agg(F.min("node").alias("target"), is_shared)
    )
    probe = representatives.frame.selectExpr(
        *within, "listed_key AS name", "target AS node"
    )
    fuzzy = similarity_join(
        probe, "name", representatives, threshold, within, one_way=True
    ).select("node", "target")
    exact = sized_join(
        names, representatives.frame.filter("is_shared"), join_keys
    ).select("node", "target")
    edges = exact.union(fuzzy).filter("node <> target")
    return edges.selectExpr(
        "greatest(node, target) AS source", "least(node, target) AS target"
    )


def _assign_clusters(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Label each ``node`` with its cluster's id (the lowest node id), size and any additional ``agg_exprs``.

    Most clusters are singletons, so the summary has nearly one row per node and is not worth broadcasting.
    """
    with_root = sized_join(nodes, find_connected_components(edges), "node", "left")
    labelled = checkpoint(
        with_root.withColumn("cluster_id", F.coalesce("root", "node")).drop("root")
    )
    summary = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), *agg_exprs
    )
    return sized_join(labelled, summary, "cluster_id", may_broadcast=False).select(
        *nodes.columns, *summary.columns
    )


def extract_entity_links(entities: DataFrame, raw: DataFrame) -> DataFrame:
    """Return edges from each entity to the entities it references by primary name, as its owner or as a link."""
    owners = clean_rows(raw).filter(F.isnotnull("vess_owner"))
    current_owners = sized_join(
        owners.selectExpr(
            "entity_id", "ingested_at AS last_seen_at", "vess_owner AS mention"
        ),
        entities.select("entity_id", "last_seen_at"),
        ["entity_id", "last_seen_at"],
        "left_semi",
    ).drop("last_seen_at")
    linked = entities.select(
        "entity_id", F.explode(remarks.extract_linked_names("remarks")).alias("mention")
    )
    mentions = with_name_key(linked.unionByName(current_owners), "mention")
    sources = mentions.selectExpr("entity_id AS source", "name_key").distinct()
    targets = with_name_key(entities, "entity_name_clean").selectExpr(
        "entity_id AS target", "name_key"
    )
    return sized_join(sources, targets, "name_key").drop("name_key")


def find_reachable_entities(entities: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the entities reachable from each entity through explicit links, with the minimum hop count."""
    paths = shortest_paths(extract_entity_links(entities, raw))
    return paths.selectExpr("source AS entity_id", "target AS reached_id", "hops")
