"""Name search and entity resolution queries over the list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import resolution, search
from namesieve.scratch import checkpoint
from namesieve.sources.inputs import Inputs


def lookup_entities_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case-insensitive exact and prefix matches for each lookup among primary entity names.

    Returns one row per lookup, with both match counts and the first matching entity in name order.
    """
    tables = Inputs(spark, data_dir)
    return search.search_by_prefix(tables["list_lookups"], tables.entities())


def search_entities_top_k(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the closest entities for each lookup name, including those well below the alert threshold.

    Returns up to ``count`` rows per lookup, limited to entities that score at least 70.
    """
    tables = Inputs(spark, data_dir)
    return search.find_closest_entities(
        tables["list_lookups"], tables.entities(), count
    )


def similar_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with different IDs but near-duplicate names or aliases.

    Each pair that meets the alert threshold appears once, with the lower ID first.
    """
    return resolution.find_similar_entities(Inputs(spark, data_dir).entities())


def entity_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities transitively by name similarity, to find likely duplicates or related parties.

    Returns one row per entity. Each cluster is identified by its minimum entity ID.
    """
    return resolution.cluster_entities(checkpoint(Inputs(spark, data_dir).entities()))


def linked_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all entities reachable from each entity through vessel ownership and explicit links.

    Returns one row per entity and other reachable entity, with the shortest path length in ``hops``.
    """
    tables = Inputs(spark, data_dir)
    return resolution.find_reachable_entities(
        checkpoint(tables.entities()), tables["list_rows"]
    )
