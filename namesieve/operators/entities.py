"""Transform raw sanctions list rows into clean entities.

A *load* is all raw rows with the same ``ingested_at``: one full snapshot of the list. Conflicting
and duplicate rows are always deduplicated with an aggregation, which combines them before the
shuffle, so windows partitioned by entity process only one row per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions import entity_numbers, remarks
from namesieve.functions.dates import timestamp_literal
from namesieve.functions.names import has_tokens, name_key
from namesieve.operators.joins import sized_join
from namesieve.schemas import CLEANED_FEED_COLUMNS, ENTITY_VALUES
from namesieve.scratch import checkpoint


def clean_rows(raw: DataFrame) -> DataFrame:
    """Return rows that have a valid ``entity_id``, with their cleaned values in a ``record`` struct."""
    record = F.struct(
        F.upper(F.trim("sdn_name")).alias("entity_name_clean"),
        F.lower("sdn_type").alias("entity_type"),
        "program",
        "remarks",
    )
    # The explode prevents predicate pushdown, which would make Spark parse every entity number twice.
    entity_id = F.explode(F.array(entity_numbers.entity_id("ent_num")))
    return raw.withColumns({"entity_id": entity_id, "record": record}).filter(
        "entity_id IS NOT NULL"
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that ``clean_rows`` drops, with all source columns and a rejection ``reason``."""
    rejected = raw.filter(entity_numbers.entity_id("ent_num").isNull())
    # Prefix conflicting source columns so that the added reason column does not overwrite them.
    rename_map = {
        name: f"_{name}"
        for name in sorted(raw.columns, key=len)
        if name.lstrip("_") == "reason"
    }
    renamed = rejected.toDF(*(rename_map.get(name, name) for name in raw.columns))
    return renamed.withColumn("reason", entity_numbers.rejection_reason("ent_num"))


def expand_record_columns(record_col: str = "record") -> list[Column]:
    """Flatten a record struct into entity columns, including the aliases parsed from its remarks."""
    aliases = remarks.extract_aliases(f"{record_col}.remarks")
    return [
        (aliases if name == "aliases" else F.col(record_col)[name]).alias(name)
        for name in ENTITY_VALUES
    ]


def deduplicate_per_load(raw: DataFrame) -> DataFrame:
    """Keep the maximum ``record`` per load and entity, with the source row count in ``raw_rows``."""
    return (
        clean_rows(raw)
        .groupBy("ingested_at", "entity_id")
        .agg(F.max("record").alias("record"), F.count("*").alias("raw_rows"))
    )


def get_observations(raw: DataFrame) -> DataFrame:
    """Return each valid record with its first and last seen timestamps, as input to ``combine_sightings``.

    Consecutive snapshots are nearly identical, so rows are deduplicated before cleaning.
    """
    deduplicated = raw.groupBy(*CLEANED_FEED_COLUMNS).agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )
    return clean_rows(deduplicated).select(
        "entity_id", "record", "first_seen_at", "last_seen_at"
    )


def combine_sightings(seen: DataFrame) -> DataFrame:
    """Merge observations into one row per entity, with its latest record and overall first and last seen times."""
    return (
        seen.groupBy("entity_id")
        .agg(
            F.max(F.struct("last_seen_at", "record")).alias("latest"),
            F.min("first_seen_at").alias("first"),
        )
        .selectExpr(
            "entity_id",
            "latest.record",
            "first AS first_seen_at",
            "latest.last_seen_at",
        )
    )


def entities_from_observations(observations: DataFrame) -> DataFrame:
    """Flatten the merged observations from ``combine_sightings`` into entity rows."""
    return observations.select(
        "entity_id", *expand_record_columns(), "first_seen_at", "last_seen_at"
    )


def get_current_entities(raw: DataFrame) -> DataFrame:
    """Return the latest values of every entity ever listed, without requiring a change log."""
    return entities_from_observations(combine_sightings(get_observations(raw)))


def loads(raw: DataFrame) -> DataFrame:
    """Return one row per load, with its 1-based ``load_no`` and the previous and next load timestamps."""
    load_window = Window.orderBy("ingested_at")
    return (
        raw.select("ingested_at")
        .distinct()
        .select(
            "ingested_at",
            F.row_number().over(load_window).alias("load_no"),
            F.lag("ingested_at").over(load_window).alias("previous_load_at"),
            F.lead("ingested_at").over(load_window).alias("next_load_at"),
        )
    )


def split_latest_load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into (earlier loads, latest load)."""
    (latest_micros,) = raw.select(F.unix_micros(F.max("ingested_at"))).first()
    is_earlier = F.col("ingested_at") < timestamp_literal(latest_micros or 0)
    return raw.filter(is_earlier), raw.filter(~is_earlier)


def find_delisted_entities(entities: DataFrame, raw: DataFrame) -> DataFrame:
    """Return entities missing from the latest load. ``delisted_at`` is the time of the load that dropped them."""
    next_loads = loads(raw).selectExpr(
        "ingested_at AS last_seen_at", "next_load_at AS delisted_at"
    )
    return sized_join(entities, next_loads.dropna(), "last_seen_at")


def get_listed_names(entities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per name an entity is screened under, with its key. ``name_no`` 0 is the primary name."""
    names = F.posexplode(
        F.array_prepend(F.coalesce("aliases", F.array()), F.col("entity_name_clean"))
    )
    return (
        entities.select("entity_id", *extra_cols, names.alias("name_no", "listed_name"))
        .filter(has_tokens("listed_name"))
        .withColumn("listed_key", name_key("listed_name"))
    )


def get_listed_keys(entities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``get_listed_names`` without the name columns, for jobs that do not report which name matched."""
    return get_listed_names(entities, *extra_cols).drop("name_no", "listed_name")


def count_entities_per_name(entities: DataFrame) -> DataFrame:
    """Return each listed name with the number of distinct entities that share its key."""
    names = checkpoint(get_listed_names(entities))
    entity_counts = names.groupBy("listed_key").agg(
        F.count_distinct("entity_id").alias("entities_sharing")
    )
    return sized_join(names, entity_counts, "listed_key").selectExpr(
        "entity_id",
        "name_no",
        "listed_name",
        "listed_key AS name_key",
        "entities_sharing",
    )


def extract_extended_aliases(entities: DataFrame) -> DataFrame:
    """Extract all aliases and former names from the remarks. ``is_new`` flags those not already screened."""
    screened_names = F.array_compact(
        F.array_prepend("aliases", F.col("entity_name_clean"))
    )
    return (
        entities.withColumn("screened_keys", F.transform(screened_names, name_key))
        .select(
            "entity_id",
            "screened_keys",
            F.inline(F.array_distinct(remarks.extract_alternate_names("remarks"))),
        )
        .filter(F.col("alias_name") != "")
        .withColumn(
            "is_new", ~F.array_contains("screened_keys", name_key("alias_name"))
        )
        .drop("screened_keys")
    )


def extract_remark_facts(entities: DataFrame) -> DataFrame:
    """Return one row per entity and distinct birth date, birth year or nationality in its remarks."""
    return entities.select(
        "entity_id", F.inline(remarks.extract_personal_facts("remarks"))
    )
