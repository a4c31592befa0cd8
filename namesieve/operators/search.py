"""Name search over the entity table for analyst lookups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.screening import find_best_matches, limit_entities_per_key


def search_by_prefix(lookups: DataFrame, entities: DataFrame) -> DataFrame:
    """Count the primary names that equal or start with each lookup's ``search_name``, and return the first match.

    Each name is exploded into prefixes of the requested lengths and equi-joined with the distinct search
    terms. Matches are aggregated per term, so a frequent or very short term costs no more than any other.
    """
    queries = lookups.select("lookup_id", F.upper(F.trim("search_name")).alias("term"))
    terms = checkpoint_with_stats(
        queries.select("term").filter("term <> ''").distinct(),
        lengths=F.collect_set(F.length("term")),
    )
    prefixes = (
        entities.select(
            "entity_id",
            "entity_name_clean",
            F.explode(F.lit(terms.totals["lengths"])).alias("length"),
        )
        .filter("length <= length(entity_name_clean)")
        .withColumn("term", F.left("entity_name_clean", "length"))
    )
    term_stats = (
        sized_join(prefixes, terms, "term", "left_semi")
        .groupBy("term")
        .agg(
            F.expr("count_if(entity_name_clean = term) AS exact_matches"),
            F.expr("count(*) AS prefix_matches"),
            F.expr(
                "min(struct(entity_name_clean, entity_id)).entity_id AS first_entity_id"
            ),
        )
    )
    return (
        sized_join(queries, term_stats, "term", "left")
        .drop("term")
        .fillna(0, ["exact_matches", "prefix_matches"])
    )


def find_matching_ranges(
    terms: DataFrame, ranges: Sequence[tuple[bytes, bytes]]
) -> list[int]:
    """Return the indices of the inclusive ``ranges`` that contain a value from the single-column ``terms``."""
    lower_bounds, upper_bounds = np.array(ranges, object).reshape(-1, 2).T

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_terms = (
                batch.column(0).cast(pa.binary()).sort().to_numpy(zero_copy_only=False)
            )
            mask = np.searchsorted(sorted_terms, lower_bounds) < np.searchsorted(
                sorted_terms, upper_bounds, "right"
            )
            yield pa.record_batch({"place": np.flatnonzero(mask)})

    return [
        row.place
        for row in terms.dropna()
        .mapInArrow(match_batches, "place bigint")
        .distinct()
        .collect()
    ]


def find_closest_entities(
    lookups: DataFrame, entities: DataFrame, top_k: int = 5, min_score: float = 70.0
) -> DataFrame:
    """Return the ``top_k`` entities per lookup that score at least ``min_score``, breaking ties by lowest id."""
    rank_window = Window.partitionBy("search_name").orderBy(
        F.desc("match_score"), "entity_id"
    )
    ranked = (
        find_best_matches(
            lookups, "search_name", limit_entities_per_key(entities, top_k), min_score
        )
        .withColumn("match_rank", F.row_number().over(rank_window))
        .filter(F.col("match_rank") <= top_k)
    )
    results = sized_join(
        lookups.select("lookup_id", "search_name"), ranked, "search_name"
    )
    return results.select(
        "lookup_id", "match_rank", "entity_id", "entity_name_clean", "match_score"
    )
