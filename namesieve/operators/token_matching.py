"""Token-based name matching, as opposed to character-based matching.

Both joins use only a name's rarest tokens as join keys, so legal forms and other common words do not
generate candidate pairs. Each window partition holds the tokens of a single name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.names import tokenize_key
from namesieve.operators.entities import get_listed_keys
from namesieve.operators.joins import SizedFrame, checkpoint_with_stats, sized_join
from namesieve.operators.screening import ALERT_KEY_COLUMNS, customer_keys
from namesieve.scratch import checkpoint

# Rounds away floating-point error from summation order, so identical names have a cosine of exactly 1.
_DECIMALS = 13


def find_contained_names(
    customers: DataFrame, entities: DataFrame, min_tokens: int = 2
) -> DataFrame:
    """Return customer-entity pairs where one name's tokens are a subset of the other's."""
    names = customer_keys(customers)
    listed = checkpoint(get_listed_keys(entities))
    frequencies = _token_frequencies(listed)

    def build_postings(df: DataFrame, key_col: str, other_key_col: str) -> DataFrame:
        """Index each key by its rarest token as the subset (``smaller``) and by every token as the superset."""
        key_window = Window.partitionBy(key_col)
        rarity_rank = F.row_number().over(key_window.orderBy("frequency", "token"))
        subset_sides = F.when(
            F.col("place") == 1, F.lit([key_col, other_key_col])
        ).otherwise(F.lit([other_key_col]))
        return (
            _tokens_with_frequency(df, key_col, frequencies)
            .withColumns(
                {"place": rarity_rank, "token_count": F.count("*").over(key_window)}
            )
            .filter(F.col("token_count") >= min_tokens)
            .select(key_col, "token", F.explode(subset_sides).alias("smaller"))
        )

    name_tokens = tokenize_key("name_key")
    listed_tokens = tokenize_key("listed_key")
    join_keys = ["token", "smaller"]
    pairs = (
        sized_join(
            build_postings(names, "name_key", "listed_key"),
            build_postings(listed, "listed_key", "name_key"),
            join_keys,
        )
        .withColumn(
            "shared_tokens", F.size(F.array_intersect(name_tokens, listed_tokens))
        )
        .filter(
            F.col("shared_tokens")
            == F.least(F.size(name_tokens), F.size(listed_tokens))
        )
    )
    return _best_per_customer(names, listed, pairs, "shared_tokens")


def find_weighted_matches(
    customers: DataFrame, entities: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Return customer-entity pairs whose IDF-weighted cosine similarity is at least ``min_similarity``.

    A token's weight is ``1 + ln((1 + entities) / (1 + entities containing the token))``.

    ``suffix_norm_ratio`` (the ``*_reach`` columns) is the norm of a token and all more frequent tokens,
    divided by the name's full norm. The cosine cannot exceed the product of both ratios at the rarest
    shared token (Cauchy-Schwarz), so pruning the join on that upper bound drops no matches.
    """
    sized_entities = checkpoint_with_stats(
        entities.select("entity_id", "entity_name_clean", "aliases")
    )
    names = customer_keys(customers)
    listed = get_listed_keys(sized_entities.frame)
    frequencies = _token_frequencies(listed)
    squared_weight = (
        1 + F.log((1 + sized_entities.rows) / (1 + F.col("frequency")))
    ) ** 2
    pruning_threshold = min_similarity - 10**-_DECIMALS

    def build_postings(df: DataFrame, side: str) -> DataFrame:
        key_window = Window.partitionBy(f"{side}_key")
        norm = F.sqrt(F.sum(squared_weight).over(key_window))
        suffix_norm_ratio = (
            F.sqrt(
                F.sum(squared_weight).over(
                    key_window.orderBy(F.desc("frequency"), "token")
                )
            )
            / norm
        )
        return (
            _tokens_with_frequency(df, f"{side}_key", frequencies)
            .select(
                f"{side}_key",
                "token",
                norm.alias(f"{side}_norm"),
                suffix_norm_ratio.alias(f"{side}_reach"),
            )
            .filter(F.col(f"{side}_reach") >= pruning_threshold)
        )

    is_candidate = F.col("name_reach") * F.col("listed_reach") >= pruning_threshold
    shared_tokens = (
        sized_join(
            build_postings(names, "name"),
            build_postings(listed, "listed"),
            "token",
            where=is_candidate,
        )
        .groupBy("name_key", "listed_key")
        .agg(F.max(F.col("name_norm") * F.col("listed_norm")).alias("norms"))
        .withColumn(
            "token",
            F.explode(
                F.array_intersect(tokenize_key("name_key"), tokenize_key("listed_key"))
            ),
        )
    )
    pairs = (
        sized_join(shared_tokens, frequencies, "token")
        .groupBy("name_key", "listed_key")
        .agg(
            F.round(F.sum(squared_weight / F.col("norms")), _DECIMALS).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    return _best_per_customer(names, listed, pairs, "similarity")


def _token_frequencies(listed: DataFrame) -> SizedFrame:
    """Count the distinct entities that contain each listed token in any of their names."""
    tokens = listed.select(
        "entity_id", F.explode(tokenize_key("listed_key")).alias("token")
    )
    return checkpoint_with_stats(
        tokens.groupBy("token").agg(F.count_distinct("entity_id").alias("frequency"))
    )


def _tokens_with_frequency(
    names: DataFrame, key_col: str, frequencies: SizedFrame
) -> DataFrame:
    """Return one row per distinct key and ``token``, with the token's ``frequency``."""
    tokens = (
        names.select(key_col)
        .distinct()
        .withColumn("token", F.explode(tokenize_key(key_col)))
    )
    return sized_join(tokens, frequencies, "token", "left").fillna(0, ["frequency"])


def _best_per_customer(
    names: DataFrame, listed: DataFrame, pairs: DataFrame, score_col: str
) -> DataFrame:
    """Map key pairs to customer-entity pairs, keeping the maximum ``score_col`` for each."""
    max_score = F.max(score_col).alias(score_col)
    hits = sized_join(
        listed, pairs.select("name_key", "listed_key", score_col), "listed_key"
    )
    return (
        sized_join(
            names, hits.groupBy("name_key", "entity_id").agg(max_score), "name_key"
        )
        .groupBy(ALERT_KEY_COLUMNS)
        .agg(max_score)
    )
