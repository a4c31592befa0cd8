"""Find listed names in free-text payment memos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.names import extract_words
from namesieve.operators.entities import get_listed_names
from namesieve.operators.joins import checkpoint_with_stats, sized_join


def _sorted_phrase(words: Column) -> Column:
    return F.concat_ws(" ", F.sort_array(words)).alias("phrase")


def find_mentions(
    payments: DataFrame, entities: DataFrame, min_words: int = 2
) -> DataFrame:
    """Return the first position and count of memo mentions (a name's words, adjacent) per payment and entity.

    The first join drops memo words that occur in no listed name, which eliminates nearly all memos.
    The rest are split into n-grams, limited to the lengths of names that contain the n-gram's first word.
    """
    listed_names = checkpoint_with_stats(
        get_listed_names(entities)
        .withColumn("words", extract_words("listed_name"))
        .select(
            "entity_id",
            _sorted_phrase(F.col("words")),
            F.size("words").alias("word_count"),
        )
        .filter(F.col("word_count") >= min_words)
    )
    vocabulary = (
        listed_names.frame.select(
            F.explode(F.split("phrase", " ")).alias("word"), "word_count"
        )
        .groupBy("word")
        .agg(F.collect_set("word_count").alias("sizes"))
    )
    memo_words = payments.select(
        "payment_id", F.posexplode(extract_words("memo")).alias("position", "word")
    )
    ngrams = (
        sized_join(memo_words, vocabulary, "word")
        .groupBy("payment_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "word", "sizes"))).alias(
                "known"
            )
        )
        .selectExpr("*", "posexplode(known) AS (place, start)")
        .selectExpr("*", "explode(start.sizes) AS size")
        .filter("get(known, place + size - 1).position = start.position + size - 1")
        .select(
            "payment_id",
            "start.position",
            _sorted_phrase(F.expr("slice(known, place + 1, size).word")),
        )
    )
    return (
        sized_join(ngrams, listed_names, "phrase")
        .groupBy("payment_id", "entity_id")
        .agg(
            (F.min("position") + 1).alias("first_position"),
            F.count_distinct("position").cast("int").alias("occurrences"),
        )
    )
