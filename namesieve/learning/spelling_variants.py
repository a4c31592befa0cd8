"""Learn abbreviations and letter substitutions from pairs of names that refer to the same party."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.names import extract_words, split_with_separators
from namesieve.operators.joins import checkpoint_with_stats, sized_join
from namesieve.operators.respelling import Respelling
from namesieve.scratch import checkpoint

_MAX_LETTER_GROUP_LENGTH = 2


def get_matched_name_pairs(reviews: DataFrame, entities: DataFrame) -> DataFrame:
    """Return name pairs known to refer to the same party: confirmed matches, and primary names with their aliases."""
    confirmed = reviews.filter("is_match").selectExpr(
        "entity_id", "listed_name AS one", "customer_name AS other"
    )
    return confirmed.union(
        entities.selectExpr(
            "string(entity_id)", "entity_name_clean", "explode(aliases)"
        )
    )


def learn_variants(
    pairs: DataFrame, min_support: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Learn rules that map a ``spelling`` to a ``variant`` of equal or shorter length.

    ``kind`` is 'abbreviation' (LIMITED, LTD) or 'letters' (PH, F). ``support`` counts the entities
    in which the rule occurs. ``confidence`` is its share of the support of all rules involving the spelling
    or the variant, whichever share is greater: real variants recur, whereas typos spread across many rules.
    """
    rules = checkpoint(
        _extract_variant_rules(_align_words(pairs))
        .groupBy("kind", "spelling", "variant")
        .agg(F.count_distinct("entity_id").alias("support"))
    ).dropna()
    rule_sides = rules.withColumn("side", F.explode(F.array("spelling", "variant")))
    support_totals = rule_sides.groupBy("kind", "side").agg(
        F.sum("support").alias("seen")
    )
    return (
        sized_join(
            support_totals,
            rule_sides.filter(F.col("support") >= min_support),
            ["kind", "side"],
        )
        .groupBy(*rules.columns)
        .agg(F.max(F.col("support") / F.col("seen")).alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _align_words(pairs: DataFrame) -> DataFrame:
    """Pair each word unique to the first name with the nearest word unique to the second, by normalized edit distance."""
    word, nearest = F.col("word"), F.col("nearest")

    def distance_key(candidate: Column) -> Column:
        return F.struct(
            F.levenshtein(word, candidate)
            / F.greatest(F.length(word), F.length(candidate)),
            candidate.alias("text"),
        )

    length_keys = [
        F.struct(F.length(col).alias("length"), col.alias("text"))
        for col in (word, nearest)
    ]
    return (
        pairs.withColumns(
            {"one": extract_words("one"), "other": extract_words("other")}
        )
        .withColumn("only_other", F.array_except("other", "one"))
        .filter(F.size("only_other") > 0)
        .withColumn("word", F.explode(F.array_except("one", "other")))
        .withColumn(
            "nearest", F.array_min(F.transform("only_other", distance_key))["text"]
        )
        .withColumns(
            {
                "longer": F.greatest(*length_keys)["text"],
                "shorter": F.least(*length_keys)["text"],
            }
        )
        .select("entity_id", "longer", "shorter")
    )


def _extract_variant_rules(word_pairs: DataFrame) -> DataFrame:
    """Extract an abbreviation or letter substitution rule from each word pair; the rule is null if neither applies."""
    longer, shorter, prefix_len, suffix_len = map(
        F.col, ("longer", "shorter", "head", "tail")
    )

    def common_affix_length(
        affix: Callable[[Column, Column], Column], max_len: Column
    ) -> Column:
        """Return the length of the two words' common prefix or suffix."""
        return F.array_max(
            F.filter(
                F.sequence(F.lit(0), max_len),
                lambda n: affix(longer, n) == affix(shorter, n),
            )
        )

    old, new = (
        word.substr(prefix_len + 1, F.length(word) - prefix_len - suffix_len)
        for word in (longer, shorter)
    )
    # LTD becomes the pattern ^[^L]*+L[^T]*+T[^D]*+D, which matches its letters as a subsequence.
    subsequence_regex = F.concat(
        F.lit("^"), F.regexp_replace(shorter, "(.)", "[^$1]*+$1")
    )
    is_abbreviation = (
        (prefix_len > 0)
        & (F.length(longer) >= F.length(shorter) + 2)
        & F.regexp_like(longer, subsequence_regex)
    )
    is_small_change = F.length(old) <= F.least(
        F.lit(_MAX_LETTER_GROUP_LENGTH), prefix_len + suffix_len
    )
    # Treat deletions and transpositions as typos rather than spelling variants.
    is_substitution = is_small_change & (new != "") & (old != F.reverse(new))
    return (
        word_pairs.withColumn("head", common_affix_length(F.left, F.length(shorter)))
        .withColumn(
            "tail", common_affix_length(F.right, F.length(shorter) - prefix_len)
        )
        .withColumn(
            "kind",
            F.when(is_abbreviation, "abbreviation").when(is_substitution, "letters"),
        )
        .select(
            "entity_id",
            "kind",
            F.when(F.col("kind") == "letters", old)
            .when(F.isnotnull("kind"), longer)
            .alias("spelling"),
            F.when(F.col("kind") == "letters", new)
            .when(F.isnotnull("kind"), shorter)
            .alias("variant"),
        )
    )


def build_respelling(rules: DataFrame) -> Respelling:
    """Build a function that applies all abbreviations to names, then all letter substitutions, highest support first."""
    rules = checkpoint(rules)
    abbreviations = checkpoint_with_stats(
        rules.filter("kind = 'abbreviation'")
        .groupBy(F.col("spelling").alias("word"))
        .agg(F.max_by("variant", F.struct("support", "variant")).alias("short_form"))
    )
    # These rules cover only one or two letters, so the alphabet bounds the size of the collected array.
    sorted_rules_expr = "sort_array(collect_list(struct(-support, spelling, variant)))"
    substitutions = rules.filter("kind = 'letters'").selectExpr(sorted_rules_expr)

    def respell(df: DataFrame, name_col: str) -> DataFrame:
        tokens = df.select(
            "*",
            F.posexplode_outer(split_with_separators(name_col)).alias("place", "word"),
        )
        return (
            sized_join(tokens, abbreviations, "word", "left")
            .groupBy(df.columns)
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(place, coalesce(short_form, word) AS text))) AS pieces"
                )
            )
            .withColumn("exchanges", substitutions.scalar())
            .selectExpr(
                *df.columns,
                "aggregate(exchanges, concat_ws('', pieces.text), (s, e) -> replace(s, e.spelling, e.variant))",
            )
            .toDF(*df.columns, "respelled")
        )

    return respell
