"""Name screening under transliteration schemes (house styles) used by offices, newspapers and archives.

A ``scheme`` is a set of rules, each mapping ``letters`` (uppercase, without diacritics) to a ``latin`` spelling.
Rules are joined to substrings of the names, so any number of schemes is supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.names import fold
from namesieve.functions.scores import ALERT_THRESHOLD
from namesieve.functions.scripts import has_other_script
from namesieve.operators.entities import get_listed_names
from namesieve.operators.joins import SizedFrame, checkpoint_with_stats, sized_join
from namesieve.operators.screening import (
    ALERT_KEY_COLUMNS,
    customer_names,
    aggregate_per_customer,
    with_name_key,
)
from namesieve.operators.similarity_join import similarity_join
from namesieve.scratch import checkpoint

# Applies the matching rules by position, longest first, skipping any that start within text already transliterated.
_TRANSLITERATION_SQL = """
    aggregate(
        fits,
        named_struct('text', '', 'next', 1),
        (done, fit) -> if(fit.place < done.next, done, named_struct(
            'text', concat(done.text, substr(plain, done.next, fit.place - done.next), fit.latin),
            'next', fit.place - fit.negated_width
        )),
        done -> concat(done.text, substr(plain, done.next))
    )
"""


def find_transliteration_matches(
    customers: DataFrame,
    entities: DataFrame,
    rules: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per matching customer, entity and ``scheme``, with the best-scoring pair of original names.

    A non-Latin name is transliterated under each scheme, then compared with Latin names and with non-Latin names
    under the same scheme. Latin-only pairs are skipped, as are schemes with no rule for any letter of the name.
    Accents and punctuation are ignored. The ``carried`` entity columns are passed through and disambiguate equal IDs.
    """
    prepared_rules = prepare_rules(rules)
    names = customer_names(customers)
    listed_names = checkpoint(
        get_listed_names(entities, *carried).select(
            "entity_id", *carried, "listed_name"
        )
    )
    customer_spellings = _expand_spellings(names, "customer", "listed", prepared_rules)
    listed_spellings = _expand_spellings(
        listed_names, "listed", "customer", prepared_rules
    )
    listed_keys = (
        with_name_key(listed_spellings, "spelling")
        .withColumnRenamed("name_key", "listed_key")
        .drop("spelling")
    )
    matches = similarity_join(
        customer_spellings, "spelling", listed_keys, threshold, within=["respelled"]
    ).selectExpr(
        "customer_name",
        "listed_name",
        "coalesce(customer_scheme, listed_scheme) AS scheme",
        "match_score",
    )
    sort_key = F.expr("struct(-match_score AS negated, customer_name, listed_name)")
    hits = sized_join(listed_names, matches, "listed_name").withColumn("best", sort_key)
    key_columns = [*ALERT_KEY_COLUMNS, *carried, "scheme"]
    return aggregate_per_customer(names, hits, key_columns[1:], best=F.min).selectExpr(
        *key_columns,
        "best.customer_name",
        "best.listed_name AS matched_on",
        "-best.negated AS match_score",
    )


def prepare_rules(rules: DataFrame) -> SizedFrame:
    """Deduplicate rules for ``transliterate_names``, keeping the lowest ``rule_id`` per scheme and letters."""
    deduplicated_rules = rules.groupBy("scheme", "letters").agg(
        F.min_by("latin", "rule_id").alias("latin")
    )
    return checkpoint_with_stats(deduplicated_rules, widest=F.max(F.length("letters")))


def transliterate_names(names: DataFrame, rules: SizedFrame) -> DataFrame:
    """Return the Latin ``spelling`` of each distinct row's ``plain`` name under every ``scheme`` with a matching rule.

    Rules are applied left to right, using the longest match. Letters without a rule are left unchanged.
    """
    max_rule_length = max(rules.totals["widest"], 1)
    substrings = (
        names.filter("plain <> ''")
        .selectExpr("*", "explode(sequence(1, length(plain))) AS place")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_rule_length}, length(plain) - place + 1))) AS width",
        )
        .withColumn("letters", F.expr("substr(plain, place, width)"))
    )
    return (
        sized_join(substrings, rules, "letters")
        .groupBy(*names.columns, "scheme")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place, -width AS negated_width, latin))) AS fits"
            )
        )
        .select(
            *names.columns, "scheme", F.expr(_TRANSLITERATION_SQL).alias("spelling")
        )
    )


def _expand_spellings(
    df: DataFrame, side: str, other_side: str, rules: SizedFrame
) -> DataFrame:
    """Return each ``spelling`` of each distinct ``<side>_name``, once per applicable comparison type.

    ``respelled`` is the blocking key: it identifies the transliterated side, or the shared scheme if both are.
    """
    name_column = f"{side}_name"
    names = checkpoint(
        df.select(name_column)
        .distinct()
        .withColumn("plain", F.upper(fold(name_column)))
    )
    blocking_key = F.explode(
        F.array(F.lit(side), F.concat(F.lit("both in "), "scheme"))
    )
    transliterated = transliterate_names(
        names.filter(has_other_script(name_column)), rules
    ).select(name_column, "spelling", "scheme", blocking_key)
    latin_names = names.filter(~has_other_script(name_column)).select(
        name_column, "plain", F.lit(None), F.lit(other_side)
    )
    return transliterated.union(latin_names).toDF(
        name_column, "spelling", f"{side}_scheme", "respelled"
    )
