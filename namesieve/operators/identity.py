"""Compare a party's date of birth and nationality with those of a listed entity.

``dob_check`` is same_date, same_year or different. ``nationality_check`` and ``place_check`` are same
or different; the latter compares the party's nationality with the country of the entity's birthplace
or registered office. A check is unknown if the value is missing on either side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions import remarks
from namesieve.functions.dates import validate_iso_date
from namesieve.operators.joins import checkpoint_with_stats, sized_join

# Wildcard sentinel for any value of a fact. Real values are never empty.
_ANY_VALUE = ""


def clean_nationality(nationality: Column | str) -> Column:
    """Trim and uppercase the nationality, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(nationality)), F.lit(""))


def check_rows(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the identity check columns to a DataFrame with ``entity_id``, ``dob`` and ``nationality``."""
    party_facts = _party_facts()

    def both_present(fact: str) -> Column:
        return party_facts[fact].isNotNull() & F.array_contains("facts.fact", fact)

    def values_match(fact: str) -> Column:
        return F.arrays_overlap(
            "facts", remarks.to_fact_structs(fact, F.array(party_facts[fact]))
        )

    with_facts = sized_join(df, _entity_facts(entities), "entity_id", "left")
    return with_facts.select(
        *df.columns, *_identity_check_columns(both_present, values_match)
    )


def check_alerts(
    alerts: DataFrame, customers: DataFrame, entities: DataFrame
) -> DataFrame:
    """Add the identity check columns to distinct alerts, using all of each customer's rows in ``customers``.

    The entity's few facts are equi-joined to the customer's, so the cost for a customer ID with
    many rows and alerts scales with their sum rather than their product.
    """
    sized_alerts = checkpoint_with_stats(alerts)
    party_facts = _party_facts()
    customer_facts = (
        sized_join(
            customers.select("customer_id", "dob", "nationality"),
            sized_alerts,
            "customer_id",
            "left_semi",
        )
        .select(
            "customer_id", *(value.alias(fact) for fact, value in party_facts.items())
        )
        .unpivot("customer_id", list(party_facts), "fact", "fact_value")
        .dropna()
    )
    listed_facts = sized_join(
        sized_alerts.frame, _entity_facts(entities), "entity_id", "left"
    )
    joined_facts = sized_join(
        _with_any_value(listed_facts.select(*alerts.columns, F.inline_outer("facts"))),
        _with_any_value(customer_facts)
        .distinct()
        .withColumn("shared_fact", F.col("fact")),
        ["customer_id", "fact", "fact_value"],
        "left",
    )

    def both_present(fact: str) -> Column:
        return F.bool_or(F.col("shared_fact") == fact)

    def values_match(fact: str) -> Column:
        return F.bool_or(
            (F.col("shared_fact") == fact) & (F.col("fact_value") != _ANY_VALUE)
        )

    return joined_facts.groupBy(alerts.columns).agg(
        *_identity_check_columns(both_present, values_match)
    )


def _party_facts() -> dict[str, Column]:
    birth_date = validate_iso_date("dob")
    country = clean_nationality("nationality")
    return {
        "birth_date": birth_date,
        "birth_year": birth_date.substr(1, 4),
        "nationality": country,
        "place": country,
    }


def _entity_facts(entities: DataFrame) -> DataFrame:
    places = remarks.to_fact_structs(
        "place", remarks.extract_place_countries("remarks")
    )
    return entities.select(
        "entity_id",
        F.concat(remarks.extract_personal_facts("remarks"), places).alias("facts"),
    )


def _with_any_value(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "fact_value", F.explode(F.array("fact_value", F.lit(_ANY_VALUE)))
    )


def _identity_check_columns(
    both_present: Callable[[str], Column], values_match: Callable[[str], Column]
) -> list[Column]:
    checks = {
        "dob_check": F.when(values_match("birth_date"), "same_date")
        .when(values_match("birth_year"), "same_year")
        .when(both_present("birth_year"), "different"),
        "nationality_check": F.when(values_match("nationality"), "same").when(
            both_present("nationality"), "different"
        ),
        "place_check": F.when(values_match("place"), "same").when(
            both_present("place"), "different"
        ),
    }
    return [check.otherwise("unknown").alias(name) for name, check in checks.items()]
