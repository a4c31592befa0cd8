"""Tests for screening a name shared by many customers and entities. All names are synthetic."""

from unittest.mock import patch

from namesieve.operators.house_styles import find_transliteration_matches
from namesieve.operators.joins import sized_join
from namesieve.operators.resolution import cluster_customers
from namesieve.operators.screening import customer_alerts
from tests.helpers import assert_same_rows, columns

CUSTOMERS = [f"C{number}" for number in range(60)]
ENTITIES = list(range(40))


def screen_common_name(spark, listed_name, screen_fn):
    """Return the alerts for a shared name and the maximum groupBy input row count. One customer has two spellings."""
    customers = columns(
        spark,
        customer_id=[*CUSTOMERS, "C0", "C1"],
        customer_name=["Ola Brin"] * 61 + ["Ole Brin"],
    )
    entities = columns(
        spark,
        entity_id=ENTITIES,
        entity_name_clean=[listed_name] * 40,
        aliases=[[listed_name]] * 40,
    )
    original_group_by = type(customers).groupBy
    row_counts = []

    def group_by_spy(df, *keys):
        if "entity_id" in df.columns:
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    with patch.object(type(customers), "groupBy", group_by_spy):
        return screen_fn(customers, entities), max(row_counts)


def test_transliteration_matching_does_not_group_all_customer_entity_pairs(spark):
    rules = columns(
        spark,
        rule_id=list(range(7)),
        scheme=["post"] * 7,
        letters=list("ОЛАБРИН"),
        latin=list("OLABRIN"),
    )
    alerts, max_grouped_rows = screen_common_name(
        spark, "ОЛА БРИН", lambda *dfs: find_transliteration_matches(*dfs, rules)
    )
    evidence = "post", "Ola Brin", "ОЛА БРИН", 100.0
    assert_same_rows(
        alerts,
        [
            (customer, entity, *evidence)
            for customer in CUSTOMERS
            for entity in ENTITIES
        ],
    )
    assert max_grouped_rows <= 2 * (len(CUSTOMERS) + len(ENTITIES))


def test_alerts_do_not_group_all_customer_entity_pairs(spark):
    alerts, max_grouped_rows = screen_common_name(spark, "OLA BRIN", customer_alerts)
    assert_same_rows(
        alerts,
        [(customer, entity, 100.0) for customer in CUSTOMERS for entity in ENTITIES],
    )
    assert max_grouped_rows <= 2 * (len(CUSTOMERS) + len(ENTITIES))


def test_clustering_matches_each_spelling_pair_once_without_self_matches(spark):
    names = ["Ole Brin", "Ola Brin", "Olu Brin", "Brin Ola", "Mira Zolkova"]
    customers = columns(
        spark, customer_id=CUSTOMERS[:5], customer_name=names, dob=["1980-06-08"] * 5
    )
    with patch(
        "namesieve.operators.similarity_join.sized_join", wraps=sized_join
    ) as join_spy:
        clusters = cluster_customers(customers, columns(spark, customer_id=["C2"]))
    assert_same_rows(
        clusters,
        [
            *((customer, "C0", 4, True) for customer in CUSTOMERS[:4]),
            ("C4", "C4", 1, False),
        ],
    )
    assert join_spy.call_args.args[0].count() == 3
