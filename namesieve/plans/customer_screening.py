"""Customer screening queries, using the standard score and its faster or higher-recall variants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.dates import timestamp_literal
from namesieve.jobs.customers import load_book, update_customers
from namesieve.jobs.screen import rescreen_changed, store_customer_alerts
from namesieve.operators import (
    blocking,
    house_styles,
    resolution,
    respelling,
    screening,
    token_matching,
)
from namesieve.operators.alert_reports import flag_new_alerts
from namesieve.operators.change_log import upsert_changes
from namesieve.operators.customers import updated_book
from namesieve.operators.entities import (
    get_current_entities,
    expand_record_columns,
    get_listed_keys,
    split_latest_load,
)
from namesieve.operators.ranking import with_rank
from namesieve.operators.screening import ALERT_KEY_COLUMNS
from namesieve.plans.entity_history import DEFAULT_MOMENT
from namesieve.scratch import checkpoint, new_work_dir
from namesieve.sources.inputs import Inputs

_LISTS = (("main", "list_rows"), ("regional", "script_list_rows"))


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer book, merge the update feed into it, and return the resulting customers.

    The latest update per customer by effective time wins, regardless of arrival order.
    """
    tables = Inputs(spark, data_dir)
    path = new_work_dir(spark)
    load_book(tables["customer_book"], path)
    return update_customers(spark, tables.path("customer_updates"), path)


def name_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed name pair's score, with its keys and longest common subsequence length."""
    scored = screening.score_pairs(Inputs(spark, data_dir)["match_reviews"])
    return scored.select(
        "review_id", "customer_key", "listed_key", "common_length", "score"
    )


def screen_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per customer and entity with the matched name or alias, ranked per customer.

    As in the other screening queries, a customer is screened under every name recorded for its ID.
    """
    tables = Inputs(spark, data_dir)
    alerts = screening.alerts_with_evidence(tables["customer_book"], tables.entities())
    ranked = with_rank(
        alerts,
        [F.desc("match_score"), "entity_id"],
        "match_rank",
        within=["customer_id"],
    )
    return ranked.withColumn("match_rank", F.col("match_rank").cast("int"))


def near_miss_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers scoring just under the alert threshold, for below-the-line testing.

    Returns one row per customer whose best score is at least 75 but raises no alert, with the closest entity.
    """
    tables = Inputs(spark, data_dir)
    return screening.find_near_misses(tables["customer_book"], tables.entities())


def screen_customers_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return point-in-time alerts, using the customers and the list as of ``moment``.

    Customer updates apply from their effective time, even if they arrived later.
    """
    tables = Inputs(spark, data_dir)
    as_of = timestamp_literal(moment)
    updates = tables["customer_updates"].filter(F.col("changed_at") <= as_of)
    names = checkpoint(
        screening.customer_names(updated_book(tables["customer_book"], updates))
    )
    entities = get_current_entities(
        tables["list_rows"].filter(F.col("ingested_at") <= as_of)
    )
    return screening.screen(
        names,
        "customer_name",
        get_listed_keys(entities, "entity_name_clean", "program"),
    ).selectExpr(
        *ALERT_KEY_COLUMNS,
        "customer_name",
        "entity_name_clean AS matched_entity_name",
        "program",
        "match_score",
    )


def rescreen_after_list_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the alerts for the latest list load and compare them with the previous alerts.

    Only new and changed entities are rescreened. An alert's ``status`` is raised, cleared, rescored
    or kept.
    """
    tables = Inputs(spark, data_dir)
    path = new_work_dir(spark)
    earlier_loads, latest_load = split_latest_load(tables["list_rows"])
    existing_entities = checkpoint(get_current_entities(earlier_loads))
    store_customer_alerts(tables["customer_book"], existing_entities, path)
    changed_entities = checkpoint(
        upsert_changes(latest_load, existing_entities).select(
            "entity_id", *expand_record_columns()
        )
    )
    return rescreen_changed(tables["customer_book"], changed_entities, path)


def screen_first_letter_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen customers with blocking on the key's first character, which misses some matches."""
    tables = Inputs(spark, data_dir)
    return blocking.blocked_alerts(
        tables["customer_book"], tables.entities(), "first_letter"
    )


def screen_phonetic_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen customers with phonetic blocking, which misses some matches.

    Each token's Soundex code is a blocking key, so names without Latin letters never match.
    """
    tables = Inputs(spark, data_dir)
    return blocking.blocked_alerts(
        tables["customer_book"], tables.entities(), "phonetic"
    )


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile block sizes and skew for both blocking schemes.

    ``comparisons`` is the number of key pairs in a block, and ``work_share`` is its share of the scheme total.
    """
    tables = Inputs(spark, data_dir)
    return blocking.block_sizes(tables["customer_book"], tables.entities())


def blocking_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each blocking scheme would miss, by score band.

    Returns one row per scheme and score band, including bands with no alerts.
    """
    tables = Inputs(spark, data_dir)
    return blocking.recall_report(tables["customer_book"], tables.entities())


def screen_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run faster, approximate screening for very large lists, which may miss a few low-scoring alerts.

    Returned alerts have exact scores. Short names and names that differ in up to three positions are
    never missed, so well under 5% of alerts are missed for names with typical typos.
    """
    tables = Inputs(spark, data_dir)
    return blocking.approximate_alerts(tables["customer_book"], tables.entities())


def screen_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen customers ignoring accents and punctuation; ``is_new`` flags the additional matches."""
    tables = Inputs(spark, data_dir)
    matches = respelling.folded_matches(tables["customer_book"], tables.entities())
    return matches.select(*ALERT_KEY_COLUMNS, "match_score", "is_new")


def screen_across_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches involving a Cyrillic, Greek or kana name by romanizing both sides.

    Each row has both original names and their scripts; ``is_new`` flags matches added by romanization.
    """
    tables = Inputs(spark, data_dir)
    return respelling.romanized_matches(tables["customer_book"], tables.entities())


def screen_regional_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen domestic and foreign customers against the main and regional lists, as in ``screen_across_scripts``.

    Entity IDs are unique only within a list, so each alert also includes its ``list_name``.
    """
    matches = respelling.romanized_matches(
        *_load_all_customers_and_entities(Inputs(spark, data_dir)),
        carried=["list_name"],
    )
    return matches.selectExpr("* EXCEPT (list_name)", "list_name")


def screen_by_house_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Cyrillic and Greek transliteration schemes under which a customer matches a listed entity.

    Screens domestic and foreign customers against the main and regional lists under every ``scheme`` in
    ``romanization_rules``, so reviewers can identify the spelling convention behind each alert.
    """
    tables = Inputs(spark, data_dir)
    customers, entities = _load_all_customers_and_entities(tables)
    return house_styles.find_transliteration_matches(
        customers, entities, tables["romanization_rules"], carried=["list_name"]
    )


def _load_all_customers_and_entities(tables: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the customers of all branches, and the entities of both lists tagged with ``list_name``."""
    main, regional = (
        get_current_entities(tables[table]).withColumn("list_name", F.lit(name))
        for name, table in _LISTS
    )
    return tables["customer_book"].union(tables["script_customers"]), main.union(
        regional
    )


def screen_extended_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen against former names and aliases the standard rule misses; ``is_new`` flags the additional matches."""
    tables = Inputs(spark, data_dir)
    return screening.extended_alias_matches(
        tables["customer_book"], checkpoint(tables.entities())
    )


def screen_partial_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customer names that have missing or extra tokens, such as a middle name.

    All tokens of one name (at least two) must occur in the other. ``is_new`` flags the additional matches.
    """
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"]
    entities = checkpoint(tables.entities())
    matches = token_matching.find_contained_names(customers, entities)
    return flag_new_alerts(matches, screening.customer_alerts(customers, entities))


def screen_rare_token_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen customers with IDF weighting, so rare tokens outweigh legal forms and common business terms.

    ``similarity`` is the cosine of the two weighted token vectors; pairs scoring at least 0.75 are returned.
    """
    tables = Inputs(spark, data_dir)
    return token_matching.find_weighted_matches(
        tables["customer_book"], tables.entities()
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer IDs, so an alert on one spelling propagates to all of them.

    Clusters are connected components of IDs linked by the same birth date and a matching name. Returns
    one row per ID, with the minimum ID in its cluster and whether any cluster member has an alert.
    """
    tables = Inputs(spark, data_dir)
    customers = tables["customer_book"]
    return resolution.cluster_customers(
        customers, screening.customer_alerts(customers, tables.entities())
    )
