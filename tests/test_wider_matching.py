"""Tests for transliteration, learned rules and models, and approximate matching. All names are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from namesieve.learning import match_model, party_type, spelling_variants
from namesieve.learning.classifier import Classifier
from namesieve.operators import alert_reports, blocking, house_styles
from namesieve.operators.entities import get_current_entities
from namesieve.plans.learned import learn_match_classifier
from namesieve.sources.inputs import Inputs
from tests.helpers import assert_same_rows, columns, frame, rows, utc, write_table
from tests.test_open_queries import HOLDOUT_START


def make_entities_df(spark, names, entity_type="individual"):
    list_rows = [
        {"ent_num": str(i), "sdn_name": name, "sdn_type": entity_type}
        for i, name in enumerate(names)
    ]
    return get_current_entities(
        frame(
            spark,
            "list_rows",
            [row | {"ingested_at": utc("2025-01-01")} for row in list_rows],
        )
    )


def make_customers_df(spark, names):
    customer_rows = [
        {"customer_id": str(i), "customer_name": name} for i, name in enumerate(names)
    ]
    return frame(spark, "customer_book", customer_rows)


def test_alerts_include_matching_transliteration_scheme(spark):
    scheme_specs = {
        "office": "Д:D Ж:ZH У:U К:K С:S",
        "paper": "Д:D Ж:ZH ДЖ:J ЖУ:? У:OU К:K С:S КС:X",
    }
    scheme, letters, latin = zip(
        *(
            (name, *rule.split(":"))
            for name, spec in scheme_specs.items()
            for rule in spec.split()
        )
    )
    rules_df = columns(
        spark, rule_id=range(len(scheme)), scheme=scheme, letters=letters, latin=latin
    )
    customers_df = make_customers_df(spark, ["Джу́кс", "Joux", "ヤマダ", None])
    matches_df = house_styles.find_transliteration_matches(
        customers_df,
        make_entities_df(spark, ["Dzhuks", "Joux", "Джукс"]),
        rules_df,
        100,
    )
    assert_same_rows(
        matches_df.select("customer_id", "entity_id", "scheme"),
        [
            ("0", 0, "office"),
            ("0", 1, "paper"),
            ("0", 2, "office"),
            ("0", 2, "paper"),
            ("1", 2, "paper"),
        ],
    )


def test_every_letter_rule_is_applied(spark):
    spellings = [chr(code) + "Ω" for code in range(ord("А"), ord("Я") + 1)] + [
        f"{letter}Ω" for letter in "ABCDEFGH"
    ]
    rules_df = columns(
        spark,
        kind=["letters"] * 40,
        spelling=spellings,
        variant=["O"] * 40,
        support=list(range(40)),
    )
    respelled_df = spelling_variants.build_respelling(rules_df)(
        columns(spark, name=["-".join(spellings).lower()]), "name"
    )
    assert rows(respelled_df.select("respelled")) == [("-".join("O" * 40),)]


@pytest.mark.parametrize(
    ("lengths", "typos"), [(range(7, 10), 1), (range(14, 20), 2), (range(20, 60), 3)]
)
def test_blocking_matches_all_names_with_few_typos(spark, lengths, typos):
    rng = random.Random(typos)
    listed = [
        "".join(rng.choices(string.ascii_uppercase, k=rng.choice(lengths)))
        for _ in range(400)
    ]
    typo_positions = [rng.sample(range(len(name)), typos) for name in listed]
    misspelled = [
        "".join("É" if i in positions else letter for i, letter in enumerate(name))
        for name, positions in zip(listed, typo_positions)
    ]
    alerts = rows(
        blocking.approximate_alerts(
            make_customers_df(spark, misspelled), make_entities_df(spark, listed)
        )
    )
    assert {row[:2] for row in alerts} == {(str(i), i) for i in range(400)}


def test_holdout_labels_do_not_leak_into_predictions(spark, sample, tmp_path):
    holdout_reviews = [
        review
        for review in sample.world.match_reviews
        if review.reviewed_at >= HOLDOUT_START
    ]
    flipped_rows = [
        vars(review) | {"is_match": not review.is_match} for review in holdout_reviews
    ]
    training_rows = [
        vars(review)
        for review in sample.world.match_reviews
        if review.reviewed_at < HOLDOUT_START
    ]
    write_table(
        tmp_path / "match_reviews.parquet",
        "match_reviews",
        training_rows + flipped_rows,
    )
    write_table(
        tmp_path / "list_rows.parquet", "list_rows", map(vars, sample.world.list_rows)
    )
    before, after = (
        dict(rows(learn_match_classifier(spark, folder).drop("is_match")))
        for folder in (sample.folder, str(tmp_path))
    )
    assert len(before) == len(flipped_rows) > 0 and after == pytest.approx(
        before, abs=1e-6
    )


def test_blocking_has_high_recall_and_preserves_scores(spark, sample):
    tables = Inputs(spark, sample.folder)
    expected_scores = sample.world.alert_scores
    alerts = rows(
        blocking.approximate_alerts(tables["customer_book"], tables.entities())
    )
    actual_scores = {row[:2]: row[2] for row in alerts}
    assert actual_scores == pytest.approx(
        {pair: expected_scores[pair] for pair in actual_scores}
    )
    assert len(alerts) == len(actual_scores) >= 0.95 * len(expected_scores)
    assert all(
        pair in actual_scores for pair, score in expected_scores.items() if score == 100
    )


def test_review_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    alerts_df = spark.range(200).selectExpr(
        "string(id) AS customer_id", "id % 7 AS entity_id", "90D AS match_score"
    )
    reordered_df = alerts_df.orderBy(F.desc("entity_id")).repartition(3)
    cases = [(alerts_df, 0), (reordered_df, 0), (alerts_df, 1)]
    baseline, reordered, reseeded = (
        set(rows(alert_reports.review_sample(df, seed=seed))) for df, seed in cases
    )
    assert baseline == reordered and len(baseline & reseeded) < 12


def test_match_model_round_trips_and_ignores_unlabeled_reviews(spark, sample, tmp_path):
    tables = Inputs(spark, sample.folder)
    features_df = match_model.build_review_features(
        tables["match_reviews"], tables.entities()
    )
    model = match_model.train(features_df)
    model.save(spark, tmp_path)
    assert (
        Classifier.load(spark, tmp_path)
        == model
        == match_model.train(features_df.dropna(subset="is_match"))
    )
    assert model.weights["same_birth_date"] > 0 > model.weights["other_birth_year"]

    single_class_model = match_model.train(features_df.filter("is_match"))
    assert rows(
        match_model.predict_match_probabilities(single_class_model, features_df)
        .select("match_probability")
        .distinct()
    ) == [(0.5,)]


def test_classifier_handles_perfect_separation(spark):
    training_df = columns(
        spark, telling=[1.0, 0.0] * 30, constant=[1.0] * 60, label=[True, False] * 30
    )
    model = Classifier.fit(training_df, ["telling", "constant"], "label")
    probabilities = dict(
        rows(training_df.select("label", model.probability()).distinct())
    )
    assert 0 <= probabilities[False] < 0.5 < probabilities[True] <= 1


def test_party_type_model_is_uninformative_when_trained_only_on_individuals(spark):
    model = party_type.train(make_entities_df(spark, ["Ole Brin", "Mira Zolkova"]))
    assert rows(
        party_type.classify_customers(model, make_customers_df(spark, ["ole brin"]))
    ) == [("BRIN OLE", False, 0.5)]
