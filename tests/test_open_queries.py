"""Tests for queries without exact expected results: error bounds for estimates, holdout accuracy for models.

Each query without a brute-force reference must have a ``check_<query>`` function in this module.
"""

import math
import re
from collections import Counter
from statistics import mean

import pytest

from namesieve.plans.catalog import QUERIES
from tests.brute_force import customer_queries, payment_queries
from tests.brute_force.catalog import EXPECTED
from tests.brute_force.values import band, key, score
from tests.brute_force.world import group_by
from tests.helpers import SCENARIOS, rows, run_cases_concurrently, utc

HOLDOUT_START = utc("2025-03-10")


def area_under_roc(labelled_scores):
    positives, negatives = (
        [value for label, value in labelled_scores if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def compute_holdout_scores(ref):
    holdout_reviews = (
        review for review in ref.match_reviews if review.reviewed_at >= HOLDOUT_START
    )
    return {
        r.review_id: (r.is_match, score(r.customer_name, r.listed_name) or 0)
        for r in holdout_reviews
    }


def assert_alerts_match_reference(actual, ref):
    assert len({row[:2] for row in actual}) == len(actual)
    assert all(ref.alert_scores[row[:2]] == pytest.approx(row[2]) for row in actual)


def check_screen_customers_approx(actual, ref, realistic):
    assert_alerts_match_reference(actual, ref)
    missing = ref.alert_scores.keys() - {row[:2] for row in actual}
    assert len(missing) <= math.ceil(0.05 * len(ref.alerts)) and all(
        ref.alert_scores[pair] < 100 for pair in missing
    )


def check_alert_review_sample(actual, ref, realistic):
    assert_alerts_match_reference(actual, ref)
    band_sizes = Counter(map(band, ref.alert_scores.values()))
    expected = {
        (score_band, size / min(size, 25)): min(size, 25)
        for score_band, size in band_sizes.items()
    }
    assert Counter(row[3:] for row in actual) == expected
    assert all(band(row[2]) == row[3] for row in actual)


def check_approx_distinct_counterparties(actual, ref, realistic):
    payments_by_day = group_by(ref.payments, lambda payment: payment.booked_at.date())
    seen_names = set()
    assert sorted(row[0] for row in actual) == sorted(payments_by_day)
    for day, daily_count, cumulative_count in sorted(actual):
        names = {key(payment.counterparty_name) for payment in payments_by_day[day]} - {
            ""
        }
        seen_names |= names
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(names), len(seen_names)), rel=0.05, abs=2
        )


def check_approx_score_quantiles(actual, ref, realistic):
    hits_by_program = group_by(
        payment_queries.screen_payments_as_of(ref), lambda hit: hit[4]
    )
    assert Counter(row[:2] for row in actual) == {
        (program, pct): 1 for program in hits_by_program for pct in (10, 50, 90, 99)
    }
    for program, pct, count, value in actual:
        scores = sorted(hit[5] for hit in hits_by_program[program])
        allowed = [
            s
            for rank, s in enumerate(scores, 1)
            if abs(rank - count * pct / 100) <= math.ceil(count / 100) + 1
        ]
        assert count == len(scores) and pytest.approx(value) in allowed


def check_approx_frequent_name_tokens(actual, ref, realistic):
    counts = Counter(
        token
        for payment in ref.distinct_payments
        for token in set(key(payment.counterparty_name).split())
    )
    assert sorted(actual) == sorted(
        pair for pair in counts.items() if 200 * pair[1] >= len(ref.distinct_payments)
    )


def check_learn_match_classifier(actual, ref, realistic):
    baseline = compute_holdout_scores(ref)
    assert sorted(row[:2] for row in actual) == sorted(
        (review_id, label) for review_id, (label, _) in baseline.items()
    )
    assert all(0 <= row[2] <= 1 for row in actual)
    if realistic:
        assert area_under_roc([row[1:] for row in actual]) >= min(
            0.95, area_under_roc(baseline.values()) + 0.05
        )


def check_match_classifier_quality(actual, ref, realistic):
    auc_scores = {row[0]: row[-1] for row in actual}
    baseline = compute_holdout_scores(ref)
    assert auc_scores.get("name_score") == (
        pytest.approx(area_under_roc(baseline.values())) if baseline else None
    )
    if realistic:
        assert auc_scores["model"] > auc_scores["name_score"]


def check_rank_alerts_learned(actual, ref, realistic):
    assert_alerts_match_reference(actual, ref)
    ranked = sorted(actual, key=lambda row: (-row[3], row[:2]))
    assert [row[4] for row in ranked] == list(range(1, len(ref.alerts) + 1))
    if realistic:
        checks = {
            row[:2]: row[3] for row in customer_queries.alerts_with_identity_check(ref)
        }
        match_mean, mismatch_mean = (
            mean(row[3] for row in actual if checks[row[:2]] == status)
            for status in ("same_date", "different")
        )
        assert match_mean >= mismatch_mean + 0.2


def check_learn_party_type(actual, ref, realistic):
    by_key = group_by(ref.customer_book, lambda row: key(row.customer_name))
    expected = [
        (name, any(row.dob is not None for row in customers))
        for name, customers in by_key.items()
        if name
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert all(0 <= row[2] <= 1 for row in actual)
    if realistic:
        assert area_under_roc([row[1:] for row in actual]) >= 0.85


def check_learn_spelling_variants(actual, ref, realistic):
    assert all(
        len(variant) <= len(spelling) and variant != spelling
        for _, spelling, variant, *_ in actual
    )
    if realistic:
        assert {("Y", "I"), ("K", "C"), ("W", "V"), ("Z", "S"), ("PH", "F")} <= {
            row[1:3] for row in actual
        }


def assert_valid_variant_alerts(actual, ref):
    assert len({row[:2] for row in actual}) == len(actual)
    for (
        customer_id,
        entity_id,
        customer_name,
        matched_on,
        match_score,
        is_new,
        *_,
    ) in actual:
        assert (
            customer_name in ref.customer_names[customer_id]
            and matched_on in ref.entities[entity_id].names
        )
        assert match_score >= 85 and is_new == (
            (customer_id, entity_id) not in ref.alert_scores
        )


def check_screen_with_learned_variants(actual, ref, realistic):
    assert_valid_variant_alerts(actual, ref)
    scores = {row[:2]: row[4] for row in actual}
    assert all(
        scores[pair] >= baseline_score - 1e-9
        for pair, baseline_score in ref.alert_scores.items()
    )
    assert len(actual) > len(ref.alerts) or not realistic


def check_screen_across_scripts(actual, ref, realistic):
    assert_valid_variant_alerts(actual, ref)
    non_latin_matches = {
        alert[:2]
        for alert in ref.alerts
        if alert.match_score == 100 and re.search("[Α-яぁ-ヺ]", alert.matched_on)
    }
    assert non_latin_matches <= {row[:2] for row in actual}
    assert actual or not realistic


def check_screen_regional_names(actual, ref, realistic):
    for list_name, list_rows in (
        ("main", ref.list_rows),
        ("regional", ref.script_list_rows),
    ):
        list_alerts, list_ref = [
            row for row in actual if row[-1] == list_name
        ], ref.with_list(list_rows)
        list_ref.customer_book = ref.customer_book + ref.script_customers
        check_screen_across_scripts(list_alerts, list_ref, realistic)
        assert (
            sum(row[5] and row[-2] for row in list_alerts) >= 10 or not realistic
        ), "new alerts that cross scripts"


@pytest.fixture(scope="module")
def open_results(request, scenarios):
    def run_query(scenario, name):
        session, tables = scenarios[scenario]
        return rows(QUERIES[name](session, tables.folder))

    return run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in EXPECTED])
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_meets_acceptance_criteria(open_results, scenarios, scenario, name):
    _, tables = scenarios[scenario]
    check = globals()[f"check_{name}"]
    check(
        open_results[scenario, name].result(),
        tables.world,
        realistic=scenario == "realistic_rows",
    )
