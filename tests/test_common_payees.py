"""Tests for a payee that receives many payments and matches many entities. All names are synthetic."""

from unittest.mock import patch

import pytest

from namesieve.plans import payment_screening
from tests.helpers import assert_same_rows, utc, write_table

PAYMENTS, ENTITIES = range(100), range(1, 21)
LISTED_NAME_BY_LOAD_TIME = {
    utc("2025-01-10"): "Mira Zolkova",
    utc("2025-01-20"): "Ola Brin",
}
# Two bookings before the first load, one exactly at it, one exactly at the rename, and one after the rename.
BOOKING_TIMESTAMPS = [utc(f"2025-01-{day:02}") for day in (2, 5, 10, 20, 25)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("common_payee")
    list_rows = (
        {
            "ent_num": str(entity),
            "sdn_name": name,
            "program": "ZOSTK",
            "run_id": "run",
            "ingested_at": ts,
        }
        for ts, name in LISTED_NAME_BY_LOAD_TIME.items()
        for entity in ENTITIES
    )
    payment = {"customer_id": "C0", "counterparty_name": "Ola Brin", "amount_cents": 7}
    payments = [
        {**payment, "payment_id": n, "booked_at": BOOKING_TIMESTAMPS[n % 5]}
        for n in PAYMENTS
    ]
    write_table(folder / "list_rows.parquet", "list_rows", list_rows)
    write_table(folder / "payments.parquet", "payments", payments + payments[:10])
    return str(folder)


def measure_max_input_rows(spark, folder, query, method_name):
    """Return the query result and the maximum input row count of the DataFrame method ``method_name``."""
    df_class, row_counts = type(spark.range(0)), []
    original_method = getattr(df_class, method_name)

    def method_spy(df, *args):
        row_counts.append(df.count())
        return original_method(df, *args)

    with patch.object(df_class, method_name, method_spy):
        return query(spark, folder), max(row_counts)


def test_lookback_does_not_shuffle_payment_entity_pairs(spark, folder):
    lookback, shuffled_rows = measure_max_input_rows(
        spark, folder, payment_screening.payment_lookback, "distinct"
    )
    assert_same_rows(
        lookback,
        [
            ("C0", entity, 60, 420, BOOKING_TIMESTAMPS[0], BOOKING_TIMESTAMPS[2], 40)
            for entity in ENTITIES
        ],
    )
    assert shuffled_rows <= len(PAYMENTS) + len(ENTITIES)


def test_score_quantiles_do_not_shuffle_payment_entity_pairs(spark, folder):
    quantiles, shuffled_rows = measure_max_input_rows(
        spark, folder, payment_screening.approx_score_quantiles, "distinct"
    )
    assert_same_rows(
        quantiles,
        [
            ("ZOSTK", percentile, 40 * len(ENTITIES), 100.0)
            for percentile in (10, 50, 90, 99)
        ],
    )
    assert shuffled_rows <= len(PAYMENTS) + len(ENTITIES)


def test_as_of_screening_does_not_checkpoint_payment_entity_pairs(spark, folder):
    hits, checkpointed_rows = measure_max_input_rows(
        spark, folder, payment_screening.screen_payments_as_of, "checkpoint"
    )
    matched_ids = [
        n
        for n in PAYMENTS
        if BOOKING_TIMESTAMPS[n % 5] >= max(LISTED_NAME_BY_LOAD_TIME)
    ]
    evidence = 1, "OLA BRIN", "ZOSTK", 100.0
    assert_same_rows(
        hits,
        [
            (payment_id, entity, *evidence)
            for payment_id in matched_ids
            for entity in ENTITIES
        ],
    )
    assert checkpointed_rows <= len(PAYMENTS) + len(ENTITIES)
