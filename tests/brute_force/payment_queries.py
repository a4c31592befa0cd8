"""Brute-force reference implementations of the payment queries."""

from datetime import timedelta

from tests.brute_force.values import key, tokenize
from tests.brute_force.world import group_by


def cents(payments):
    return sum(payment.amount_cents or 0 for payment in payments)


def screen_payments_as_of(w):
    for payment in w.distinct_payments:
        for entity_id, match_score in w.payment_hits(
            payment, payment.booked_at
        ).items():
            version = max(
                change.version
                for change in w.log
                if change.changed_at <= payment.booked_at
            )
            record = w.entities_at(payment.booked_at)[entity_id]
            yield payment.payment_id, entity_id, version, record.entity_name_clean, record.program, match_score


def payment_lookback(w):
    missed = [
        (p, e)
        for p in w.distinct_payments
        for e in w.payment_hits(p)
        if e not in w.payment_hits(p, p.booked_at)
    ]
    for (customer_id, entity_id), rows in group_by(
        missed, lambda row: (row[0].customer_id, row[1])
    ).items():
        times = [payment.booked_at for payment, _ in rows]
        pre_listing_count = sum(ts < min(w.seen(entity_id)) for ts in times)
        yield customer_id, entity_id, len(rows), cents(p for p, _ in rows), min(
            times
        ), max(times), pre_listing_count


def screen_payment_memos(w):
    names = [
        (tuple(sorted(tokenize(name))), eid)
        for eid, record in w.entities.items()
        for name in record.names
    ]
    phrases = group_by(names, lambda pair: pair[0])
    ngram_sizes = {len(phrase) for phrase in phrases} - {0, 1}
    for payment in w.distinct_payments:
        tokens = tokenize(payment.memo)
        matches = {
            (entity_id, start + 1)
            for size in ngram_sizes
            for start in range(len(tokens) - size + 1)
            for _, entity_id in phrases.get(
                tuple(sorted(tokens[start : start + size])), ()
            )
        }
        for entity_id, occurrences in group_by(matches, lambda pair: pair[0]).items():
            yield payment.payment_id, entity_id, min(occurrences)[1], len(occurrences)


def alerted_customer_exposure(w):
    by_customer = group_by(w.distinct_payments, lambda payment: payment.customer_id)
    for customer_id, alerts in group_by(
        w.alerts, lambda alert: alert.customer_id
    ).items():
        listed_at, payments = min(
            min(w.seen(alert.entity_id)) for alert in alerts
        ), by_customer.get(customer_id, [])
        exposed = [p for p in payments if p.booked_at >= listed_at]
        best = max(alert.match_score for alert in alerts)
        yield customer_id, len(alerts), best, listed_at, len(payments), cents(
            payments
        ), len(exposed), cents(exposed)


def stream_screen_payments(w):
    for payment in w.distinct_payments:
        hits = w.payment_hits(payment)
        best_entity_id = max(sorted(hits), key=hits.get, default=None)
        decision = (
            "hold"
            if hits
            else "release" if key(payment.counterparty_name) else "unscreenable"
        )
        yield payment.payment_id, decision, len(hits), best_entity_id, hits.get(
            best_entity_id
        )


def stream_payment_hit_windows(w):
    def get_window_starts(ts):
        latest_start = ts.replace(
            hour=ts.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        return [latest_start - timedelta(hours=hours) for hours in (0, 6, 12, 18)]

    windowed = [
        (start, payment)
        for payment in w.distinct_payments
        for start in get_window_starts(payment.booked_at)
    ]
    for start, rows in group_by(windowed, lambda row: row[0]).items():
        held = [payment for _, payment in rows if w.payment_hits(payment)]
        yield start, len(rows), len(held), cents(held), len(held) / len(rows)


def stream_hit_cases(w):
    held = {row[0]: row[3] for row in stream_screen_payments(w) if row[1] == "hold"}
    sorted_payments = sorted(
        (p for p in w.distinct_payments if p.payment_id in held),
        key=lambda p: p.booked_at,
    )
    for pair, payments in group_by(
        sorted_payments, lambda p: (p.customer_id, held[p.payment_id])
    ).items():
        cases = []
        for payment in payments:
            if not cases or payment.booked_at - cases[-1][-1].booked_at > timedelta(
                hours=168
            ):
                cases.append([])
            cases[-1].append(payment)
        yield from (
            (*pair, case[0].booked_at, case[-1].booked_at, len(case), cents(case))
            for case in cases
        )
