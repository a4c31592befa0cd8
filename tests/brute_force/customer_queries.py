"""Brute-force reference implementations of the customer, alert and analyst review queries."""

import math
from collections import Counter
from functools import cache
from itertools import combinations, product

import regex

from tests.brute_force import list_queries, values
from tests.brute_force.values import (
    band,
    best_score,
    fold,
    key,
    nulls_first,
    ratio,
    valid_date_or_none,
    score,
)
from tests.brute_force.world import MOMENT, group_by, find_hits

BLOCKS = {
    "first_letter": lambda name: set(key(name)[:1]),
    "phonetic": values.sound_codes,
}


def details(row):
    return row.customer_name, row.dob, row.nationality


def nationality(row):
    return (row.nationality or "").strip(" ").upper() or None


def build_alert_table(w):
    for row in w.customer_book:
        for entity_id, match_score in find_hits(
            [row.customer_name], w.entities
        ).items():
            name, _, program, _ = w.entities[entity_id]
            yield row.customer_id or None, row.customer_name, str(
                entity_id
            ), name, program, match_score


def customer_problems(w):
    row_counts = Counter(
        tuple(value or None for value in (row.customer_id, *details(row)))
        for row in w.customer_book
    )
    id_counts = Counter(row[0] for row in row_counts)
    for (customer_id, name, dob, country), row_count in row_counts.items():
        checks = {
            "missing_id": customer_id is None,
            "no_name": not key(name),
            "bad_dob": dob and not valid_date_or_none(dob),
            "repeated_row": row_count > 1,
            "conflicting_id": customer_id and id_counts[customer_id] > 1,
        }
        if problems := ",".join(
            problem for problem, failed in checks.items() if failed
        ):
            yield customer_id, name, dob, country, row_count, problems


def merge_customer_updates(w, as_of=None):
    state = {
        customer_id: (*max(map(details, rows), key=nulls_first), None)
        for customer_id, rows in w.customers.items()
    }
    for update in sorted(
        w.customer_updates, key=lambda update: (update.changed_at, update.update_id)
    ):
        if as_of is None or update.changed_at <= as_of:
            state[update.customer_id] = update.update_kind != "close" and (
                *details(update),
                update.changed_at,
            )
    return [(customer_id, *row) for customer_id, row in state.items() if row]


def stream_screen_customer_updates(w):
    for customer_id, updates in group_by(
        w.customer_updates, lambda update: update.customer_id
    ).items():
        last = max(updates, key=lambda update: (update.changed_at, update.update_id))
        for entity_id, match_score in find_hits(
            [last.customer_name] * (last.update_kind != "close"), w.entities
        ).items():
            yield customer_id, entity_id, last.update_id, last.customer_name, match_score


def stream_rescreen_on_list_rows(w):
    rows = [
        row for load in w.valid_rows.values() for rows in load.values() for row in rows
    ]
    rows_by_variant = group_by(
        rows, lambda row: (values.entity_id(row.ent_num), list_queries.record_of(row))
    )
    records = {variant: variant[1] for variant in rows_by_variant}
    for customer_id, names in w.customer_names.items():
        for entity_id, matches in group_by(
            find_hits(names, records).items(), lambda hit: hit[0][0]
        ).items():
            times = [
                row.ingested_at
                for variant, _ in matches
                for row in rows_by_variant[variant]
            ]
            yield customer_id, entity_id, min(times), max(times), max(
                match_score for _, match_score in matches
            )


def name_pair_scores(w):
    for review in w.match_reviews:
        customer_key = key(review.customer_name) or None
        listed_key = key(review.listed_name) or None
        lcs_length = (
            customer_key and listed_key and values.lcs_length(customer_key, listed_key)
        )
        yield review.review_id, customer_key, listed_key, lcs_length, score(
            customer_key, listed_key
        )


def screen_with_evidence(w):
    return w.alerts


def near_miss_customers(w):
    for customer_id, names in w.customer_names.items():
        hits = find_hits(names, w.entities, 75)
        if hits and max(hits.values()) < 85:
            entity_id = max(sorted(hits), key=hits.get)
            yield customer_id, entity_id, w.entities[entity_id].entity_name_clean, hits[
                entity_id
            ]


def screen_customers_as_of(w):
    entities = w.entities_at(MOMENT)
    for customer_id, name, *_ in merge_customer_updates(w, MOMENT):
        for entity_id, best in find_hits([name], entities).items():
            yield customer_id, entity_id, name, entities[
                entity_id
            ].entity_name_clean, entities[entity_id].program, best


def rescreen_after_list_change(w):
    for pair in w.before_last_load.alert_scores | w.alert_scores:
        old = w.before_last_load.alert_scores.get(pair)
        new = w.alert_scores.get(pair)
        yield *pair, old, new, (
            "raised"
            if not old
            else "cleared" if not new else "kept" if old == new else "rescored"
        )


def best_pairs(w, score_fn):
    """Yield the highest name-pair score for each (customer, entity) pair that scores above zero."""
    for (customer_id, names), (entity_id, record) in product(
        w.customer_names.items(), w.entities.items()
    ):
        if best := max(
            score_fn(name, listed_name) or 0
            for name in names
            for listed_name in record.names
        ):
            yield customer_id, entity_id, best


def _screen_blocked(w, blocking_keys):
    def score_within_block(left, right):
        match_score = score(left, right, 85)
        return (
            match_score
            if match_score and blocking_keys(left) & blocking_keys(right)
            else None
        )

    return best_pairs(w, score_within_block)


def screen_first_letter_blocked(w):
    return _screen_blocked(w, BLOCKS["first_letter"])


def screen_phonetic_blocked(w):
    return _screen_blocked(w, BLOCKS["phonetic"])


def block_size_profile(w):
    sides = w.customer_names.values(), [record.names for record in w.entities.values()]
    keys = [{key(name) for names in side for name in names} for side in sides]
    for scheme, blocking_keys in BLOCKS.items():
        customer_counts, listed_counts = (
            Counter(block for k in side for block in blocking_keys(k)) for side in keys
        )
        pair_counts = {
            b: customer_counts[b] * listed_counts[b]
            for b in customer_counts | listed_counts
        }
        total = sum(pair_counts.values())
        for block, pair_count in pair_counts.items():
            yield scheme, block, customer_counts[block], listed_counts[
                block
            ], pair_count, ratio(pair_count, total)


def blocking_recall_report(w):
    for scheme, blocking_keys in BLOCKS.items():
        hits = {row[:2] for row in _screen_blocked(w, blocking_keys)}
        for score_band in (85, 90, 95, 100):
            full = {
                pair
                for pair, best in w.alert_scores.items()
                if band(best) == score_band
            }
            yield scheme, score_band, len(full), len(full & hits), len(
                full - hits
            ), ratio(len(full & hits), len(full))


def _flag_new(w, rows):
    return [(*row, row[:2] not in w.alert_scores) for row in rows]


def screen_folded_names(w):
    cached_fold = cache(fold)
    return _flag_new(
        w,
        best_pairs(
            w, lambda left, right: score(cached_fold(left), cached_fold(right), 85)
        ),
    )


def _build_transliterator(w):
    """Return a function mapping a name to its romanization per scheme. Latin-script names are keyed by None."""
    schemes = group_by(
        sorted(w.romanization_rules, key=lambda rule: -rule.rule_id),
        lambda rule: rule.scheme,
    )
    tables = {
        scheme: {rule.letters: rule.latin for rule in rules if rule.letters}
        for scheme, rules in schemes.items()
    }
    patterns = {
        scheme: "|".join(sorted(table, key=len, reverse=True))
        for scheme, table in tables.items()
    }

    @cache
    def romanize(name):
        folded = fold(name).upper()
        if not regex.search(r"(?V1)[\p{L}--\p{Latin}]", name or ""):
            return {None: folded}
        applicable = {
            scheme: pattern
            for scheme, pattern in patterns.items()
            if regex.search(pattern, folded)
        }
        return {
            s: regex.sub(pattern, lambda match: tables[s][match[0]], folded)
            for s, pattern in applicable.items()
        }

    return romanize


@cache
def screen_by_house_style(w):
    romanize, matches = _build_transliterator(w), {}
    lists = {"main": w.entities, "regional": w.with_list(w.script_list_rows).entities}
    listed = [
        (eid, kind, name)
        for kind, entities in lists.items()
        for eid in entities
        for name in entities[eid].names
    ]
    book = {
        (r.customer_id, r.customer_name)
        for r in w.customer_book + w.script_customers
        if r.customer_id is not None
    }
    for (customer_id, name), (entity_id, kind, listed_name) in product(book, listed):
        for (left_scheme, left), (right_scheme, right) in product(
            romanize(name).items(), romanize(listed_name).items()
        ):
            if len(schemes := {left_scheme, right_scheme} - {None}) == 1 and (
                match_score := score(left, right, 85)
            ):
                matches.setdefault((customer_id, entity_id, kind, *schemes), []).append(
                    (-match_score, name, listed_name)
                )
    return [
        (*alert, *min(pairs)[1:], -min(pairs)[0]) for alert, pairs in matches.items()
    ]


def screen_extended_aliases(w):
    new_aliases = group_by(
        (row for row in list_queries.entity_aliases_extended(w) if row[3]),
        lambda row: row[0],
    )
    for (customer_id, names), (entity_id, aliases) in product(
        w.customer_names.items(), new_aliases.items()
    ):
        neg_score, kind, alias = min(
            (-(best_score(names, [alias]) or 0), kind, alias)
            for _, kind, alias, _ in aliases
        )
        if neg_score:
            yield customer_id, entity_id, kind, alias, -neg_score, (
                customer_id,
                entity_id,
            ) not in w.alert_scores


@cache
def tokens(name):
    return frozenset(key(name).split())


def screen_partial_names(w):
    def token_subset_size(left, right):
        common = tokens(left) & tokens(right)
        return (
            len(common) > 1 and common in (tokens(left), tokens(right)) and len(common)
        )

    return _flag_new(w, best_pairs(w, token_subset_size))


def screen_rare_token_weighted(w):
    doc_freq = Counter(
        token
        for record in w.entities.values()
        for token in set().union(*map(tokens, record.names))
    )

    def sum_squared_idf(token_set):
        return sum(
            (1 + math.log((1 + len(w.entities)) / (1 + doc_freq[token]))) ** 2
            for token in token_set
        )

    def cosine_similarity(a, b):
        common = tokens(a) & tokens(b)
        return common and sum_squared_idf(common) / math.sqrt(
            sum_squared_idf(tokens(a)) * sum_squared_idf(tokens(b))
        )

    return [row for row in best_pairs(w, cosine_similarity) if row[2] >= 0.75 - 1e-12]


def customer_duplicate_clusters(w):
    rows_with_dob = [
        row
        for rows in w.customers.values()
        for row in rows
        if valid_date_or_none(row.dob)
    ]
    edges = (
        (left.customer_id, right.customer_id)
        for rows in group_by(
            rows_with_dob, lambda row: valid_date_or_none(row.dob)
        ).values()
        for left, right in combinations(rows, 2)
        if best_score([left.customer_name], [right.customer_name])
    )
    alerted = {alert.customer_id for alert in w.alerts}
    for customer_id, members in list_queries.find_clusters(w.customers, edges).items():
        yield customer_id, min(members), len(members), bool(members & alerted)


def alerts_by_program(w):
    for group, rows in group_by(
        build_alert_table(w), lambda row: (row[4], w.entities[int(row[2])].entity_type)
    ).items():
        customers, _, entities, _, _, scores = zip(*rows)
        yield *group, len(rows), len(set(customers) - {None}), len(set(entities)), max(
            scores
        ), sum(scores) / len(rows)


def alert_rate_by_nationality(w):
    alerted = {alert.customer_id for alert in w.alerts}
    for country, rows in group_by(w.customer_book, nationality).items():
        if ids := {row.customer_id for row in rows} - {None}:
            missing_name_count = sum(
                not any(map(key, w.customer_names[customer_id])) for customer_id in ids
            )
            yield country, len(ids), missing_name_count, len(ids & alerted), len(
                ids & alerted
            ) / len(ids)


def noisiest_listed_names(w):
    groups = group_by(w.alerts, lambda alert: (alert.entity_id, alert.matched_on))
    for rank, group_key in enumerate(
        sorted(groups, key=lambda k: (-len(groups[k]), k))[:50], 1
    ):
        scores = [alert.match_score for alert in groups[group_key]]
        yield rank, *group_key, len(scores), scores.count(100), len(scores) / len(
            w.alerts
        )


def alerts_with_identity_check(w):
    for (customer_id, entity_id), best in w.alert_scores.items():
        facts = values.extract_facts(w.entities[entity_id].remarks)
        dates, years, listed_countries = (
            {value for fact, value in facts if fact == field}
            for field in ("birth_date", "birth_year", "nationality")
        )
        dobs = {valid_date_or_none(row.dob) for row in w.customers[customer_id]} - {
            None
        }
        countries = set(map(nationality, w.customers[customer_id])) - {None}
        dob_check = (
            "same_date"
            if dobs & dates
            else "same_year" if {dob[:4] for dob in dobs} & years else "different"
        )
        country_check = (
            "same"
            if countries & listed_countries
            else "different" if countries and listed_countries else "unknown"
        )
        yield customer_id, entity_id, best, (
            dob_check if dobs and years else "unknown"
        ), country_check


def alerts_on_delisted_entities(w):
    delisted = {row[0]: row[-1] for row in list_queries.delisted_entities(w)}
    active = Counter(
        customer_id
        for customer_id, entity_id in w.alert_scores
        if entity_id not in delisted
    )
    return [
        (c, eid, best, delisted[eid], active[c])
        for (c, eid), best in w.alert_scores.items()
        if eid in delisted
    ]


def alerts_by_list_version(w):
    records_by_change = {change: change.record for change in w.log}
    previous = set()
    hits = {
        customer_id: find_hits(names, records_by_change)
        for customer_id, names in w.customer_names.items()
    }
    for version, changed_at in sorted(
        {(change.version, change.changed_at) for change in w.log}
    ):
        snapshot = w.entities_at(changed_at)
        current = {
            (c, hit.entity_id)
            for c in hits
            for hit in hits[c]
            if snapshot.get(hit.entity_id) == hit.record
        }
        yield version, changed_at, len(current - previous), len(
            previous - current
        ), len(current)
        previous = current


def threshold_sweep(w):
    pairs = list(best_pairs(w, lambda left, right: score(left, right, 80)))
    for threshold in range(80, 101):
        matches = [pair for pair in pairs if pair[2] >= threshold]
        yield threshold, len(matches), len({pair[0] for pair in matches}), len(
            {pair[1] for pair in matches}
        )


def _count_flagged(reviews, threshold, verdict):
    """Return (count at or above the threshold, total count) for reviews with the given verdict."""
    scores = [
        score(r.customer_name, r.listed_name) or 0
        for r in reviews
        if r.is_match is verdict
    ]
    return sum(match_score >= threshold for match_score in scores), len(scores)


def threshold_precision_recall(w):
    for threshold in range(50, 101):
        (tp, positives), (fp, negatives) = (
            _count_flagged(w.match_reviews, threshold, v) for v in (True, False)
        )
        yield threshold, tp, fp, positives - tp, negatives - fp, ratio(
            tp, tp + fp
        ), ratio(tp, positives)


def conflicting_verdicts(w):
    labeled = (
        review
        for review in w.match_reviews
        if review.is_match is not None and key(review.customer_name)
    )
    for case, reviews in group_by(
        labeled,
        lambda r: (r.entity_id, key(r.customer_name), valid_date_or_none(r.dob)),
    ).items():
        verdicts = Counter(r.is_match for r in reviews)
        last = max(reviews, key=lambda r: (r.reviewed_at, r.review_id))
        if len(verdicts) > 1:
            yield *case, verdicts[True], verdicts[
                False
            ], last.is_match, last.reviewed_at


def tune_threshold_by_program(w):
    programs = {
        str(entity_id): record.program for entity_id, record in w.entities.items()
    }
    labeled = [
        review
        for review in w.match_reviews
        if review.is_match is not None and review.entity_id in programs
    ]
    for program, reviews in group_by(
        labeled, lambda review: programs[review.entity_id]
    ).items():
        fp_counts = {
            threshold: _count_flagged(reviews, threshold, False)
            for threshold in range(70, 101)
        }
        min_threshold = min(
            (t for t, (flagged, total) in fp_counts.items() if 5 * flagged <= total),
            default=100,
        )
        tuned = 85 if fp_counts[85][1] < 10 else min_threshold
        yield program, len(reviews), tuned, ratio(*fp_counts[tuned]), ratio(
            *_count_flagged(reviews, tuned, True)
        )
