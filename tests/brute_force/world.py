"""In-memory input tables and cached intermediate results shared by the reference queries."""

from collections import defaultdict, namedtuple
from datetime import datetime, timezone
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import values
from tests.brute_force.values import best_score, nulls_first, score

FEED = "ent_num sdn_name sdn_type program title call_sign vess_type tonnage grt vess_flag vess_owner remarks".split()
TABLES = "list_rows list_files list_lines customer_book customer_updates payments match_reviews list_lookups".split()
TABLES += ["script_list_rows", "script_customers", "romanization_rules"]
MOMENT = datetime(2025, 2, 15, tzinfo=timezone.utc)

Change = namedtuple("Change", "version entity_id change_type changed_at run_id record")
Alert = namedtuple(
    "Alert",
    "customer_id entity_id customer_name matched_on via_alias match_score match_rank",
)


class Record(namedtuple("Record", "entity_name_clean entity_type program remarks")):
    @cached_property
    def names(self):
        return (self.entity_name_clean, *values.extract_aliases(self.remarks))

    @property
    def columns(self):
        return (self.entity_name_clean, self.names[1:], *self[1:])


def record_of(row):
    name = row.sdn_name and row.sdn_name.strip(" ").upper()
    entity_type = row.sdn_type and row.sdn_type.lower()
    return Record(name, entity_type, row.program, row.remarks)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def find_hits(names, entities, min_score=85):
    """Return the best score for each entity that matches one of the names at or above ``min_score``."""
    scores = {
        entity_key: best_score(names, record.names, min_score)
        for entity_key, record in entities.items()
    }
    return {
        entity_key: match_score
        for entity_key, match_score in scores.items()
        if match_score is not None
    }


class ReferenceModel:
    def __init__(self, **tables):
        vars(self).update(tables)

    @classmethod
    def read(cls, data_dir):
        tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in TABLES
        }
        return cls(
            **{
                name: [SimpleNamespace(**row) for row in rows]
                for name, rows in tables.items()
            }
        )

    def with_list(self, rows):
        return ReferenceModel(
            **{name: getattr(self, name) for name in TABLES} | {"list_rows": list(rows)}
        )

    @cached_property
    def before_last_load(self):
        return self.with_list(
            row for row in self.list_rows if row.ingested_at < max(self.loads)
        )

    @cached_property
    def landed(self):
        files = {file.file_id: file for file in self.list_files}
        rows = []
        for line in self.list_lines:
            if (file := files.get(line.file_id)) and line.line_text.strip(
                values.ASCII_SPACE
            ):
                pairs = zip(
                    values.split_line(file.header_line.lower())[0],
                    values.split_line(line.line_text)[0],
                )
                fields = dict(reversed(list(pairs)))
                extra = sorted(
                    (name, value)
                    for name, value in fields.items()
                    if name and value and name not in FEED
                )
                row = SimpleNamespace(
                    **{name: fields.get(name) for name in FEED}, **vars(file)
                )
                row.ingested_at, row.run_id, row.extra = (
                    file.landed_at,
                    "",
                    "|".join(map("=".join, extra)) or None,
                )
                rows.append(row)
        return rows

    @cached_property
    def loads(self):
        return dict(
            sorted(group_by(self.list_rows, lambda row: row.ingested_at).items())
        )

    @cached_property
    def valid_rows(self):
        """Raw rows with a valid entity ID, grouped by load timestamp and then entity ID."""
        grouped = {
            ts: group_by(rows, lambda row: values.entity_id(row.ent_num))
            for ts, rows in self.loads.items()
        }
        return {
            ts: {eid: rows for eid, rows in load.items() if isinstance(eid, int)}
            for ts, load in grouped.items()
        }

    @cached_property
    def records(self):
        """Deduplicated records, keyed by load timestamp and then entity ID."""
        return {
            ts: {
                entity_id: max(map(record_of, rows), key=nulls_first)
                for entity_id, rows in load.items()
            }
            for ts, load in self.valid_rows.items()
        }

    def seen(self, entity_id):
        return [ts for ts, load in self.records.items() if entity_id in load]

    @cached_property
    def log(self):
        state, log = {}, []
        for ts, load in self.records.items():
            version = log[-1].version + 1 if log else 0
            run_id = max(row.run_id for row in self.loads[ts])
            for eid, record in load.items():
                if state.get(eid) != record:
                    log.append(
                        Change(
                            version,
                            eid,
                            "update" if eid in state else "insert",
                            ts,
                            run_id,
                            record,
                        )
                    )
            state |= load
        return log

    def last_changes(self, predicate=lambda change: True):
        return {change.entity_id: change for change in self.log if predicate(change)}

    def entities_at(self, as_of):
        return {
            change.entity_id: change.record
            for change in self.log
            if change.changed_at <= as_of
        }

    @cached_property
    def entities(self):
        return {change.entity_id: change.record for change in self.log}

    @cached_property
    def customers(self):
        return group_by(
            (row for row in self.customer_book if row.customer_id is not None),
            lambda r: r.customer_id,
        )

    @cached_property
    def customer_names(self):
        return {
            customer_id: {row.customer_name for row in rows}
            for customer_id, rows in self.customers.items()
        }

    @cached_property
    def alerts(self):
        alerts = []
        for customer_id, names in self.customer_names.items():
            ranked = sorted(
                find_hits(names, self.entities).items(),
                key=lambda hit: (-hit[1], hit[0]),
            )
            for rank, (entity_id, best) in enumerate(ranked, 1):
                listed_names = self.entities[entity_id].names
                pairs = (
                    (index, name)
                    for index in range(len(listed_names))
                    for name in names
                )
                index, name = min(
                    (index, name)
                    for index, name in pairs
                    if score(name, listed_names[index], 85) == best
                )
                alerts.append(
                    Alert(
                        customer_id,
                        entity_id,
                        name,
                        listed_names[index],
                        index > 0,
                        best,
                        rank,
                    )
                )
        return alerts

    @cached_property
    def alert_scores(self):
        return {alert[:2]: alert.match_score for alert in self.alerts}

    @cached_property
    def distinct_payments(self):
        return list({payment.payment_id: payment for payment in self.payments}.values())

    @cached_property
    def payee_matches(self):
        """Scores against every matching change log entry, keyed by counterparty name."""
        records = {change: change.record for change in self.log}
        by_key = {
            key: find_hits([key], records)
            for key in {values.key(p.counterparty_name) for p in self.payments}
        }
        return {
            payment.counterparty_name: by_key[values.key(payment.counterparty_name)]
            for payment in self.payments
        }

    def payment_hits(self, payment, as_of=None):
        matches = self.payee_matches[payment.counterparty_name]
        entities = self.entities_at(as_of) if matches and as_of else self.entities
        return {
            c.entity_id: match_score
            for c, match_score in matches.items()
            if entities.get(c.entity_id) == c.record
        }
