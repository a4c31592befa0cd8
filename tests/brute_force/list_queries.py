"""Brute-force reference implementations of the queries on the sanctions list, its source files and its history."""

import re
from collections import Counter
from itertools import pairwise

from tests.brute_force import values
from tests.brute_force.values import ASCII_SPACE, key, ratio, split_line
from tests.brute_force.world import FEED, MOMENT, Record, group_by, find_hits, record_of


def feed_values(row, columns=FEED):
    return tuple(getattr(row, column) for column in columns)


def landed_rows(w):
    return [
        (
            *feed_values(row),
            row.extra,
            row.source_name,
            row.landed_at,
            row.landed_at.date(),
        )
        for row in w.landed
    ]


stream_ingest_list_lines = landed_rows


def backlog_report(w):
    merged = w.with_list(w.landed)
    for ts in {file.landed_at for file in w.list_files}:
        rows, counts = merged.loads.get(ts, []), Counter(
            c.change_type for c in merged.log if c.changed_at == ts
        )
        invalid_count = sum(
            isinstance(values.entity_id(row.ent_num), str) for row in rows
        )
        yield ts, len(rows), invalid_count, counts["insert"], counts["update"], len(
            merged.entities_at(ts)
        )


def malformed_list_lines(w):
    headers = {file.file_id: file.header_line for file in w.list_files}
    for line in w.list_lines:
        (fields, quotes_valid), header = split_line(line.line_text), headers.get(
            line.file_id
        )
        field_count_diff = len(fields) - len(split_line(header or "")[0])
        checks = {
            "unknown_file": header is None,
            "blank": not line.line_text.strip(ASCII_SPACE),
            "repeated_header": line.line_text == header,
            "bad_quotes": not quotes_valid,
            "too_few_fields": field_count_diff < 0,
            "too_many_fields": field_count_diff > 0,
        }
        if problem := next((name for name, failed in checks.items() if failed), None):
            yield line.line_id, line.file_id, problem, (
                len(fields) if problem.startswith("too") else None
            )


def list_header_drift(w):
    for prev_file, file in pairwise(
        sorted(w.list_files, key=lambda file: (file.landed_at, file.file_id))
    ):
        headers = [split_line(f.header_line.lower())[0] for f in (prev_file, file)]
        for name in {*headers[0], *headers[1]} - {None}:
            old, new = (
                header.index(name) + 1 if name in header else None for header in headers
            )
            if old != new:
                breaking = new is None and name in (
                    "ent_num",
                    "sdn_name",
                    "sdn_type",
                    "program",
                    "remarks",
                )
                yield file.file_id, name, (
                    "moved" if old and new else "added" if new else "removed"
                ), old, new, breaking


def raw_growth_by_date(w):
    for day, rows in group_by(w.list_rows, lambda row: row.ingested_at.date()).items():
        running_total = sum(row.ingested_at.date() <= day for row in w.list_rows)
        yield day, len({row.ingested_at for row in rows}), len(rows), running_total


def raw_column_fill(w):
    for column in FEED:
        prev_count = None
        for ts, rows in w.loads.items():
            non_null = sum(getattr(row, column) is not None for row in rows)
            drift = (
                "vanished"
                if prev_count and not non_null
                else "appeared" if prev_count == 0 and non_null else None
            )
            yield ts, column, len(rows), non_null, drift
            prev_count = non_null


def repeated_loads(w):
    contents = {ts: Counter(map(feed_values, rows)) for ts, rows in w.loads.items()}
    for prev_ts, ts in pairwise([None, *contents]):
        duplicate_of = min(
            (
                other
                for other in contents
                if other < ts and contents[other] == contents[ts]
            ),
            default=None,
        )
        yield ts, len(w.loads[ts]), duplicate_of, duplicate_of is not None and contents[
            prev_ts
        ] != contents[ts]


def load_turnover(w):
    previous, seen = set(), set()
    for ts, load in w.records.items():
        current = set(load)
        counts = map(
            len,
            (
                current,
                current & previous,
                current - seen,
                (current & seen) - previous,
                previous - current,
            ),
        )
        yield ts, *counts, ratio(len(previous - current), len(previous))
        previous, seen = current, seen | current


def quarantine_list_rows(w):
    for row in w.list_rows:
        if isinstance(reason := values.entity_id(row.ent_num), str):
            yield row.ent_num, row.sdn_name, row.source_name, row.run_id, row.ingested_at, reason


def conflicting_list_keys(w):
    for ts, load in w.valid_rows.items():
        for entity_id, rows in load.items():
            if len(variants := set(map(record_of, rows))) > 1:
                conflicting_fields = [
                    name
                    for name, vals in zip(Record._fields, zip(*variants))
                    if len(set(vals)) > 1
                ]
                yield ts, entity_id, len(rows), len(variants), ",".join(
                    conflicting_fields
                )


def entity_publication_trail(w):
    last_seen = {}
    for index, (ts, load) in enumerate(w.valid_rows.items()):
        for entity_id, rows in load.items():
            content = {feed_values(row, FEED[1:]) for row in rows}
            prev_index, prev_content = last_seen.get(entity_id, (index - 1, None))
            status = (
                "first"
                if prev_content is None
                else "same" if prev_content == content else "changed"
            )
            yield entity_id, ts, max(
                row.source_name for row in rows
            ), status, index - prev_index - 1
            last_seen[entity_id] = index, content


def clean_list_rows(w):
    for ts, load in w.records.items():
        yield from (
            (ts, eid, *record.columns, len(w.valid_rows[ts][eid]))
            for eid, record in load.items()
        )


def clean_and_merge_entities(w):
    return [
        (entity_id, *change.record.columns, change.changed_at)
        for entity_id, change in w.last_changes().items()
    ]


def stream_merge_entities(w):
    return [
        (eid, *record.columns, min(w.seen(eid)), max(w.seen(eid)))
        for eid, record in w.entities.items()
    ]


def merge_latest_load(w):
    for row in clean_and_merge_entities(w):
        old = w.before_last_load.entities.get(row[0])
        new = w.records[max(w.loads)].get(row[0])
        yield *row, (
            "inserted"
            if not old
            else "retained" if not new else "unchanged" if old == new else "updated"
        )


def merge_rerun_check(w):
    table = {}
    for ts, load in w.records.items():
        for attempt in (1, 2):
            inserted = len(load.keys() - table.keys())
            unchanged = len(load.items() & table.items())
            table |= load
            yield ts, attempt, inserted, len(
                load
            ) - inserted - unchanged, unchanged, len(table)


def restore_entity_table(w):
    restored_at = MOMENT.replace(day=27)
    operations = sorted(
        [
            (restored_at, False, None),
            *((ts, True, load) for ts, load in w.records.items()),
        ]
    )
    table, version = {}, 0
    for ts, is_load, load in operations:
        new_table = table | load if is_load else w.entities_at(MOMENT)
        for entity_id in {
            entity_id for entity_id, _ in new_table.items() ^ table.items()
        }:
            change_type = (
                "delete"
                if entity_id not in new_table
                else "update" if entity_id in table else "insert"
            )
            yield version, entity_id, change_type, not is_load, ts, *(
                table | new_table
            )[entity_id]
        table, version = new_table, version + (new_table != table)


def merge_with_delisting(w):
    table, version = {}, 0
    for ts, load in w.records.items():
        for entity_id in {entity_id for entity_id, _ in load.items() ^ table.items()}:
            change_type = (
                "delete"
                if entity_id not in load
                else "update" if entity_id in table else "insert"
            )
            yield version, entity_id, change_type, ts, *(table | load)[entity_id]
        table, version = load, version + (load != table)


def delisted_entities(w):
    for entity_id, record in w.entities.items():
        if later_loads := [ts for ts in w.loads if ts > max(w.seen(entity_id))]:
            yield entity_id, record.entity_name_clean, record.program, max(
                w.seen(entity_id)
            ), min(later_loads)


def entity_listing_spells(w):
    for entity_id in w.entities:
        consecutive_loads = []
        for ts in [*w.loads, None]:
            if entity_id in w.records.get(ts, ()):
                consecutive_loads.append(ts)
            elif consecutive_loads:
                yield entity_id, consecutive_loads[0], ts, len(consecutive_loads)
                consecutive_loads = []


def entity_names(w):
    entities_per_key = Counter(
        k for record in w.entities.values() for k in set(map(key, record.names))
    )
    for entity_id, record in w.entities.items():
        for index, name in enumerate(record.names):
            if key(name):
                yield entity_id, index, name, key(name), entities_per_key[key(name)]


def entity_aliases_extended(w):
    aliases = set()
    for entity_id, record in w.entities.items():
        for segment in values.pieces(record.remarks):
            parts = re.split(r"(?ai)([af])\.k\.a\.", segment)
            for letter, text in zip(parts[1::2], parts[2::2]):
                if name := text.strip(ASCII_SPACE + "'\"").upper():
                    known_keys = {
                        key(listed_name)
                        for listed_name in record.names
                        if listed_name is not None
                    }
                    aliases.add(
                        (
                            entity_id,
                            f"{letter.lower()}ka",
                            name,
                            key(name) not in known_keys,
                        )
                    )
    return aliases


def entity_remark_facts(w):
    return [
        (eid, *fact)
        for eid, record in w.entities.items()
        for fact in values.extract_facts(record.remarks)
    ]


def entity_change_log(w):
    return [(*change[:5], *change.record.columns) for change in w.log]


def entity_table_history(w):
    for version, changes in list(
        group_by(w.log, lambda change: change.version).items()
    )[-10:]:
        counts, (ts, run_id) = (
            Counter(change.change_type for change in changes),
            changes[0][3:5],
        )
        operation = "MERGE" if version else "WRITE"
        yield version, ts, run_id, operation, counts["insert"], counts["update"], len(
            w.entities_at(ts)
        )


def _to_entity_rows(changes):
    return [
        (eid, *change.record.columns, change.version, change.changed_at)
        for eid, change in changes.items()
    ]


def entities_at_previous_version(w):
    return _to_entity_rows(
        w.last_changes(lambda change: change.version < w.log[-1].version)
    )


def entities_as_of_time(w):
    return _to_entity_rows(w.last_changes(lambda change: change.changed_at <= MOMENT))


def entity_version_diff(w):
    initial = w.last_changes(lambda change: change.version == 0)
    for entity_id, record in w.entities.items():
        for index, field in enumerate(Record._fields):
            if entity_id not in initial:
                yield entity_id, field, "added", None, record[index]
            elif initial[entity_id].record[index] != record[index]:
                yield entity_id, field, "changed", initial[entity_id].record[
                    index
                ], record[index]


def entity_validity_intervals(w):
    for entity_id, changes in group_by(w.log, lambda change: change.entity_id).items():
        for change, next_change in pairwise([*changes, None]):
            start, end = change.changed_at, next_change and next_change.changed_at
            load_count = sum(
                start <= ts and (end is None or ts < end) for ts in w.seen(entity_id)
            )
            yield entity_id, start, end, end is None, *change.record.columns, load_count


def lookup_entities_as_of(w):
    for lookup in w.list_lookups:
        entity_id, as_of = values.entity_id(lookup.ent_num), lookup.as_of
        if isinstance(entity_id, str) or as_of is None:
            yield lookup.lookup_id, (
                None if isinstance(entity_id, str) else entity_id
            ), "invalid", None, None, None
        elif changes := [
            change
            for change in w.log
            if change.entity_id == entity_id and change.changed_at <= as_of
        ]:
            is_listed = entity_id in w.records[max(ts for ts in w.loads if ts <= as_of)]
            record = changes[-1].record
            status = "listed" if is_listed else "delisted"
            yield lookup.lookup_id, entity_id, status, changes[
                -1
            ].version, record.entity_name_clean, record.program
        else:
            yield lookup.lookup_id, entity_id, "unknown", None, None, None


def lookup_entities_by_name(w):
    names = sorted(
        (record.entity_name_clean or "", entity_id)
        for entity_id, record in w.entities.items()
    )
    for lookup in w.list_lookups:
        term = (lookup.search_name or "").strip(" ").upper()
        hits = [
            (name, entity_id)
            for name, entity_id in names
            if term and name.startswith(term)
        ]
        yield lookup.lookup_id, sum(name == term for name, _ in hits), len(hits), (
            hits[0][1] if hits else None
        )


def search_entities_top_k(w):
    for lookup in w.list_lookups:
        ranked = sorted(
            find_hits([lookup.search_name], w.entities, 70).items(),
            key=lambda hit: (-hit[1], hit[0]),
        )
        for rank, (entity_id, match_score) in enumerate(ranked[:5], 1):
            yield lookup.lookup_id, rank, entity_id, w.entities[
                entity_id
            ].entity_name_clean, match_score


def similar_entity_pairs(w):
    for id_a, record in w.entities.items():
        for id_b, match_score in find_hits(record.names, w.entities).items():
            if id_a < id_b:
                yield id_a, id_b, match_score, record.program is not None and record.program == w.entities[
                    id_b
                ].program


def find_clusters(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def entity_name_clusters(w):
    clusters = find_clusters(w.entities, (pair[:2] for pair in similar_entity_pairs(w)))
    return [
        (entity_id, min(members), len(members))
        for entity_id, members in clusters.items()
    ]


def find_reachable(adjacency):
    """Yield (start, reachable node, hops) by breadth-first search from every node in the adjacency map."""
    for start in adjacency:
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {
                neighbor for node in frontier for neighbor in adjacency.get(node, ())
            }
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((start, node, hops) for node in frontier)


def linked_entity_reach(w):
    ids_by_key = group_by(
        w.entities, lambda entity_id: key(w.entities[entity_id].entity_name_clean)
    )
    adjacency = {}
    for entity_id, record in w.entities.items():
        mentions = [
            segment[10:]
            for segment in values.pieces(record.remarks)
            if segment.startswith("linked to ")
        ]
        mentions += [
            row.vess_owner for row in w.valid_rows[max(w.seen(entity_id))][entity_id]
        ]
        adjacency[entity_id] = {
            dst
            for name in mentions
            if key(name)
            for dst in ids_by_key.get(key(name), ())
        }
    return find_reachable(adjacency)
