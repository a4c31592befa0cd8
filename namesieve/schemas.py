"""Column names and declared schemas shared by the whole library."""

from __future__ import annotations

# The columns of the published list, in the publisher's order.
FEED_COLUMNS = (
    "ent_num",
    "sdn_name",
    "sdn_type",
    "program",
    "title",
    "call_sign",
    "vess_type",
    "tonnage",
    "grt",
    "vess_flag",
    "vess_owner",
    "remarks",
)
CLEANED_FEED_COLUMNS = ("ent_num", "sdn_name", "sdn_type", "program", "remarks")
LINEAGE_COLUMNS = ("source_name", "run_id", "ingested_at", "ingestion_date")
# Each table commit is stored as a Hive-style partition directory of this column.
COMMIT_COLUMN = "commit"

# Fields used for change detection. Conflicting records are compared in this field order.
RECORD_FIELDS = ("entity_name_clean", "entity_type", "program", "remarks")
ENTITY_VALUES = ("entity_name_clean", "aliases", "entity_type", "program", "remarks")

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "dob", "nationality")


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


INPUT_SCHEMAS = {
    "list_rows": _string_columns_ddl(*FEED_COLUMNS, "source_name", "run_id")
    + ", ingested_at timestamp",
    "list_files": "file_id bigint, file_name string, source_name string, landed_at timestamp, header_line string",
    "list_lines": "line_id bigint, file_id bigint, line_text string",
    "customer_book": _string_columns_ddl(*CUSTOMER_COLUMNS),
    "customer_updates": (
        "update_id bigint, customer_id string, update_kind string, customer_name string, dob string, "
        "nationality string, changed_at timestamp, received_at timestamp"
    ),
    "payments": (
        "payment_id bigint, customer_id string, counterparty_name string, counterparty_country string, "
        "amount_cents bigint, memo string, booked_at timestamp, received_at timestamp"
    ),
    "match_reviews": (
        "review_id bigint, customer_name string, dob string, nationality string, entity_id string, "
        "listed_name string, is_match boolean, reviewed_at timestamp"
    ),
    "list_lookups": "lookup_id bigint, ent_num string, search_name string, as_of timestamp",
    "romanization_rules": "rule_id bigint, scheme string, letters string, latin string",
}
# A regional list and the customers of foreign branches, mostly in Cyrillic and Greek.
INPUT_SCHEMAS |= {
    "script_list_rows": INPUT_SCHEMAS["list_rows"],
    "script_customers": INPUT_SCHEMAS["customer_book"],
}
