"""Parse the publisher's entity numbers, which arrive as inconsistently formatted strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def entity_id(raw_number: Column | str) -> Column:
    """Parse the integer part of a padded, signed or decimal number as a bigint; null if invalid or out of range."""
    return F.get(
        F.regexp_extract_all(raw_number, F.lit(_NUMBER_PATTERN), 1), 0
    ).try_cast("bigint")


def rejection_reason(raw_number: Column | str) -> Column:
    """Return the rejection reason for a value that ``entity_id`` cannot parse."""
    return (
        F.when(F.regexp_like(raw_number, F.lit(_NUMBER_PATTERN)), "out_of_range")
        .when(F.regexp_like(raw_number, F.lit(r"\S")), "not_a_number")
        .otherwise("missing")
    )
