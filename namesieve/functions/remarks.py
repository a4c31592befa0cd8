"""Extract aliases, links and personal facts from an entity's semicolon-delimited remarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesieve.functions.dates import validate_iso_date

# The publisher's field markers (alias, link, birth date, nationality, place) and month abbreviations.
_ALIAS_MARKER = r"a\.k\.a\."
_LINK_MARKER = "linked to "
_DOB_MARKER = "DOB "
_NATIONALITY_MARKER = "nationality "
_PLACE_MARKER = "(?:POB|Seat) "
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_ANY_NAME_MARKER = r"[af]\.k\.a\."
_LINE_BREAKS = r"\n\r\u0085\u2028\u2029"


def _matches(remarks: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(remarks, F.lit("")), F.lit(pattern), 1)


def _extract_matching_segments(remarks: Column | str, pattern: str) -> Column:
    """Extract the capture group from each segment that fully matches the pattern, ignoring surrounding spaces."""
    return _matches(remarks, rf"(?:\A|;) *+{pattern} *+(?=;|\z)")


def extract_aliases(remarks: Column | str) -> Column:
    """Extract standard aliases in order, taking the rest of the line after each segment's first alias marker."""
    alias_pattern = rf"((?:[^;{_LINE_BREAKS}]*[^; {_LINE_BREAKS}])?)"
    return F.array_remove(
        _matches(remarks, rf"{_ALIAS_MARKER}\s*+{alias_pattern}[^;]*"), ""
    )


def extract_alternate_names(remarks: Column | str) -> Column:
    """Extract all aliases and former names as (alias_kind, alias_name) structs, regardless of case or quoting."""
    raw_aliases = _matches(
        remarks, rf"(?is)({_ANY_NAME_MARKER}.*?)(?={_ANY_NAME_MARKER}|;|\z)"
    )

    def parse_alias(text: Column) -> Column:
        kind = F.concat(F.lower(F.left(text, F.lit(1))), F.lit("ka"))
        name = F.btrim(
            F.substr(text, F.lit(len("a.k.a.") + 1)), F.lit(" \t\n\v\f\r'\"")
        )
        return F.struct(kind.alias("alias_kind"), F.upper(name).alias("alias_name"))

    return F.transform(raw_aliases, parse_alias)


def extract_linked_names(remarks: Column | str) -> Column:
    """Extract the names of the parties listed as linked to the entity."""
    return _extract_matching_segments(remarks, f"{_LINK_MARKER}([^;]*)")


def extract_place_countries(remarks: Column | str) -> Column:
    """Extract the uppercased country from each place of birth or seat, formatted as "town, country"."""
    return F.transform(
        _extract_matching_segments(remarks, _PLACE_MARKER + "[^;]*, *+([^;,]*[^;, ])"),
        F.upper,
    )


def extract_personal_facts(remarks: Column | str) -> Column:
    """Extract distinct (fact, fact_value) structs for birth_date, birth_year and nationality."""

    def to_iso_date(text: Column) -> Column:
        month = F.lpad(
            F.array_position(F.lit(_MONTHS), text.substr(4, 3)).cast("string"), 2, "0"
        )
        return validate_iso_date(
            F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
        )

    raw_dates = _extract_matching_segments(
        remarks, _DOB_MARKER + "([0-9]{2} [A-Z][a-z]{2} [0-9]{4})"
    )
    dates = F.array_compact(F.transform(raw_dates, to_iso_date))
    year_only_dates = _extract_matching_segments(
        remarks, _DOB_MARKER + "(?!0000)([0-9]{4})"
    )
    years = F.concat(
        F.transform(dates, lambda date: date.substr(1, 4)), year_only_dates
    )
    nationalities = F.transform(
        _extract_matching_segments(remarks, _NATIONALITY_MARKER + " *+([^;]*[^; ])"),
        F.upper,
    )
    values_by_fact = {
        "birth_date": dates,
        "birth_year": years,
        "nationality": nationalities,
    }
    return F.array_distinct(
        F.concat(
            *(to_fact_structs(fact, values) for fact, values in values_by_fact.items())
        )
    )


def to_fact_structs(fact: str, values: Column) -> Column:
    """Convert an array of values to an array of (fact, fact_value) structs."""
    return F.transform(
        values,
        lambda value: F.struct(F.lit(fact).alias("fact"), value.alias("fact_value")),
    )
