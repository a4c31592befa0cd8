"""Recognising licences by their sentences (after German, Manabe and Inoue, 2010), with built-in functions only.

The sentences that speak of rights are normalised and replaced by the identifiers of known licence sentences.
The ordered rules of ``license_rules`` are then matched against that sequence. It is one scan without a shuffle,
and a text without any cue is never split.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.documents import (
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from namesieve.llm.license_rules import (
    CATEGORIES,
    CUES,
    HEADER_SENTENCES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)

_COMMENT_PREFIX_PATTERN = r"[ \t\r#*/;%>!-]*+"
# Notices are wrapped, so a line break ends a sentence only before a blank line, a list item or a typical opening.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)[\"')]?\s"
    rf"|\n{_COMMENT_PREFIX_PATTERN}(?=\n|\d\.\s|Copyright|SPDX|Licen[sc]e(?:d|:)|Released|Permission|Redistribution|Neither|This|All r)"
)
_RESULT_COLUMNS = ["licenses", "category", "sentence_ids", "n_unknown"]


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] | None = None,
    keep: Sequence[str] = DEFAULT_KEEP_COLUMNS,
) -> DataFrame:
    """Add the distinct ``licenses`` that each whole text grants, in its order, and the strictest ``category``.

    Also adds the ``sentence_ids`` that the rules saw, and ``n_unknown``: how many sentences speak of a licence in
    unknown words, and call for a look. A text without a licence, such as a null or empty one, has an empty list and
    a null category. Each row is scanned alone, whatever its id.

    ``cues`` only save time: each of the ``sentences`` must hold one. The built-in sentences have their own, and
    without cues every sentence is read.
    """
    if cues is None:
        cues = CUES if sentences == SENTENCE_PATTERNS else ()
    cue = "|".join(cues)
    pieces = F.filter(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(f"(?i){cue}"),
    )
    named = F.transform(
        F.transform(pieces, _normalize_sentence),
        lambda sentence: _classify_sentence(sentence, sentences),
    )
    identifiers = F.when(
        F.col("text").rlike(f"(?i){cue}"), F.array_compact(named)
    ).otherwise(F.array())
    rows = docs.select(
        pack_passthrough_columns(keep), identifiers.alias("sentence_ids")
    )
    rows = rows.select(
        PASSTHROUGH_COLUMN,
        "sentence_ids",
        _apply_license_rules(F.col("sentence_ids"), rules).alias("licenses"),
    )

    strictness = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    levels = F.map_from_arrays(
        F.lit(list(strictness)), F.lit(list(strictness.values()))
    )
    found = {
        "category": F.get(
            F.lit(list(CATEGORIES)),
            F.array_max(F.transform("licenses", lambda name: levels[name])),
        ),
        "n_unknown": F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN)),
    }
    return unpack_passthrough_columns(rows.withColumns(found), _RESULT_COLUMNS)


def _normalize_sentence(sentence: Column) -> Column:
    blanked = F.regexp_replace(
        F.lower(sentence), r"[^\p{L}\p{N}.]++|(?<!\d)\.|\.(?!\d)", " "
    )
    return F.replace(
        F.trim(F.regexp_replace(blanked, "  +", " ")), F.lit("licenc"), F.lit("licens")
    )


def _classify_sentence(sentence: Column, sentences: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(sentence.rlike(pattern), name) for name, pattern in sentences.items())
    )


def _apply_license_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Write the sequence as ``<first><second>``, and let each rule in turn put ``[its licence]`` for its part."""
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    steps = [
        F.struct(
            F.lit(
                f"<{next(name for name in rule.sentences if not name.endswith('?'))}>"
            ).alias("needs"),
            F.lit(
                f"(?:{_sequence_pattern(HEADER_SENTENCES)})*+{_sequence_pattern(rule.sentences)}"
            ).alias("pattern"),
            F.lit(f"[{rule.license}]").alias("mark"),
        )
        for rule in rules
    ]

    def apply(left: Column, step: Column) -> Column:
        replaced = F.regexp_replace(left, step["pattern"], step["mark"])
        return F.when(left.contains(step["needs"]), replaced).otherwise(left)

    marks = F.regexp_extract_all(
        F.aggregate(F.array(*steps), sequence, apply), F.lit(r"\[(.*?)\]")
    )
    return F.when(F.size(identifiers) > 0, F.array_distinct(marks)).otherwise(F.array())


def _sequence_pattern(sentences: Sequence[str]) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in sentences
    )
