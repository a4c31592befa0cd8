"""Reference implementations of scalar normalization, parsing and scoring functions."""

import re
import unicodedata
from datetime import date
from functools import cache

import regex

ASCII_SPACE = " \t\n\v\f\r"


@cache
def key(name):
    return " ".join(sorted(regex.findall(r"\P{White_Space}+", (name or "").upper())))


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for column, right_char in enumerate(right):
            row.append(
                prev_row[column] + 1
                if left_char == right_char
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


@cache
def _character_occurrences(text):
    return frozenset(
        (char, text.count(char, 0, index)) for index, char in enumerate(text)
    )


@cache
def _key_score(left, right):
    return 200 * lcs_length(left, right) / (len(left) + len(right))


@cache
def score(name, other, floor=0):
    """Return the similarity, or None for blank names or below ``floor``. Skip LCS if character overlap is too low."""
    left, right = key(name), key(other)
    if not left or not right:
        return None
    if 200 * len(
        _character_occurrences(left) & _character_occurrences(right)
    ) < floor * (len(left) + len(right)):
        return None
    match_score = _key_score(left, right)
    return match_score if match_score >= floor else None


def best_score(names, other_names, floor=85):
    scores = (score(name, other, floor) for name in names for other in other_names)
    return max(
        (match_score for match_score in scores if match_score is not None), default=None
    )


def band(found):
    return max(lower_bound for lower_bound in (85, 90, 95, 100) if lower_bound <= found)


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())


def fold(name):
    chars = [
        c
        for c in unicodedata.normalize("NFKD", name or "")
        if unicodedata.category(c)[0] != "M" and c not in ".'"
    ]
    return "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in chars)


def sound_codes(name):
    digits = {
        letter: str(n)
        for n, group in enumerate("BFPV CGJKQSXZ DT L MN R".split(), 1)
        for letter in group
    }
    codes = set()
    for token in re.sub("[^A-Z ]", "", key(name)).split():
        code = token[0]
        prev_digit = digits.get(token[0], "")
        for letter in re.sub("[HW]", "", token[1:]):
            digit = digits.get(letter, "")
            code = code + digit * (digit != prev_digit)
            prev_digit = digit
        codes.add((code + "000")[:4])
    return codes


def entity_id(text):
    """Parse an entity ID, returning the integer or a rejection reason string."""
    text = (text or "").strip(ASCII_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        return "not_a_number" if text else "missing"
    parsed_id = int(text.partition(".")[0])
    return parsed_id if -(2**63) <= parsed_id < 2**63 else "out_of_range"


def extract_aliases(remarks):
    alias_pattern = (
        r"(?a)a\.k\.a\.\s*([^\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]*)"
    )
    matches = (re.search(alias_pattern, segment) for segment in pieces(remarks))
    return tuple(filter(None, (match[1].strip(" ") for match in matches if match)))


def pieces(remarks):
    return [segment.strip(" ") for segment in (remarks or "").split(";")]


def valid_date_or_none(text):
    text = (text or "").strip(" ")
    try:
        return text if date.fromisoformat(text).isoformat() == text else None
    except ValueError:
        return None


def extract_facts(remarks):
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    facts = set()
    for segment in pieces(remarks):
        if match := re.fullmatch(
            rf"DOB ([0-9]{{2}}) ({'|'.join(months)}) ([0-9]{{4}})", segment
        ):
            if dob := valid_date_or_none(
                f"{match[3]}-{months.index(match[2]) + 1:02}-{match[1]}"
            ):
                facts |= {("birth_date", dob), ("birth_year", match[3])}
        elif re.fullmatch("DOB [0-9]{4}", segment) and segment != "DOB 0000":
            facts.add(("birth_year", segment[4:]))
        elif segment.startswith("nationality "):
            facts.add(
                ("nationality", segment.removeprefix("nationality ").strip(" ").upper())
            )
    return facts


def split_line(line):
    """Parse a CSV line and return its fields and whether its quoting is valid."""
    fields, quotes_valid, pos = [], True, 0
    while pos <= len(line):
        start = pos
        value = ""
        quoted = line[pos : pos + 1] == '"'
        if quoted:
            pos += 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                value, pos = value + line[pos], pos + 1
            quotes_valid = quotes_valid and pos < len(line)
            pos = pos + 1
        rest = line[pos:].partition(",")[0]
        pos += len(rest)
        if rest:
            value = line[start:pos]
            quotes_valid = quotes_valid and '"' not in value
        fields.append(value or None)
        pos += 1
    return fields, quotes_valid


def nulls_first(values):
    return [(value is not None, value) for value in values]


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None
