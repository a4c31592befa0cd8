"""Name normalization for matching: keys, tokenization, accent folding and Soundex codes."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"(?U)\S+"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def has_tokens(name: Column | str) -> Column:
    """Check whether the name contains anything other than Unicode whitespace; null for a null name."""
    return F.regexp_like(name, F.lit(_TOKEN_PATTERN))


def name_key(name: Column | str) -> Column:
    """Build a match key of uppercased tokens, sorted by code point and joined by spaces; empty if there are none.

    The key ignores case, spacing and token order, but preserves punctuation, accents and duplicate tokens.
    """
    return F.concat_ws(
        " ", F.sort_array(F.regexp_extract_all(F.upper(name), F.lit(_TOKEN_PATTERN), 0))
    )


def tokenize_key(key: Column | str) -> Column:
    """Split a non-empty key into its distinct tokens."""
    return F.array_distinct(F.split(key, " "))


def extract_words(text: Column | str) -> Column:
    """Extract uppercased runs of Unicode letters, marks and numbers, in order of appearance."""
    return F.regexp_extract_all(F.upper(text), F.lit(_WORD_PATTERN), 0)


def split_with_separators(text: Column | str) -> Column:
    """Split the uppercased text into words (as in ``extract_words``) and the separators between them."""
    return F.regexp_extract_all(
        F.upper(text), F.lit(f"{_WORD_PATTERN}|{_SEPARATOR_PATTERN}"), 0
    )


def normalize(text: Column | str, form: str) -> Column:
    """Apply Unicode normalization (NFC, NFKD, etc.) with a UDF, since Spark SQL has no built-in for it."""

    @F.arrow_udf("string")
    def unicode_normalize(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form=form)

    return unicode_normalize(text)


def fold(name: Column | str) -> Column:
    """Strip accents, periods and apostrophes from the name, and replace other punctuation with spaces."""
    stripped = F.regexp_replace(normalize(name, "NFKD"), r"[\p{M}.']", "")
    return F.regexp_replace(stripped, r"[^\p{L}\p{N}]", " ")


def sound_codes(key: Column | str) -> Column:
    """Return the distinct Soundex codes of a key's tokens, using only the letters A-Z."""
    tokens = F.array_remove(F.split(F.regexp_replace(key, "[^A-Z ]", ""), " "), "")
    return F.array_distinct(F.transform(tokens, F.soundex))
