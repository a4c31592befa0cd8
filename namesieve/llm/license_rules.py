"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lowercased, with the American spelling of "license", and with
all punctuation except dots in version numbers collapsed to single spaces. The wording comes from the official
licence texts and standard headers, and licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
# Phrases that precede a licence name. Including them in CUES avoids having to list every name there.
_GRANT_PHRASES = ("under", "subject to", "governed by")
# Case-insensitive prefilter. Every sentence below contains a cue before normalisation, so others are safe to skip.
CUES = (
    "licen[sc]",
    "copyright",
    "permission",
    "redistribut",
    "warrant",
    "liab(?:le|ility)",
    "reserved",
    "domain",
    "endorse",
    "advertising",
    "misrepresented",
    "altered",
    *(
        phrase.replace(" ", "[^a-z]++") + "(?![a-z])"
        for phrase in (*_GRANT_PHRASES, "as is", "mpl")
    ),
)
# ID for a sentence that mentions a licence but matches no known pattern.
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class LicenseRule:
    """Maps the consecutive sentence IDs in ``sentences`` to a ``license``. IDs ending in ``?`` are optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


_GRANT_PREFIX_PATTERN = (
    rf"\b(?:(?:{'|'.join(_GRANT_PHRASES)})(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    r"|spdx license identifier|^license) "
)
_VERSION_PREFIX_PATTERN = r"(?: version| v)? ?"
_GNU_LICENSES = {
    "AGPL": ("affero general public license", ("3",)),
    "LGPL": ("(?:lesser|library) general public license", ("3", "2.1", "2")),
    "GPL": ("general public license", ("3", "2")),
    "GFDL": ("free documentation license", ("1.3", "1.2")),
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_TERM_PATTERNS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w*",
    "SA": "share ?alike",
}
_CC_VERSIONS = ("4", "3", "2.5", "2")


def _version_pattern(version: str) -> str:
    return version.replace(".", r"\.") + r"(?:\.0)?(?![.\d])"


def _format_spdx_id(name: str, version: str) -> str:
    return f"{name}-{float(version)}"


def _build_gnu_grants() -> dict[str, tuple[str, str]]:
    grants = {}
    for name, (title, versions) in _GNU_LICENSES.items():
        name_pattern = rf"{_GRANT_PREFIX_PATTERN}(?:gnu )?(?:{title}|{name.lower()})(?: {name.lower()})?"
        for version in versions:
            publisher_pattern = (
                "(?: as published by the free software foundation)?(?: either)?"
            )
            versioned_pattern = f"{name_pattern}{publisher_pattern}{_VERSION_PREFIX_PATTERN}{_version_pattern(version)}"
            grants[f"{_format_spdx_id(name, version)}-or-later"] = (
                "copyleft",
                rf"{versioned_pattern}.{{0,40}}? or .{{0,20}}?later\b",
            )
            grants[f"{_format_spdx_id(name, version)}-only"] = (
                "copyleft",
                versioned_pattern,
            )
        grants[name] = "copyleft", rf"{name_pattern}\b"
    return grants


def _build_cc_grants() -> dict[str, tuple[str, str]]:
    grants = {}
    for name, category in _CC_CATEGORIES.items():
        terms_pattern = " ".join(
            f"(?:{term.lower()}|{_CC_TERM_PATTERNS[term]})" for term in name.split("-")
        )
        name_pattern = (
            rf"{_GRANT_PREFIX_PATTERN}(?:cc|creative commons) {terms_pattern}"
        )
        for version in _CC_VERSIONS:
            grants[_format_spdx_id(f"CC-{name}", version)] = (
                category,
                rf"{name_pattern}(?: license)?{_VERSION_PREFIX_PATTERN}{_version_pattern(version)}",
            )
        grants[f"CC-{name}"] = category, rf"{name_pattern}\b"
    return grants


# Licences granted by name in a single sentence, mapped to (category, sentence pattern).
_GRANTS = {
    "Apache-2.0": (
        "permissive",
        rf"{_GRANT_PREFIX_PATTERN}apache(?: software)?(?: license)?{_VERSION_PREFIX_PATTERN}{_version_pattern('2')}",
    ),
    "MIT": (
        "permissive",
        rf"{_GRANT_PREFIX_PATTERN}(?:mit|expat)(?: style)?(?: license|$| or )|spdx license identifier mit\b",
    ),
    "BSD-3-Clause": (
        "permissive",
        rf"{_GRANT_PREFIX_PATTERN}(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": (
        "permissive",
        rf"{_GRANT_PREFIX_PATTERN}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    "BSD": ("permissive", rf"{_GRANT_PREFIX_PATTERN}bsd(?: style)? license"),
    "ISC": ("permissive", rf"{_GRANT_PREFIX_PATTERN}isc\b"),
    "Zlib": ("permissive", rf"{_GRANT_PREFIX_PATTERN}zlib\b"),
    "BSL-1.0": (
        "permissive",
        rf"{_GRANT_PREFIX_PATTERN}(?:boost software license|bsl 1\.0)",
    ),
    "MPL-2.0": (
        "copyleft",
        rf"{_GRANT_PREFIX_PATTERN}(?:mozilla public license|mpl){_VERSION_PREFIX_PATTERN}{_version_pattern('2')}",
    ),
    "EPL-2.0": (
        "copyleft",
        rf"{_GRANT_PREFIX_PATTERN}(?:eclipse public license|epl){_VERSION_PREFIX_PATTERN}{_version_pattern('2')}",
    ),
    "EPL-1.0": (
        "copyleft",
        rf"{_GRANT_PREFIX_PATTERN}(?:eclipse public license|epl){_VERSION_PREFIX_PATTERN}{_version_pattern('1')}",
    ),
    "CC0-1.0": (
        "public-domain",
        rf"{_GRANT_PREFIX_PATTERN}(?:cc ?0|creative commons (?:cc0|zero))\b",
    ),
    "Unlicense": (
        "public-domain",
        rf"{_GRANT_PREFIX_PATTERN}unlicense\b|unencumbered software released into the public domain",
    ),
    **_build_gnu_grants(),
    **_build_cc_grants(),
}

# Order matters: a sentence is assigned the ID of the first matching pattern.
SENTENCE_PATTERNS = {
    "Denial": r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|available) under\b",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}?shall be included in all copies",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    " is hereby granted provided that",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions? of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions? in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "ZlibNotice": "this notice may not be removed or altered from any source distribution",
    **{f"Names{name}": pattern for name, (_, pattern) in _GRANTS.items()},
    "AsIs": r"\b(?:provided|distributed) .{0,80}?\bas is\b|but without any warranty",
    "NoLiability": r"\bin no event (?:shall|will) .{0,100}?\bliable\b",
    "Compliance": "you may not use this file except in compliance with the license",
    "WhereToRead": r"a copy of the .{0,40}?(?:license|mpl)\b|\bsee the .{0,40}?license for ",
    "PublicDomain": r"\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain\b",
    "AllRightsReserved": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c )?\d{4}\b",
    UNKNOWN: r"\blicens(?:e|ed|es|ing)\b",
}

_BSD_BASE_CLAUSES = ("BsdGrant", "BsdSource", "BsdBinary")
# Applied in order. Each rule consumes the sentences it matches, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE_CLAUSES, "BsdAdvertising", "BsdEndorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "BsdEndorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule("MIT", "permissive", ("MitGrant", "MitNotice")),
    LicenseRule("MIT-0", "permissive", ("MitGrant", "AsIs")),
    LicenseRule("ISC", "permissive", ("IscGrant", "AsIs?")),
    LicenseRule(
        "Zlib", "permissive", ("ZlibGrant", "ZlibOrigin", "ZlibAltered", "ZlibNotice")
    ),
    *(
        LicenseRule(name, category, (f"Names{name}",))
        for name, (category, _) in _GRANTS.items()
    ),
    LicenseRule("Public-Domain", "public-domain", ("PublicDomain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("AllRightsReserved",)),
)
# Standard notice header. A rule that matches directly after it consumes it too, so it does not count as proprietary.
HEADER_SENTENCES = ("Copyright", "AllRightsReserved?")
