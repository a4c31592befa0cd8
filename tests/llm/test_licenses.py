import pytest

from namesieve.llm import queries
from namesieve.llm.license_rules import SENTENCE_PATTERNS, LicenseRule
from namesieve.llm.licenses import scan_licenses
from tests.helpers import records
from tests.llm.corpus import documents, generate_text

# The copyright holders in these notices are fictional.
BSD_HEADER = """/* Copyright (c) 2019 Example Holder.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in\r\nall copies. "
LGPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU
# Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the
# License, or (at your option) any later version."""
CASES = [
    (BSD_HEADER, ["BSD-2-Clause"], "permissive"),
    (BSD_HEADER + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], None),
    (LGPL_HEADER, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main() {}",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Copyright 2020 Ex. All Rights Reserved.\nLicensed under the Apache License 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "RELEASED!! UNDER THE MIT LICENCE\nLicensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0;",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("This file is in the public domain.", ["Public-Domain"], "public-domain"),
    (
        f"{generate_text(1, 100_000)} All rights reserved. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], None),
    ("The MIT License is short. She studied under MIT professors.", [], None),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("Published under BSD-3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Distributed under the terms of the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Available under EPL-2.0.", ["EPL-2.0"], "copyleft"),
    (MIT_GRANT + 'The software is provided "as is".', ["MIT-0"], "permissive"),
    ("", [], None),
    (None, [], None),
]
# Minimal matching phrases for the sentence patterns that are not plain literals.
LICENSE_PHRASES = [
    "not released under it",
    "the above copyright notice and this permission notice shall be included in all copies",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
    " provided that",
    "redistributions of source code must retain the copyright notice",
    "redistributions in binary form must reproduce the copyright notice",
    "under a bsd licence",
    "under cc0",
    "provided as is",
    "but without any warranty",
    "in no event shall we be liable",
    "a copy of the mpl",
    "is in the public domain",
    "all rights reserved",
    "copyright 2020",
    "licensing",
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, enumerate(case[0] for case in CASES))
    return {row["doc_id"]: row for row in records(scan_licenses(docs))}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_rules_match_sequences_of_sentences(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["category"]) == CASES[number][
        1:
    ]


def test_reports_sentence_ids_and_counts_unknown_sentences(scanned):
    assert scanned[0]["sentence_ids"] == [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]
    assert [
        CASES[doc_id][0][:15] for doc_id, row in scanned.items() if row["n_unknown"]
    ] == ["The MIT License"]


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    license_names = [
        name.removeprefix("Names")
        for name in SENTENCE_PATTERNS
        if name.startswith("Names")
    ]
    prefixes = (
        "under",
        "subject to",
        "governed by",
        "License:",
        "SPDX-License-Identifier:",
    )
    literal_patterns = [
        pattern
        for pattern in SENTENCE_PATTERNS.values()
        if pattern.replace(" ", "").isalpha()
    ]
    samples = [
        *literal_patterns,
        *LICENSE_PHRASES,
        *(f"{prefix} {name}" for prefix in prefixes for name in license_names),
    ]
    samples += [
        sample.upper().replace(" ", " _\u00a0_ ").replace("-", " --- ")
        for sample in samples
    ]
    docs = documents(spark, enumerate(samples))
    filtered, unfiltered = (
        records(scan_licenses(docs, **kwargs).orderBy("doc_id"))
        for kwargs in ({}, {"cues": ()})
    )
    assert {name for row in unfiltered for name in row["sentence_ids"]} == set(
        SENTENCE_PATTERNS
    )
    assert filtered == unfiltered


def test_custom_patterns_match_without_prefilter_keywords(spark):
    docs = documents(spark, [(1, "Buy me a beer.")])
    rules = [LicenseRule("Beerware", "permissive", ("Beer",))]
    assert records(scan_licenses(docs, {"Beer": "buy me a beer"}, rules))[0][
        "licenses"
    ] == ["Beerware"]


def test_license_query_on_sample_corpus(spark, sample_folder, realistic, capsys):
    notices = {
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the GNU General Public License, version 3": "GPL-3.0-only",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    result_df = queries.document_licenses(spark, sample_folder)
    actual = {row["doc_id"]: set(row["licenses"]) for row in records(result_df)}
    assert any(actual.values())
    assert actual == {
        doc["doc_id"]: {
            name for notice, name in notices.items() if notice in doc["text"]
        }
        for doc in realistic("documents")
    }
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
