"""Tests for license detection on realistic notices and similar text that declares no license. Copyright holders are fictional."""

import pytest

from termloom.llm.license_rules import RULES, SENTENCE_PATTERNS
from termloom.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import to_multiset

BSD_GRANT = """ * Copyright (c) 2020 Example Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAMES = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n"
GNU_NOTICE_TEMPLATE = (
    "You can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\n"
    "// the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)

CASES = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAMES + BSD_DISCLAIMER: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE + BSD_DISCLAIMER: ["All-Rights-Reserved"],
    BSD_GRANT
    + BSD_SOURCE
    + "One remark. And another. "
    + BSD_BINARY: ["All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + BSD_DISCLAIMER: ["MIT"],
    MIT_GRANT + BSD_DISCLAIMER: ["MIT-0"],
    GNU_NOTICE_TEMPLATE.format("General", "2"): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"): ["LGPL-2.1-or-later"],
    GNU_NOTICE_TEMPLATE.format("Affero General", "3"): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "junk | without | end\nLicensed under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "RELEASED UNDER THE MIT LICENCE": ["MIT"],
    "Dual licensed under MIT or Apache-2.0.": ["MIT", "Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Published under CC BY-NC-ND.": ["CC-BY-NC-ND"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Intro. Released under the MIT License. Photos follow. Licensed under CC BY-NC 4.0.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "This code is not licensed under the MIT License.": [],
    "She compared the MIT License with the GPL, version 3.": [],
    "Released under mitigating circumstances.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    results = scan_licenses(
        make_documents_df(
            spark, [(doc_id, text, "s") for doc_id, text in enumerate(CASES)]
        )
    ).collect()
    return {list(CASES)[row.doc_id]: row for row in results}


def test_identifies_licenses_by_sentence_content_and_order(scanned):
    assert {text: row.licenses for text, row in scanned.items()} == CASES


def test_reports_sentence_ranges_and_most_restrictive_category(scanned):
    (multi_license_row,) = (
        row for text, row in scanned.items() if text.startswith("Intro")
    )
    assert list(map(tuple, multi_license_row.matches)) == [
        ("MIT", "permissive", 1, 1),
        ("CC-BY-NC-4.0", "non-commercial", 3, 3),
    ]
    assert multi_license_row.category == "non-commercial"
    negated_row = scanned["This code is not licensed under the MIT License."]
    assert (negated_row.category, negated_row.n_unknown_sentences) == (None, 1)


def test_returns_one_result_per_edge_case_row(spark):
    base_rows = make_edge_case_rows()
    notice = "\nAll rights reserved."
    proprietary_rows = [
        (doc_id, (text or "") + notice, source) for doc_id, text, source in base_rows
    ] + [(1, notice * 3000, "s")]
    actual_df = scan_licenses(
        make_documents_df(spark, base_rows + proprietary_rows)
    ).select("doc_id", "category")
    assert to_multiset(actual_df) == to_multiset(
        [(row[0], None) for row in base_rows]
        + [(row[0], "proprietary") for row in proprietary_rows]
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)
