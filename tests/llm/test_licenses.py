"""Tests for license detection, using abridged public license texts with fictional holders."""

from __future__ import annotations

from tests.llm.support import collect_sorted_by_id, create_corpus_df
from tundish.llm.license_rules import RULES, SENTENCE_PATTERNS
from tundish.llm.licenses import scan_licenses

BSD_HEADER = """ * Copyright (c) 2019 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name may not be used to endorse or promote products derived from this
 *    software without specific prior written permission."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GNU_HEADER_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of
# the License{}."""

EXPECTED_LICENSES = {
    "Some prose\nReleased under the MIT Licence": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
    GNU_HEADER_TEMPLATE.format("", "2", ", or (at your option) any later version"): [
        "GPL-2.0-or-later"
    ],
    GNU_HEADER_TEMPLATE.format("Lesser ", "2.1", ""): ["LGPL-2.1-only"],
    GNU_HEADER_TEMPLATE.format("Affero ", "3", ""): ["AGPL-3.0-only"],
    BSD_HEADER: ["BSD-2-Clause"],
    BSD_HEADER + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_NOTICE + MIT_GRANT: [],
    "ALL RIGHTS RESERVED": ["LicenseRef-All-Rights-Reserved"],
    "This file is not licensed under the MIT License.": [],
    "We compared the Apache License 2.0 with others. Kaffee mit Milch. A driving license.": [],
    "filler words. " * 30_000 + "Released under the MIT License.": ["MIT"],
}


def test_detects_license_notices_and_ignores_mentions(spark):
    rows = collect_sorted_by_id(
        scan_licenses(create_corpus_df(spark, EXPECTED_LICENSES))
    )
    assert [row["licenses"] for row in rows] == list(EXPECTED_LICENSES.values())


def test_reports_most_restrictive_category_and_counts_unknown_sentences(spark):
    text = "Released under the MIT License. Ask us for a license. "
    text += "Pictures: licensed under CC BY-ND 4.0."
    multi_license, no_license = collect_sorted_by_id(
        scan_licenses(create_corpus_df(spark, [text, "Nothing legal."]))
    )
    assert (multi_license["category"], multi_license["n_unknown"]) == ("restricted", 1)
    assert multi_license["sentence_ids"] == ["mit", "cc-by-nd-4.0"]
    assert (
        no_license["category"],
        no_license["sentence_ids"],
        no_license["n_unknown"],
    ) == ("none", [], 0)


def test_rules_reference_only_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} <= set(SENTENCE_PATTERNS)
