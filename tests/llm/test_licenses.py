"""Tests for license detection on standard and modified notices."""

import random

import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_records
from touchline.llm import licenses, queries

BSD = """/* Copyright (c) 2001 Example, Inc. and others. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice. {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE, INC. "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */"""
ENDORSEMENT_CLAUSE = "No name may be used to endorse or promote products derived from this software without permission."
ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must display our name."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all
copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by the Free Software Foundation;
# either version 2 of the License, or (at your option) any later version."""

# License texts abridged to the title, a sentence that would be misclassified in isolation, and the ending.
FULL_TEXT_CASES = {
    """Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n"Work" shall mean the work made
    available under the License.\n\nEND OF TERMS AND CONDITIONS""": (
        ["Apache-2.0"],
        "permissive",
    ),
    """GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"The Library" refers to a covered work governed by
    this License. A proxy's acceptance of any version of the License is permanent authorization for you to choose that
    version for the Library.""": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    """GNU Free Documentation License\nVersion 1.3, 3 November 2008\n\nAn MMC Site may be published under CC-BY-SA.
    We recommend releasing these examples in parallel under your choice of free software
    license.""": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    """MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nPortions are Copyright (C) ______. All Rights Reserved. A recipient may
    use your version of this file under either the MPL or the [___] License.""": (
        ["MPL-1.1"],
        "copyleft",
    ),
    'The "Artistic License"\n\nPreamble': (["Artistic-1.0"], "permissive"),
}
ONE_LINE_CASES = {
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
}
CASES = {
    **ONE_LINE_CASES,
    **FULL_TEXT_CASES,
    f"{next(iter(FULL_TEXT_CASES))}\n\n{GPL}": (
        ["Apache-2.0", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "The code was never released under the MIT License.": ([], "none"),
    "This isn't licensed or distributed under the MIT License.": ([], "none"),
    "Admission is subject to MIT approval and all rights of appeal.": ([], "none"),
    "MIT License": (["MIT"], "permissive"),
    "This project is MIT licensed.": (["MIT"], "permissive"),
    "All rights reserved. This file parses dates. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    MIT.replace(
        "copies.", "copies. The Software may not be used for commercial purposes."
    ): (
        ["LicenseRef-Unknown", "LicenseRef-Non-Commercial"],
        "restricted",
    ),
    "MIT License\n\n"
    + MIT.replace("copies.", "copies. Use it only for good."): (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
    BSD.format(""): (["BSD-2-Clause"], "permissive"),
    BSD.format(ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format(f"{ADVERTISING_CLAUSE} {ENDORSEMENT_CLAUSE}"): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    BSD.format("Redistribution for profit is forbidden."): (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    BSD.format(f"{ENDORSEMENT_CLAUSE} {ADVERTISING_CLAUSE}"): (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    f"{MIT}\n\n{GPL}\n\n{MIT}": (["MIT", "GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    f"{generate_text(1, 50_000)}\nreleased   under GPLv3": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the Example Corp Evaluation License.": (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "This is not licensed under the MIT License or the GPL.": ([], "none"),
    "Dual licensed under the MIT and GPL licenses.": (
        ["MIT", "LicenseRef-GPL"],
        "copyleft",
    ),
    "Available under the GPL or the Apache License 2.0.": (
        ["LicenseRef-GPL", "Apache-2.0"],
        "copyleft",
    ),
    "Licensed under either of Apache License, Version 2.0 or MIT license or zlib, at your option.": (
        ["Apache-2.0", "MIT", "Zlib"],
        "permissive",
    ),
    "Written at Example College and MIT and released under the ISC licence.": (
        ["ISC"],
        "permissive",
    ),
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause AND MIT */": (
        ["GPL-2.0-or-later", "BSD-3-Clause", "MIT"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: BUSL-1.1": (
        ["MIT", "BUSL-1.1"],
        "restricted",
    ),
    "# SPDX-License-Identifier: GPL-2.0\n# to be tidied up later": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: Apache 2.0": (["Apache-2.0"], "permissive"),
    "Text is available under the GNU Free Documentation License.": (
        ["LicenseRef-GFDL"],
        "copyleft",
    ),
    "A student at MIT lost a driving licence.": ([], "none"),
}


def reference_sentence_ids(text: str) -> list[str]:
    tagged_text = regex.sub(
        licenses._SPDX_TERM, r"\n\nspdx-license-identifier: \1\n\n", text.lower()
    )
    sentence_ids = []
    for sentence in regex.split(licenses._SENTENCE_END, tagged_text):
        if any(term in sentence for term in licenses._LEGAL_TERMS):
            for rule in licenses._NORMALIZATION_RULES:
                sentence = regex.sub(*rule, sentence)
            grants = regex.sub(
                licenses._ADDITIONAL_GRANT_PREFIX,
                r"\1\nlicensed under ",
                sentence.strip(),
            )
            for grant in grants.split("\n"):
                matching_ids = (
                    name
                    for name, pattern in licenses.SENTENCE_PATTERNS.items()
                    if regex.search(pattern, grant)
                )
                sentence_ids.append(next(matching_ids, "unknown"))
        elif len(regex.findall(r"\pL+", sentence)) > 2 and sentence_ids[-1:] != [
            "prose"
        ]:
            sentence_ids.append("prose")
    return sentence_ids


def plain_licenses(text: str | None) -> list[str]:
    """Detect licenses with a reference backtracking matcher.

    Each rule is tried at every sentence position, and a matched span is replaced by its rule.
    """
    tokens = reference_sentence_ids(text or "")

    def find_match_end(pattern: list[str], pos: int) -> int | None:
        if not pattern:
            return pos
        token = (
            tokens[pos]
            if pos < len(tokens) and isinstance(tokens[pos], str)
            else "title-none"
        )
        if pattern[0] == "...":
            return (
                not token.startswith("title-") and find_match_end(pattern, pos + 1)
            ) or find_match_end(pattern[1:], pos)
        is_match = token in pattern[0].rstrip("?").split("|")
        is_optional = pattern[0].endswith("?")
        return (is_match and find_match_end(pattern[1:], pos + 1)) or (
            is_optional and find_match_end(pattern[1:], pos)
        )

    for rule in licenses.RULES:
        for pos in range(len(tokens)):
            if end := find_match_end(rule.sentences.split(), pos):
                tokens[pos:end] = [rule]
    return list(
        dict.fromkeys(token.license for token in tokens if not isinstance(token, str))
    )


def test_mixed_and_repeated_notices_match_reference(spark):
    rng = random.Random(0)
    notices = [text for text in CASES if text and len(text) < 2000]
    texts = [
        rng.choice(["\n\n", " "]).join(rng.choices(notices, k=3)) for _ in range(150)
    ] + [None]
    rows = collect_sorted_by_id(
        licenses.scan_licenses(documents(spark, texts).union(documents(spark, texts)))
    )
    assert [row["licenses"] for row in rows] == [
        expected for expected in map(plain_licenses, texts) for _ in range(2)
    ]


def test_detects_licenses_by_sentence_sequence(spark):
    rows = collect_sorted_by_id(
        licenses.scan_licenses(
            add_conflicting_columns(documents(spark, CASES), "licenses")
        )
    )
    assert [(row["licenses"], row["license_category"]) for row in rows] == list(
        CASES.values()
    )
    modified_bsd_sentences = rows[
        list(CASES).index(BSD.format("Redistribution for profit is forbidden."))
    ]["license_sentences"]
    assert (
        modified_bsd_sentences
        == "copyright rights-reserved bsd-grant bsd-source bsd-binary unknown bsd-warranty".split()
    )
    assert_conflicting_columns_preserved(rows)


def test_rules_reference_only_known_sentences_and_categories():
    referenced_ids = {
        name
        for rule in licenses.RULES
        for name in regex.findall(r"[^ |?]+", rule.sentences)
    }
    assert referenced_ids <= {*licenses.SENTENCE_PATTERNS, licenses.PROSE, "..."}
    assert {rule.category for rule in licenses.RULES} <= set(licenses.CATEGORIES)


def test_handles_empty_input(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_expected_licenses_in_sample_data(spark, small):
    result_df = queries.document_licenses(spark, small).join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    for row in to_records(result_df):
        assert set(row["licenses"]) == {
            license_ids[0]
            for notice, (license_ids, _) in ONE_LINE_CASES.items()
            if notice in row["text"]
        }
