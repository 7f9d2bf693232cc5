import re

import pytest

from forecourt.llm import queries
from forecourt.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    make_documents,
    prose,
)

# The clauses come from public licenses. The copyright holder is fictional.
BSD_OPENING = """/* Copyright (c) 2031 Nobody Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that these conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
BSD_ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software
 * must display the following acknowledgement:
 *
 * This product includes software developed by Nobody.
"""
BSD_ENDORSEMENT = """ * Neither the name of Nobody nor those of its contributors may be used to
 * endorse or promote products derived from this software without prior written permission.
"""
BSD_2 = BSD_OPENING + BSD_SOURCE + BSD_BINARY
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies.\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU Lesser
# General Public License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""

CASES = {
    "two clauses": (BSD_2, ["BSD-2-Clause"], "permissive"),
    "three clauses": (BSD_2 + BSD_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    "four clauses": (
        BSD_2 + BSD_ADVERTISING + BSD_ENDORSEMENT,
        ["BSD-4-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_OPENING + BSD_BINARY + BSD_SOURCE,
        ["Unknown"],
        "unknown",
    ),
    "grant and notice": (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    "grant without notice": (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    "prose in between": (
        f"{MIT_GRANT}{prose(1, 30)}. {MIT_NOTICE}",
        ["Unknown"],
        "unknown",
    ),
    "wrapped header": (GNU_HEADER, ["LGPL-2.1-or-later"], "copyleft"),
    "one version": ("Distributed under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    "no version": (
        "It is under the GNU Affero General Public Licence.",
        ["AGPL"],
        "copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: GPL-3.0-or-later",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "abbreviation": (
        "Subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "spelled out": (
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "several": (
        "Released under the MIT License. Licensed under CC BY-NC-ND. ALSO UNDER THE MIT LICENSE",
        ["CC-BY-NC-ND", "MIT"],
        "restricted",
    ),
    "reserved": (
        "© 2031 Nobody. All Rights Reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "unlisted": ("Licensed under the Nobody Public License.", ["Unknown"], "unknown"),
    "denied": ("This is not licensed under the MIT License.", [], "none"),
    "mentioned": (
        "She renewed her driving licence, and read about the GPL at MIT.",
        [],
        "none",
    ),
    "far down": (
        "A long and harmless sentence of prose. " * 30_000 + BSD_2,
        ["BSD-2-Clause"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    documents = make_documents(
        spark, [(0, text, name) for name, (text, _, _) in CASES.items()]
    )
    return {row.source: row for row in scan_licenses(documents).drop("text").collect()}


@pytest.mark.parametrize("name", CASES)
def test_detects_licenses_from_sentence_sequence(scanned, name):
    assert (scanned[name].licenses, scanned[name].license_category) == CASES[name][1:]


def test_reports_matched_sentence_ids(scanned):
    expected = ["COPYRIGHT", "RIGHTS_RESERVED", "BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]
    assert scanned["two clauses"].sentence_ids == expected


def test_handles_edge_case_rows(odd_documents):
    scanned_df = scan_licenses(odd_documents)
    assert scanned_df.filter(
        "size(licenses) = 0 AND license_category = 'none'"
    ).count() == len(EDGE_CASE_ROWS)
    assert_input_columns_preserved(
        scanned_df, odd_documents, ["sentence_ids", "licenses", "license_category"]
    )


def test_handles_empty_input(no_documents):
    assert scan_licenses(no_documents).count() == 0


def test_query_detects_licenses_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_documents
):
    license_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3": "GPL-3.0-only",
        "under the MIT License": "MIT",
    }
    result_df = queries.declared_licenses(spark, sample_dir)
    texts = collect_multiset(sample_documents, "doc_id", "text")
    expected = {
        (n, name)
        for n, text in texts
        for phrase, name in license_by_phrase.items()
        if phrase in text
    }
    assert (
        set(collect_multiset(result_df.selectExpr("doc_id", "explode(licenses)"), "*"))
        == expected
        != set()
    )
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
