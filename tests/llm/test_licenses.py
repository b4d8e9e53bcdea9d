"""Tests for licence scanning: template markup against regexes, and the bundled templates."""

import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm.license_templates import TEMPLATES
from barmart.llm.licenses import (
    LicenseScanner,
    TokenAutomaton,
    scan_licenses,
    tokenise_words,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, random_text, collect_records

# Markup fragments over the words a, b and c, each paired with an equivalent regex.
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from(
        [
            ("a", "a"),
            ("B,", "b"),
            ("<<var;name=x;words=0-2>>", ".{0,2}"),
            ("<<var;name=x;words=1-3>>", ".{1,3}"),
            ("<<var;name=x;match=a b|c>>", "(?:ab|c)"),
        ]
    ),
    lambda inner: st.tuples(inner, inner).map(
        lambda pair: (
            f"<<beginOptional>>{pair[0][0]} {pair[1][0]}<<endOptional>>",
            f"(?:{pair[0][1]}{pair[1][1]})?",
        )
    ),
    max_leaves=4,
)

BSD = """ * Redistribution and use in source and binary forms, with or without modification,
 * are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Ltd. nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TEMPLATE_FRAGMENTS, max_size=3),
    st.lists(TEMPLATE_FRAGMENTS, max_size=3),
    st.text("abc", max_size=14),
)
def test_automaton_finds_longest_match_at_each_position(prefix, suffix, letters):
    markup, regexes = zip(*prefix, ("c", "c"), *suffix, strict=True)
    pattern = re.compile("".join(regexes))
    spans = combinations(range(len(letters) + 1), 2)
    expected = {
        start: end for start, end in spans if pattern.fullmatch(letters, start, end)
    }
    matches = TokenAutomaton(" ".join(markup)).matches(
        tokenise_words(" ".join(letters).encode())
    )
    assert dict(matches) == expected


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("# Released under the\n# MIT licence.", ["mit"]),
        ("Not released; ask about the MIT license", []),
        ("Licensed under the terms of the Apache License v2.0", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.0", []),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0; released under MIT License",
            ["cc-by-nc-4.0", "mit"],
        ),
        ("ALL RIGHTS RESERVED", ["all-rights-reserved"]),
        (
            "available under a Creative Commons Attribution 4.0 International License",
            ["cc-by-4.0"],
        ),
        (BSD.format(""), ["bsd-2-clause"]),
        (BSD.format(NON_ENDORSEMENT_CLAUSE), ["bsd-3-clause"]),
        (
            BSD.format(NON_ENDORSEMENT_CLAUSE).replace(
                "are permitted", "are not permitted"
            ),
            [],
        ),
    ],
)
def test_required_wording_must_match_exactly(text, labels):
    matches = LicenseScanner(TEMPLATES).scan(text.encode())["licenses"]
    assert [label for label, *_ in matches] == labels


@pytest.mark.parametrize(
    "template",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<var;name=x;words=1-2>>",
        "a <<b>>",
    ],
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        TokenAutomaton(template)


def test_scan_handles_edge_case_rows(spark):
    long_text = random_text("long", 300_000) + " all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (None, "ÄLL rights_reserved"),
        (3, long_text),
        (3, long_text),
    ]
    actual = [
        (row["doc_id"], row["n_words"], row["licensed_words"], len(row["licenses"]))
        for row in collect_records(scan_licenses(make_documents_df(spark, rows)))
    ]
    assert_rows_equal(
        actual, [(1, 0, 0, 0), (2, 0, 0, 0), (None, 3, 0, 0), *[(3, 300_003, 3, 1)] * 2]
    )
