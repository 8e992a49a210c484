"""Tests that license templates match only the notices they describe. Notices and copyright holders are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from itinera.llm import queries
from itinera.llm.license_templates import Template
from itinera.llm.licenses import (
    TemplateAutomaton,
    find_line_starts,
    scan_licenses,
    split_words,
)
from tests.llm.corpora import to_multiset, corpus, edge_case_documents, write_corpus

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_ENDINGS = {
    "bsd-2-clause": 'This software is provided by {} "as is"',
    "bsd-3-clause": """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote
    products derived from this software""",
}


def matches(markup: str, text: str) -> list[tuple[int, int]]:
    return TemplateAutomaton(Template("any", markup)).matches(
        split_words(text.encode()), find_line_starts(text.encode())
    )


def test_allows_optional_and_variable_regions_but_requires_mandatory_words():
    markup = "<<beginOptional>>The <<beginOptional>>free<<endOptional>><<endOptional>> work of <<var;words=2>> is open"
    assert matches(markup, "See: THE free work of Jo Doe, is open!") == [(1, 8)]
    assert matches(markup, "free work of is open; the work of X is open") == [
        (1, 4),
        (5, 10),
    ]
    assert matches(markup, "work of one two three is open") == []
    assert matches(markup, "work of Jo is not open") == []


@pytest.mark.parametrize("label", BSD_ENDINGS)
def test_matches_notice_with_many_copyright_holders(spark, label):
    holders = ", ".join(f"Holder {number}" for number in range(2000))
    notice = f"{BSD_TERMS} {BSD_ENDINGS[label].format(holders)}"
    row = scan_licenses(corpus(spark, [(1, notice)])).first()
    assert [
        (match.first_word, match.last_word, match.label) for match in row.matches
    ] == [(0, row.n_words - 1, label)]


def test_unbounded_region_does_not_match_across_notices():
    markup = "work of <<var;name=holder>> is open"
    filler = "x " * 30
    assert matches(markup, "work of is open") == [(0, 3)]
    assert matches(markup, f"work of {filler}") == []
    assert matches(markup, f"work of {filler} is open {filler} is open") == [(0, 33)]
    assert matches(markup, f"work of {filler} is open {filler} work of Jo is open") == [
        (0, 33),
        (64, 68),
    ]
    assert matches(markup, f"work of {filler} work of Jo is open") == [(32, 36)]


def test_leading_and_trailing_regions_stop_at_line_boundary():
    markup = "<<beginOptional>>by <<var>><<endOptional>> open <<var>>"
    filler = "x " * 30
    assert matches(markup, f"by {filler}\n\nopen {filler}\n{filler}") == [(0, 61)]
    assert matches(markup, f"by {filler}\n{filler} open\n{filler}") == [(61, 61)]


def test_long_variable_text_preserves_label_and_full_match_span(spark):
    work_description = (
        "this software, its source code, data and\n" + "many further things, " * 40
    )
    holders = ", ".join(f"Holder {number}" for number in range(100))
    notices = {
        "mit": f"Copyright {holders}\n\n{MIT_GRANT.replace('this software and', work_description).replace('Software ', work_description)}",
        "unlicense": f"This is free and unencumbered {work_description} released into the public domain",
        "all-rights-reserved": f"Copyright {holders}. All rights reserved",
    }
    for row in scan_licenses(corpus(spark, enumerate(notices.values()))).collect():
        actual = [
            (match.first_word, match.last_word, match.label) for match in row.matches
        ]
        assert actual == [(0, row.n_words - 1, list(notices)[row.doc_id])]


def test_positions_and_counts_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(2)
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    parts = [
        *phrases,
        *map(str.upper, phrases),
        *" ".join(phrases).split(),
        "cc by",
        "under the",
        "É",
        "20",
    ]
    separators = [" ", " ", "\n", "-", ", ", "_", "", "\N{NO-BREAK SPACE}"]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(12))
        )
        for _ in range(800)
    ]

    def compute_expected_row(doc_id: int, text: str) -> tuple:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        phrase_matches = [
            (position, label)
            for position in range(len(words))
            for phrase, label in phrases.items()
            if words[position : position + len(phrase.split())] == phrase.split()
        ]
        positions = [position for position, _ in phrase_matches] or [None]
        labels = sorted({label for _, label in phrase_matches})
        return (
            doc_id,
            len(words),
            len(phrase_matches),
            positions[0],
            positions[-1],
            ",".join(labels),
        )

    report_df = queries.license_report(spark, write_corpus(tmp_path, enumerate(texts)))
    assert to_multiset(report_df.drop("labels", "score")) == to_multiset(
        map(compute_expected_row, range(len(texts)), texts)
    )


def test_automaton_agrees_with_equivalent_regex():
    rng = random.Random(1)
    regex_by_markup = {
        "a ": "a ",
        "b ": "b ",
        "<<var;words=2>>": r"(\w ){0,2}",
        "<<beginOptional>>b a <<endOptional>>": "(b a )?",
        "<<beginOptional>>c <<var;words=1>><<endOptional>>": r"(c (\w )?)?",
    }
    for _ in range(2000):
        markup_parts = [
            *rng.choices(list(regex_by_markup), k=2),
            "a ",
            *rng.choices(list(regex_by_markup), k=3),
        ]
        text = "".join(rng.choices(["a ", "b ", "c "], k=rng.randrange(9)))
        assert bool(matches("".join(markup_parts), text)) == bool(
            re.search("".join(map(regex_by_markup.get, markup_parts)), text)
        )


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>> b", "a <<endOptional>>", "<<var;name=all>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="optional region"):
        TemplateAutomaton(Template("any", markup))


def test_license_report_matches_hand_computed_results(spark, tmp_path):
    rows = [
        (1, "Released under the MIT License. CC BY-NC, cc_by_nc"),
        (2, f"MIT License. Copyright (c) 2031 Exämple Org\n\n{MIT_GRANT}"),
        (3, MIT_GRANT.replace("free of charge", "for a fee")),
        (
            4,
            "the GNU General Public License as published by the Free Software Foundation, either version 3",
        ),
        (5, "Apache License, Version 20; under the MİT license"),
        (6, None),
    ]
    assert to_multiset(
        queries.license_report(spark, write_corpus(tmp_path, rows))
    ) == to_multiset(
        [
            (1, 11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 10 / 11),
            (2, 36, 0, None, None, "", "mit", 1.0),
            (3, 29, 0, None, None, "", "", 0.0),
            (4, 15, 0, None, None, "", "gpl-3", 14 / 15),
            (5, 8, 0, None, None, "", "", 0.0),
            (6, 0, 0, None, None, "", "", 0.0),
        ]
    )


def test_scans_edge_case_and_long_documents_in_full(spark):
    rows = [*edge_case_documents(), (1, "word " * 300_000 + "under the MIT license")]
    scanned_df = scan_licenses(corpus(spark, rows)).select("doc_id", "matches")
    assert to_multiset(scanned_df) == to_multiset(
        [
            *((doc_id, []) for doc_id, _ in rows[:-1]),
            (1, [(300_000, 300_003, 0, "mit")]),
        ]
    )
    assert scan_licenses(corpus(spark, [])).isEmpty()
