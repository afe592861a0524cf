"""Tests for license detection. All copyright holder names are fictitious."""

from __future__ import annotations

import textwrap
from itertools import combinations
from pathlib import Path

import pytest
import regex

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
)
from tillhouse.llm import license_texts, licenses
from tillhouse.llm.licenses import scan_licenses
from tillhouse.sources.scratch import create_small_dataframe

BSD = "\n".join(
    [
        license_texts.BSD_CONDITIONS,
        license_texts.BSD_NO_ENDORSEMENT,
        license_texts.BSD_DISCLAIMER,
    ]
)
MIT = license_texts.MIT.replace("\nThe above", "\n\nThe above").replace(
    "\nTHE SOFTWARE IS", "\n\nTHE SOFTWARE IS"
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def format_as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 60), " * ")


CASES = [
    (
        f"MIT Licence\n\nCopyright (c) 2021 Ada Example\n\n{license_texts.MIT.upper()}",
        ["MIT"],
        True,
    ),
    (
        f"© 1999 Example Ltd\n{format_as_comment(license_texts.MIT.replace('sublicense', 'sub-licence'))}",
        ["MIT"],
        True,
    ),
    (license_texts.MIT.replace("free of charge", "for a fee"), [], False),
    (
        f"Copyright 2001 A.\nAll rights reserved.\n{BSD.replace('1. ', 'a) ').replace(' and ', ' & ')}",
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        True,
    ),
    (
        f"{generate_text(1, 50)}\n\n{format_as_comment(license_texts.APACHE_HEADER.replace('http:', 'https:'))}\n\ncode",
        ["Apache-2.0"],
        False,
    ),
    (
        f"{generate_text(2, 50)}\nThis file is distributed under the terms of the GNU GPLv3.\nReleased under an MIT licence",
        ["GPL-3.0", "MIT"],
        False,
    ),
    (
        "Available under Creative Commons Attribution-Non-Commercial 4.0",
        ["CC-BY-NC-4.0"],
        True,
    ),
    (
        "Licensed under CC BY 4.0\n// SPDX-License-Identifier: LGPL-2.1",
        ["CC-BY-4.0", "LGPL-2.1"],
        False,
    ),
    ("Copyright 2020 Example. All rights reserved.", [ALL_RIGHTS_RESERVED], True),
    (
        "This work is not licensed under the MIT License.\nWe discuss the Apache License, Version 2.0.",
        [],
        False,
    ),
    ("Copyright 2020 Example", [], False),
    (f"{generate_text(3, 50)}\n\n{MIT}\n\n{generate_text(4, 50)}", ["MIT"], False),
    (
        f"Code\n\nMIT License\n\n(c) 2020 Ada Example\n\n{textwrap.indent(MIT, '# ', bool)}",
        ["MIT"],
        False,
    ),
    (f"{generate_text(3, 50)}\n\n{MIT} But never on a Sunday.\n\nCode", [], False),
]
# Location and file names of the common licenses on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Apache-2.0": "Apache-2.0",
    "BSD-3-Clause": "BSD",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3.0": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def plain_canonical(text: str) -> str:
    text = text.lower()
    for pattern, replacement in licenses.NORMALIZATION_RULES:
        text = regex.sub(
            pattern.replace(r"\h", r"[ \t]"), replacement.replace("$", "\\"), text
        )
    return text.strip()


def test_cases_match_brute_force_search_over_lines_and_paragraph_spans():
    known_licenses = [
        (plain_canonical(text), name)
        for name, text in license_texts.get_license_texts()
    ]
    for text, expected_names, is_license_text in CASES:
        paragraphs = regex.split(licenses.PARAGRAPH_BREAK, text)
        spans = (
            "\n\n".join(paragraphs[start:end])
            for start, end in combinations(range(len(paragraphs) + 1), 2)
        )
        candidates = set(map(plain_canonical, [*spans, *text.split("\n")]))
        assert (
            sorted(
                {
                    name
                    for normalized, name in known_licenses
                    if normalized in candidates
                }
            )
            == expected_names
        )
        assert (plain_canonical(text) in dict(known_licenses)) == is_license_text


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_standalone_and_embedded_long_licenses(spark):
    texts = [(SYSTEM_LICENSES / file).read_text() for file in FILE_NAMES.values()]
    rows = enumerate(
        texts
        + [
            f"{generate_text(1, 30)}\n\n{text}\n\n{generate_text(2, 30)}"
            for text in texts
        ]
    )
    actual = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [
        name for name, row in zip([*FILE_NAMES] * 2, actual) if name not in row.licenses
    ] == []
    assert [row.is_license_text for row in actual] == [True] * len(texts) + [
        False
    ] * len(texts)


def test_matches_only_complete_license_texts_after_normalization(spark):
    actual = scan_licenses(
        documents(
            spark, [*enumerate(text for text, *_ in CASES), *make_edge_case_rows()]
        )
    )
    expected = [(doc_id, *result) for doc_id, (_, *result) in enumerate(CASES)]
    assert_rows_equal(
        actual,
        [*expected, *((doc_id, [], False) for doc_id, _ in set(make_edge_case_rows()))],
    )


@pytest.mark.parametrize("limit", [0, licenses.BROADCAST_DIGESTS])
def test_custom_catalog_with_edge_case_entries(shuffling_spark, monkeypatch, limit):
    monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", limit)
    entries = [
        ("Beer", "Buy me a beer."),
        ("Beer", "Buy me a beer."),
        ("Ale", "buy me beer"),
        ("X", None),
        ("Y", "?"),
        (None, "Hi"),
    ]
    docs = documents(shuffling_spark, [(1, "Hi\nBUY ME A BEER!"), (2, ""), (3, "Hi")])
    actual = scan_licenses(
        docs,
        create_small_dataframe(shuffling_spark, entries, "license string, text string"),
    )
    assert_rows_equal(
        actual, [(1, ["Ale", "Beer"], False), (2, [], False), (3, [], False)]
    )
