"""Tests for patience alignment and license detection. All test documents are synthetic."""

from itertools import combinations, pairwise

import pytest

from tests.builders import to_multiset
from tests.llm.corpora import corpus, generate_text, with_edge_case_rows
from tillstream.llm.license_templates import TEMPLATES, Template
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.patience import align, longest_increasing_subsequence
from tillstream.llm.queries import license_notices


def test_longest_increasing_subsequence_matches_brute_force(generator):
    for _ in range(100):
        pairs = list(enumerate(generator.sample(range(8), 8)))
        increasing_subsequences = [
            list(subset)
            for size in range(1, 9)
            for subset in combinations(pairs, size)
            if all(a[1] < b[1] for a, b in pairwise(subset))
        ]
        result = longest_increasing_subsequence(pairs)
        assert result in increasing_subsequences and len(result) == len(
            increasing_subsequences[-1]
        )


def test_alignment_matches_equal_words_in_order(generator):
    for _ in range(300):
        text, template = (
            generator.choices("abcdefg", k=generator.randrange(15)) for _ in "12"
        )
        matches = align(text, template)
        assert all(text[i] == template[j] for i, j in matches)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
        assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    assert align("z1xtx2xtx3", "1t2t3z") == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_each_template_matches_only_its_own_license(spark):
    rows = [
        (i, f"Some words.\n{template.text}\nMore.")
        for i, template in enumerate(TEMPLATES)
    ]
    result = sorted(scan_licenses(corpus(spark, rows)).collect())
    assert [(row.licenses, row.coverage) for row in result] == [
        ([t.license], 1) for t in TEMPLATES
    ]


def test_detects_edited_repeated_and_widely_spaced_notices(spark, generator):
    mit = "Released under the MIT License"
    cases = {
        f"é😀 {mit}.": [("MIT", 1, mit)],
        f"{mit} {mit} {mit}": [("MIT", 1, mit)] * 3,
        f"All rights\nRESERVED {generate_text(generator, 200_000)} {mit}": [
            ("MIT", 1, mit),
            ("LicenseRef-All-Rights-Reserved", 1, "All rights\nRESERVED"),
        ],
        "Offered under the “Apache” Software License, Version 2.0": [
            ("Apache-2.0", 7 / 8, "under the “Apache” Software License, Version 2.0")
        ],
        "Released under the Homemade License. She studied at MIT. Seats are reserved.": [],
        "License MIT the under released": [],
    }
    rows = with_edge_case_rows(list(cases))
    docs = corpus(spark, rows)
    result = scan_licenses(docs, keep=docs.columns)
    assert to_multiset(result, "doc_id", "text") == to_multiset(rows)
    for row in result.collect():
        notices = [
            (n.license, n.coverage, row.text[n.start : n.end]) for n in row.notices
        ]
        assert notices == cases.get(row.text, [])
        assert (row.license, row.coverage) == (notices[0][:2] if notices else (None, 0))


def test_allows_unlimited_insertions_within_a_sentence(spark, generator):
    mit = "Distributed under the terms of the MIT License"
    full_matches = {
        mit: "MIT",
        "Licensed under the terms of the CC BY 4.0": "CC-BY-4.0",
        "Licensed under the terms of the CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Released by Acme Inc. under the terms of\nthe ISC open source software License": "ISC",
        "Released under the terms of the GNU Lesser General Public License, version 3": "LGPL-3.0",
        f"Released {generate_text(generator, 5_000)} under the terms of the MIT License": "MIT",
    }
    cases = {
        f"Some words. {text}. More.": [(name, 1, text)]
        for text, name in full_matches.items()
    }
    apache = "under the Apache License, Version 2.0"
    cases |= {
        f"{mit} {mit} {mit}": [("MIT", 1, mit)] * 3,
        f"{mit} and also offered {apache}": [
            ("Apache-2.0", 7 / 8, apache),
            ("MIT", 1, mit),
        ],
        "Released under the terms of a deal\n\nShe studied at MIT": [],
        "released under the terms of a contract. she studied at mit.": [],
    }
    for row in scan_licenses(
        corpus(spark, list(enumerate(cases))), keep=["text"]
    ).collect():
        notices = [
            (n.license, n.coverage, row.text[n.start : n.end]) for n in row.notices
        ]
        assert notices == cases[row.text]


def test_handles_custom_templates_and_empty_input(spark):
    custom_templates = [Template("House", "attic", "for use in the attic only")]
    result = scan_licenses(
        corpus(spark, [(1, "For use in an attic only")]), custom_templates, 0.5
    )
    assert to_multiset(result, "license", "coverage") == to_multiset([("House", 5 / 6)])
    assert scan_licenses(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(corpus(spark, []), [Template("House", "cellar", "attic only")])


def test_detects_expected_licenses_in_stored_documents(
    spark, data_dir, stored_documents
):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(name for name in phrases if phrases[name] in doc["text"]),
        )
        for doc in stored_documents
    ]
    assert to_multiset(
        license_notices(spark, data_dir), "doc_id", "licenses"
    ) == to_multiset(expected)
