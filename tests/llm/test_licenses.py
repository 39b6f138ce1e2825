"""Tests for license scanning and license expression parsing."""

import re

import pytest

from cartulary.llm import license_terms as terms
from cartulary.llm import queries
from cartulary.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_extract_dir, read_table_rows, values


@pytest.mark.parametrize(
    ("text", "parsed", "restriction"),
    [
        ("MIT", "mit", terms.PERMISSIVE),
        (
            "MIT OR GPL-2.0+ AND SSPL-1.0",
            "(mit OR (gpl-2.0+ AND sspl-1.0))",
            terms.PERMISSIVE,
        ),
        (
            "(MIT or GPL-2.0) and SSPL-1.0",
            "((mit OR gpl-2.0) AND sspl-1.0)",
            terms.LIMITED_USE,
        ),
        (
            "ISC AND GPL-2.0 WITH Font-exception-2.0",
            "(isc AND (gpl-2.0 WITH font-exception-2.0))",
            terms.WEAK_COPYLEFT,
        ),
        ("CC-BY-NC-SA-4.0. And more", "cc-by-nc-sa-4.0", terms.LIMITED_USE),
        ("GPL-3.0\nOR MIT", "gpl-3.0", terms.COPYLEFT),
        ("((MIT AND (ISC OR", "(mit AND isc)", terms.PERMISSIVE),
        ("MIT AND ((", "mit", terms.PERMISSIVE),
        ("LicenseRef-own) OR MIT", "licenseref-own", terms.UNKNOWN),
    ],
)
def test_parses_license_expressions(text, parsed, restriction):
    expression = terms.parse_expression(text)
    assert (expression.text, expression.restriction) == (parsed, restriction)


@pytest.mark.parametrize("text", ["", "(", ")", "OR MIT", "*/"])
def test_invalid_expression_returns_none(text):
    assert terms.parse_expression(text) is None


def test_detects_spdx_tags_and_notices_and_handles_edge_cases(spark):
    cases = {
        "/* SPDX-License-Identifier: (GPL-2.0 OR MIT) */": (
            ["gpl-2.0", "mit"],
            terms.PERMISSIVE,
        ),
        "GNU Lesser\nGeneral--Public LICENSE": (["gpl", "lgpl"], terms.WEAK_COPYLEFT),
        "word " * 300_000 + "CC BY-NC 4.0": (["cc-by", "cc-by-nc"], terms.LIMITED_USE),
        "MIT License. All rights reserved": (["mit", "reserved"], terms.RESERVED),
        "acc by, cc byé, all rights": ([], 0),
        "reserved": ([], 0),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], 0)),
    }
    result_df = scan_licenses(documents(spark, list(cases), labels=list(cases)))
    assert [row[1:] for row in values(result_df, "doc_id", "labels", "score")] == list(
        cases.values()
    )
    assert values(
        scan_licenses(documents(spark, [None, None], [None, None])), "n_words"
    ) == [0, 0]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_matches_naive_phrase_search(spark):
    extract_dir = get_extract_dir("sf0.01")
    expected = []
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for row in read_table_rows(extract_dir, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row["text"].encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        matches = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result_df = queries.license_notices(spark, extract_dir)
    assert values(result_df, *result_df.columns[:6]) == expected
