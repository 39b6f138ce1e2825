"""Detect licence notices and SPDX tags in text with a single Aho-Corasick automaton."""

import re
from collections.abc import Mapping
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from cartulary.llm.batches import with_text_annotations
from cartulary.llm.license_terms import parse_expression, get_restriction_score
from cartulary.llm.words import (
    SPACE,
    WordBatch,
    ascii_alphabet,
    lengths_to_offsets,
    from_code_points,
)

# Maps lower-case notice phrases to licence labels.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "proprietary and confidential": "proprietary",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}

_SPDX_TAG = "spdx license identifier"
_SPDX_DELIMITER_PATTERN = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_OUTPUT_SCHEMA = """n_words long, notices array<struct<word long, phrase string, label string>>,
    expressions array<string>, labels array<string>, score double"""


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICE_LABELS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns describing the licences detected in each document's full text.

    Text is split on non-alphanumeric ASCII characters, and A-Z is lower-cased. Adds ``n_words``; ``notices``,
    each matched ``phrase`` with its zero-based start index (``word``) and ``label``; ``expressions``, parsed
    from SPDX tags; ``labels``, the sorted, distinct labels from both; and ``score``, from 0 (no notice) to 1
    (all rights reserved). The score is that of the most restrictive notice or expression, ignoring phrases
    nested in a longer match, such as "general public license" in "lesser general public license".

    Null text is treated as empty. Rows are scanned independently. Columns in ``keep`` (all if None) are
    passed through unless they collide with an output column. Empty input returns an empty DataFrame.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        padded_phrase = _join_with_padding(
            WordBatch([phrase], ascii_alphabet(_SEPARATOR_PATTERN))
        )
        automaton.add_word(padded_phrase, (padded_phrase.strip(), label))
    automaton.make_automaton()
    return with_text_annotations(
        docs, "text", partial(_scan, automaton), _OUTPUT_SCHEMA, keep
    )


def _join_with_padding(words: WordBatch) -> str:
    """Join all words with single spaces, including a leading and a trailing space."""
    is_word_char = words.symbols != SPACE
    return " " + from_code_points(
        words.symbols[1:][is_word_char[1:] | is_word_char[:-1]]
    )


def _scan(automaton: ahocorasick.Automaton, texts: list[str]) -> list:
    words = WordBatch(texts, ascii_alphabet(_SEPARATOR_PATTERN))
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    notices = [[] for _ in texts]
    expressions = [[] for _ in texts]
    for match_end, (phrase, label) in automaton.iter(_join_with_padding(words)):
        last_word = np.searchsorted(space_offsets, match_end) - 1
        first_word = last_word - phrase.count(" ")
        doc_idx = words.owners[last_word]
        if first_word < words.bounds[doc_idx]:
            continue
        if phrase != _SPDX_TAG:
            notices[doc_idx].append((first_word - words.bounds[doc_idx], phrase, label))
            continue
        start = _SPDX_DELIMITER_PATTERN.match(
            texts[doc_idx], words.ends[last_word] - words.origins[doc_idx]
        ).end()
        if expression := parse_expression(texts[doc_idx], start):
            expressions[doc_idx].append(expression)
    return [
        np.diff(words.bounds),
        *map(list, zip(*map(_summarise_licenses, notices, expressions))),
    ]


def _summarise_licenses(notices: list[tuple], expressions: list) -> tuple:
    labels = {label for _, _, label in notices}.union(
        *(expression.licenses for expression in expressions)
    )
    score = max((expression.restriction for expression in expressions), default=0.0)
    last_matched_idx = -1
    for word_idx, phrase, label in sorted(
        notices, key=lambda notice: (notice[0], -len(notice[1]))
    ):
        if word_idx + phrase.count(" ") > last_matched_idx:
            score = max(score, get_restriction_score(label))
            last_matched_idx = word_idx + phrase.count(" ")
    return (
        sorted(notices),
        [expression.text for expression in expressions],
        sorted(labels),
        score,
    )
