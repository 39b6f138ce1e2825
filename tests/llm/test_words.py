"""Tests for word splitting and hashing, checked against a plain Python reference."""

import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from cartulary.llm.words import WHITESPACE_PATTERN, WordBatch, ascii_alphabet
from tests.llm.corpus import random_words


def hash_words(texts: list[str]):
    return WordBatch(texts, ascii_alphabet(WHITESPACE_PATTERN)).hashes


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbé😀\x00 \n", max_size=30), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.encode().lower().split()]
    hashes = hash_words(texts).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_long_text_hashes_consistently_with_bounded_memory():
    passage = " ".join(random_words("passage", 1000)) + " "
    expected = hash_words([passage])
    long_text = passage * 400
    tracemalloc.start()
    hashes_match = (hash_words([long_text]).reshape(400, -1) == expected).all()
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        hashes_match
        and retained_bytes < len(long_text)
        and peak_bytes < 25 * len(long_text)
    )
