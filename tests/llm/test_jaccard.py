"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from cartulary.llm import jaccard, queries, shingles, sql
from cartulary.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    query_documents,
)
from tests.support import to_multiset, get_extract_dir, values


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def build_corpus() -> list[str | None]:
    rng = random.Random(1)
    shared_prefix = random_words("passage", 70)
    base_words = random_words("line", 104)
    texts = [
        base_words,
        base_words[:84],
        random_words("other", 104),
        random_words("other", 83),
        random_words("long", 30_000),
        random_words("long", 29_000),
    ]
    for cluster_id, size in enumerate((80, 9, 3, 2)):
        texts += [
            apply_random_edits(random_words(cluster_id, 150), rng.randrange(5), rng)
            for _ in range(size)
        ]
    chain = random_words("chain", 200)
    for _ in range(12):
        texts.append(chain := apply_random_edits(chain, 3, rng))
    texts += [
        shared_prefix + random_words(suffix_length, suffix_length)
        for suffix_length in range(1, 30)
    ]
    texts += [random_words("short", count) for count in range(4, 11)]
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "x " * 50,
        "X x x x x",
    ]


@pytest.mark.parametrize("percent", [80, 50])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", 10_000)
    texts = build_corpus()
    sets = [shingle_set(text) for text in texts]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    component_ids = list(range(len(sets)))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]

    join = JaccardJoin(documents(spark, texts, size=texts, set_id=texts), percent / 100)
    expected = [
        (doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(component_ids)
    ]
    assert values(join.components(), "doc_id", "n_shingles", "component_id") == expected
    set_id_by_doc = dict(values(join.members(), "doc_id", "set_id"))
    pairs = {
        (*sorted((set_id_by_doc[a], set_id_by_doc[b])), overlaps[a, b])
        for a, b in edges
        if sets[a] != sets[b]
    }
    assert values(join.pairs(), "a", "b", "shared") == sorted(pairs)
    degrees = [
        (doc_id, sum(doc_id in edge for edge in edges)) for doc_id in range(len(sets))
    ]
    assert values(join.link_counts(), "doc_id", "n_links") == degrees


def test_templated_texts_avoid_quadratic_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_candidates = jaccard._candidates

    def spy_candidates(left, right, pair_filter):
        candidate_counts.append(
            left.select("part").join(right.select("part"), "part").count()
        )
        return original_candidates(left, right, pair_filter)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    template = random_words("template", 104)
    suffix_lengths = [10, 12, 15, *(16 + i % 9 for i in range(600))]
    texts = [
        " ".join(template + random_words(doc_id, count))
        for doc_id, count in enumerate(suffix_lengths)
    ]
    result = values(
        JaccardJoin(documents(spark, texts)).components(), "doc_id", "component_id"
    )
    assert result == [
        (doc_id, doc_id if doc_id > 2 else 0) for doc_id in range(len(texts))
    ]
    assert sum(candidate_counts) <= 2 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, ["a b c", "a b c", "a b c", "other", ""], [None, 4, 4, None, 7]
    )
    result = values(JaccardJoin(docs).components(), "doc_id", "component_id")
    assert result == [(None, None), (None, 4), (4, 4), (4, 4), (7, 7)]


def test_query_matches_reference_sql(spark):
    folder = get_extract_dir("sf0.01")
    assert to_multiset(queries.near_copies(spark, folder)) == to_multiset(
        query_documents(folder, sql.NEAR_DUPLICATES_SQL)
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
