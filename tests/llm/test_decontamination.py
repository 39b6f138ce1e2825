"""Tests for benchmark decontamination, checked against exact edit distances."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartulary.llm import cgk, queries
from cartulary.llm.decontamination import BenchmarkIndex, detect_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import get_extract_dir, rows, read_table_rows, values


def min_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, texts: list, ids: list | None = None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_find_best_match_returns_exact_edit_distance(pattern, text):
    assert cgk.find_best_match(pattern, text)[0] == min_edit_distance(pattern, text)


def test_cgk_embedding_preserves_symbol_order():
    window = np.random.default_rng(0).integers(1, 2**32, (1, 20), np.uint64)
    distinct_symbols = list(dict.fromkeys(cgk.embed(window, 1).ravel().tolist()))
    assert (
        distinct_symbols == [*window[0].tolist(), 0][: len(distinct_symbols)]
        and len(distinct_symbols) > 10
    )


def test_high_recall_at_max_distance_without_false_positives():
    rng = random.Random(4)
    items = [
        random_words(item_id, length)
        for item_id, length in enumerate([*range(5, 65, 3), 150])
    ]
    index = BenchmarkIndex(
        {(item_id, " ".join(item)) for item_id, item in enumerate(items)}, 0.2, 0.95
    )
    cases = [
        (
            item_id,
            random_words(rng.random(), 15)
            + apply_random_edits(item, int(len(item) * edit_rate), rng)
            + random_words(rng.random(), 9),
        )
        for item_id, item in enumerate(items)
        for edit_rate in [0.2] * 12 + [0, 0.5]
    ]
    results = index.search([" ".join(words) for _, words in cases])
    distances = [min_edit_distance(items[item_id], words) for item_id, words in cases]
    ground_truth = [
        5 * distance <= len(items[item_id])
        for distance, (item_id, _) in zip(distances, cases)
    ]
    assert not any(
        matches
        for matches, is_contaminated in zip(results, ground_truth)
        if not is_contaminated
    )
    assert all(
        matches for matches, distance in zip(results, distances) if distance == 0
    )
    assert sum(map(bool, results)) >= 0.93 * sum(ground_truth)


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    first, second, long_text = (
        " ".join(random_words(seed, count))
        for seed, count in enumerate((20, 30, 200_000))
    )
    halves = first[:60], first[60:]
    texts = [
        f"😀 {first.upper().replace(' ', ', ')}!",
        f"{long_text} {second} {first}",
        *halves,
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(spark, [first, first, second, None, "", "?"], [1, 1, 2, 3, 4, 5])
    result = rows(
        detect_contamination(
            documents(spark, texts, leaks=texts), items, block_bytes=200
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in result] == texts
    assert [row["contaminated"] for row in result] == [True, True] + [False] * (
        len(texts) - 2
    )
    assert result[0]["leaks"] == [
        {"item_id": 1, "edits": 0, "start": 2, "end": len(texts[0]) - 1}
    ]
    assert [texts[1][leak["start"] : leak["end"]] for leak in result[1]["leaks"]] == [
        first,
        second,
    ]


def test_handles_empty_tables_and_duplicate_rows(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, ["a b"])
    ).isEmpty()
    result = detect_contamination(
        documents(spark, [None, None], [None, None]), benchmark(spark, [])
    )
    assert values(result, "contaminated") == [False, False]


def test_query_finds_every_verbatim_item(spark):
    folder = get_extract_dir("sf0.01")
    items = read_table_rows(folder, "benchmark")
    docs = read_table_rows(folder, "documents")
    verbatim_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = set(
        values(queries.benchmark_leaks(spark, folder).where("contaminated"), "doc_id")
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
