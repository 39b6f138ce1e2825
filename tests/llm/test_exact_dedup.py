"""Tests for exact deduplication."""

import hashlib

import pytest

from cartulary.llm import queries, sql
from cartulary.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import documents, query_documents
from tests.support import to_multiset, get_extract_dir, values


def test_query_matches_reference_sql(spark):
    folder = get_extract_dir("sf0.01")
    assert to_multiset(queries.exact_copies(spark, folder)) == to_multiset(
        query_documents(folder, sql.EXACT_DUPLICATES_SQL)
    )


def test_handles_edge_case_rows(spark):
    long_prefix = "x" * 2_000_000
    texts = [
        "Ab",
        "aB",
        "É",
        "é",
        None,
        "",
        long_prefix + "a",
        long_prefix + "b",
        "twice",
        "twice",
        "ab",
        "alone",
    ]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, None]
    result = find_exact_duplicates(
        documents(spark, texts, ids, digest=texts, keep_id=texts)
    )
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, False),
        (9, 9, 2, True),
    ]
    assert values(result.where("doc_id = 2"), "text_sha256") == [
        hashlib.sha256(b"ab").hexdigest()
    ]


def test_keeps_one_row_when_group_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"text {doc_id}" if doc_id % 3 == 0 else "COPY" for doc_id in range(600)]
    result = find_exact_duplicates(documents(session, texts), keep="largest")
    expected = [
        (n, n, 1, True) if n % 3 == 0 else (n, 599, 400, n == 599) for n in range(600)
    ]
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == expected


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(documents(spark, []), keep="first")
