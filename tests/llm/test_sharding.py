"""Tests for sharding by extendible hashing, checked against a recursive bucket-splitting reference."""

from cartulary.llm import queries
from cartulary.llm.sharding import ROW_OVERHEAD_BYTES, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, get_extract_dir, values


def split(rows: list[tuple], max_bytes: int, prefix: str = "") -> list[tuple]:
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({bits for _, bits, _ in rows}) == 1:
        return [(doc_id, f"s{prefix}", total_bytes) for doc_id, _, _ in rows]
    child_prefixes = (prefix + bit for bit in "01")
    return [
        row
        for child in child_prefixes
        for row in split([r for r in rows if r[1].startswith(child)], max_bytes, child)
    ]


def test_splits_only_oversized_buckets(spark):
    texts = (
        ["copy" * 10] * 100
        + ["é" * length for length in range(200)]
        + EDGE_CASE_TEXTS
        + ["x" * 1_000_000, "y" * 1900]
    )
    docs_df = documents(spark, texts, hash=texts, shard=texts)
    hashed_rows = values(
        docs_df, "doc_id", "lpad(bin(xxhash64(doc_id, text)), 64, '0')"
    )
    sized_rows = [
        (doc_id, bits, len((texts[doc_id] or "").encode()) + ROW_OVERHEAD_BYTES)
        for doc_id, bits in hashed_rows
    ]
    sharded_df = assign_shards(docs_df, 2000)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "hash",
        "shard",
        "shard_bytes",
        "n_bytes",
    ]
    assert values(sharded_df, "doc_id", "shard", "shard_bytes") == sorted(
        split(sized_rows, 2000)
    )


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "twice", "twice"], [None, None, 1, 2, 3, 4, 5, 5]
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 60)
    assert to_multiset(written_df.select(*docs_df.columns)) == to_multiset(docs_df)
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == values(
        written_df.select("shard").distinct(), "'shard=' || shard"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_query_returns_every_document(spark):
    assert values(
        queries.document_shards(spark, get_extract_dir("sf0.001")), "doc_id"
    ) == list(range(200))
