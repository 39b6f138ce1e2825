"""Tests for the corpus pipeline on synthetic cases. The "toxic" term is a made-up nonsense word."""

import pytest

import corpus_pipeline
from cartulary.llm.batches import stored
from tests.llm.corpus import documents, random_words
from tests.support import to_multiset, values


def write_corpus(
    corpus_dir, docs_df, toxic_ids: list[int], benchmark_items: list[str]
) -> str:
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    docs_df.select(
        "doc_id", docs_df.doc_id.isin(toxic_ids).cast("int").alias("toxic")
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    documents(docs_df.sparkSession, benchmark_items).toDF(
        "item_id", "text"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts, benchmark_item = [
        " ".join(random_words(seed, 100)) for seed in range(100)
    ], " ".join(random_words("item", 20))
    texts[:30] = [f"{text} grumblewort" for text in texts[:30]]
    texts[30:36] = (
        texts[40].upper(),
        texts[41] + " more",
        f"{texts[32]} {benchmark_item}",
        None,
        "",
        "word " * 200_000,
    )
    texts, ids = [*texts, texts[50], "no id"], [*range(100), 50, None]
    source_df = docs_df = documents(spark, texts, ids, score=texts, contaminated=texts)
    corpus_dir = write_corpus(tmp_path, docs_df, list(range(30)), [benchmark_item])

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(30), (30, 33, 50), (41,), (32,))
    ):
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        assert values(docs_df, "doc_id") == [None, *sorted(ids[:-1])]
    assert to_multiset(docs_df) <= to_multiset(source_df)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert values(
        pieces_df.where("piece = 0 AND sequence_id IS NOT NULL"), "doc_id"
    ) == values(docs_df, "doc_id")


@pytest.mark.parametrize("stage, kept_id", [("exact_dedup", 2), ("jaccard_join", 1)])
def test_deduplication_handles_null_and_duplicate_ids(spark, stage, kept_id):
    unique_rows = [(1, "first alone"), (2, "second alone"), (None, "nameless alone")]
    duplicate_rows = [
        (1, "a copy"),
        (2, "a copy"),
        (None, "a copy"),
        *[(None, "nameless copy"), (3, "repeated row")] * 2,
    ]
    ids, texts = zip(*unique_rows, *duplicate_rows)
    docs_df = documents(spark, texts, ids, row_key=texts, kept=texts)
    deduplicated_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "")
    expected = [
        *unique_rows,
        (kept_id, "a copy"),
        (None, "nameless copy"),
        (3, "repeated row"),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(values(deduplicated_df, "doc_id", "row_key"), key=str) == sorted(
        expected, key=str
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(spark, []), [], [])
    ).isEmpty()
