"""Tests for tokenization and best-fit sequence packing."""

import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartulary.llm.packing import pack_sequences, assemble_sequences
from cartulary.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import rows, values


def make_lengths_df(spark, lengths: list):
    column = pa.array(lengths, pa.int64())
    return spark.createDataFrame(
        pa.table({"length": column, "key": column, "offset": column})
    ).coalesce(2)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(2)
    fragments = [
        *"aZsté.,'!1 \n\t\x0b\x1c\x85 ́Σİ中😀",
        "'ll",
        "'S",
        "...",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a", ".b", " ".join(random_words(0, 20_000))]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(token_ids, range(16, len(token_ids), 16))
        expected += [
            (doc_id, index, 16 * index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts, ids=None, piece=texts),
        resolve_tokenizer_path(name),
        capacity=16,
    )
    assert values(pieces_df, "doc_id", "piece", "start", "length", "ids") == expected


@pytest.mark.parametrize("shape", ["mixed", "tied"])
def test_packing_is_contiguous_and_as_efficient_as_best_fit_decreasing(spark, shape):
    rng = random.Random(3)
    mixed_lengths = [min(int(rng.lognormvariate(4, 0.9)) + 1, 256) for _ in range(3000)]
    lengths = (
        mixed_lengths if shape == "mixed" else [1] * 2000 + [100] * 501 + [256] * 3
    )
    packed_rows = rows(pack_sequences(make_lengths_df(spark, lengths), 256))
    assert sorted((row["length"], row["key"]) for row in packed_rows) == sorted(
        zip(lengths, lengths)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= 256
    assert len(sequence_lengths) <= 1.005 * best_fit_decreasing(lengths, 256)


def test_assembled_sequences_contain_every_piece(spark):
    docs_df = documents(
        spark, ["one two three four five", None, "six", "six"], [1, None, 2, 2]
    )
    packed_df = pack_sequences(
        tokenize_into_pieces(
            docs_df, resolve_tokenizer_path("word_bpe_49k.json"), capacity=4
        ),
        4,
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    pieces = values(packed_df, "sequence_id", "offset", "ids")
    assert (len(pieces), len(sequences)) == (5, 3)
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, ids in pieces
    )


def test_handles_invalid_lengths_and_empty_input(spark):
    assert values(pack_sequences(make_lengths_df(spark, [None, 0])), "sequence_id") == [
        None,
        None,
    ]
    assert pack_sequences(make_lengths_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(make_lengths_df(spark, [9]), 8)
