"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartulary.llm.batches import map_batches, iter_text_chunks, to_utf8_bytes
from cartulary.llm.words import (
    WHITESPACE_PATTERN,
    WordBatch,
    ascii_alphabet,
    lengths_to_offsets,
    concat_ranges,
    from_code_points,
)

# A worker clears its cache of encoded words when it exceeds this many entries (about 30 MB).
MAX_CACHED_WORDS = 1_200_000
_WORDS_PER_CALL = 2000

# With these normalisers and pre-tokenizer, no token spans whitespace or a letter followed by a period or comma.
_WORD_LEVEL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each full text without special tokens, append ``end_id``, and split it every ``capacity`` ids.

    The tokenizer file is read once and broadcast. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit values).

    A null or empty text yields one piece containing only ``end_id``. Every row is encoded, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text")),
        partial(_tokenize_batches, definition, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
):
    encoder = _get_cached_encoder(definition.value)
    for chunk, texts in iter_text_chunks(batches):
        ids, offsets = encoder.encode(texts)
        ids, token_counts = (
            np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        piece_bytes = [
            piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        yield chunk.column(0).take(doc_indices), piece_indices.astype(
            np.int32
        ), piece_indices * capacity, lengths, piece_bytes


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset into it."""
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word. Matches ``TextEncoder`` if the tokenizer encodes words independently."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words never contain a newline, so a newline token can delimit the words encoded in one call.
        self.tokenizer.add_special_tokens(["\n"])
        self._parting = self.tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = _pre_tokenize(texts)
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        self._remember(
            words,
            word_indices[
                self._hashes[np.searchsorted(self._hashes, unique_hashes)]
                != unique_hashes
            ],
        )
        entries = self._entries[np.searchsorted(self._hashes, unique_hashes)]
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts).take(codes)
        return (
            self._ids.take(concat_ranges(starts.take(codes), lengths)).astype(
                np.uint32
            ),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _remember(self, words: WordBatch, new_indices: np.ndarray) -> None:
        """Encode the words at ``new_indices``, which must be ordered by hash, and add them to the cache."""
        lengths = words.ends[new_indices] - words.starts[new_indices] + 1
        code_points = words.symbols[concat_ranges(words.starts[new_indices], lengths)]
        offsets = lengths_to_offsets(lengths)
        code_points[offsets[1:] - 1] = ord("\n")
        ids, _ = super().encode(
            [
                from_code_points(chunk)
                for chunk in np.split(code_points, offsets[::_WORDS_PER_CALL])
            ]
        )
        insert_positions = np.searchsorted(self._hashes, words.hashes[new_indices])
        self._hashes = np.insert(
            self._hashes, insert_positions, words.hashes[new_indices]
        )
        self._entries = np.insert(
            self._entries,
            insert_positions,
            len(self._bounds) - 1 + np.arange(len(new_indices)),
        )
        ends = (
            len(self._ids)
            + np.flatnonzero(ids == self._parting)
            - np.arange(len(new_indices))
        )
        self._bounds = np.concatenate([self._bounds, ends.astype(np.int32)])
        self._ids = np.concatenate(
            [self._ids, ids[ids != self._parting].astype(self._ids.dtype)]
        )

    def _forget(self) -> None:
        # The sorted hashes end with a max-value sentinel so that searchsorted always returns a valid index.
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._ids, self._bounds = np.empty(
            0, np.min_scalar_type(self._parting)
        ), np.zeros(1, np.int32)


def _pre_tokenize(texts: list[str]) -> WordBatch:
    """Split on whitespace, and between an ASCII letter and a word-final period or comma."""
    words = WordBatch(texts, ascii_alphabet(WHITESPACE_PATTERN, lower_case=False))
    last_char = words.symbols[words.ends - 1]
    prev_char = words.symbols[words.ends - 2] | 0x20
    split_indices = np.flatnonzero(
        ((last_char == ord(".")) | (last_char == ord(",")))
        & (prev_char >= ord("a"))
        & (prev_char <= ord("z"))
    )
    punct_positions = words.ends[split_indices] - 1
    words.starts, words.ends = np.insert(
        words.starts, split_indices + 1, punct_positions
    ), np.insert(words.ends, split_indices, punct_positions)
    words.bounds = np.searchsorted(words.starts, words.origins)
    return words


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return this worker process's encoder, which is reused across tasks."""
    config = json.loads(definition)
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    is_word_level = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALISERS
        and pre_tokenizers[0] == _WORD_LEVEL_PRE_TOKENIZER
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )
    return (WordEncoder if is_word_level else TextEncoder)(definition)
