"""Benchmark contamination detection that tolerates word substitutions, insertions and deletions."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm import cgk
from cartulary.llm.batches import with_text_annotations, quoted_col
from cartulary.llm.words import (
    HashIndex,
    WordBatch,
    combine_hashes,
    find_run_starts,
    unicode_alphabet,
)

# Item lengths are rounded down to one of these widths; longer items are split into multiple windows.
WINDOW_WIDTHS = (*range(1, 13), 14, 16, 18, 20, 23, 26, 30, 34, 39, 44, 50, 57, 64)
_WINDOWS_PER_CALL = 2048
_LEAKS_SCHEMA = "array<struct<item_id long, edits int, start long, end long>>"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.95,
    keep: list[str] | None = None,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Search each full text for ``benchmark`` items (item_id, text) and add ``leaks`` and ``contaminated``.

    Texts are compared word by word, ignoring case and punctuation. An item of n words has leaked if a span of
    the document is within ``floor(max_edit_share * n)`` word edits of it. Each leak contains the ``item_id``, the
    edit distance (``edits``) of the best match found, and that match's ``start`` and ``end`` in code points.

    Each item-sized window that passes a count filter is embedded with CGK random walks and looked up by bit
    sampling, using enough walks to achieve ``recall`` at the maximum edit distance. Exact matches are always
    found, and every candidate is verified, so there are no false positives. The documents are not shuffled;
    the benchmark is broadcast in blocks of about ``block_bytes`` of text.

    Documents and items whose text is null or has no words never match. Duplicate items count once. Each row's
    result depends only on its text. The ``keep`` columns (all if None) are passed through, except those that
    share a name with an added column. Empty input produces empty output.
    """
    if not 0 <= max_edit_share < 0.5:
        raise ValueError("max_edit_share must be at least 0 and below 0.5")
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").where(
        "text != ''"
    )
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    keep_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in ("leaks", "contaminated")
    ]
    aliases = [f"carried{position}" for position in range(len(keep_cols))]
    df = docs.select(
        *(quoted_col(name).alias(alias) for name, alias in zip(keep_cols, aliases)),
        "text",
    )
    for block in range(num_blocks):
        rows = items.where(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(set(map(tuple, rows)), max_edit_share, recall)
        )
        passthrough_cols = [
            name for name in df.columns if name != "text" or block < num_blocks - 1
        ]
        df = with_text_annotations(
            df,
            "text",
            partial(_search_index, index),
            f"found{block} {_LEAKS_SCHEMA}",
            passthrough_cols,
        )
    leaks = F.sort_array(F.concat(*(f"found{block}" for block in range(num_blocks))))
    return df.select(*aliases, leaks, F.size(leaks) > 0).toDF(
        *keep_cols, "leaks", "contaminated"
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Index for one window width. Each entry of ``keys`` maps to an item and a word offset (``places``) in it."""

    width: int
    edits: int
    walks: int
    keys: HashIndex
    items: np.ndarray
    places: np.ndarray


class BenchmarkIndex:
    """Hash index over one block of benchmark items, given as (id, text) pairs."""

    def __init__(
        self, items: set[tuple[int, str]], max_edit_share: float, recall: float
    ):
        self._ids = [item_id for item_id, _ in items]
        words = WordBatch([text for _, text in items], unicode_alphabet())
        self._symbols = words.hashes
        self._bounds = words.bounds
        self._max_edits = (np.diff(words.bounds) * max_edit_share + 1e-9).astype(
            np.int64
        )
        self._words = HashIndex(np.unique(words.hashes))
        self._pairs = HashIndex(
            np.unique(combine_hashes(words.hashes[:-1], words.hashes[1:]))
        )
        windows = defaultdict(list)
        for item, length in enumerate(np.diff(words.bounds).tolist()):
            # By the pigeonhole principle, at least one segment has no more than its proportional share of edits.
            boundaries = (
                np.linspace(0, length, -(-length // WINDOW_WIDTHS[-1]) + 1)
                .astype(int)
                .tolist()
            )
            for offset, end in pairwise(boundaries):
                width = max(width for width in WINDOW_WIDTHS if width <= end - offset)
                windows[width].append(
                    (item, offset, int((end - offset) * max_edit_share + 1e-9))
                )
        self._sizes = [
            self._index(width, np.array(entries), recall)
            for width, entries in sorted(windows.items())
        ]

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the (item id, edits, start, end) of the items found in each text."""
        words = WordBatch(texts, unicode_alphabet())
        best_matches = {}
        for item, start, end in self._regions(words):
            pattern = self._symbols[
                self._bounds[item] : self._bounds[item + 1]
            ].tolist()
            region = words.hashes[start:end].tolist()
            if (
                sum(map(set(region).__contains__, pattern))
                < len(pattern) - self._max_edits[item]
            ):
                continue
            edits, stop = cgk.find_best_match(pattern, region)
            if edits <= self._max_edits[item]:
                _, length = cgk.find_best_match(pattern[::-1], region[:stop][::-1])
                match = (edits, start + stop - length, start + stop - 1)
                key = (words.owners[start], item)
                best_matches[key] = min(match, best_matches.get(key, match))
        leaks = [[] for _ in texts]
        for (text_idx, item), (edits, start, last) in best_matches.items():
            offset = words.origins[text_idx]
            leaks[text_idx].append(
                (
                    self._ids[item],
                    edits,
                    words.starts[start] - offset,
                    words.ends[last] - offset,
                )
            )
        return leaks

    def _index(self, width: int, windows: np.ndarray, recall: float) -> _WindowIndex:
        items, offsets, edits = windows.T
        num_walks = cgk.walks_for(width, int(edits.max()), recall)
        starts = self._bounds[items] + offsets
        keys = np.hstack(
            [
                cgk.keys(batch, num_walks)
                for _, batch in _iter_window_batches(self._symbols, starts, width)
            ]
        )
        order = np.argsort(keys, axis=None)
        postings = (
            column[order % len(items)].astype(np.int32) for column in (items, offsets)
        )
        return _WindowIndex(
            width, int(edits.max()), num_walks, HashIndex(keys.flat[order]), *postings
        )

    def _collisions(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows that share a hash key with an item, as rows of item, start and offset in the item.

        One edit changes at most one word and two bigrams, which gives a lower bound on the benchmark words
        and bigrams in a matching window. Windows below that bound are not embedded.
        """
        word_hits, bigram_hits = np.zeros(
            (2, len(symbols) + WINDOW_WIDTHS[-1]), np.int32
        )
        word_hits[1 : len(symbols) + 1] = self._words.may_hold(symbols)
        bigram_hits[1 : len(symbols)] = self._pairs.may_hold(
            combine_hashes(symbols[:-1], symbols[1:])
        )
        word_hits = np.cumsum(word_hits, out=word_hits)
        bigram_hits = np.cumsum(bigram_hits, out=bigram_hits)
        n = len(symbols)
        for index in self._sizes:
            starts = np.flatnonzero(
                bigram_hits[index.width - 1 :][:n] - bigram_hits[:n]
                >= index.width - 1 - 2 * index.edits
            )
            starts = starts[
                word_hits[starts + index.width] - word_hits[starts]
                >= index.width - index.edits
            ]
            for batch_starts, windows in _iter_window_batches(
                symbols, starts, index.width
            ):
                probes, entries = index.keys.find(
                    cgk.keys(windows, index.walks).ravel()
                )
                yield np.stack(
                    [
                        index.items[entries],
                        batch_starts[probes % len(batch_starts)],
                        index.places[entries],
                    ]
                )

    def _regions(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Return the (item, start word, end word) of candidate regions around hash collisions, merging overlaps."""
        items, hit_starts, offsets = np.hstack(
            [np.empty((3, 0), np.int64), *self._collisions(words.hashes)]
        )
        text_ids = words.owners[hit_starts]
        margins = 2 * self._max_edits[items]
        lengths = np.diff(self._bounds)[items]
        starts = np.maximum(hit_starts - offsets - margins, words.bounds[text_ids])
        ends = np.minimum(
            hit_starts - offsets + lengths + margins, words.bounds[text_ids + 1]
        )
        order = np.argsort(items << 32 | starts)
        items, starts, max_ends = (
            items[order],
            starts[order],
            np.maximum.accumulate((items << 32 | ends)[order]),
        )
        run_starts = find_run_starts(
            np.cumsum((items << 32 | starts) >= np.roll(max_ends, 1))
        )
        merged_ends = np.maximum.reduceat(ends[order], run_starts)
        return zip(
            items[run_starts].tolist(),
            starts[run_starts].tolist(),
            merged_ends.tolist(),
        )


def _iter_window_batches(
    symbols: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (starts, windows) in batches to bound the memory used by the random walks."""
    for offset in range(0, len(starts), _WINDOWS_PER_CALL):
        batch_starts = starts[offset : offset + _WINDOWS_PER_CALL]
        yield batch_starts, symbols.take(
            batch_starts[:, None] + np.arange(width), mode="clip"
        )


def _search_index(index: Broadcast, texts: list[str]) -> list:
    return [index.value.search(texts)]
