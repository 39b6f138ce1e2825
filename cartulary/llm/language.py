"""Language identification that labels the spans of mixed-language texts.

Each word's script restricts its candidate languages, naive Bayes over character n-grams scores the
candidates, and Viterbi decoding with a language-switch penalty converts the scores into spans.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import (
    with_text_annotations,
    map_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from cartulary.llm.words import (
    WordBatch,
    members,
    lengths_to_offsets,
    concat_ranges,
    unicode_alphabet,
)

UNDETERMINED = "und"
# Supported Unicode scripts. Letters from any other script share one extra category.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Hiragana",
    "Katakana",
    "Han",
)
# Minimum fraction of a language's words that must use a script for the language to be a candidate for it.
MIN_SCRIPT_SHARE = 0.01
NGRAM_LENGTHS = (2, 3, 4)
# The model takes 512 KiB per language, so this limit caps the broadcast size.
MAX_LANGUAGES = 256

_HASH_BITS = 17
_NUM_BUCKETS = 1 << _HASH_BITS
# Per-word scores are clipped to a floor, except for the much larger script mismatch penalty.
_WORST_SCORE, _WRONG_SCRIPT = -8.0, -1e4
_SMOOTHING = 0.01
_WORDS_PER_BLOCK = 1024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending frequency, with log probabilities per n-gram bucket and a candidate mask per script."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of ``text`` per ``lang``, ignoring rows with a null ``lang``."""
    labelled_df = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), to_utf8_bytes("text")
    )
    language_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = [row.lang for row in language_counts]
    sparse_counts = map_batches(
        labelled_df, partial(_count_features, languages), "cell long, n double"
    )
    sparse_counts = sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = _init_counts(languages)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_NUM_BUCKETS])
    )
    log_probabilities = np.log(ngram_freqs + _SMOOTHING / _NUM_BUCKETS).astype(
        np.float32
    )
    return LanguageModel(languages, log_probabilities, script_freqs >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns computed from each document's full text.

    Each span has a ``lang``, the ``start`` of its first word and the ``end`` of its last word, as code point
    offsets. ``lang_pred`` is the language covering the most letters, with ties going to the more frequent language.
    ``score`` is that language's fraction of the letters multiplied by its probability over those words.

    The result is ``und`` with score 0 and no spans if the text is null, the text has no letters, or the model
    has no languages. Rows are scored independently. Columns in ``keep`` (all if None) are passed through unless
    they collide with an output column. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"
    return with_text_annotations(
        docs,
        "text",
        lambda texts: _predict_languages(broadcast_model.value, switch_penalty, texts),
        output_schema,
        keep,
    )


def viterbi(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the best path through ``scores[state, word]`` as (start, exclusive end, state) runs.

    The switch penalty is constant, so a state's path score is its cumulative score plus its best entry score
    so far. The latter is a cumulative maximum, so each block of words needs one vectorised pass per switch.
    """
    num_states, num_words = scores.shape
    path_scores = np.zeros((num_states, num_words + 1))
    for start in range(0, num_words, _WORDS_PER_BLOCK):
        cum_scores = np.cumsum(
            scores[:, start : start + _WORDS_PER_BLOCK], axis=1, dtype=np.float64
        )
        entry_scores = np.repeat(
            path_scores[:, start, None], cum_scores.shape[1], axis=1
        )
        while True:
            block_scores = cum_scores + entry_scores
            switch_scores = (
                block_scores[:, :-1].max(axis=0) - penalty - cum_scores[:, :-1]
            )
            if not (switch_scores > entry_scores[:, 1:] + 1e-6).any():
                break
            entry_scores[:, 1:] = switch_scores
            np.maximum.accumulate(entry_scores, axis=1, out=entry_scores)
        path_scores[:, start + 1 : start + 1 + block_scores.shape[1]] = block_scores
    is_switch = path_scores < path_scores.max(axis=0) - penalty
    runs, end = [], num_words
    while end:
        state = int(path_scores[:, end].argmax())
        switch_points = np.flatnonzero(is_switch[state, :end])
        runs.append((int(switch_points[-1]) if len(switch_points) else 0, end, state))
        end = runs[-1][0]
    return runs[::-1]


@cache
def _build_script_lookup() -> np.ndarray:
    script_ids = np.full(sys.maxunicode + 1, len(SCRIPTS), np.uint8)
    for script_id, script in enumerate(SCRIPTS):
        script_ids[members(rf"\p{{{script}}}")] = script_id
    return script_ids


class _Vocabulary:
    """A chunk's deduplicated words with their scripts and n-gram hash buckets, so each word is scored once."""

    def __init__(self, words: WordBatch):
        self.numbers, unique_hashes = pd.factorize(words.hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self.numbers] = np.arange(len(self.numbers))
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        self.scripts = _build_script_lookup()[words.code_points_at(starts)]
        # A word of n letters has n + 1 n-grams of each length. Those crossing a word boundary are clipped and flagged.
        self.counts = ends - starts + 1
        ngram_starts = concat_ranges(starts - 1, self.counts)
        starts = starts.repeat(self.counts)
        ends = ends.repeat(self.counts)
        self.cells = []
        for length in NGRAM_LENGTHS:
            hashes = words.hash_of(
                np.maximum(ngram_starts, starts),
                np.minimum(ngram_starts + length, ends),
            )
            boundary_flags = (ngram_starts < starts) + 2 * (
                ngram_starts + length > ends
            )
            self.cells.append(
                (hashes >> 64 - _HASH_BITS).view(np.int64) ^ boundary_flags
            )


def _init_counts(languages: list[str]) -> np.ndarray:
    return np.zeros((_NUM_BUCKETS + len(SCRIPTS) + 1, len(languages)))


def _count_features(languages: list[str], batches: Iterator[pa.RecordBatch]):
    counts = _init_counts(languages)
    for chunk, texts in iter_text_chunks(batches):
        labels = chunk.column(0).to_pylist()
        for language in set(labels):
            lang_texts = [
                text for text, label in zip(texts, labels) if label == language
            ]
            vocabulary = _Vocabulary(
                WordBatch(lang_texts, unicode_alphabet(_LETTER_PATTERN))
            )
            lang_idx = languages.index(language)
            word_counts = np.bincount(vocabulary.numbers)
            weights = np.tile(word_counts.repeat(vocabulary.counts), len(NGRAM_LENGTHS))
            counts[:_NUM_BUCKETS, lang_idx] += np.bincount(
                np.concatenate(vocabulary.cells), weights, _NUM_BUCKETS
            )
            counts[_NUM_BUCKETS:, lang_idx] += np.bincount(
                vocabulary.scripts, word_counts, len(SCRIPTS) + 1
            )
    nonzero_indices = np.flatnonzero(counts)
    yield nonzero_indices, counts.flat[nonzero_indices]


def _score_words(model: LanguageModel, words: WordBatch) -> np.ndarray:
    """Return the log-likelihood of each (language, word) pair, relative to the word's best candidate language."""
    vocabulary = _Vocabulary(words)
    ngram_scores = sum(
        model.log_probabilities.take(buckets, axis=0) for buckets in vocabulary.cells
    )
    # Each letter appears in several overlapping n-grams, so normalise to avoid overcounting it.
    scores = np.add.reduceat(
        ngram_scores, lengths_to_offsets(vocabulary.counts)[:-1]
    ).T.copy() / sum(NGRAM_LENGTHS)
    candidates = model.candidates[vocabulary.scripts].T
    # Words in a script that no language uses get a neutral score.
    is_unknown_script = ~candidates.any(axis=0)
    scores[:, is_unknown_script], candidates[:, is_unknown_script] = 0, True
    scores -= np.where(candidates, scores, -np.inf).max(axis=0)
    return np.where(candidates, np.maximum(scores, _WORST_SCORE), _WRONG_SCRIPT).take(
        vocabulary.numbers, axis=1
    )


def _predict_languages(
    model: LanguageModel, switch_penalty: float, texts: list[str]
) -> tuple[list, np.ndarray, list]:
    predictions = [UNDETERMINED] * len(texts)
    confidence = np.zeros(len(texts))
    spans = [[] for _ in texts]
    words = WordBatch(texts, unicode_alphabet(_LETTER_PATTERN))
    if not model.languages:
        return predictions, confidence, spans
    scores = _score_words(model, words)
    letter_offsets = lengths_to_offsets(words.ends - words.starts)
    for doc_idx in np.flatnonzero(np.diff(words.bounds)):
        word_start, word_end, doc_offset = (
            words.bounds[doc_idx],
            words.bounds[doc_idx + 1],
            words.origins[doc_idx],
        )
        runs = [
            (word_start + start, word_start + end, state)
            for start, end, state in viterbi(
                scores[:, word_start:word_end], switch_penalty
            )
        ]
        letter_counts = np.zeros(len(model.languages))
        for start, end, state in runs:
            letter_counts[state] += letter_offsets[end] - letter_offsets[start]
            spans[doc_idx].append(
                (
                    words.starts[start] - doc_offset,
                    words.ends[end - 1] - doc_offset,
                    model.languages[state],
                )
            )
        best_idx = letter_counts.argmax()
        logits = sum(
            scores[:, start:end].sum(axis=1, dtype=float)
            for start, end, state in runs
            if state == best_idx
        )
        predictions[doc_idx] = model.languages[best_idx]
        confidence[doc_idx] = (
            letter_counts[best_idx]
            / letter_counts.sum()
            * np.exp(logits[best_idx] - np.logaddexp.reduce(logits))
        )
    return predictions, confidence, spans
