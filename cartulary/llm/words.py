"""Vectorised word splitting and hashing for batches of texts.

An *alphabet* is a lookup table that maps each code point to its normalised symbol, or to a space for separators.
"""

import sys
from functools import cache, cached_property

import numpy as np
import regex
import xxhash

SPACE = ord(" ")
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# Flags symbols from scripts written without spaces; each flagged symbol is treated as a word.
_STANDALONE_FLAG = 1 << 24
_HASH_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes modulo a power of two collide on some long, regular strings, so longer words use xxHash.
_MAX_POLYNOMIAL_LENGTH = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(*hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = hashes[0] + np.uint64(seed)
    for next_hashes in hashes[1:]:
        combined = combined * np.uint64(_HASH_BASE) + next_hashes
    return mix64(combined)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return (
        code_points.astype("<u4", copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def members(character_class: str) -> np.ndarray:
    """Return all code points that match a regex character class."""
    return to_code_points(
        "".join(regex.findall(f"{character_class}+", _all_unicode_characters()))
    )


@cache
def ascii_alphabet(separators: str, lower_case: bool = True) -> np.ndarray:
    """Build an alphabet that splits on the character class ``separators`` and optionally lowercases A-Z only."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    if lower_case:
        alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[members(separators)] = SPACE
    return alphabet


@cache
def unicode_alphabet(letters: str = r"[\p{L}\p{M}\p{N}]") -> np.ndarray:
    """Build an alphabet that treats the character class ``letters`` as word characters and lowercases all scripts."""
    alphabet = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    word_chars = members(letters)
    alphabet[word_chars] = word_chars
    uppercase_chars = np.intersect1d(
        word_chars, members(r"[\p{Lu}\p{Lt}]"), assume_unique=True
    )
    alphabet[uppercase_chars] = [
        ord(char.lower()[0]) for char in from_code_points(uppercase_chars)
    ]
    standalone_chars = members(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
    )
    alphabet[
        np.intersect1d(word_chars, standalone_chars, assume_unique=True)
    ] += _STANDALONE_FLAG
    return alphabet


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


class WordBatch:
    """The words of a batch of texts, stored in one ``symbols`` array with a space around each text.

    Word ``i`` is ``symbols[starts[i]:ends[i]]``. Text ``t`` begins at symbol ``origins[t]`` and contains the
    words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: list[str], alphabet: np.ndarray):
        self.symbols = alphabet.take(to_code_points(" ".join(["", *texts, ""])))
        is_word_char = self.symbols != SPACE
        is_joinable = is_word_char & (self.symbols < _STANDALONE_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = self.hash_of(self.starts, self.ends)
        for word_idx in np.flatnonzero(
            self.ends - self.starts > _MAX_POLYNOMIAL_LENGTH
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.symbols[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def code_points_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the lowercased code points of the symbols at ``positions``."""
        return self.symbols[positions] & (_STANDALONE_FLAG - 1)

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span of symbols."""
        polynomial = (
            self._sums.take(ends - 1) - self._sums.take(starts - 1)
        ) * _compute_inverse_powers(starts)
        return mix64(polynomial + (ends - starts).astype(np.uint64))

    @cached_property
    def _sums(self) -> np.ndarray:
        terms = np.full(len(self.symbols), _HASH_BASE, np.uint64)
        np.cumprod(terms, out=terms)
        terms *= self.symbols
        return np.cumsum(terms, out=terms)


class HashIndex:
    """An index of sorted hashes with a bitmap prefilter that skips the binary search for most absent values."""

    def __init__(self, ordered: np.ndarray):
        self.hashes = ordered
        self._shift = 64 - min(len(ordered).bit_length() + 5, 24)
        self._bitmap = np.zeros(1 << (64 - self._shift), bool)
        self._bitmap[ordered >> self._shift] = True

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """Test each value for membership, with occasional false positives but no false negatives."""
        return self._bitmap.take((values >> self._shift).view(np.int64))

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``values`` and in the index of all matching pairs."""
        candidates = np.flatnonzero(self.may_hold(values))
        starts = np.searchsorted(self.hashes, values[candidates])
        counts = np.searchsorted(self.hashes, values[candidates], "right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)


def _compute_inverse_powers(exponents: np.ndarray) -> np.ndarray:
    """Compute powers of the hash base's modular inverse from two small lookup tables that cover any text length."""
    return _build_power_table(-1).take(exponents & 0xFFFF) * _build_power_table(
        -(2**16)
    ).take(exponents >> 16)


@cache
def _build_power_table(step: int) -> np.ndarray:
    """Return the hash base raised to the first ``2 ** 16`` multiples of ``step``, modulo ``2 ** 64``."""
    return np.uint64(pow(_HASH_BASE, step, 2**64)) ** np.arange(2**16, dtype=np.uint64)


@cache
def _all_unicode_characters() -> str:
    """Return a string of all code points except surrogates, which never occur in decoded text."""
    return from_code_points(np.r_[:0xD800, 0xE000 : sys.maxunicode + 1])
