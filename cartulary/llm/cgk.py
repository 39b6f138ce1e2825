"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance for verifying candidates.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016): at each step, a random walk outputs the
symbol at its pointer and advances by a random bit that depends on the step and the symbol. The walks over two
similar strings diverge at an edit and soon resynchronize, so a small edit distance maps to a small Hamming
distance. Each hash key is built from bits sampled at a few positions of the embedding.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from cartulary.llm.words import combine_hashes, mix64

KEYS_PER_WALK = 4
POSITIONS_PER_KEY = 3
MAX_WALKS = 128
_SAMPLE_MASK = np.uint64(0xFFFF)
_NUM_TRIALS = 300


def embed(windows: np.ndarray, walks: int) -> np.ndarray:
    """Return the CGK embeddings of each row of ``windows``, indexed by ``[step, walk, window]`` and zero-padded."""
    num_windows, width = windows.shape
    # A zero symbol never advances the pointer, so each walk stops at the padding after its window.
    symbols = np.pad(windows.astype(np.uint32), ((0, 0), (0, 1))).ravel()
    pointers = np.tile(np.arange(num_windows) * (width + 1), (walks, 1))
    embeddings = np.empty((2 * width, walks, num_windows), np.uint32)
    for step_output, multipliers in zip(
        embeddings, _generate_walk_multipliers(2 * width, walks)
    ):
        symbols.take(pointers, out=step_output, mode="clip")
        pointers += (step_output * multipliers) >> 31
    return embeddings


def keys(windows: np.ndarray, walks: int) -> np.ndarray:
    """Return the LSH keys of each row of ``windows``, indexed by ``[key, window]``."""
    walk_indices, steps = _sample_key_positions(windows.shape[1], walks)
    sampled_bits = embed(windows, walks)[steps, walk_indices] & _SAMPLE_MASK
    return combine_hashes(
        *sampled_bits, np.arange(len(walk_indices), dtype=np.uint64)[:, None]
    )


@cache
def walks_for(width: int, edits: int, recall: float) -> int:
    """Return the minimum number of walks for a window and an edited copy to share a key with probability ``recall``.

    The published bounds are far too loose for sizing an index, so this is estimated on random strings.
    """
    if edits == 0:
        return 1
    rng = np.random.default_rng([width, edits])
    originals = rng.integers(1, 2**63, (_NUM_TRIALS, width + edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(row, width, edits, rng) for row in originals.tolist()],
        np.uint64,
    )
    for walk_limit in (MAX_WALKS // 4, MAX_WALKS):
        collisions = keys(originals[:, :width], walk_limit) == keys(edited, walk_limit)
        meets_recall = np.logical_or.accumulate(collisions).mean(axis=1) >= recall
        if meets_recall[-1]:
            return int(meets_recall.argmax()) // KEYS_PER_WALK + 1
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {edits} edits in {width} words."
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such match's end.

    Implements the bit-parallel algorithm of Myers (1999), with one bit per pattern position. ``vp``/``vn`` and
    ``hp``/``hn`` are the positive/negative vertical and horizontal delta vectors; ``d0`` marks zero diagonal deltas.
    """
    pattern_masks = {}
    for position, symbol in enumerate(pattern):
        pattern_masks[symbol] = pattern_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        xv = pattern_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        if distance < best[0]:
            best = distance, end
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best


@cache
def _generate_walk_multipliers(steps: int, walks: int) -> np.ndarray:
    """Return an odd multiplier per step and walk. The top bit of its product with a symbol is the pointer increment."""
    seeds = np.arange(1, steps + 1, dtype=np.uint64)[:, None] << 32 | np.arange(
        walks, dtype=np.uint64
    )
    return (mix64(seeds) | 1).astype(np.uint32)[:, :, None]


@cache
def _sample_key_positions(width: int, walks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the walk index and the sampled steps for each key.

    A key's positions are a few steps apart, because two embeddings match in contiguous runs but adjacent
    steps often repeat a symbol.
    """
    stride = min(max(width // 2, 1), 5)
    start_limit = max(2 * width - stride * POSITIONS_PER_KEY, 1)
    starts = np.random.default_rng(width).integers(
        start_limit, size=MAX_WALKS * KEYS_PER_WALK
    )[: walks * KEYS_PER_WALK]
    steps = np.minimum(
        starts + stride * np.arange(POSITIONS_PER_KEY)[:, None], 2 * width - 1
    )
    return np.arange(walks).repeat(KEYS_PER_WALK), steps


def _apply_random_edits(
    symbols: list[int], width: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first ``width`` symbols after applying random substitutions, insertions and deletions to them."""
    edited = list(symbols)
    for position, edit_type, symbol in rng.integers(
        [width, 3, 2**62], size=(edits, 3)
    ).tolist():
        edited[position : position + (edit_type != 1)] = [symbol] * (edit_type != 2)
    return edited[:width]
