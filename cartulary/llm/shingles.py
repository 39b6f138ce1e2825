"""Word shingle sets and their overlap across a corpus.

Shingles and sets are identified by 64-bit hashes. Documents with the same set are counted once throughout.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import (
    with_text_annotations,
    map_batches,
    row_key,
    stored,
    iter_text_chunks,
    to_utf8_bytes,
)
from cartulary.llm.words import (
    WHITESPACE_PATTERN,
    WordBatch,
    ascii_alphabet,
    combine_hashes,
    lengths_to_offsets,
    find_run_starts,
)
from cartulary.operators.primitives.frames import filter_by_keys

# Number of shingles a task pre-aggregates at a time, and the average number per counting bucket.
BLOCK_SHINGLES = 1_000_000
# Sentinel owner id for a shingle already known to occur in multiple sets.
_MULTIPLE_OWNERS = 0


def compute_shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text of 1 to ``width`` words yields one shingle."""
    words = WordBatch(texts, ascii_alphabet(WHITESPACE_PATTERN))
    # Zero-pad each text so that no shingle spans two texts.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
    shingles = combine_hashes(
        *(padded[shift : len(padded) - width + shift] for shift in range(width))
    )
    shingle_sets = []
    for text_idx, (word_start, word_end) in enumerate(pairwise(words.bounds.tolist())):
        start = word_start + text_idx * width
        count = max(word_end - word_start - width + 1, min(word_end - word_start, 1))
        sorted_shingles = np.sort(shingles[start : start + count])
        shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
    return shingle_sets


def get_set_members(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``set_id`` and set ``size``, plus a ``row_key`` for looking up its text."""

    def compute_ids_and_sizes(texts):
        shingle_sets = compute_shingle_sets(texts, width)
        return [_compute_set_id(shingles) for shingles in shingle_sets], [
            len(shingles) for shingles in shingle_sets
        ]

    return stored(
        with_text_annotations(
            _with_row_key(docs),
            "text",
            compute_ids_and_sizes,
            "set_id long, size long",
            ["doc_id", "row_key"],
        )
    )


def find_shared_parts(
    docs: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Summarise the shared shingles of the candidate sets that may reach the Jaccard ``threshold``.

    Shingles that occur in exactly the same sets, such as those of one passage, are grouped into a *part*.
    Returns ``set_id``, ``size`` and ``parts``: the ``frequency`` (in sets), id and ``weight`` (in shingles) of
    each shared part, by ascending frequency. The rest of ``size`` counts shingles found in no other candidate.
    """
    sets = stored(
        members.where("size > 0")
        .groupBy("set_id", "size")
        .agg(F.min("row_key").alias("row_key"))
    )
    unique_counts = _count_unique_shingles(
        docs, width, threshold, sets.agg(F.sum("size")).first()[0] or 0
    )
    candidates = sets.join(unique_counts, "set_id", "left").where(
        f"(size - coalesce(private, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    )

    def compute_ids_and_shingles(texts):
        shingle_sets = compute_shingle_sets(texts, width)
        values = pa.ListArray.from_arrays(
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )
        return [_compute_set_id(shingles) for shingles in shingle_sets], values

    texts = filter_by_keys(_with_row_key(docs), stored(candidates.select("row_key")))
    # Deduplicate by key in case a row is repeated. Repartitioning also spreads the few texts evenly.
    texts = texts.repartition("row_key").dropDuplicates(["row_key"])
    shingled = stored(
        with_text_annotations(
            texts,
            "text",
            compute_ids_and_shingles,
            "set_id long, shingles array<long>",
            [],
        )
    )
    exploded = shingled.selectExpr("set_id", "explode(shingles) AS shingle")
    frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.bit_xor("set_id").alias("part")
    )
    shared = exploded.join(stored(frequencies.where("frequency > 1")), "shingle")
    part_weights = shared.groupBy("set_id", "frequency", "part").count()
    parts = F.sort_array(
        F.collect_list(F.struct("frequency", "part", F.col("count").alias("weight")))
    )
    return (
        part_weights.groupBy("set_id")
        .agg(parts.alias("parts"))
        .join(sets.drop("row_key"), "set_id")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), row_key(), "text")


def _compute_set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def _count_unique_shingles(
    docs: DataFrame, width: int, threshold: Fraction, total: int
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each set.

    Unique shingles sort first under prefix filtering, and most sets have enough to fill their prefix, which
    rules out any match. To show this, it is enough to sample twice the prefix fraction of the hash range and
    count by truncated keys. Both approximations can only lower the bound, so they add join candidates but
    never drop a matching pair.
    """
    sample_fraction = min(2 * (1 - threshold), 1)
    buckets = int(total * sample_fraction) // BLOCK_SHINGLES + 1
    partition_fn = partial(
        _partition_shingles, width, int(sample_fraction * (2**64 - 1)), buckets
    )
    bucketed = map_batches(
        docs.select(to_utf8_bytes("text")),
        partition_fn,
        "bucket long, keys binary, owners binary, counts binary",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda rows: _count_unique_in_bucket(rows, buckets),
        "bucket long, owners binary, counts binary",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_unique_counts, "set_id long, private long"
    )


def _partition_shingles(
    width: int, highest: int, buckets: int, batches: Iterator[pa.RecordBatch]
):
    block, block_size = {}, 0
    for _, texts in iter_text_chunks(batches):
        for shingles in compute_shingle_sets(texts, width):
            block[_compute_set_id(shingles)] = sampled = shingles[shingles <= highest]
            block_size += len(sampled) + 1
        if block_size >= BLOCK_SHINGLES:
            yield _partition_block(block, buckets)
            block, block_size = {}, 0
    if block:
        yield _partition_block(block, buckets)


def _partition_block(block: dict[int, np.ndarray], buckets: int) -> list:
    """Return one row per bucket with its deduplicated shingles' keys and their run-length encoded set ids."""
    shingles = np.concatenate(list(block.values()))
    set_ids = np.repeat(
        np.fromiter(block, np.int64),
        [len(shingle_set) for shingle_set in block.values()],
    )
    order = np.argsort(shingles)
    duplicates = np.flatnonzero(np.diff(shingles[order]) == 0)
    set_ids[order[duplicates]] = _MULTIPLE_OWNERS
    shingles = np.delete(shingles, order[duplicates + 1])
    set_ids = np.delete(set_ids, order[duplicates + 1])
    bucket_ids, order, offsets = _grouped((shingles >> 32) % np.uint64(buckets))
    keys = shingles[order].astype(np.uint32)
    set_ids = set_ids[order]
    run_starts = np.union1d(find_run_starts(set_ids), offsets[:-1])
    run_lengths = np.diff(run_starts, append=len(keys)).astype(np.uint32)
    run_offsets = np.searchsorted(run_starts, offsets)
    return [
        bucket_ids,
        _encode_binary(keys, offsets),
        _encode_binary(set_ids[run_starts], run_offsets),
        _encode_binary(run_lengths, run_offsets),
    ]


def _count_unique_in_bucket(rows: pa.Table, buckets: int) -> pa.Table:
    """Count the keys in one bucket that belong to a single set, and partition the counts by set id."""
    keys = _decode_binary(rows["keys"], np.uint32)
    order = np.argsort(keys)
    set_ids = np.repeat(
        _decode_binary(rows["owners"], np.int64),
        _decode_binary(rows["counts"], np.uint32),
    )[order]
    run_starts = find_run_starts(keys[order])
    min_ids = np.minimum.reduceat(set_ids, run_starts)
    max_ids = np.maximum.reduceat(set_ids, run_starts)
    set_ids, counts = np.unique(
        min_ids[(min_ids == max_ids) & (min_ids != _MULTIPLE_OWNERS)],
        return_counts=True,
    )
    bucket_ids, order, offsets = _grouped(set_ids % buckets)
    set_ids = _encode_binary(set_ids[order], offsets)
    counts = _encode_binary(counts[order].astype(np.uint32), offsets)
    return pa.table({"bucket": bucket_ids, "owners": set_ids, "counts": counts})


def _sum_unique_counts(rows: pa.Table) -> pa.Table:
    counts = _decode_binary(rows["counts"], np.uint32).astype(np.int64)
    partial_counts = pa.table(
        {"set_id": _decode_binary(rows["owners"], np.int64), "count": counts}
    )
    totals = partial_counts.group_by("set_id", use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "private"})


def _encode_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each slice of ``values`` delimited by ``offsets`` as one binary value."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _decode_binary(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group non-negative values. Return the distinct values, the stable sort order and the group offsets in it."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    run_starts = find_run_starts(values[order])
    return (
        values[order[run_starts]].astype(np.int64),
        order,
        np.append(run_starts, len(values)),
    )
