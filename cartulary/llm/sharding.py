"""Partition a corpus into size-limited shards using extendible hashing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import broadcast_if_small, quoted_col, stored
from cartulary.session import configure

# Fixed size added to every row, so that empty texts also count towards the shard size limit.
ROW_OVERHEAD_BYTES = 16
# Number of additional hash bits each pass uses to split buckets that are still oversized.
BITS_PER_PASS = 8
_HASH_BITS = 62
_SHARD_COLUMNS = ("shard", "shard_bytes", "n_bytes")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add each document's ``shard``, the total shard size (``shard_bytes``) and the document size (``n_bytes``).

    A shard's name is ``s`` followed by the hash prefix its documents share. Starting from a single bucket,
    only buckets above ``max_bytes`` are split on the next bit, so adding documents changes only the shards
    that overflow. Hashing both id and text distributes duplicates and large sources evenly.

    A document's size is its UTF-8 text length (0 for null) plus ``ROW_OVERHEAD_BYTES``. A document that exceeds
    the limit, alone or combined with rows that have the same id and text, gets its own shard. Null ids are
    hashed like any other value. Input columns are passed through unless they collide with an output column.
    Empty input returns an empty DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    configure(docs.sparkSession)
    passthrough_cols = [
        quoted_col(name) for name in docs.columns if name.lower() not in _SHARD_COLUMNS
    ]
    hashed_df = docs.select(
        F.struct(*passthrough_cols).alias("doc"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS).alias(
            "hash"
        ),
        F.expr(f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L").alias(
            "n_bytes"
        ),
    )
    unassigned_df = stored(hashed_df.drop("doc"))
    total_bytes = unassigned_df.agg(F.sum("n_bytes")).first()[0] or 1
    # Two more bits than a uniform distribution needs are almost always enough to assign every row in one pass.
    min_depth = 0
    max_depth = max(math.ceil(math.log2(total_bytes / max_bytes)), 0) + 2
    bucket_cols = []
    while True:
        directory_df = _build_bucket_directory(
            unassigned_df, min_depth, max_depth, max_bytes
        )
        join_condition = F.shiftright("hash", _HASH_BITS - max_depth) == F.col("slot")
        bucket_cols.append(f"bucket{max_depth}")
        hashed_df = hashed_df.join(
            directory_df.withColumnRenamed("bucket", bucket_cols[-1]),
            join_condition,
            "left",
        ).drop("slot")
        unassigned_df = stored(
            unassigned_df.join(directory_df, join_condition, "left_anti")
        )
        if unassigned_df.isEmpty():
            break
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, _HASH_BITS)
    return hashed_df.select(
        "doc", "n_bytes", F.coalesce(*bucket_cols).alias("bucket")
    ).selectExpr(
        "doc.*",
        "concat('s', lpad(bin(bucket.prefix), bucket.depth, '0')) AS shard",
        "bucket.n_bytes AS shard_bytes",
        "n_bytes",
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = 64 * 2**20
) -> DataFrame:
    """Write one Parquet file per shard under a new ``output_dir`` and return the data read back from it.

    The output of ``assign_shards`` is partitioned into ``shard=<name>`` directories.
    """
    assigned_df = assign_shards(docs, max_bytes)
    assigned_df.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(output_dir)


def _build_bucket_directory(
    hashed_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``max_depth``-bit ``slot`` to its ``bucket``: the shortest prefix that fits or cannot be split.

    Slots that still need splitting at ``max_depth`` are omitted.
    """
    agg_exprs = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    slots_df = hashed_df.selectExpr(
        f"shiftright(hash, {_HASH_BITS - max_depth}) AS slot",
        "n_bytes",
        "hash low",
        "hash high",
    )
    prefixes_df = (
        slots_df.groupBy("slot")
        .agg(*agg_exprs)
        .selectExpr("*", f"explode(sequence({min_depth}, {max_depth})) AS depth")
    )
    prefixes_df = stored(
        prefixes_df.withColumn(
            "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")
        )
    )
    valid_buckets_df = (
        prefixes_df.groupBy("depth", "prefix")
        .agg(*agg_exprs)
        .where(f"n_bytes <= {max_bytes} OR low = high")
    )
    candidates_df = prefixes_df.select("slot", "depth", "prefix").join(
        valid_buckets_df, ["depth", "prefix"]
    )
    directory_df = candidates_df.groupBy("slot").agg(
        F.min(F.struct("depth", "prefix", "n_bytes")).alias("bucket")
    )
    return broadcast_if_small(stored(directory_df))
