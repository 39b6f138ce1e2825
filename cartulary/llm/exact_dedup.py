"""Sort-based exact deduplication that compares full texts."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartulary.llm.batches import map_batches, row_key, stored, to_utf8_bytes

# Range partition bounds use only this prefix of a text, so the collected sample does not grow with text length.
SORT_PREFIX_BYTES = 32
_RUNS_PER_PARTITION = 2**36


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes.lower,
    keep: str = "smallest",
) -> DataFrame:
    """Group documents whose normalised UTF-8 bytes are identical. The default normalisation is ASCII lowercasing.

    The bytes are range-partitioned on sampled bounds, Spark's external sort makes equal texts adjacent,
    and each text is compared in full with the previous one. The partition key includes the digest and id,
    so a common prefix or a very large duplicate group is spread over many partitions. Only the first and
    last run of a partition can cross a partition boundary, and those runs are also compared in full.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's ``smallest`` or ``largest`` id),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised bytes) and the input's ``row_key``.

    Null text is treated as empty. Exactly one row per group is kept, even with duplicate rows; a null id is
    kept only if the group has no other id. Other columns are ignored. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    normalised_df = map_batches(
        docs.select(F.col("doc_id").cast("long"), row_key(), to_utf8_bytes("text")),
        partial(_normalise_batches, normalise),
        "doc_id long, row_key long, head binary, digest binary, content binary",
    )
    partitioned_df = normalised_df.repartitionByRange("head", "digest", id_order)
    sorted_df = partitioned_df.sortWithinPartitions(
        "head", "digest", "content", id_order
    ).drop("head")
    schema = "run long, doc_id long, row_key long, digest binary, leads boolean, size long, edge_content binary"
    grouped_df = stored(map_batches(sorted_df, _assign_duplicate_groups, schema))

    runs = grouped_df.where("size IS NOT NULL")
    interior_runs = runs.where("edge_content IS NULL").selectExpr(
        "run", "doc_id AS keep_id", "size", "true AS wins"
    )
    boundary_window = Window.partitionBy("edge_content").orderBy(id_order, "run")
    boundary_runs = runs.where("edge_content IS NOT NULL").select(
        "run",
        F.first("doc_id").over(boundary_window).alias("keep_id"),
        F.sum("size").over(Window.partitionBy("edge_content")).alias("size"),
        (F.row_number().over(boundary_window) == 1).alias("wins"),
    )
    members = grouped_df.where("size IS NULL").select(
        "run", "doc_id", "row_key", "digest", "leads"
    )
    return members.join(
        interior_runs.unionByName(boundary_runs), "run", "left"
    ).selectExpr(
        "doc_id",
        "IF(size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "leads AND coalesce(wins, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row_key",
    )


def _normalise_batches(
    normalise: Callable[[bytes], bytes], batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        contents = [normalise(text) for text in batch.column(2).to_pylist()]
        prefixes = [content[:SORT_PREFIX_BYTES] for content in contents]
        yield *batch.columns[:2], prefixes, [
            hashlib.sha256(content).digest() for content in contents
        ], contents


def _assign_duplicate_groups(batches: Iterator[pa.RecordBatch]):
    """Assign an id to each run of equal texts in a sorted partition, materialising one text at a time.

    Yields one row per document, plus a summary row with the ``size`` and first document id of each run that
    has duplicates or touches a partition boundary. Summaries of boundary runs also include the content.
    """
    first_run_id = TaskContext.get().partitionId() * _RUNS_PER_PARTITION
    run_id = first_run_id - 1
    first_doc_id = None
    size = 0
    previous = None
    for batch in batches:
        ids, keys, digests, contents = batch.columns
        is_run_start = np.zeros(batch.num_rows, bool)
        summaries = []
        base_run_id = run_id
        for position, (doc_id, content) in enumerate(zip(ids.to_pylist(), contents)):
            if (current := content.as_py()) != previous:
                if size > 1 or run_id == first_run_id:
                    summaries.append(
                        (
                            run_id,
                            first_doc_id,
                            None,
                            None,
                            None,
                            size,
                            previous if run_id == first_run_id else None,
                        )
                    )
                run_id, first_doc_id, size, previous, is_run_start[position] = (
                    run_id + 1,
                    doc_id,
                    0,
                    current,
                    True,
                )
            size += 1
        nulls = [None] * batch.num_rows
        yield base_run_id + np.cumsum(
            is_run_start
        ), ids, keys, digests, is_run_start, nulls, nulls
        if summaries:
            yield map(list, zip(*summaries))
    if size:
        yield [run_id], [first_doc_id], [None], [None], [None], [size], [previous]
