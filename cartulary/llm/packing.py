"""Best-fit bin packing of token pieces into training sequences, in bulk-synchronous steps.

Each step range-partitions and sorts the unassigned pieces together with the gaps (free space in open
sequences) by descending size. Best fit then reduces to bracket matching: with gaps as opening brackets and
pieces as closing ones, each piece matches the smallest gap that fits it and is not taken by an earlier piece.
Matching brackets are adjacent at the same depth, so this needs only a running count and a window partitioned
by depth. Each depth has at most two rows per size, so many equal-length pieces do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartulary.llm.batches import quoted_col, stored
from cartulary.operators.primitives.frames import union
from cartulary.session import configure, materialize

ROWS_PER_TASK = 1_000_000


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row to a sequence so that no sequence's total ``length`` exceeds ``capacity``.

    Adds a zero-based ``sequence_id`` and an ``offset`` (contiguous from 0 within a sequence), replacing existing
    columns with those names. Packing uses only the lengths; the other columns are joined back at the end.

    Ties on length are broken by input order, and duplicate rows are separate pieces. Rows with a null or zero
    length get no sequence. A length above ``capacity`` raises ``ValueError``. Empty input returns an empty DataFrame.
    """
    spark = configure(pieces.sparkSession)
    passthrough_cols = [
        quoted_col(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    keyed_df = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("key"),
            F.struct(*passthrough_cols).alias("piece"),
        )
    )
    pending_df = keyed_df.selectExpr(
        "false AS is_gap", "key", "bigint(piece.length) AS size"
    ).where("size > 0")
    assignment_dfs = [
        spark.sql("SELECT 0L AS key, 0L AS sequence_id, 0L AS offset LIMIT 0")
    ]
    num_rows, num_sequences = pending_df.count(), 0
    while True:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
        )
        ordered = _range_partition_and_sort(pending_df.coalesce(num_partitions))
        plan = _plan_step(ordered, capacity)
        if plan is None:
            break
        step_df = materialize(
            _assign_offsets(
                _match_pieces_to_gaps(ordered, plan, num_sequences, capacity), capacity
            )
        )
        assigned_df = step_df.where("NOT is_gap AND sequence_id IS NOT NULL")
        assignment_dfs.append(
            assigned_df.select("key", "sequence_id", "offset").coalesce(num_partitions)
        )
        pending_df = _get_remaining_pieces_and_gaps(step_df)
        num_rows = plan.rows
        num_sequences = num_sequences + plan.new_sequences
    return keyed_df.join(union(*assignment_dfs), "key", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of each sequence, returning ``sequence_id``, ``ids`` and the piece ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    concat_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return grouped_df.where("sequence_id IS NOT NULL").selectExpr(
        "sequence_id", concat_expr, "parts.offset AS offsets"
    )


@dataclass(frozen=True)
class _StepPlan:
    """Cross-partition state computed on the driver before each matching step."""

    carries: pa.Table
    rows: int
    new_sequences: int
    slots_of_new: int


def _range_partition_and_sort(pending_df: DataFrame) -> DataFrame:
    """Sort pieces and gaps, adding a ``place`` that increases in sort order and is consecutive within a partition."""
    sort_cols = F.desc("size"), F.desc("is_gap"), "key"
    ordered = pending_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        ordered.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def _plan_step(ordered: DataFrame, capacity: int) -> _StepPlan | None:
    """Compute the starting depth of each run of equal-size pieces or gaps, or return None if no pieces remain.

    There are at most ``2 * capacity`` runs, plus one per partition. Each gap is divided into slots sized for
    the longest piece that fits it, so that short pieces do not need one step each.
    """
    runs = ordered.groupBy("range", "size", "is_gap").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    runs = runs.toArrow().sort_by("first")
    size, is_gap, row_counts = (
        runs[name].to_numpy() for name in ("size", "is_gap", "rows")
    )
    lengths = np.unique(size[~is_gap])
    if not len(lengths):
        return None
    if lengths[-1] > capacity:
        raise ValueError(
            f"A piece of length {lengths[-1]} does not fit a sequence of {capacity}."
        )
    slots = size // lengths[np.maximum(np.searchsorted(lengths, size, "right") - 1, 0)]
    depth_delta = np.where(is_gap, slots, -1)
    depth = np.cumsum(depth_delta * row_counts) - depth_delta * row_counts
    run_depths = (
        runs.drop_columns("rows")
        .append_column("climb", [depth_delta])
        .append_column("depth", [depth])
    )

    # Open only a lower bound on the new sequences needed: enough for the tokens that large enough gaps cannot hold,
    # and one sequence per piece above half the capacity, one per two pieces above a third, and so on.
    min_new_sequences = -(
        -np.cumsum(np.where(is_gap, -size, size) * row_counts).max() // capacity
    )
    for length in lengths:
        num_unassigned = (
            row_counts[~is_gap & (size >= length)].sum()
            - (row_counts * (size // length))[is_gap].sum()
        )
        min_new_sequences = max(
            min_new_sequences, -(-num_unassigned // (capacity // length))
        )
    return _StepPlan(
        run_depths.filter(depth_delta != 0),
        int(row_counts.sum()),
        max(int(min_new_sequences), 0),
        int(capacity // lengths[-1]),
    )


def _match_pieces_to_gaps(
    ordered: DataFrame, plan: _StepPlan, num_sequences: int, capacity: int
) -> DataFrame:
    """Add the ``sequence_id`` and its free capacity (``room``) to each gap and each piece matched to a slot."""
    run_depths_df = F.broadcast(
        ordered.sparkSession.createDataFrame(plan.carries).coalesce(1)
    )
    brackets_df = ordered.join(run_depths_df, ["range", "size", "is_gap"]).selectExpr(
        "is_gap",
        "key",
        "size",
        "place",
        "depth + (place - first) * climb + IF(is_gap, 1, 0) AS depth",
        "explode(sequence(0L, abs(climb) - 1)) AS slot",
    )
    depth_window = Window.partitionBy(F.col("depth") + F.col("slot")).orderBy("place")
    existing_gap = F.when(F.col("is_gap"), F.struct("key", "size"))
    # Unmatched pieces have depths 0, -1, -2, ..., which serve as their rank when assigning new sequences.
    new_gap = F.expr(
        f"""IF(-depth < {plan.new_sequences * plan.slots_of_new}L,
               struct({num_sequences}L + -depth DIV {plan.slots_of_new} AS key, {capacity}L AS size), NULL)"""
    )
    matched_df = brackets_df.withColumn(
        "gap", F.coalesce(existing_gap, F.lag(existing_gap).over(depth_window), new_gap)
    ).where("slot = 0")
    return matched_df.selectExpr(
        "is_gap", "key", "size", "place", "gap.key AS sequence_id", "gap.size AS room"
    )


def _assign_offsets(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets within each sequence, with the remaining capacity (``room``) on its last row."""
    unmatched_key = F.when(F.col("sequence_id").isNull(), F.col("key"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_key).orderBy("place")
    cumulative_size = F.sum(F.expr("IF(is_gap, 0, size)")).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return matched_df.select(
        "is_gap",
        "key",
        "size",
        "sequence_id",
        (capacity - F.col("room") + cumulative_size - F.col("size")).alias("offset"),
        F.when(
            F.lead("place").over(sequence_window).isNull(),
            F.col("room") - cumulative_size,
        ).alias("room"),
    )


def _get_remaining_pieces_and_gaps(step_df: DataFrame) -> DataFrame:
    """Return the unmatched pieces and updated gaps for the next step."""
    return step_df.where("sequence_id IS NULL OR room > 0").selectExpr(
        "sequence_id IS NOT NULL AS is_gap",
        "coalesce(sequence_id, key) AS key",
        "coalesce(room, size) AS size",
    )
