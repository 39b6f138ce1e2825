"""Read and update version tables (SCD Type 2), where each row is valid for a range of transactions.

Histories may be inconsistent. Where versions of an id overlap, the one that started last takes
precedence, and an earlier version that ends later becomes effective again afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import DELETE
from cartulary.functions.columns import named
from cartulary.functions.dates import MAX_LONG
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.intervals import find_previous_smaller
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    next_non_null,
    latest,
    running_max,
    scan,
)
from cartulary.session import materialize

VERSION_KEY = ("id", "transaction_id")
VERSION_COLUMNS = (*VERSION_KEY, "end_transaction_id", "operation_type")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest open version of each id, excluding ids where that version is a delete."""
    latest_open = last_row_per_group(
        versions.where("end_transaction_id IS NULL"), ["id"], ["transaction_id"]
    )
    return latest_open.where(f"operation_type != {DELETE}")


def spans(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-overlapping ``[valid_from, valid_to)`` intervals per id, with the effective version's columns."""
    intervals = versions.select(*dict.fromkeys([*VERSION_COLUMNS, *columns]))
    intervals = extend(
        intervals,
        valid_from="transaction_id",
        valid_to=f"coalesce(end_transaction_id, {MAX_LONG})",
    )
    with_successor = scan(
        intervals.where("valid_from < valid_to"),
        ["id"],
        ["valid_from"],
        successor=next_non_null("struct(valid_from, valid_to)"),
        furthest_end=running_max("valid_to"),
    )
    with_successor = extend(
        with_successor, next_from=f"coalesce(successor.valid_from, {MAX_LONG})"
    )
    flagged = extend(
        with_successor,
        outlasts="valid_to > successor.valid_to",
        leaves_gap="valid_to < least(next_from, furthest_end)",
    )
    overlapping = materialize(flagged.where("outlasts OR leaves_gap"))
    effective = extend(with_successor, valid_to="least(valid_to, next_from)")
    if not overlapping.where("leaves_gap").isEmpty():
        effective = union(effective, _get_resumed_intervals(overlapping))
    return effective.where(f"operation_type != {DELETE}").select(
        "id", "valid_from", "valid_to", *columns
    )


def as_of_join(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    output_col: str,
    window: SlicedWindow | None = None,
    turn: str = "0L",
) -> DataFrame:
    """Add struct ``output_col`` with the columns of the interval for id ``key`` as of each probe's ``transaction_id``.

    Probes and intervals are merged in transaction order, so a long history is read once rather than
    once per probe. ``turn`` is a tie breaker that allows probes sharing a transaction, or with a null key or
    transaction, to be split into slices too. Pass a ``window`` from ``build_as_of_window`` if the probes are expensive.
    """
    value_cols = [
        column
        for column in intervals.columns
        if column not in ("id", "valid_from", "valid_to")
    ]
    interval_starts = intervals.select(
        F.col("id").alias(key),
        *named(
            transaction_id="valid_from",
            _span=F.struct("valid_to", F.struct(*value_cols).alias("values")),
        ),
    )
    window = window or build_as_of_window(probes, interval_starts, key, turn)
    merged = window.scan(
        union(extend(probes, turn=turn), interval_starts), _span=latest("_span")
    ).where("turn IS NOT NULL")
    return merged.select(
        *probes.columns,
        F.expr("IF(transaction_id < _span.valid_to, _span.values, NULL)").alias(
            output_col
        ),
    )


def build_as_of_window(
    probes: DataFrame, changes: DataFrame, key: str, turn: str
) -> SlicedWindow:
    """Build a window per key ordered by transaction, then ``turn``. Changes have a null ``turn`` and sort first."""
    sort_keys = union(
        probes.selectExpr(key, "transaction_id", f"{turn} AS turn"),
        changes.select(key, "transaction_id"),
    )
    return SlicedWindow(sort_keys, [key], ["transaction_id", "turn"])


def with_business_as_of(
    probes: DataFrame,
    ledger: DataFrame,
    versions: DataFrame,
    columns: Sequence[str],
    turn: str = "filing_id",
) -> DataFrame:
    """Add struct ``version`` with the business as of each probe's transaction. Probes are filings from ``ledger``."""
    return as_of_join(
        probes,
        spans(versions, columns),
        "business_id",
        "version",
        history_ordering(ledger, versions),
        turn,
    )


def history_ordering(ledger: DataFrame, versions: DataFrame) -> SlicedWindow:
    """Build a window over each business's versions and filings, ordered by transaction and then filing id."""
    return build_as_of_window(
        ledger, versions.withColumnRenamed("id", "business_id"), "business_id", "id"
    )


def build_version_upserts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into a version table: new versions chained per id, and the stored versions they close.

    ``changes`` must have the table's columns except ``end_transaction_id``, at most one row per id and transaction,
    and transaction ids greater than all stored ones, except for versions being rewritten. It is read more than once.
    """
    new_versions = scan(
        changes,
        ["id"],
        ["transaction_id"],
        end_transaction_id=next_non_null("transaction_id"),
    )
    first_changes = changes.groupBy("id").agg(
        F.min("transaction_id").alias("changed_at")
    )
    closed = (
        stored.where("end_transaction_id IS NULL")
        .join(first_changes, "id")
        .where("transaction_id < changed_at")
    )
    closed = extend(closed, end_transaction_id="changed_at")
    return union(closed, new_versions).select(*stored.columns)


def _get_resumed_intervals(overlapping: DataFrame) -> DataFrame:
    """Return the intervals within gaps where an earlier version is effective again because later ones have ended.

    When a version ends inside a gap, the most recently started version that ends later becomes
    effective. This takes one search per end point, regardless of how many versions overlap there.
    """
    gaps = overlapping.where("leaves_gap").selectExpr(
        "id", "valid_to AS valid_from", "next_from AS valid_to", "next_from"
    )
    ends_in_gaps = as_of_join(
        overlapping.selectExpr("id", "valid_to AS transaction_id"), gaps, "id", "gap"
    ).where("gap IS NOT NULL")
    probes = ends_in_gaps.selectExpr(
        "id",
        "transaction_id AS valid_from",
        "-transaction_id AS shortness",
        "gap.next_from",
    )
    candidates = extend(overlapping.where("outlasts"), shortness="-valid_to").drop(
        "next_from"
    )
    resume_points = (
        find_previous_smaller(probes, candidates, "id", "valid_from", "shortness")
        .where("found IS NOT NULL")
        .groupBy("id", F.col("found.time").alias("transaction_id"), "next_from")
        .agg(F.min("valid_from").alias("resumed_at"))
    )
    resumed = candidates.join(resume_points, list(VERSION_KEY))
    return materialize(
        extend(resumed, valid_from="resumed_at", valid_to="least(valid_to, next_from)")
    )
