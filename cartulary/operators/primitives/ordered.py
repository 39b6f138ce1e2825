"""Skew-tolerant running aggregates over ordered groups.

A plain window puts all rows of a business in one partition, and one business may account for a third
of the ledger. Here a large group is range-partitioned into slices by its sort key. Each slice runs its
own window, then merges in the aggregate of the preceding slices from a table with one row per slice.
Slice boundaries are estimated from a sample; they affect only how work is distributed, never the
result. When no group is large, the plan is a plain window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartulary.functions.columns import ColumnOrName, column
from cartulary.session import materialize

SLICE_ROWS_SETTING = "spark.cartulary.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Caps the boundaries collected to the driver and the broadcast slice table. Past this limit, slices get larger.
MAX_CUTS = 8192
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by its window function, per-slice aggregate and cross-slice merge function."""

    value: Column
    accumulate: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[Column]) -> Column:
        """Return the aggregate as a window expression."""
        window = Window.partitionBy(*partition_by).orderBy(
            *(F.desc(key) if self.backward else key for key in order_by)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if self.inclusive else -1
        )
        return self.accumulate(self.value).over(frame)


def running_count(condition: ColumnOrName = "true") -> RunningAggregate:
    """Count the rows that meet the condition, up to and including the current row. Defaults to the row number."""
    indicator = F.when(column(condition), 1).otherwise(0)
    return RunningAggregate(
        indicator,
        F.sum,
        lambda value, _: F.sum(value),
        lambda count, offset: count + F.coalesce(offset, F.lit(0)),
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum value up to and including the current row."""
    return RunningAggregate(
        column(value), F.min, lambda value, _: F.min(value), F.least
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(
        column(value), F.max, lambda value, _: F.max(value), F.greatest
    )


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        column(value),
        lambda value: F.last(value, ignorenulls=True),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the nearest non-null value before the current row."""
    return replace(latest(value), inclusive=False)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the nearest non-null value after the current row."""
    return replace(
        previous_non_null(value),
        total=lambda value, sort_key: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        backward=True,
    )


class SlicedWindow:
    """A window specification (ascending, nulls first) that splits large groups into slices.

    ``reference_df`` is read once to estimate the slice boundaries. It can be any DataFrame with a similar
    distribution of partition and sort keys, so a cheap column scan can replace rows that are expensive to compute.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ):
        self._by = list(partition_by)
        self._order = [column(key) for key in order_by]
        self._group = F.xxhash64(*partition_by)
        self._place = F.struct(
            *(
                key.alias(f"k{index}")
                for index, key in enumerate([self._group, *self._order])
            )
        )
        sort_keys = reference_df.select(self._place.alias("place"))
        self._place_type = sort_keys.schema["place"].dataType
        self._cuts = _sample_slice_boundaries(sort_keys)

    @property
    def has_large_groups(self) -> bool:
        """Whether any group is split into slices."""
        return bool(self._cuts)

    def in_large_group(self) -> Column:
        """Return a predicate for rows whose group is split into slices."""
        return self._group.isin(*{group_hash for group_hash, _ in self._cuts})

    def scan(
        self, df: DataFrame, *tie_breakers: ColumnOrName, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate. Tie breakers are appended to the sort order for this call."""
        partition_by = self._by
        order_by = [*self._order, *map(column, tie_breakers)]
        if not self._cuts:
            return df.withColumns(
                {
                    name: agg.over(partition_by, order_by)
                    for name, agg in aggregates.items()
                }
            )

        sliced = df.withColumn("_slice", self.slice_number())
        slice_key = [*partition_by, "_slice"]
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        slice_totals = (
            sliced.where(self.in_large_group())
            .groupBy(*slice_key)
            .agg(
                *(
                    agg.total(agg.value, F.struct(*order_by)).alias(carry_cols[name])
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_df = slice_totals.select(
            F.struct(*slice_key).alias("_cell"),
            *(
                replace(agg, value=F.col(carry_cols[name]), inclusive=False)
                .over(partition_by, [F.col("_slice")])
                .alias(carry_cols[name])
                for name, agg in aggregates.items()
            ),
        )
        return (
            sliced.withColumns(
                {
                    name: agg.over(slice_key, order_by)
                    for name, agg in aggregates.items()
                }
            )
            .join(
                F.broadcast(materialize(carry_df)),
                F.struct(*slice_key) == F.col("_cell"),
                "left",
            )
            .withColumns(
                {
                    name: agg.merge(F.col(name), F.col(carry_cols[name]))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_slice", "_cell", *carry_cols.values())
        )

    def slice_number(self) -> Column:
        """Return the number of boundaries at or before each row, using binary search; null outside large groups."""
        boundaries_json = "[" + ",".join(sort_key for _, sort_key in self._cuts) + "]"
        boundaries = F.from_json(F.lit(boundaries_json), ArrayType(self._place_type))
        strides = F.lit(
            [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(boundaries, index + stride) <= self._place,
                index + stride,
            ).otherwise(index)

        return F.when(
            self.in_large_group(), F.aggregate(strides, F.lit(0), search_step)
        )


def scan(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. ``df`` is read more than once, so materialize it if it is expensive."""
    return SlicedWindow(df, partition_by, order_by).scan(df, **aggregates)


def with_global_row_number(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], above: int = 0
) -> DataFrame:
    """Materialize ``df`` and add consecutive row numbers in the given order, starting at ``above + 1``.

    Rows are range-partitioned and sorted, then each partition is offset by the row count of those before it.
    """
    # The low 33 bits of this id are a row's position within its partition.
    position_sql = f"monotonically_increasing_id() % {2**33} AS _position"
    sorted_df = materialize(
        df.orderBy(*map(column, order_by)).selectExpr(
            "*", "spark_partition_id() AS _part", position_sql
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=above + 1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "_part"
    )
    return sorted_df.withColumn(name, offset + F.col("_position")).drop(
        "_part", "_position"
    )


def _sample_slice_boundaries(sort_keys: DataFrame) -> list[tuple[int, str]]:
    """Return up to ``MAX_CUTS`` slice boundaries in ascending order, as (group hash, JSON sort key) pairs."""
    slice_rows = int(
        sort_keys.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sampled = sort_keys.selectExpr("place", "rand(0) AS draw").where(
        f"draw < {samples_per_slice / slice_rows}D"
    )
    if len(sampled.select("draw").take(samples_per_slice)) < samples_per_slice:
        return []
    boundaries = (
        sampled.orderBy("draw")
        .limit(MAX_CUTS * samples_per_slice)
        .selectExpr(
            "place",
            "row_number() OVER (PARTITION BY place.k0 ORDER BY place) AS number",
        )
        .where(f"number % {samples_per_slice} = 0")
        .selectExpr("place.k0", "number", "to_json(place)")
    )
    return [
        (group_hash, sort_key)
        for group_hash, _, sort_key in sorted(boundaries.collect())
    ]
