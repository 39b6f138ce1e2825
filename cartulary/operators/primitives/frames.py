"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartulary.functions.columns import ColumnOrName, column

# Fits about two million filing ids.
MAX_BROADCAST_BYTES = 64 * 2**20


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def extend(df: DataFrame, **exprs: ColumnOrName) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: column(expr) for name, expr in exprs.items()})


def last_row_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row of each group in ascending order, with nulls first.

    Spark plans this as a group limit before the shuffle, so a large group shuffles only one row per task.
    """
    window = Window.partitionBy(*partition_by).orderBy(
        *(F.desc(column(key)) for key in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def max_across_frames(*dfs: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, or 0 if there is none."""
    values = union(*(df.toDF("value") for df in dfs))
    return values.agg(F.max("value")).first()[0] or 0


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi-join (or, with ``left_anti``, anti-join) ``df`` against the single-column DataFrame ``keys``.

    Spark cannot estimate filter selectivity and would shuffle the whole ledger to look up a
    small batch. To avoid that, the keys are measured first and broadcast if they are small.
    """
    [key] = keys.columns
    size_bytes = keys.selectExpr(
        f"coalesce(sum(16 + octet_length(string({key}))), 0)"
    ).first()[0]
    return df.join(
        (
            F.broadcast(keys.dropna())
            if size_bytes <= MAX_BROADCAST_BYTES
            else keys.distinct()
        ),
        key,
        how,
    ).select(*df.columns)


def get_updated_rows(
    stored: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the stored rows that match ``changes`` on ``key``, with columns overwritten or added from ``changes``."""
    update_cols = [name for name in changes.columns if name != key]
    matched = filter_by_keys(stored, changes.select(key)).drop(*update_cols)
    return matched.join(changes, key).select(
        *dict.fromkeys([*stored.columns, *update_cols])
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all incoming rows, plus the stored rows with no matching key in ``incoming``."""
    return union(
        stored.join(incoming.select(*key), list(key), "left_anti").select(
            *stored.columns
        ),
        incoming,
    )


def align_to_schema(target: DataFrame, df: DataFrame) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``target``, filling missing ones with null."""
    source_cols = set(df.columns)
    cast_exprs = (
        f"CAST({name if name in source_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in target.dtypes
    )
    return df.selectExpr(*cast_exprs)
