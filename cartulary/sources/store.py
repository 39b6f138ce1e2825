"""Table storage for job output: plain Spark-written folders tracked by a versioned manifest.

A commit writes new folders and then a single new manifest, so all its tables become visible atomically
and a job that fails midway leaves the previous state intact. Nothing is overwritten or deleted.
Reading a table is always a plain scan. Tables updated by key are range-partitioned, with one folder
per key range, so a write or lookup only touches the partitions that contain its keys.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from copy import copy
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartulary.operators.primitives.frames import MAX_BROADCAST_BYTES, union
from cartulary.session import run_concurrently, configure, materialize
from cartulary.sources import csv_files
from cartulary.sources.files import HadoopFileSystem
from cartulary.sources.registry import Registry, table_path
from cartulary.sources.schemas import SCHEMAS

RANGE_BYTES_SETTING = "spark.cartulary.rangeBytes"
DEFAULT_RANGE_BYTES = 128 * 2**20
# Range IDs wrap around at this limit, which caps a table's folder count and the stats collected to the driver.
MAX_RANGES = 2**17
_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class Replace:
    """Replace the whole table with ``rows``. The ``partition_by`` columns appear only in subfolder names."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, range-partitioning it by the ``ranged_by`` column if one is given."""

    rows: DataFrame
    format: str = "parquet"
    ranged_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing all stored rows whose key appears in ``rows`` or ``scope``."""

    rows: DataFrame
    key: Sequence[str] = ("id",)
    scope: DataFrame | None = None


@dataclass(frozen=True)
class ProgressMarker:
    """An integer committed alongside the tables, such as a job's offset. None clears it."""

    value: int | None


Change = Replace | Append | Upsert | ProgressMarker


@dataclass(frozen=True)
class Table:
    """A table's entry in the manifest."""

    schema: str
    folders: list[str]
    format: str = "parquet"
    ranged_by: str | None = None
    keys_per_range: int = 0

    def key_range(self) -> Column:
        """Return a row's range partition ID, based on the key's numeric suffix so recent keys are co-located."""
        if not self.ranged_by:
            return F.lit("0")
        return F.expr(
            f"{_numeric_suffix_sql(self.ranged_by)} DIV {self.keys_per_range} % {MAX_RANGES}"
        )


class Store:
    """A versioned collection of tables under ``root``.

    A new store is initialized from ``source``: either an extract or the current snapshot of another store.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = configure(spark)
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.source: str | None = None
        self._entries: dict[str, Table | int | None] = {}
        self._consulted: set[str] = set()
        self._version = 0
        self.refresh()
        if source and not self.has_commits:
            base = Store(spark, source)
            self.source = base.source if base.has_commits else base.root
            self._entries = base._entries

    @property
    def has_commits(self) -> bool:
        """Whether anything has been committed under the root."""
        return self._version > 0

    def refresh(self) -> None:
        """Load the latest manifest, using exponential search to avoid listing a long commit history."""
        latest_version, step = self._version, 1
        while step:
            if self._files.exists(self.manifest_path(f"{latest_version + step:010d}")):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            manifest = json.loads(
                self._files.read(self.manifest_path(f"{latest_version:010d}"))
            )
            self._version, self.source = latest_version, manifest["source"]
            entries = manifest["entries"].items()
            self._entries = {
                name: Table(**entry) if isinstance(entry, dict) else entry
                for name, entry in entries
            }

    def manifest_path(self, name: str) -> str:
        """Return the path of a manifest. Pass ``*`` for a glob pattern matching all manifests."""
        return f"{self.root}/_manifests/{name}.json"

    def registry(self) -> Registry:
        """Return a snapshot of the registry tables that is unaffected by later commits."""
        return Registry(self.spark, copy(self).read)

    def has(self, name: str) -> bool:
        """Return whether the table exists, and record the access for conflict detection."""
        self._consulted.add(name)
        return name in self._entries or (name in SCHEMAS and self.source is not None)

    def written_tables(self) -> dict[str, Table]:
        """Return the manifest entries of the tables that jobs have written."""
        return {
            name: entry
            for name, entry in self._entries.items()
            if isinstance(entry, Table)
        }

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self._scan(self._table(name))

    def folders(self, name: str) -> list[str]:
        """Return the data folders of a table, report or feed, oldest first."""
        return self._table(name).folders if self.has(name) else []

    def mark(self, name: str) -> int | None:
        """Return the value of a progress marker, or None if it is unset."""
        return self._entries[name] if self.has(name) else None

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table to ``keys_df`` on all columns of ``keys_df``, which is evaluated twice."""
        stored_df, keys_df, _ = self._near(self._table(name), keys_df)
        return stored_df.join(keys_df, keys_df.columns, "left_semi").select(
            *stored_df.columns
        )

    def unseen(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if not self.folders(name):
            return df
        existing_keys_df = self.lookup(name, df.select(*key_columns)).select(
            *key_columns
        )
        return df.join(existing_keys_df, list(key_columns), "left_anti").select(
            *df.columns
        )

    def commit(self, changes: Mapping[str, Change]) -> None:
        """Write the changes, then publish them atomically.

        Raises ``FileExistsError`` if a concurrent writer has changed an entry that this one read or is writing.
        """
        new_entries = run_concurrently(
            self.spark, *(partial(self._write, *change) for change in changes.items())
        )
        while changes:
            base_entries, entries = self._entries, self._entries | dict(
                zip(changes, new_entries)
            )
            manifest = json.dumps(
                {"source": self.source, "entries": entries}, indent=1, default=asdict
            )
            try:
                self._files.create(
                    self.manifest_path(f"{self._version + 1:010d}"), manifest
                )
            except FileExistsError:
                self.refresh()
                if any(
                    self._entries.get(name) != base_entries.get(name)
                    for name in {*self._consulted, *changes}
                ):
                    raise
            else:
                self._version, self._entries = self._version + 1, entries
                return

    def transact(self, build_changes: Callable[[], Mapping[str, Change]]) -> None:
        """Run ``build_changes`` against the latest state and commit the result, retrying on write conflicts."""
        while True:
            self.refresh()
            self._consulted.clear()
            with suppress(FileExistsError):
                return self.commit(build_changes())

    def _table(self, name: str) -> Table:
        if not self.has(name):
            raise KeyError(f"The store at {self.root} has no table {name!r}.")
        return self._entries.get(name) or Table(
            SCHEMAS[name], [table_path(self.source, name)]
        )

    def _scan(self, table: Table) -> DataFrame:
        options = csv_files.READ_OPTIONS if table.format == "csv" else {}
        return self.spark.read.load(
            table.folders,
            table.format,
            table.schema,
            recursiveFileLookup=True,
            **options,
        )

    def _near(
        self, table: Table, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Prune partitions by key. Return the candidate rows, the keys (broadcast if small) and the skipped folders."""
        can_prune = table.ranged_by in keys_df.columns
        key_bytes = F.sum(16 + F.octet_length(F.concat_ws("", *keys_df.columns)))
        bytes_by_range = dict(
            keys_df.groupBy(table.key_range() if can_prune else F.lit("all"))
            .agg(key_bytes)
            .collect()
        )
        scan_folders = {
            path
            for path in table.folders
            if (int(path.rpartition("=")[2]) if can_prune else "all") in bytes_by_range
        }
        join_keys_df = (
            F.broadcast(keys_df)
            if sum(bytes_by_range.values()) <= MAX_BROADCAST_BYTES
            else keys_df.distinct()
        )
        skipped_folders = [path for path in table.folders if path not in scan_folders]
        return (
            self._scan(replace(table, folders=sorted(scan_folders))),
            join_keys_df,
            skipped_folders,
        )

    def _write(self, name: str, change: Change) -> Table | int | None:
        """Write one change to a new folder and return the updated manifest entry."""
        if isinstance(change, ProgressMarker):
            return change.value
        df = change.rows
        folder = f"{self.root}/{name}/{self._version + 1:010d}-{uuid.uuid4().hex[:8]}"
        if isinstance(change, Replace):
            options = csv_files.WRITE_OPTIONS if change.format == "csv" else {}
            df.write.save(
                folder,
                change.format,
                partitionBy=list(change.partition_by) or None,
                **options,
            )
            return Table(
                _merge_schema(df.drop(*change.partition_by)), [folder], change.format
            )
        stored_table = self._table(name) if self.has(name) else Table("", [])
        stored_table = replace(
            stored_table, schema=_merge_schema(df, stored_table.schema)
        )
        if isinstance(change, Append) and change.format == "text":
            df.write.text(folder)
            new_folders = (
                [folder] if self._files.size(folder) or not stored_table.folders else []
            )
            return replace(
                stored_table, folders=stored_table.folders + new_folders, format="text"
            )
        table, df = self._merged(stored_table, change)
        if df is None:
            return table
        df.write.parquet(folder, partitionBy=_RANGE_COLUMN)
        return replace(table, folders=table.folders + self._files.subfolders(folder))

    def _merged(
        self, stored_table: Table, change: Append | Upsert
    ) -> tuple[Table, DataFrame | None]:
        """Plan a copy-on-write merge. Return the table with only its unaffected folders, and any rows to write."""
        key_columns = list(change.key) if isinstance(change, Upsert) else []
        lookup_columns = key_columns or [change.ranged_by or stored_table.ranged_by]

        def assign_ranges(
            df: DataFrame, table: Table, rebalance: bool = True
        ) -> DataFrame:
            df = df.withColumn(_RANGE_COLUMN, table.key_range())
            hint_columns = [_RANGE_COLUMN] if table.ranged_by else []
            return df.hint("rebalance", *hint_columns) if rebalance else df

        if not (stored_table.folders and lookup_columns[0]):
            return stored_table, assign_ranges(change.rows, stored_table)
        incoming_df = keys_df = materialize(change.rows)
        if key_columns and change.scope is not None:
            keys_df = union(
                incoming_df.select(*key_columns), change.scope.select(*key_columns)
            )
        affected_df, keys_df, skipped_folders = self._near(
            stored_table, keys_df.select(*lookup_columns)
        )
        if skipped_folders == stored_table.folders and not stored_table.ranged_by:
            return stored_table, None
        table = (
            stored_table
            if skipped_folders or stored_table.ranged_by in lookup_columns
            else self._cut(stored_table, lookup_columns[0])
        )
        retained_df = (
            affected_df.join(keys_df, key_columns, "left_anti")
            if key_columns
            else affected_df
        )
        # Existing rows are shuffled only when the table's range partitioning is first set or changes.
        return replace(table, folders=skipped_folders), union(
            assign_ranges(retained_df, table, rebalance=table != stored_table),
            assign_ranges(incoming_df, table),
        )

    def _cut(self, table: Table, column: str) -> Table:
        """Return the table entry with ranges on ``column`` sized by key density. Small tables use a single range."""
        range_bytes = int(
            self.spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )
        num_ranges = sum(map(self._files.size, table.folders)) // range_bytes
        if num_ranges < 2:
            return replace(table, ranged_by=None, keys_per_range=0)
        percentiles_df = self._scan(table).selectExpr(
            f"approx_percentile({_numeric_suffix_sql(column)}, array(0.01, 0.99))"
        )
        low, high = percentiles_df.first()[0] or (0, 0)
        return replace(
            table, ranged_by=column, keys_per_range=(high - low) // num_ranges + 1
        )


def _numeric_suffix_sql(column: str) -> str:
    return f"coalesce(try_cast(regexp_extract(string({column}), '[0-9]{{1,18}}$', 0) AS bigint), 0)"


def _merge_schema(df: DataFrame, stored_ddl: str = "") -> str:
    """Return DDL for the stored schema, if any, with the new columns of ``df`` appended."""
    stored_schema = StructType.fromDDL(stored_ddl) if stored_ddl else StructType()
    new_fields = [
        field
        for field in df.schema.toNullable()
        if field.name not in stored_schema.names
    ]
    return StructType(stored_schema.fields + new_fields).toDDL()
