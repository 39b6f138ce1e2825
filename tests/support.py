"""Helpers for building small test registries and comparing results. All names and addresses are fictitious."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartulary import Store
from cartulary.sources.files import HadoopFileSystem
from cartulary.sources.schemas import SCHEMAS


def get_extract_dir(scale: str) -> str:
    """Return the directory of the shared test extract for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the extracts sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def document(**parts) -> str:
    """Serialize the given sections as a filing JSON document."""
    return json.dumps({"filing": parts})


def make_filing_metadata(**notes) -> str:
    """Serialize filing metadata as JSON."""
    return json.dumps(notes)


def filing(
    number: int, business: int | None = 1, parts: dict | None = None, **overrides
) -> dict:
    """Build a filing row that is due for processing by default. Its type is the name of the first body section."""
    parts = parts or {}
    filing_type = next(
        (key for key in parts if key not in ("header", "business")), None
    )
    timestamp = at("2022-06-01T12:00")
    defaults = {
        "filing_type": filing_type,
        "status": "PAID",
        "filing_date": timestamp,
        "effective_date": timestamp,
    }
    filing_json = document(**{"header": {"name": filing_type}, **parts})
    return {
        "id": number,
        "business_id": business,
        "filing_json": filing_json,
        "gazette_queued": False,
        **defaults,
        **overrides,
    }


def completed(
    number: int, business: int | None = 1, parts: dict | None = None, **overrides
) -> dict:
    """Build a completed filing row whose transaction ID defaults to its filing ID."""
    return filing(
        number,
        business,
        parts,
        **{"status": "COMPLETED", "transaction_id": number, **overrides},
    )


def address(street: str = "1 Test Way", **fields) -> dict:
    """Build an address for a filing document."""
    defaults = {
        "addressCity": "Testville",
        "addressRegion": "BC",
        "addressCountry": "CA",
        "postalCode": "W0W 0W0",
    }
    return {"streetAddress": street, **defaults, **fields}


def office(street: str = "1 Test Way", **fields) -> dict:
    """Build an office for a filing document, with identical mailing and delivery addresses."""
    return {
        "mailingAddress": address(street, **fields),
        "deliveryAddress": address(street, **fields),
    }


def party(last_name: str, *roles: str, **officer_fields) -> dict:
    """Build a party with the given roles for a filing document."""
    return {
        "officer": {"lastName": last_name, **officer_fields},
        "roles": [{"roleType": role} for role in roles],
        **office(),
    }


def version(
    number: int, start: int, end: int | None = None, operation: int = 0, **columns
) -> dict:
    """Build a version table row valid from transaction `start` until transaction `end`."""
    return {
        "id": number,
        "transaction_id": start,
        "end_transaction_id": end,
        "operation_type": operation,
        **columns,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_extract(extract_dir: Path, **tables: list[dict]) -> str:
    """Write an extract and return its directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            extract_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(extract_dir)


def read_table_rows(extract_dir: str, table_name: str) -> list[dict]:
    """Read a table from an extract as a list of dicts."""
    return pq.read_table(f"{extract_dir}/{table_name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as sorted values for a single column."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in rows(df.selectExpr(*columns))),
        key=_nulls_first_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def to_multiset(result: DataFrame | pa.Table | list[dict]) -> Counter:
    """Convert a result to a multiset of rows, including column names, for order-independent comparison."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        _to_hashable(row)
        for row in (table.to_pylist() if isinstance(table, pa.Table) else table)
    )


def query_extract(extract_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against an extract and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{extract_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_lines(store: Store, name: str) -> list[str]:
    """Read the lines of a report, feed or queue from its part files, in filename order."""
    part_files = (
        path
        for folder in store.folders(name)
        for path in sorted(Path(urlparse(folder).path).glob("part-*"))
    )
    return [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]


def read_messages(store: Store, queue: str) -> list[dict]:
    """Read and parse the JSON messages on an outgoing queue."""
    return [json.loads(line) for line in read_lines(store, queue)]


@contextmanager
def stopped_at_commit(number: int = 1):
    """Inject a failure just before the enclosed job's n-th commit becomes visible, and assert that the job raises."""
    original_create = HadoopFileSystem.create
    commit_counter = count(1)

    def failing_create(fs: HadoopFileSystem, path: str, text: str) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped on purpose")
        original_create(fs, path, text)

    with patch.object(HadoopFileSystem, "create", failing_create), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
