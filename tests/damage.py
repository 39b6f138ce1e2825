"""Helpers for writing a deliberately corrupted copy of an extract. All corruption is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from cartulary.sources.schemas import SCHEMAS
from tests.support import read_table_rows, write_extract

# Columns that the source tables guarantee to be populated.
PROTECTED_COLUMNS = {
    "id",
    "seq",
    "subject",
    "received_at",
    "nr_number",
    "event_id",
    "record_id",
    "detail_id",
    "kind",
    "gazette_queued",
    "operation_type",
}
JSON_COLUMNS = ("filing_json", "meta_data", "payload")
INVALID_VALUES = (
    None,
    "",
    " ",
    "text",
    "7",
    7,
    0,
    1.5,
    True,
    False,
    [],
    {},
    [None],
    "2021-02-29",
)


def write_corrupted_extract(source: str, folder: Path, seed: int = 7) -> str:
    """Copy an extract, injecting nulls, empty strings, swapped values, mistyped JSON and inconsistent version histories."""
    rng = random.Random(seed)
    tables = {name: read_table_rows(source, name) for name in SCHEMAS}
    for name, rows in tables.items():
        if name != "industry_codes":
            for row in rows:
                _corrupt_row(name, row, rng.choice(rows), rng)
    deliveries = {
        (row["seq"], row["received_at"]): row for row in tables["queue_messages"]
    }
    redelivered = [
        {**row, "received_at": row["received_at"] + timedelta(microseconds=1)}
        for row in list(deliveries.values())[::9]
    ]
    tables["queue_messages"] = [*deliveries.values(), *redelivered, *redelivered]
    return write_extract(folder, **tables)


def corrupt_json(text: str, rng: random.Random) -> str:
    """Randomly drop, duplicate or mistype values in a JSON string, and occasionally make it malformed."""
    try:
        corrupted = json.dumps(
            _corrupt_value(json.loads(text), rng), ensure_ascii=rng.random() < 0.3
        )
    except ValueError:
        return text
    return rng.choices(
        [
            corrupted,
            corrupted + " {}",
            corrupted + "]",
            corrupted[:-1],
            f"[{corrupted}]",
        ],
        [96, 1, 1, 1, 1],
    )[0]


def _corrupt_row(table: str, row: dict, other_row: dict, rng: random.Random) -> None:
    is_versioned = table.endswith("_version")
    for column, value in row.items():
        is_key = (is_versioned and column == "transaction_id") or (table, column) == (
            "legacy_corporations",
            "corp_num",
        )
        if column in PROTECTED_COLUMNS or is_key:
            continue
        if rng.random() < 0.04:
            row[column] = rng.choice(
                [None, other_row[column], "" if isinstance(value, str) else None]
            )
        elif column in JSON_COLUMNS and value:
            row[column] = corrupt_json(value, rng)
    if is_versioned and rng.random() < 0.15:
        row["end_transaction_id"] = rng.choice(
            [None, other_row["transaction_id"], row["transaction_id"] + 1]
        )


def _corrupt_value(value, rng: random.Random):
    if rng.random() < 0.02:
        return rng.choice(INVALID_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(child, rng)
            for key, child in value.items()
            if rng.random() > 0.01
        }
    if isinstance(value, list):
        return [
            _corrupt_value(child, rng)
            for child in value
            for _ in range(1 + (rng.random() < 0.05))
        ]
    return value
