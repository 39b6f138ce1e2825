"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "!?", "\x00", "İß😀 é x"]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Create a documents DataFrame with optional extra string columns. Ids default to a sequence from 0."""
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(2)


def random_words(seed, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    """Generate ``count`` random words from a seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions applied."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type != 1)] = random_words(
            rng.random(), edit_type != 2
        )
    return words


def query_documents(folder: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the documents table in a folder."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()
