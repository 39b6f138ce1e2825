"""Helpers for running vectorized code over Arrow batches, and for persisting or broadcasting intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartulary.session import configure, new_work_dir

# Sized so that the arrays built from one chunk fit in the CPU cache. A longer text starts a new chunk and is not split.
CHUNK_BYTES = 750_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Both the JVM and the Python worker hold each batch in memory, and Spark's default size is too large for documents.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_configured_sessions = WeakSet()


def configure_session(spark: SparkSession) -> None:
    """Apply the library's settings, and ship the package to the executors unless it was imported from an archive."""
    context = configure(spark).sparkContext
    for name, value in BATCH_SETTINGS.items():
        spark.conf.set(name, value)
    if context in _configured_sessions or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_work_dir(spark)}/{_PACKAGE_DIR.name}-code.zip"
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    context.addPyFile(fs.makeQualified(path).toString())
    _configured_sessions.add(context)


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that identifies a document even if its id is null or not unique."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into chunks of whole rows, and yield each chunk with its decoded texts.

    The last column must hold UTF-8 bytes, as produced by ``to_utf8_bytes``.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            chunk = batch.slice(start, end - start)
            yield chunk, [
                text.decode("utf-8", "replace")
                for text in chunk.columns[-1].to_pylist()
            ]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator], Iterable[Sequence]],
    output_schema: str | StructType,
):
    """Run ``mapInArrow`` with a function that yields plain sequences of columns in ``output_schema`` order."""
    configure_session(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Release unused memory, because the Python worker is reused by other stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def with_text_annotations(
    df: DataFrame,
    text_col: str,
    func: Callable[[list[str]], Sequence],
    annotation_ddl: str,
    keep_cols: Sequence[str] | None,
) -> DataFrame:
    """Add the columns that ``func`` computes from a list of texts, without a shuffle.

    The result has ``keep_cols`` (all columns if None) followed by the columns in ``annotation_ddl``,
    which replace any input columns of the same name.
    """
    annotation_schema = StructType.fromDDL(annotation_ddl)
    passthrough_cols = [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in annotation_schema.names
    ]
    input_df = df.select(
        *(quoted_col(name) for name in passthrough_cols), to_utf8_bytes(text_col)
    )
    input_df = input_df.toDF(
        *(f"_{position}" for position in range(len(passthrough_cols) + 1))
    )

    def annotate_batches(batches):
        for chunk, texts in iter_text_chunks(batches):
            yield [*chunk.columns[:-1], *func(texts)]

    return map_batches(
        input_df,
        annotate_batches,
        StructType(input_df.schema.fields[:-1] + annotation_schema.fields),
    ).toDF(*passthrough_cols, *annotation_schema.names)


def quoted_col(col_name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work directory and read it back. Unlike a checkpoint, the result has size statistics."""
    path = new_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a lookup table and add a broadcast hint if it is small; otherwise leave it to a shuffle join."""
    size_bytes = (
        df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
