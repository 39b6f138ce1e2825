"""Readers for external tables, with up-front schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from cartulary.sources.schemas import SCHEMAS

# Maximum number of parallel connections used to read one table.
MAX_JDBC_CONNECTIONS = 32


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns, or raise ``SchemaError`` listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    errors = [
        (
            f"{column} is absent"
            if column not in actual_types
            else f"{column} is {actual_types[column]}, not {expected}"
        )
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if errors:
        raise SchemaError(f"Table {name}: " + "; ".join(errors) + ".")
    return df.select(*expected_types)


def read_extract(
    spark: SparkSession, source: str, name: str, source_format: str = "parquet"
) -> DataFrame:
    """Read a table from a directory of ``parquet`` or ``orc`` files, or from the database at a ``jdbc`` URL."""
    if source_format == "jdbc":
        return enforce_schema(_read_jdbc_table(spark, source, name), name)
    path = f"{source.rstrip('/')}/{name}.{source_format}"
    enforce_schema(spark.read.load(path, source_format), name)
    return spark.read.load(path, source_format, SCHEMAS[name])


def _read_jdbc_table(spark: SparkSession, url: str, name: str) -> DataFrame:
    """Read a JDBC table, partitioned by key range if the key is a bigint. Nested columns are parsed from JSON."""
    schema = StructType.fromDDL(SCHEMAS[name])
    key = schema[0]
    options = {"url": url, "preferTimestampNTZ": "timestamp_ntz" in SCHEMAS[name]}
    if key.dataType == LongType():
        bounds_query = (
            f"SELECT min({key.name}) AS low, max({key.name}) AS high FROM {name}"
        )
        low, high = spark.read.load(
            format="jdbc", query=bounds_query, **options
        ).first()
        options.update(
            partitionColumn=key.name,
            lowerBound=low or 0,
            upperBound=high or 0,
            numPartitions=MAX_JDBC_CONNECTIONS,
        )
    df = spark.read.load(format="jdbc", dbtable=name, **options)
    df = df.toDF(*map(str.lower, df.columns))
    nested_fields = (
        field for field in schema if isinstance(field.dataType, (ArrayType, StructType))
    )
    return df.withColumns(
        {
            field.name: F.from_json(field.name, field.dataType)
            for field in nested_fields
            if field.name in df.columns
        }
    )
