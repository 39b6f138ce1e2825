"""Round-trip-safe CSV I/O: nulls are unquoted empty fields and empty strings are quoted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cartulary.functions.columns import first_matching_label

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CORRUPT_RECORD_COLUMN = "_unparsed"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

# With the default nullValue (an empty string), Spark would also read quoted empty fields as null.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0null\0",
}


def flattened(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings so that the DataFrame can be written as CSV."""
    return df.withColumns(
        {
            field.name: F.to_json(field.name, _TIMESTAMP_OPTIONS)
            for field in df.schema
            if _is_nested(field)
        }
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    encoding: str = "UTF-8",
    optional: str | None = None,
) -> DataFrame:
    """Read CSV files into a declared schema, matching columns by name and filling missing ones with null.

    Columns in the ``optional`` schema are included only if they appear in the header.
    Two extra columns describe parse errors and are null for valid records: ``problem``
    is ``malformed_record`` or ``invalid_<column>``, and ``raw_record`` holds the unparsed input.
    """
    options = {**READ_OPTIONS, "encoding": encoding}
    header = spark.read.options(**options).csv(paths).columns
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.options(**options).csv(
        paths,
        string_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )

    parsed_cols = []
    error_conditions = {"malformed_record": F.col(_CORRUPT_RECORD_COLUMN).isNotNull()}
    optional_fields = (
        [field for field in StructType.fromDDL(optional) if field.name in header]
        if optional
        else []
    )
    for field in StructType.fromDDL(schema).fields + optional_fields:
        value = (
            _parse_column(field)
            if field.name in header
            else F.lit(None).cast(field.dataType)
        )
        parsed_cols.append(value.alias(field.name))
        if field.name in header and field.dataType != StringType():
            error_conditions[f"invalid_{field.name}"] = (
                F.col(field.name) != ""
            ) & value.isNull()

    # Reference every column to prevent column pruning: Spark only checks the field count when it reads all fields.
    raw_values = F.array(*(raw_df[index] for index in range(len(header))))
    problem = F.when(
        F.size(raw_values) == len(header), first_matching_label(error_conditions)
    )
    raw_record = F.when(
        problem.isNotNull(),
        F.coalesce(F.col(_CORRUPT_RECORD_COLUMN), F.to_json(raw_values)),
    )
    return raw_df.select(
        *parsed_cols, problem.alias("problem"), raw_record.alias("raw_record")
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, StructType))


def _parse_column(field: StructField) -> Column:
    raw_col = F.col(field.name)
    return (
        F.from_json(raw_col, field.dataType)
        if _is_nested(field)
        else raw_col.try_cast(field.dataType)
    )
