"""Strictly typed parsing of untrusted JSON.

Spark's ``from_json`` coerces numbers and objects to strings for string fields, and ignores trailing
content after the first value. In this module, a value of the wrong JSON type becomes null without
affecting sibling fields, and input that is not exactly one JSON value parses to null.

A schema (``Shape``) declares what to parse: one of the scalar schemas below, a dict for an object,
a single-element list for an array, ``MapSchema`` for an object with dynamic keys, or ``MultiSchema``
for a value that is parsed with more than one schema.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class ScalarSchema:
    """A Spark type and the SQL predicate a variant (placeholder ``@``) must satisfy before ``value`` is cast to it."""

    spark_type: str
    test: str
    value: str = "@"


@dataclass(frozen=True)
class MapSchema:
    """Schema for a JSON object parsed as a map whose values share one schema."""

    values: "Shape"


@dataclass(frozen=True)
class MultiSchema:
    """Schema that parses one value several ways, producing a struct with one field per named schema."""

    shapes: dict[str, "Shape"]


Shape = ScalarSchema | MapSchema | MultiSchema | dict | list

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_OFFSET_PATTERN = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_PAD_SECONDS_SQL = "regexp_replace(@::string, '(?<=T..:..)(?!:)', ':00')"

STRING = ScalarSchema("string", "schema_of_variant(@) = 'STRING'")
NON_EMPTY_STRING = ScalarSchema(
    "string", "schema_of_variant(@) = 'STRING' AND @::string != ''"
)
STRING_OR_INTEGER = ScalarSchema(
    "string", "schema_of_variant(@) IN ('STRING', 'BIGINT') AND @::string != ''"
)
INTEGER = ScalarSchema("bigint", "schema_of_variant(@) = 'BIGINT'")
NUMBER = ScalarSchema("double", "schema_of_variant(@) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'")
BOOLEAN = ScalarSchema("boolean", "schema_of_variant(@) = 'BOOLEAN'")
DATE = ScalarSchema("date", rf"@::string RLIKE r'^{_DATE_PATTERN}\z'")
TIMESTAMP = ScalarSchema(
    "timestamp",
    rf"@::string RLIKE r'^{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z'",
    _PAD_SECONDS_SQL,
)
VARIANT = ScalarSchema("variant", "true")

# Keeps the raw string so that rules can distinguish a malformed timestamp from a missing one.
TIMESTAMP_WITH_TEXT = MultiSchema({"text": NON_EMPTY_STRING, "time": TIMESTAMP})


def parse_json_columns(
    df: DataFrame, source: str, root_key: str | None = None, **schemas: Shape
) -> DataFrame:
    """Parse the JSON in ``source``, or its ``root_key`` field, adding one column per keyword schema.

    The columns are produced by a generator expression. Catalyst does not inline generators into
    downstream filters and projections, so each string is parsed once however often its fields are used.
    """
    combined_schema = MultiSchema(schemas)
    parse_schema = _to_parse_schema(combined_schema)
    parse_sql = (
        f"{_build_parse_sql(source, {root_key: parse_schema})}.{root_key}"
        if root_key
        else _build_parse_sql(source, parse_schema)
    )
    return df.selectExpr(
        "*",
        f"inline(transform(array({parse_sql}), found -> {_build_validation_sql(combined_schema, parse_schema, 'found')}))",
    )


def members(variant_col: ColumnOrName) -> Column:
    """Convert a variant to a map of its fields, or null if it is not an object."""
    return F.try_variant_get(column(variant_col), "$", "map<string,variant>")


def scalar_to_json(scalar: ColumnOrName) -> Column:
    """Serialize a number, string or boolean to JSON. Returns null for null input."""
    return F.to_json(column(scalar).cast("variant"))


def patch_json_object(stored: ColumnOrName, **updates: ColumnOrName) -> Column:
    """Serialize the ``stored`` map as a JSON object, setting each updated key to its JSON string or removing it if null."""
    unchanged_entries = F.transform(
        F.map_entries(column(stored)),
        lambda entry: F.when(
            ~entry.key.isin(*updates),
            F.concat(scalar_to_json(entry.key), F.lit(":"), F.to_json(entry.value)),
        ),
    )
    updated_entries = (
        F.concat(F.lit(f'"{key}":'), column(json_value))
        for key, json_value in updates.items()
    )
    return F.concat(
        F.lit("{"), F.concat_ws(",", unchanged_entries, *updated_entries), F.lit("}")
    )


def _build_parse_sql(source: str, parse_schema: Shape) -> str:
    """Build SQL that parses a JSON string with the given parse schema.

    ``from_json`` is fast because it skips unrequested fields, but its result is reliable only when it
    parses without errors. The rare failures fall back to variant parsing. Both paths append a sentinel
    to the input, which ends up in the expected position only if the input is exactly one JSON value.
    """
    spark_type = _to_spark_type(parse_schema)
    fast_path_sql = f"""from_json(concat('{{"values":[', {source}, '],"marker":true}}'),
        'values array<{spark_type}>, marker boolean, _corrupt_record string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    fallback_sql = f"""transform(array(try_parse_json(concat('[', {source}, ',"marker"]'))), whole ->
        IF(try_variant_get(whole, '$[1]', 'string') = 'marker' AND try_variant_get(whole, '$[2]') IS NULL,
           try_variant_get(whole, '$[0]', '{spark_type}'), NULL))[0]"""
    is_valid_sql = (
        "quick._corrupt_record IS NULL AND quick.marker AND size(quick.values) = 1"
    )
    return f"transform(array({fast_path_sql}), quick -> IF({is_valid_sql}, get(quick.values, 0), {fallback_sql}))[0]"


def _to_parse_schema(shape: Shape) -> Shape:
    """Derive the schema used for the initial parse, keeping the nesting but replacing every scalar with a variant."""
    match shape:
        case dict():
            return {
                key: _to_parse_schema(field_schema)
                for key, field_schema in shape.items()
            }
        case [element_schema]:
            return [_to_parse_schema(element_schema)]
        case MapSchema(value_schema):
            return MapSchema(_to_parse_schema(value_schema))
        case MultiSchema(schemas):
            return reduce(_merge_parse_schemas, map(_to_parse_schema, schemas.values()))
    return VARIANT


def _merge_parse_schemas(left: Shape, right: Shape) -> Shape:
    """Merge two parse schemas, falling back to a variant where their types conflict."""
    match left, right:
        case dict(), dict():
            return left | {
                key: (
                    _merge_parse_schemas(left[key], field_schema)
                    if key in left
                    else field_schema
                )
                for key, field_schema in right.items()
            }
        case [left_element], [right_element]:
            return [_merge_parse_schemas(left_element, right_element)]
        case MapSchema(left_value), MapSchema(right_value):
            return MapSchema(_merge_parse_schemas(left_value, right_value))
        case (MapSchema(value_schema), dict() as fields) | (
            dict() as fields,
            MapSchema(value_schema),
        ):
            return MapSchema(
                reduce(_merge_parse_schemas, fields.values(), value_schema)
            )
    return VARIANT


def _to_spark_type(parse_schema: Shape) -> str:
    match parse_schema:
        case dict():
            return (
                "struct<"
                + ",".join(
                    f"`{key}`:{_to_spark_type(field_schema)}"
                    for key, field_schema in parse_schema.items()
                )
                + ">"
            )
        case [element_schema]:
            return f"array<{_to_spark_type(element_schema)}>"
        case MapSchema(value_schema):
            return f"map<string,{_to_spark_type(value_schema)}>"
    return "variant"


def _build_validation_sql(shape: Shape, parse_schema: Shape, value_sql: str) -> str:
    """Build SQL that casts a parsed value to the target schema, setting scalars that fail validation to null."""
    match shape:
        case ScalarSchema(spark_type, predicate, cast_input):
            return f"IF({predicate}, try_cast({cast_input} AS {spark_type}), NULL)".replace(
                "@", value_sql
            )
        case MultiSchema(schemas):
            return _build_struct_sql(
                {
                    name: _build_validation_sql(field_schema, parse_schema, value_sql)
                    for name, field_schema in schemas.items()
                }
            )
        case _ if parse_schema is VARIANT:
            nested_schema = _to_parse_schema(shape)
            cast_sql = (
                f"try_variant_get({value_sql}, '$', '{_to_spark_type(nested_schema)}')"
            )
            return f"transform(array({cast_sql}), found -> {_build_validation_sql(shape, nested_schema, 'found')})[0]"
        case [element_schema]:
            return f"transform({value_sql}, item -> {_build_validation_sql(element_schema, parse_schema[0], 'item')})"
        case MapSchema(value_schema):
            return f"transform_values({_build_dedup_map_sql(value_sql)}, (key, item) -> {_build_validation_sql(value_schema, parse_schema.values, 'item')})"
    fields = {
        key: _build_validation_sql(
            field_schema,
            (
                parse_schema.values
                if isinstance(parse_schema, MapSchema)
                else parse_schema[key]
            ),
            f"{value_sql}.`{key}`",
        )
        for key, field_schema in shape.items()
    }
    return f"IF({value_sql} IS NULL, NULL, {_build_struct_sql(fields)})"


def _build_struct_sql(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value_sql}" for name, value_sql in fields.items())
        + ")"
    )


def _build_dedup_map_sql(map_sql: str) -> str:
    """Build SQL that deduplicates map keys, keeping the last value, because ``from_json`` retains duplicates."""
    keys_sql = f"map_keys({map_sql})"
    is_last_sql = (
        f"NOT array_contains(slice({keys_sql}, place + 2, size({keys_sql})), entry.key)"
    )
    deduplicated_sql = f"map_from_entries(filter(map_entries({map_sql}), (entry, place) -> {is_last_sql}))"
    return f"IF(size(array_distinct({keys_sql})) < size({keys_sql}), {deduplicated_sql}, {map_sql})"
