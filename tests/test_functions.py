"""Test strict JSON parsing, date functions and name normalisation. The malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest

from cartulary.functions import dates, names
from cartulary.functions.documents import legal_filings
from cartulary.functions.strict_json import (
    VARIANT,
    DATE,
    NON_EMPTY_STRING,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    TIMESTAMP,
    STRING_OR_INTEGER,
    MapSchema,
    scalar_to_json,
    patch_json_object,
    parse_json_columns,
)
from tests.support import at, filing, rows, values


def parse_json_texts(spark, texts, schema):
    df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
    return [
        row["found"]
        for row in rows(
            parse_json_columns(df, "text", found=schema).orderBy("position")
        )
    ]


def evaluate_expression(spark, expression, schema, *input_rows):
    return [
        row["result"]
        for row in rows(
            spark.createDataFrame(list(input_rows), schema).select(
                expression.alias("result")
            )
        )
    ]


@pytest.mark.parametrize(
    "shape, accepted",
    [
        (STRING, {'"7"': "7", '""': "", '"true"': "true"}),
        (NON_EMPTY_STRING, {'"7"': "7", '"true"': "true"}),
        (STRING_OR_INTEGER, {'"7"': "7", "7": "7", '"true"': "true"}),
        (INTEGER, {"7": 7}),
        (NUMBER, {"7": 7.0, "7.0": 7.0, "1e2": 100.0, "99999999999999999999": 1e20}),
        (BOOLEAN, {"true": True}),
    ],
)
def test_mismatched_json_type_parses_as_null(spark, shape, accepted):
    json_literals = [
        '"7"',
        '""',
        '"true"',
        "7",
        "7.0",
        "1e2",
        "99999999999999999999",
        "true",
        "null",
        "[7]",
        '{"a": 7}',
    ]
    actual = parse_json_texts(
        spark,
        [f'{{"value": {text}, "kept": 1}}' for text in json_literals],
        {"value": shape, "kept": INTEGER},
    )
    assert actual == [
        {"value": accepted.get(text), "kept": 1} for text in json_literals
    ]


def test_dates_and_timestamps_require_strict_iso_format(spark):
    date_literals = [
        '"2020-02-29"',
        '"2021-02-29"',
        '"2021-2-3"',
        '"2021-02-03\\n"',
        '"2021-02-03T00:00:00Z"',
        "20210203",
    ]
    assert parse_json_texts(spark, date_literals, DATE) == [
        date(2020, 2, 29),
        *[None] * 5,
    ]
    timestamp_literals = [
        '"2021-02-03T04:05:06-08:00"',
        '"2021-02-03T04:05:06.5Z"',
        '"2021-02-03T04:05Z"',
        '"2021-02-03T04:05:06"',
        '"2021-02-03"',
        '"noon"',
    ]
    assert parse_json_texts(spark, timestamp_literals, TIMESTAMP) == [
        at("2021-02-03T12:05:06"),
        at("2021-02-03T04:05:06.5"),
        at("2021-02-03T04:05"),
        None,
        None,
        None,
    ]


def test_parsing_requires_exactly_one_valid_json_value(spark):
    invalid_texts = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}, {"a": 1}',
        '{"a": 1}]',
        '{"a": 1}]}',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '[{"a": 1}]',
        "",
        None,
    ]
    assert parse_json_texts(spark, [' {"a": 1}\n', *invalid_texts], {"a": INTEGER}) == [
        {"a": 1},
        *[None] * len(invalid_texts),
    ]


def test_container_type_mismatch_does_not_affect_siblings(spark):
    text = '{"list": [{"a": 1}, 5, {"a": 2}], "object": [], "A": 3}'
    schema = {"list": [{"a": INTEGER}], "object": {"a": INTEGER}, "a": INTEGER}
    assert parse_json_texts(spark, [text], schema) == [
        {"list": [{"a": 1}, None, {"a": 2}], "object": None, "a": None}
    ]


def test_duplicate_keys_keep_last_value(spark):
    texts = [
        '{"k": {"a": 1}, "k": {"a": 2, "a": 3}}',
        '{"k": 0, "k": {"a": 2, "a": 3}}',
    ]
    assert (
        parse_json_texts(spark, texts, MapSchema({"a": INTEGER}))
        == [[("k", {"a": 3})]] * 2
    )


def test_patch_json_object_preserves_unknown_fields(spark):
    original = {
        'odd "key"': [1, {"deep": None}],
        "null": None,
        "replaced": 1,
        "removed": 2,
    }
    df = parse_json_columns(
        spark.createDataFrame([(json.dumps(original),)], "text string"),
        "text",
        whole=MapSchema(VARIANT),
    )
    [text] = values(
        df.select(
            patch_json_object(
                "whole", replaced=scalar_to_json("'é\"'"), removed="string(NULL)"
            ).alias("text")
        ),
        "text",
    )
    assert json.loads(text) == {
        'odd "key"': [1, {"deep": None}],
        "null": None,
        "replaced": 'é"',
    }


def test_unicode_escaped_key_is_not_skipped(registry_of):
    filings = registry_of(
        filings=[
            filing(
                1, filing_json='{"filing": {"\\u0061lteration" : {"legalName": "A"}}}'
            )
        ]
    ).filings
    assert values(
        legal_filings(filings, {"legalName": STRING}, ["alteration"]), "body.legalName"
    ) == ["A"]


def test_dst_gap_and_overlap_resolve_to_standard_time(spark):
    cases = {
        "2021-03-14T01:30": "2021-03-14T09:30",
        "2021-03-14T02:30": "2021-03-14T10:30",
        "2021-03-14T03:00": "2021-03-14T10:00",
        "2021-11-07T00:59": "2021-11-07T07:59",
        "2021-11-07T01:00": "2021-11-07T09:00",
        "2021-11-07T02:00": "2021-11-07T10:00",
    }
    actual = evaluate_expression(
        spark,
        dates.from_local_time("clock"),
        "clock timestamp_ntz",
        *((datetime.fromisoformat(local_time),) for local_time in cases),
    )
    assert actual == [at(utc_time) for utc_time in cases.values()]


def test_good_standing_expiry_rolls_nonexistent_dates_forward(spark):
    cases = {
        "2020-02-29T05:00": "2021-05-02T05:00",
        "2020-12-31T23:00": "2022-03-02T23:00",
        "2021-01-15T00:00": "2022-03-16T00:00",
    }
    actual = evaluate_expression(
        spark,
        dates.good_standing_expiry(),
        "last_ar_date timestamp, founding_date timestamp",
        *((None, at(founding_date)) for founding_date in cases),
    )
    assert actual == [at(expiry) for expiry in cases.values()]


def test_name_keys_ignore_case_padding_and_missing_parts(spark):
    schema = "organization_name string, first_name string, middle_initial string, last_name string"
    input_rows = [
        (" ", " ann ", "", "Straße"),
        (" Acme ", "Ann", None, None),
        (None, None, None, None),
    ]
    assert evaluate_expression(spark, names.role_name_key(), schema, *input_rows) == [
        "ANN STRASSE",
        "ACME",
        "",
    ]
