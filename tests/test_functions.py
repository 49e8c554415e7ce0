from datetime import UTC, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doorstep.functions import times
from doorstep.functions.aggregates import correlation
from doorstep.functions.payloads import json_text
from doorstep.operators.columns import PayloadField, extract_fields, lower_case_except

LINE_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"


def evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_iso_timestamp_returns_utc_or_null_if_invalid(spark):
    expected = {
        "2022-03-13T02:30:00Z": datetime(2022, 3, 13, 2, 30),
        "2022-03-13T02:30Z": datetime(2022, 3, 13, 2, 30),
        "2022-03-13 02:30:00.25": datetime(2022, 3, 13, 2, 30, 0, 250000),
        "2022-03-13T02:30:00+05:30": datetime(2022, 3, 12, 21),
        "2022-03-13T02:30:00-0030": datetime(2022, 3, 13, 3),
        "2022-03-13": datetime(2022, 3, 13),
    } | dict.fromkeys(["2022-02-30", "2022", "12:30", "now", "", "2022-03-13\n", None])
    rows = [(text,) for text in expected]
    parsed = evaluate(spark, rows, "text string", times.parse_iso_timestamp("text"))
    assert parsed == list(expected.values())


def test_minutes_round_half_away_from_zero(spark):
    start = datetime(2022, 3, 13, 1, 59, 59)
    expected_tenths = {
        2.999999: 0,
        3: 1,
        8.999999: 1,
        9: 2,
        -2.999999: 0,
        -3: -1,
        7200: 1200,
    }
    rows = [(start, start + timedelta(seconds=seconds)) for seconds in expected_tenths]
    duration_expr = times.tenths_of_minutes_between("a", "b")
    rounded = evaluate(spark, rows, "a timestamp_ntz, b timestamp_ntz", duration_expr)
    assert rounded == list(expected_tenths.values())


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    noon_in_paris = datetime(2022, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    instant = lit(noon_in_paris.astimezone(UTC))
    row = (
        spark.range(1)
        .select(times.timestamp(noon_in_paris), times.to_utc_ntz(instant))
        .first()
    )
    assert tuple(row) == (datetime(2022, 7, 1, 10),) * 2


def test_json_text_extracts_fields_only_from_valid_objects(spark):
    # Synthetic documents that are deliberately not valid JSON objects.
    invalid = [
        '{"a":"x"',
        '{"a":"x"}}',
        '{"a":"x"} x',
        "{'a':'x'}",
        '[{"a":"x"}]',
        '{"a":"x",}',
        "",
    ]
    invalid += [
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"}]',
        '{"a":"x"},"b":1',
        '{"a":"x"}}] junk',
    ]
    invalid += [
        '{"a":"x"},{"seal":"xxxxxxxxxxxxxxxx"}]',
        '{"a":"x"},[',
        '{"a":"x"},',
        "null",
        "7",
    ]
    expected = dict.fromkeys(
        [*invalid, '{"a":null}', '{"A":"x"}', '{"b":{"a":"x"}}', None]
    )
    expected |= {' { "b": [1], "a" : "x" } ': "x", '{"a":true}': "true", '{"a":""}': ""}
    rows = [(text,) for text in expected]
    assert evaluate(spark, rows, "text string", json_text("text", "a")) == list(
        expected.values()
    )


def test_json_paths_traverse_only_objects(spark):
    # Synthetic documents with a string or an array along the path, or with trailing content.
    expected = dict.fromkeys(
        ['{"a":"{\\"b\\":1}"}', '{"a":[{"b":1}]}', '{"a":{"b":1}} x', "{}"]
    )
    expected |= {'{"a":{"b":1},"c":"x"}': "1", '{"a":{"b":{"c":2}}}': '{"c":2}'}
    rows = [(text,) for text in expected]
    actual = evaluate(spark, rows, "text string", json_text("text", "a", "b"))
    assert actual == list(expected.values())


def test_invalid_value_nulls_only_its_own_field(spark):
    fields = [
        PayloadField("doc", "n", "int", "n"),
        PayloadField("doc", "on", "boolean", "flag"),
    ]
    documents = ['{"n":"x","on":"true"}', '{"n":4,"on":"yes"}', '{"\\u006e":5}']
    df = extract_fields(spark.createDataFrame(documents, "string").toDF("doc"), fields)
    assert df.collect() == [(None, True), (4, None), (5, None)]


def test_correlation_is_null_for_constant_or_single_pair(spark):
    rows = [("constant", 0.1, y) for y in (1.0, 2.0, 4.0)]
    rows += [("single", 1.0, 1.0), ("single", 2.0, None)]
    rows += [("falling", x, -3 * x) for x in (1.0, 2.0, 4.0)]
    groups = spark.createDataFrame(rows, "name string, x double, y double").groupBy(
        "name"
    )
    coefficients = dict(groups.agg(correlation("x", "y")).collect())
    assert coefficients == {
        "constant": None,
        "single": None,
        "falling": pytest.approx(-1),
    }


def test_lowercases_column_names_in_order_and_drops_excluded_columns(spark):
    source_df = spark.createDataFrame([(1, 2, 3)], ["ID", "Phone", "Home.Town"])
    assert lower_case_except(source_df, ["phone", "absent"]).columns == [
        "id",
        "home.town",
    ]
    assert lower_case_except(source_df).first() == (1, 2, 3)
