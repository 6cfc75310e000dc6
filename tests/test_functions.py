"""Tests for strict casts, strict JSON parsing, timezone-naive timestamps and exact decimal arithmetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import times
from tallyhouse.functions.casts import cast_trimmed
from tallyhouse.functions.numbers import multiply_by_count
from tallyhouse.functions.strict_json import is_coerced_string, with_json_object
from tests.awkward_data import INVALID_STRINGS
from tests.builders import make_df, settings
from tests.compare import assert_rows

VALID_STRINGS = {
    "bigint": {"007": 7, " +7 ": 7, "-0": 0, "-9223372036854775808": -(2**63)},
    "boolean": {
        "True": True,
        " y": True,
        "1": True,
        "NO": False,
        "f ": False,
        "0": False,
    },
    "timestamp_ntz": {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2025-03-30 02:30:00.5 ": datetime(2025, 3, 30, 2, 30, 0, 500000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    },
}


@pytest.mark.parametrize("data_type", VALID_STRINGS)
def test_casts_accept_only_valid_formats(spark, data_type):
    expected = VALID_STRINGS[data_type] | dict.fromkeys(
        [None, *INVALID_STRINGS[data_type]]
    )
    input_df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert_rows(
        input_df.select("text", cast_trimmed(col("text"), data_type)), expected.items()
    )


def test_json_parsing_requires_single_complete_object_matching_schema(spark):
    # These invalid documents are synthetic test data.
    invalid_docs = [
        None,
        "",
        " ",
        "null",
        "1",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1} x',
        '{"n":1}{"n":2}',
    ]
    invalid_docs += [
        '{"n":1},{"n":2}',
        '{"n":1}],"seal":0}',
        "{'n':1}",
        '{"n":1,}',
        '{"n":01}',
    ]
    invalid_docs += [
        '{"n":1.0}',
        '{"n":"1"}',
        '{"n":true}',
        '{"x":NaN}',
        '{"x":"NaN"}',
        '{"x":""}',
    ]
    expected = dict.fromkeys(invalid_docs) | {
        "{}": (None, None),
        ' {"x": 2,\n "n": 1, "other": [{}]} ': (1, 2.0),
        '{"N":1,"x":null}': (None, None),
    }
    input_df = make_df(
        spark, {"text": "string"}, [(document,) for document in expected]
    )
    assert_rows(
        with_json_object(input_df, "text", "n bigint, x double", "value"),
        expected.items(),
    )


def test_detects_json_values_coerced_to_strings(spark):
    non_strings = ["7", "-0.5", "1e999", "true", "false", "[7]", "{}", '{"v":1,"v":2}']
    strings = [json.dumps(text) for text in [*non_strings, "", "plain", "null"]]
    expected = dict.fromkeys(non_strings, True) | dict.fromkeys(
        [*strings, "null"], False
    )
    rows = [(value, f'{{"w":1,"w":2,"v":{value}}}') for value in expected]
    input_df = make_df(spark, {"value": "string", "text": "string"}, rows)
    parsed_df = with_json_object(input_df, "text", "v string", "object")
    is_coerced = is_coerced_string(col("object.v"), "text", "v")
    assert_rows(parsed_df.select("value", is_coerced), expected.items())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Warsaw", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_timezone(spark, zone):
    timestamps = [
        datetime(2025, 3, 30, 2, 39, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    time_col = col("time")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = make_df(
            spark, {"time": "timestamp_ntz"}, [(ts,) for ts in timestamps]
        ).select(
            times.floor_time(time_col, timedelta(minutes=10)),
            times.seconds_between(times.timestamp_literal(times.EPOCH), time_col),
            time_col + times.interval_literal(times.MICROSECOND),
        )
        expected = [
            (
                datetime(2025, 3, 30, 2, 30),
                1743302399.999999,
                datetime(2025, 3, 30, 2, 40),
            ),
            (
                datetime(1969, 12, 31, 23, 50),
                -0.5,
                datetime(1969, 12, 31, 23, 59, 59, 500001),
            ),
        ]
        assert_rows(result_df, expected)


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    aware_ts = datetime(2025, 3, 30, 3, tzinfo=timezone(timedelta(hours=2)))
    assert_rows(
        spark.range(1).select(times.timestamp_literal(aware_ts)),
        [(datetime(2025, 3, 30, 1),)],
    )


def test_multiply_by_count_preserves_twelve_decimal_places(spark):
    values = ["0.000000000001", "-1.999999999999", "0", "123456789012345.678901234567"]
    rows = [
        (Decimal(value), count) for value in values for count in (0, 3, 9_999_999_999)
    ]
    input_df = make_df(spark, {"value": "decimal(37,12)", "count": "bigint"}, rows)
    with localcontext(prec=50):
        expected = [(value * count,) for value, count in rows]
    assert_rows(
        input_df.select(multiply_by_count(col("value"), col("count"))), expected
    )
