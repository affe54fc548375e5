"""Check that timestamp, money and JSON functions behave the same regardless of Spark session settings."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillwise.functions.columns import try_parse_integer
from tillwise.functions.money import exact, rounded_percent
from tillwise.functions.strict_json import parse_object, split_objects
from tillwise.functions.times import instant, shift_timestamp, utc_day


def assert_column_results(spark, data_type, column_fn, cases: dict):
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"place INT, value {data_type}"
    )
    results = collect_rows(
        input_df.select("place", column_fn(F.col("value")).alias("result"))
    )
    assert dict(zip(cases, (result for _, result in results))) == cases


@pytest.fixture(
    params=["UTC", "America/Los_Angeles", "Europe/London", "Africa/Abidjan"]
)
def in_any_zone(spark, request):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_instant_parses_only_iso_timestamps(spark, in_any_zone):
    valid_cases = {
        "1905-07-01T00:00:00": datetime(1905, 7, 1),
        "2026-07-01T00:00:00": datetime(2026, 7, 1),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T00:00:00.1234569Z": datetime(2026, 1, 1, 0, 0, 0, 123456),
        "2026-01-01T01:00:00+02:00": datetime(2025, 12, 31, 23),
    }
    invalid_inputs = [
        "",
        None,
        "2026-01-01",
        "2026-01-01 10:00:00",
        "2026-02-30T10:00:00",
        "2026-01-01T10:00:00\n",
    ]
    assert_column_results(
        spark, "STRING", instant, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_utc_day_returns_utc_date(spark):
    cases = {
        "2026-01-01T00:00:00": date(2026, 1, 1),
        "1969-12-31T23:59:59.5": date(1969, 12, 31),
    }
    assert_column_results(spark, "STRING", lambda col: utc_day(instant(col)), cases)


def test_one_week_shift_is_168_hours_across_dst(spark):
    cases = {"2026-03-05T12:00:00": datetime(2026, 3, 12, 12)}
    assert_column_results(
        spark,
        "STRING",
        lambda col: shift_timestamp(instant(col), timedelta(weeks=1)),
        cases,
    )


def test_amounts_round_half_up_to_cents(spark):
    cases = {
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        float("nan"): None,
        float("inf"): None,
    }
    assert_column_results(spark, "DOUBLE", exact, cases)


def test_exact_raises_on_decimal_overflow(spark):
    with pytest.raises(Exception, match="too large for exact arithmetic"):
        spark.range(1, 2).select(exact(F.col("id") * 1e16)).collect()


def test_percentages_round_half_up_and_are_zero_for_non_positive_denominator(spark):
    cases = {
        (1, 800): 0.13,
        (-1, 800): -0.13,
        (3, 2): 150.0,
        (1, 0): 0.0,
        (1, -5): 0.0,
        (None, 5): 0.0,
    }
    assert_column_results(
        spark,
        "STRUCT<a: INT, b: INT>",
        lambda pair: rounded_percent(pair.a, pair.b),
        cases,
    )


def test_try_parse_integer_does_not_trim_or_truncate(spark):
    cases = {"007": 7, "-4": -4, " 4": None, "1.0": None, "": None, "2147483648": None}
    assert_column_results(
        spark, "STRING", lambda col: try_parse_integer(col, "int"), cases
    )


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # The malformed JSON strings are synthetic test data.
    cases = {
        '{"a": 1, "b": 2}': (1, 2),
        '{"a": "x", "b": 2}': (None, 2),
        '{"a": 1, "b"': None,
        '{"a": 1} x': None,
    }
    cases |= dict.fromkeys(
        [
            '{"a":2},1] x',
            '{"a":2}],[1]] x',
            '{"a":2},{}',
            '{"a":2,"b":NaN}',
            r'"{\"a\":2}"',
        ]
    )
    assert_column_results(
        spark, "STRING", lambda col: parse_object(col, "a INT, b INT"), cases
    )
    invalid = dict.fromkeys(
        [
            "",
            None,
            "{}",
            "[1]",
            "[null]",
            '["{}"]',
            "[{}",
            "[{}][{}]",
            "[{}]]",
            "[{'a': 1}]",
        ]
    )
    invalid |= dict.fromkeys(
        [
            '[{"a":1}],[{"b":2}]]',
            '[{"a":1}],[{"b":2}]',
            '[{"a":NaN}]',
            '[{"a":-Infinity}]',
        ]
    )
    assert_column_results(
        spark,
        "STRING",
        split_objects,
        {"[]": [], ' [{"a": 1}, {}]\n': ['{"a":1}', "{}"], **invalid},
    )
