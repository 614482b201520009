from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import code_number, flag, folded, offense_code
from blotter.functions.times import parse_day, parse_instant, parse_time, wall_seconds
from blotter.operators.bounded import create_literal_df
from blotter.session import session_settings


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    results = df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
    return dict(zip(values, results, strict=True))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parses_12_hour_local_timestamps(spark):
    expected = {
        "01/01/2001 12:00:00 AM": datetime(2001, 1, 1, 0),
        "01/01/2001 12:00:00 PM": datetime(2001, 1, 1, 12),
        " 1/5/2001 1:2:3 pM ": datetime(2001, 1, 5, 13, 2, 3),
        "03/14/2021 02:30:00 AM": datetime(2021, 3, 14, 2, 30),
        "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
        "01/01/2001 00:00:00 AM": None,
        "01/01/2001 13:00:00 PM": None,
        "01/01/2001 01:00:60 AM": None,
        "01/01/01 01:00:00 AM": None,
        "001/01/2001 01:00:00 AM": None,
        "01/01/2001  01:00:00 AM": None,
        "01/01/2001 01:00:00 AM\n": None,
        "\t01/01/2001 01:00:00 AM": None,
        "٠١/01/2001 01:00:00 AM": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parse_time, expected) == expected
    expected_dates = {
        text: timestamp and timestamp.date() for text, timestamp in expected.items()
    }
    assert evaluate(spark, parse_day, expected) == expected_dates


def test_parse_day_accepts_only_valid_calendar_dates(spark):
    expected = {}
    years = [0, 4, 1582, 1900, 1996, 2000, 2001, 2010, 2012, 2020, 2100, 2400]
    for year, month, day, width in product(years, range(14), range(33), (1, 2)):
        text = f"{month:0{width}}/{day:0{width}}/{year:04} 01:00:00 AM"
        try:
            expected[text] = date(year, month, day)
        except ValueError:
            expected[text] = None
    assert evaluate(spark, parse_day, expected) == expected


def test_parse_instant_uses_given_time_zone_and_requires_zero_padding(spark):
    expected = {
        "01/15/2021 12:00:00 AM": datetime(2021, 1, 14, 23, tzinfo=UTC),
        "07/15/2021 12:30:01 pm": datetime(2021, 7, 15, 10, 30, 1, tzinfo=UTC),
        "03/14/2021 02:30:00 AM": datetime(2021, 3, 14, 1, 30, tzinfo=UTC),
        "1/15/2021 12:00:00 AM": None,
        "01/15/2021 12:00:00 AM ": None,
        "02/30/2021 12:00:00 AM": None,
    }
    assert (
        evaluate(spark, lambda col: parse_instant(col, "Europe/Oslo"), expected)
        == expected
    )


def test_wall_seconds_ignores_dst_and_floors_fractional_seconds(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        datetime(2021, 3, 14, 2, 30): 1_615_689_000,
    }
    assert evaluate(spark, wall_seconds, expected, "timestamp_ntz") == expected


def test_parses_numeric_codes(spark):
    invalid_values = [
        "7.00",
        "7.",
        "-7",
        "+7",
        "7e0",
        "N/A",
        "",
        "7\n",
        "1234567890",
        None,
    ]
    expected = {"7": 7, "007": 7, " 7.0 ": 7, "7 ": 7, "999999999": 999_999_999}
    expected |= dict.fromkeys(invalid_values)
    assert evaluate(spark, code_number, expected) == expected


def test_parses_boolean_flags(spark):
    expected = {
        " True ": True,
        "FALSE": False,
        "t": None,
        "1": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, flag, expected) == expected


def test_offense_codes_are_zero_padded_but_not_truncated(spark):
    expected = {
        "110": "0110",
        " 41a ": "041A",
        "12345": "12345",
        "": "0000",
        None: None,
    }
    assert evaluate(spark, offense_code, expected) == expected


def test_text_normalization_uppercases_and_trims_only_spaces(spark):
    expected = {" ölm  ave ": "ÖLM  AVE", "\tx": "\tX"}
    assert evaluate(spark, folded, expected) == expected
