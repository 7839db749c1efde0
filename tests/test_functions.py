"""Tests for column expressions using hand-picked values."""

from datetime import date, datetime

from pyspark.sql import Column

from tests.helpers import assert_same_rows, concurrent, create_df
from tillroll.functions import dates, numbers, text

pytestmark = concurrent

NAN, INF = float("nan"), float("inf")


def assert_expression_results(spark, expression: Column, cases: dict) -> None:
    df = create_df(spark, [(value,) for value in cases], "value string")
    assert_same_rows(df.select("value", expression.alias("result")), cases.items())


def test_parse_double_follows_java_syntax(spark):
    valid = {
        "1e1": 10.0,
        "1.5d": 1.5,
        "2F": 2.0,
        ".5": 0.5,
        "5.": 5.0,
        "+2": 2.0,
        "0x1p3": 8.0,
    }
    non_finite = {
        "NaN": NAN,
        "-NaN": NAN,
        "Infinity": INF,
        "-Infinity": -INF,
        "1e999": INF,
    }
    invalid = [
        "inf",
        "nan",
        "INFINITY",
        '"2"',
        "1,5",
        "1e",
        "",
        ".",
        "\u0663",
        "1_0",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.parse_double("value"),
        valid | non_finite | dict.fromkeys(invalid),
    )


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid = {
        "+2": 2,
        "0002": 2,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2147483648",
        "6.0",
        "1e1",
        "+",
        "",
        " 2",
        "2\n",
        "2\x7f",
        "\u0663",
        None,
    ]
    assert_expression_results(
        spark, numbers.parse_integer("value", "int"), valid | dict.fromkeys(invalid)
    )


def test_trim_padding_strips_control_characters_but_not_non_ascii_spaces(spark):
    cases = {
        "\x00\t a b \x1f": "a b",
        "a ": "a",
        " a": "a",
        " \t": "",
        "": "",
        None: None,
    }
    unchanged = ["\u00a0a\u00a0", "é", "a\u2003", "!", "\x7f"]
    assert_expression_results(
        spark, text.trim_padding("value"), cases | {value: value for value in unchanged}
    )


def test_strip_enclosing_quotes_removes_one_pair(spark):
    cases = {'"a"': "a", '""a""': '"a"', '""': "", '"': '"', '"a': '"a', '"é "': "é "}
    assert_expression_results(spark, text.strip_enclosing_quotes("value"), cases)


def test_normalize_text_returns_canonical_form(spark):
    cases = {
        ' "cre\u0300me"\u00a0\t jug ': "CRÈME JUG",
        "straße": "STRASSE",
        None: None,
    }
    assert_expression_results(spark, text.normalize_text("value"), cases)


def test_parse_invoice_timestamp_accepts_only_valid_utc_times(spark):
    valid = {
        "3/7/2023 9:05": datetime(2023, 3, 7, 9, 5),
        "02/29/2024 00:00": datetime(2024, 2, 29),
        "10/1/2023 2:30": datetime(2023, 10, 1, 2, 30),
        "10/10/1582 0:00": datetime(1582, 10, 10),
    }
    invalid = [
        *[
            "2/29/2023 0:00",
            "2/29/1500 0:00",
            "1/1/2023 24:00",
            "1/1/2023 9:60",
            "0/1/2023 9:05",
        ],
        *[
            "001/1/2023 9:05",
            "1/1/0000 9:05",
            "1/1/2023 9:05:00",
            "1/1/2023 9:05\n",
            "",
            None,
        ],
    ]
    assert_expression_results(
        spark, dates.parse_invoice_timestamp("value"), valid | dict.fromkeys(invalid)
    )


def test_truncates_to_day_and_hour_in_utc(spark):
    timestamp = dates.parse_invoice_timestamp("value")
    days = {
        "12/31/2023 23:59": date(2023, 12, 31),
        "12/31/1969 23:59": date(1969, 12, 31),
    }
    assert_expression_results(spark, dates.utc_day(timestamp), days)
    assert_expression_results(
        spark, dates.utc_hour(timestamp), {"1/1/2023 9:59": datetime(2023, 1, 1, 9)}
    )
