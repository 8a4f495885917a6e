"""Tests for number, date and URL parsing, including inputs that Spark's defaults would misparse."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import dates, numbers, urls


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
        actual = [
            row[0] for row in input_df.select(column_fn(F.col("given"))).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_decimal_parsing(check):
    valid = {
        "12": 12.0,
        "-0.5": -0.5,
        "+3.": 3.0,
        ".25": 0.25,
        "1E-2": 0.01,
        "1.123456789": 1.123456789,
    }
    invalid = [
        "12d",
        "NaN",
        "Infinity",
        "1 200",
        " 1",
        "1\n",
        "0x1p3",
        "1e999",
        "9" * 400,
        "١٢",
        ".",
        "",
    ]
    check(numbers.plain_decimal, valid | dict.fromkeys([*invalid, None]))


def test_dollar_amount_parsing(check):
    valid = {
        "$1,200": 1200.0,
        "($50)": -50.0,
        "$(8)": -8.0,
        "(12.50)": -12.5,
        "-$6": -6.0,
    }
    annotated = {"($320)*": -320.0, "(a) (4) (5)": -4.0}
    invalid = dict.fromkeys(["$", "N/A", "$1.2M", "€410", "(-5)", "(5", None])
    check(
        lambda text: numbers.parse_dollar_amounts(F.array(text))[0],
        valid | annotated | invalid,
    )


def test_unit_multiplier(check):
    cases = {
        ("Report", "(values in 000's)", "values in 0's"): 1000.0,
        ("values in 's",): 1.0,
        ("values in 000,000's", "Values in 000's"): 0.0,
        (): 0.0,
    }
    check(numbers.unit_multiplier, cases)


def test_quarter_number(check):
    check(
        numbers.quarter_number,
        {"1st": 1, "4th": 4, "2ND": None, "5th": None, None: None},
    )


def test_us_date_parsing(check):
    valid = {"9/8/2013": date(2013, 9, 8), "02/29/2012": date(2012, 2, 29)}
    invalid = [
        "2/30/2013",
        "6/30/13",
        "2012-09-30",
        "13/1/2012",
        "1/1/0000",
        " 1/1/2012",
        None,
    ]
    check(dates.us_date, valid | dict.fromkeys(invalid))
    check(dates.bracketed_us_date, {"(3/1/2013)": date(2013, 3, 1), "3/1/2013": None})


def test_trading_day_parsing_with_two_digit_years(check):
    valid = {
        "8-Nov-13": date(2013, 11, 8),
        "02-JAN-69": date(1969, 1, 2),
        "31-dec-68": date(2068, 12, 31),
        "29-Feb-00": date(2000, 2, 29),
    }
    invalid = ["29-Feb-13", "0-Nov-13", "8-Nov-2013", "8-Sept-13", "8-Foo-13", "", None]
    check(dates.trading_day, valid | dict.fromkeys(invalid))


def test_hour_start_does_not_shift_timestamps_in_dst_gap(check):
    cases = {"2013-03-10 02:59:59": datetime(2013, 3, 10, 2)}
    check(lambda text: dates.hour_start(text.cast("timestamp_ntz")), cases)


def test_query_parameter(check):
    cases = {
        "/f?q=X%3AA": "X:A",
        "/f?q=&q=second&q=third": "second",
        "/f?faq=1&q=a+b%26c#q=d": "a b&c",
        "/f?q=100%zz%41%": "100%zzA%",
        "/f?q=%C3%A9 x": "é x",
        "/f?Q=1": None,
        "/f#?q=1": None,
        "/f&q=1": None,
    }
    check(lambda url: urls.get_query_parameter(url, "q"), cases)


def test_category_id_and_ticker(check):
    check(
        urls.category_id,
        {"?catid=us-K%3A5": "K:5", "?catid=us-a-us-b": "b", "?catid=K": "K"},
    )
    check(urls.ticker, {"X:A": "A", "X:PK:A&B": "A&B", "LONE": "LONE"})


def test_fill_template_preserves_percent_signs(check):
    check(
        lambda symbol: urls.fill_template("a%2C{s}/{s}", s=symbol), {"%s": "a%2C%s/%s"}
    )
