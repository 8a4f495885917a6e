"""Hand-computed tests for price parsing and analytics. The malformed lines are synthetic."""

from datetime import date, timedelta

import pytest

from ledgerloom.operators import market, prices
from tests.builders import price_line
from tests.comparison import rows


def test_lines_are_parsed_or_rejected_with_first_error(table):
    status_by_line = {
        "\N{BOM}Date,Open,High,Low,Close,Volume": "header",
        "8-Nov-13,10.5,1\N{BOM}1.0,10.1,10.9,5000000000": "ok",
        "2-JAN-70,-,,-,1e1,-": "ok",
        "8-Nov-13,1,1,1,1": "bad_shape",
        '8-Nov-13,"1,5",1,1,1,1': "bad_shape",
        None: "bad_shape",
        "29-Feb-13,1.0,1.0,1.0,1.0,1": "bad_date",
        "31-Nov-13,abc,1,1,1,1": "bad_date",
        "6-Nov-13,1d,1,1,1,1": "bad_price",
        "6-Nov-13,1, 1,1,1,1": "bad_price",
        "6-Nov-13,1,1,-1e999,-,1": "bad_price",
        "6-Nov-13,1,1,1,1,1.0": "bad_price",
        "6-Nov-13,-,-,-,-,9223372036854775808": "bad_price",
    }
    lines_df = table(
        "price_lines",
        [price_line(1, *numbered_line) for numbered_line in enumerate(status_by_line)],
    )
    assert rows(prices.clean_prices(lines_df), "line_no", "status") == list(
        enumerate(status_by_line.values())
    )
    assert rows(prices.accepted_prices(lines_df)) == [
        ("X:A", date(1970, 1, 2), None, None, None, 10.0, None, 1, 2),
        ("X:A", date(2013, 11, 8), 10.5, 11.0, 10.1, 10.9, 5_000_000_000, 1, 1),
    ]
    assert dict(rows(prices.price_rejects(lines_df), "detail", "reason")) == {
        line: status
        for line, status in status_by_line.items()
        if status not in ("ok", "header")
    }


def test_moving_averages_keep_precision_after_outlier_leaves_window(table):
    price_rows = _make_price_history([1e18, *[0.1] * 200])
    actual = rows(
        market.price_indicators(table("daily_prices", price_rows)),
        "date",
        "mean_20",
        "mean_200",
    )
    assert [row[1] is None for row in actual].count(True) == 19
    assert [row[2] is None for row in actual].count(True) == 199
    assert actual[-1][1:] == pytest.approx((0.1, 0.1), rel=1e-12)


def test_split_adjustment_ignores_bad_ticks(table):
    closes = [60.0, 60.0, 30.0, 30.0, 30.0, 15.0, 30.0, 30.0, 30.0, 300.0, 300.0]
    result_df = market.split_adjusted_prices(
        table("daily_prices", _make_price_history(closes))
    )
    assert [
        row[1:] for row in rows(result_df, "date", "split_ratio", "adjusted_close")
    ] == [
        *[(None, 300.0)] * 2,
        (2.0, 300.0),
        *[(None, 300.0)] * 2,
        (None, 150.0),
        *[(None, 300.0)] * 3,
        (0.1, 300.0),
        (None, 300.0),
    ]


def test_split_confirmation_requires_valid_ratio_and_sufficient_evidence(table):
    histories = {
        "crash": ([100.0, 100.0, 13.7, 13.7], [10, 10, 70, 70]),
        "three for two": ([60.0, 60.0, 40.0, 40.0], [10, 10, 15, 15]),
        "bad news": ([60.0, 60.0, 40.0, 40.0], [10, 10, 90, 90]),
        "second day": ([60.0, 30.0, 30.0, 30.0], [10] * 4),
        "latest day": ([60.0, 60.0, 60.0, 30.0], [10] * 4),
    }
    price_rows = [
        row | {"company_id": company_id, "volume": volume}
        for company_id, (closes, volumes) in enumerate(histories.values())
        for row, volume in zip(_make_price_history(closes), volumes)
    ]
    result_df = market.split_adjusted_prices(table("daily_prices", price_rows))
    assert rows(result_df.dropna(), "company_id", "split_ratio", "split_status") == [
        (1, 1.5, "confirmed"),
        (2, 1.5, "unconfirmed"),
        (3, 2.0, "unconfirmed"),
        (4, 2.0, "unconfirmed"),
    ]
    assert rows(result_df.filter("adjusted_close != close"), "company_id") == [
        (1,),
        (1,),
    ]


def test_valuation_uses_quarter_from_45_to_400_days_after_period_end(table):
    period_end = date(2012, 3, 31)
    metrics = {"shareholder_net_income": 100.0, "eps": 2.0}
    core = [
        {
            "row_id": 1,
            "company_id": 1,
            "duration": 1,
            "period_ending": period_end,
            **metrics,
        }
    ]
    price_rows = [
        {
            "row_id": lag_days,
            "company_id": 1,
            "date": period_end + timedelta(lag_days),
            "close": 3.0,
        }
        for lag_days in (44, 45, 400, 401)
    ]
    valuation_df = market.daily_valuation(
        table("daily_prices", price_rows), table("core_financials", core)
    )
    assert [row[1] for row in rows(valuation_df, "date", "market_value")] == [
        None,
        150.0,
        150.0,
        None,
    ]


def _make_price_history(closes: list[float]) -> list[dict]:
    return [
        {
            "row_id": n,
            "company_id": 1,
            "date": date(2012, 1, 1) + timedelta(n),
            "close": close,
        }
        for n, close in enumerate(closes)
    ]


def test_blank_values_become_null_without_attempting_cast(table, plan_of):
    cleaned_df = prices.clean_prices(
        table("price_lines", [price_line(1, 1, "8-Nov-13,-,,1.5,2,-")])
    )
    assert rows(cleaned_df, "status", "open", "high", "low", "volume") == [
        ("ok", None, None, 1.5, None)
    ]
    assert "IN (-,) THEN try_cast(" in plan_of(cleaned_df)
