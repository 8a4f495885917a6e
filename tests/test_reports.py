"""Boundary tests for each report, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from ledgerloom.cli import PLANS
from tests.builders import (
    JUNE,
    MARCH,
    document,
    feed_record,
    page,
    price_line,
    statement,
    write_inputs,
)
from tests.comparison import assert_same_rows, rows

COMPANY = {"company_id": 1, "stock_symbol": "X:A", "sector_id": 10}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs the named plan on the given input rows."""
    return lambda name, **tables: PLANS[name](spark, write_inputs(tmp_path, **tables))


def date_at_offset(offset: int) -> date:
    return JUNE + timedelta(offset)


def numbered(*records: dict) -> list[dict]:
    return [
        {"row_id": row_id, "company_id": 1} | row
        for row_id, row in enumerate(records, 1)
    ]


def quarter(offset: int, **values) -> dict:
    return {"duration": 1, "period_ending": date_at_offset(offset), **values}


def year(offset: int, **values) -> dict:
    return {"duration": 2, "period_ending": date_at_offset(offset), **values}


def price(offset: int, close: float | None, **values) -> dict:
    return {"date": date_at_offset(offset), "close": close, **values}


def test_statement_urls_strip_exchange_prefix_and_skip_landed_pages(report):
    url_template = (
        "https://filings.example/statement?periods=100&duration={}&type={}&ticker=B&C"
    )
    landed = [page(n, "home", None, url_template.format(1, n)) for n in (1, 2, 3)]
    companies = [{"stock_symbol": symbol} for symbol in ("W:X:B&C", "W:X:B&C", None)]
    assert rows(
        report("statement_urls", companies=companies, landed_pages=landed),
        "url",
        "page",
    ) == [
        ("https://filings.example/eps?ticker=B&C&page=1", 1),
        *((url_template.format(2, doc_type), None) for doc_type in (1, 2, 3)),
    ]


def test_filter_statements_returns_one_row_per_matching_selection(report):
    docs_by_seq = {
        1: ("ALDX:ZORBIQ", {}),
        2: ("QX:Mo", None),
        3: ("X:N", None),
        4: (None, {"a": []}),
    }
    raw = [
        document(seq, data, stock_symbol=symbol)
        for seq, (symbol, data) in docs_by_seq.items()
    ]
    actual = rows(
        report("filter_statements", raw_statements=raw), "selection", "seq", "n_labels"
    )
    assert actual == [
        ("has_data", 1, 0),
        ("has_data", 4, 1),
        ("pattern", 2, None),
        ("symbol", 1, 0),
    ]


def test_field_catalog_samples_latest_document(report):
    raw = [
        document(2, {"a": ["1", None, "3"], "A": None}),
        document(1, {"a": ["9"], "b": []}),
    ]
    actual = rows(report("field_catalog", raw_statements=raw))
    assert actual == [("A", 1, 2, None), ("a", 2, 2, "1||3"), ("b", 1, 1, "")]


def test_company_sectors_keeps_company_with_unmatched_sector(report):
    sectors = [{"sector_id": 11, "catid": "K", "name": "Mining"}]
    result_df = report(
        "company_sectors", companies=[COMPANY | {"industry_id": 11}], sectors=sectors
    )
    assert rows(result_df) == [(1, "X:A", None, None, None, "K", "Mining")]


def test_sector_relatives_deduplicates_edges_and_lists_self_loops_in_both_directions(
    report,
):
    edges = [
        {"parent_id": p, "child_id": c}
        for p, c in [(1, 2), (1, 2), (2, 2), (None, 1), (1, 9)]
    ]
    sectors = [{"sector_id": 1}, {"sector_id": 2}]
    result_df = report("sector_relatives", sectors=sectors, sector_edges=edges)
    assert rows(result_df, "sector_id", "direction", "relative_id") == [
        (1, "child", 2),
        (1, "parent", None),
        (2, "child", 2),
        (2, "parent", 1),
        (2, "parent", 2),
    ]


def test_financial_history_sorts_null_dates_first_and_keeps_duplicates(report):
    core = numbered(
        quarter(0, sales=5.0), quarter(0), quarter(-9), {"duration": 1}, {"duration": 3}
    )
    result_df = report("financial_history", companies=[COMPANY], core_financials=core)
    assert rows(result_df, "duration", "position", "row_id", "sales") == [
        (1, 1, 4, None),
        (1, 2, 3, None),
        (1, 3, 1, 5.0),
        (1, 4, 2, None),
        (2, 0, None, None),
    ]


def test_attach_eps_uses_latest_value_even_if_null_and_skips_annual_rows(report):
    wide = numbered(
        {"quarter_ending": JUNE}, {"quarter_ending": MARCH}, {"period_ending": JUNE}
    )
    eps_values = [(JUNE, 1.0), (JUNE, 2.0), (MARCH, 3.0), (MARCH, None)]
    raw = [
        document(seq, None, period_ending=d, eps=eps)
        for seq, (d, eps) in enumerate(eps_values)
    ]
    result_df = report(
        "attach_eps", companies=[COMPANY], full_financials=wide, raw_statements=raw
    )
    assert rows(result_df, "row_id", "eps", "eps_seq") == [
        (1, 2.0, 1),
        (2, None, 3),
        (3, None, None),
    ]


def test_ties_share_rank_and_lowest_flow_ratio_ranks_first(report):
    def make_annual_row(company_id: int, amount: float) -> dict:
        balance = {
            "cash_and_equivalents": 0.0,
            "current_liabilities": 1.0,
            "short_term_debt": 0.0,
        }
        return year(
            0, company_id=company_id, sales=10.0, net_income=amount, **balance
        ) | {"current_assets": amount}

    core = numbered(
        make_annual_row(1, 1.0),
        make_annual_row(2, 3.0),
        make_annual_row(3, 3.0),
        make_annual_row(4, 9.0),
    )
    core.append(year(1, row_id=0, company_id=4))
    result_df = report("rank_companies", companies=[COMPANY], core_financials=core)
    assert rows(result_df, "stat", "company_id", "overall_rank", "sector_rank") == [
        ("foolish_flow_ratio", 1, 1, 1),
        ("foolish_flow_ratio", 2, 2, None),
        ("foolish_flow_ratio", 3, 2, None),
        ("net_margin", 1, 3, 1),
        ("net_margin", 2, 1, None),
        ("net_margin", 3, 1, None),
    ]


def test_screen_thresholds_are_inclusive(report):
    boundary = {"sales": 100.0, "cost_of_goods_sold": 50.0, "net_income": 10.0}
    boundary |= {"operating_cash_flow": 15.0, "capital_expenditures": -5.0}
    failing = [
        {"cost_of_goods_sold": 50.1},
        {"net_income": 9.9},
        {"operating_cash_flow": 14.9},
    ]
    history = [
        year(800 * n, **boundary | overrides)
        for n, overrides in enumerate([{}, *failing, {}, {}])
    ]
    latest_year_fails = [year(0, company_id=2, **boundary), year(365, company_id=2)]
    result_df = report(
        "screen_companies", core_financials=numbered(*history, *latest_year_fails)
    )
    assert rows(result_df) == [(1, date_at_offset(4000), 6, 3, 2)]


def test_benchmark_median_averages_middle_two_margins(report):
    cost_and_income = {1: (9.0, 1.0), 2: (8.0, 4.0), 3: (6.0, None), 4: (1.0, None)}
    core = [
        year(
            0,
            company_id=company_id,
            sales=10.0,
            cost_of_goods_sold=cost,
            net_income=income,
        )
        for company_id, (cost, income) in cost_and_income.items()
    ]
    core = numbered(*core, year(-30, sales=999.0))
    assert_same_rows(
        rows(report("sector_benchmarks", companies=[COMPANY], core_financials=core)),
        [
            ("market", None, 2013, 4, 40.0, 0.25, 0.3),
            ("sector", 10, 2013, 1, 10.0, 0.1, 0.1),
        ],
    )


def test_trailing_twelve_months_requires_quarters_80_to_100_days_apart(report):
    core = [
        quarter(
            offset,
            company_id=gap_days,
            sales=2.0,
            eps=0.11111,
            net_income=offset or None,
        )
        for gap_days in (79, 80, 100, 101)
        for offset in (0, 90, 90 + gap_days, 180 + gap_days)
    ]
    assert rows(report("trailing_twelve_months", core_financials=numbered(*core))) == [
        (80, date_at_offset(260), 8.0, None, None, 0.4444),
        (100, date_at_offset(280), 8.0, None, None, 0.4444),
    ]


def test_yearly_growth_requires_prior_period_350_to_380_days_earlier(report):
    core = [
        year(offset, company_id=gap_days, net_income=income, sales=sales)
        for gap_days in (349, 350, 380, 381)
        for offset, income, sales in ((-gap_days, -4.0, 0.0), (0, -1.0, 5.0))
    ]
    result_df = report("yearly_growth", core_financials=numbered(*core)).dropna(
        subset="prior_period"
    )
    assert rows(result_df, "company_id", "net_income_growth", "sales_growth") == [
        (350, 0.75, None),
        (380, 0.75, None),
    ]


def test_market_beta_requires_at_least_30_returns(report):
    def make_price_history(company_id: int, scale: int, n_returns: int) -> list[dict]:
        returns = [scale * (0.01 if n % 2 else -0.02) for n in range(n_returns)]
        closes = accumulate(
            returns,
            lambda close, daily_return: close * (1 + daily_return),
            initial=100.0,
        )
        return [
            price(n, close, company_id=company_id) for n, close in enumerate(closes)
        ]

    prices = numbered(
        *make_price_history(1, 1, 30),
        *make_price_history(2, 3, 30),
        *make_price_history(3, 2, 29),
    )
    actual = rows(report("market_beta", daily_prices=prices))
    assert_same_rows(actual, [(1, 30, 0.5, 1.0), (2, 30, 1.5, 1.0)])


def test_monthly_price_bars_ignore_nulls_and_superseded_rows(report):
    prices = numbered(
        price(-2, 99.0, open=99.0, high=99.0, volume=99),
        price(-2, 3.0, high=5.0, low=2.0, volume=10),
        price(-1, 4.0, open=7.0, high=8.0, low=0.0, volume=20),
        price(0, None, open=6.0),
        price(1, None),
    )
    assert rows(report("monthly_price_bars", daily_prices=prices)) == [
        (1, date(2013, 6, 1), 3, 7.0, 8.0, 0.0, 4.0, 30),
        (1, date(2013, 7, 1), 1, None, None, None, None, None),
    ]


def test_sector_index_compounds_returns_spanning_at_most_7_days(report):
    prices = [
        price(0, 10.0),
        price(7, 12.0),
        price(15, 50.0),
        price(16, 0.0),
        price(17, 25.0),
    ]
    peer_prices = [price(6, 10.0, company_id=2), price(7, 10.0, company_id=2)]
    companies = [COMPANY, COMPANY | {"company_id": 2}]
    result_df = report(
        "sector_price_index",
        companies=companies,
        daily_prices=numbered(*prices, *peer_prices),
    )
    assert_same_rows(
        rows(result_df),
        [
            (10, date_at_offset(7), 2, 1, 1.1, 110.0),
            (10, date_at_offset(17), 1, 0, 0.5, 55.0),
        ],
    )


def test_quarter_price_summary_uses_90_day_lookback(report):
    prices = numbered(
        price(-91, 1.0), price(-90, 10.0, volume=5), price(0, 15.0), price(1, 99.0)
    )
    core = numbered(quarter(0, eps=2.0), quarter(200))
    assert rows(
        report("quarter_price_summary", core_financials=core, daily_prices=prices)
    ) == [
        (1, date_at_offset(0), 2.0, 2, 12.5, 0.5, 5),
        (1, date_at_offset(200), None, 0, None, None, None),
    ]


def test_history_gaps_reports_only_gaps_above_series_threshold(report):
    core = numbered(*map(quarter, (0, 100, 201)), *map(year, (0, 380, 761)))
    prices = numbered(*(price(offset, None) for offset in (0, 5, 11)))
    result_df = report("history_gaps", core_financials=core, daily_prices=prices)
    assert rows(result_df, "series", "gap_days") == [
        ("annual", 381),
        ("prices", 6),
        ("quarterly", 101),
    ]


def test_reverted_value_is_detected_as_restatement(report):
    versions = [{"Cash": cash, "Debt": 1.0} for cash in (5.0, 6.0, 5.0, None)]
    statements = [
        statement(seq, 2, amounts) for seq, amounts in enumerate(versions)
    ] * 2
    actual = rows(report("detect_restatements", period_statements=statements))
    assert actual == [("X:A", 1, 2, JUNE, "Cash", 3, 2, 5.0, 5.0)]


def test_unit_error_requires_100x_deviation_from_median_and_at_least_3_values(report):
    sales = {1: [2, 2.1, 100, 300, 19_999, 20_000], 2: [1, 1e6], 3: [1, 1, 100]}
    core = numbered(
        *(year(0, company_id=c, sales=s) for c, values in sales.items() for s in values)
    )
    result_df = report("detect_unit_errors", core_financials=core)
    assert rows(result_df, "company_id", "direction", "sales", "median_sales") == [
        (1, "high", 20_000, 200),
        (1, "low", 2, 200),
        (3, "high", 100, 1),
    ]


def test_reconciliation_uses_320_day_lookback_and_relative_tolerance(report):
    core = []
    for company_id, (oldest_age, q4_sales) in enumerate(
        [(320, 251.0), (320, 251.1), (321, 250.0)]
    ):
        core.append(year(0, company_id=company_id, sales=1000.0))
        core += [
            quarter(-age, company_id=company_id, sales=250.0)
            for age in (oldest_age, 180, 90)
        ]
        core.append(quarter(0, company_id=company_id, sales=q4_sales))
    result_df = report("reconcile_quarters_to_years", core_financials=numbered(*core))
    statuses = rows(
        result_df.filter("measure = 'sales'"), "company_id", "n_quarters", "status"
    )
    assert statuses == [(0, 4, "match"), (1, 4, "mismatch"), (2, 3, "incomplete")]


def test_complete_core_financials_fills_missing_values_without_overwriting(report):
    result_df = report(
        "complete_core_financials",
        companies=[COMPANY],
        core_financials=numbered(quarter(0, sales=1.0)),
        full_financials=numbered(
            {"quarter_ending": JUNE, "total_revenue": 2.0, "net_income": 3.0},
            {"period_ending": JUNE, "total_revenue": 8.0},
        ),
        raw_statements=[document(1, None, period_ending=JUNE, eps=0.5)],
    )
    assert rows(
        result_df, "duration", "n_filled", "sales", "net_income", "eps", "net_margin"
    ) == [
        (1, 2, 1.0, 3.0, 0.5, 3.0),
        (2, 1, 8.0, None, None, None),
    ]


def test_compare_core_to_wide_tolerates_one_dollar_difference(report):
    core = numbered(quarter(0, sales=10.0, net_income=10.0, long_term_debt=10.0))
    wide = numbered(
        {"quarter_ending": JUNE, "total_revenue": 11.0, "net_income": 11.01}
    )
    result_df = report(
        "compare_core_to_wide", core_financials=core, full_financials=wide
    )
    assert rows(result_df) == [(1, JUNE, 1, "net_income", 10.0, 11.01)]


def test_publish_preserves_existing_ids_and_assigns_sequential_new_ids(report):
    keys = [("X:A", JUNE), ("X:A", MARCH), ("X:B", JUNE)]
    records = [
        feed_record(n, "price", stock_symbol=s, date=d) for n, (s, d) in enumerate(keys)
    ]
    existing = numbered(price(0, 1.0), price(0, 2.0), price(0, 3.0, company_id=99))
    result_df = report(
        "publish_history_tables",
        companies=[COMPANY],
        daily_prices=existing,
        feed_records=records,
    )
    assert rows(result_df.drop("target_table")) == [
        (2, 1, JUNE, 2, "X:A"),
        (4, 1, MARCH, None, "X:A"),
        (5, 2, JUNE, None, "X:B"),
    ]


def test_rejects_are_counted_once_per_stage_and_reason(report):
    result_df = report(
        "summarize_rejects",
        raw_statements=[document(4, None), document(3, {}, stock_symbol="X:B")],
        period_statements=[statement(5, 1, {})] * 2,
        price_lines=[
            price_line(6, line_no, "made-up bad line") for line_no in (1, 1, 2)
        ],
        feed_records=[feed_record(7, "headline")],
    )
    assert rows(result_df) == [
        ("clean_prices", "bad_shape", 2, 1, 6),
        ("route_items", "unknown_kind", 1, 0, 7),
        ("transfer_statements", "unknown_company", 1, 1, 5),
        ("validate_raw_statements", "no_data", 2, 2, 3),
    ]


def test_backtest_uses_financials_90_to_500_days_old(report):
    ages = (89, 90, 500, 501)
    core = numbered(
        *(year(1 - age, company_id=age, sales=1.0, net_income=age) for age in ages)
    )
    prices = [
        price(n, close, company_id=age)
        for age in ages
        for n, close in ((0, 100.0), (9, age))
    ]
    result_df = report(
        "backtest_ranker_stats", core_financials=core, daily_prices=numbered(*prices)
    )
    assert_same_rows(
        rows(result_df),
        [
            ("net_margin", date_at_offset(1), 1, 1, 5.0, 500.0),
            ("net_margin", date_at_offset(1), 3, 1, 0.9, 90.0),
        ],
    )


def test_every_constraint_violation_is_reported(report):
    symbols = ["é" * 64, "é" * 65, None, None, "é" * 64]
    companies = [
        {"company_id": n, "stock_symbol": symbol} for n, symbol in enumerate(symbols)
    ]
    companies[0] |= {"name": "x" * 512, "sector_id": 9}
    companies[4] |= {"name": "x" * 513}
    assert rows(
        report("check_relational_constraints", companies=companies).drop("source_table")
    ) == [
        (0, "missing_reference", "sector_id", None),
        (0, "repeated_key", None, 4),
        (1, "too_long", "stock_symbol", None),
        (2, "null_key", "stock_symbol", None),
        (3, "null_key", "stock_symbol", None),
        (4, "too_long", "name", None),
    ]
