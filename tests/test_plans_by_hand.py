"""End-to-end plan tests on small inputs, chosen so that every rule affects at least one value."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.cli import PLANS
from ledgerloom.schemas import LABEL_RULE_SCHEMA
from tests.builders import (
    FETCHED_AT,
    JUNE,
    MARCH,
    document,
    feed_record,
    page,
    price_line,
    statement,
    write_inputs,
)
from tests.comparison import rows


@pytest.fixture
def plan(spark, tmp_path):
    return lambda name, **tables: PLANS[name](spark, write_inputs(tmp_path, **tables))


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def companies(*symbols: str | None) -> list[dict]:
    return make_rows("company_id stock_symbol", *enumerate(symbols, 1))


def test_cell_type_is_determined_by_label(plan):
    data = {
        "Period Ending:": ["Trend", "06/30/2013", "2/30/2013"],
        "Quarter:": ["Trend", "2nd"],
        "Net Income Applicable to": ["Common", "x($1,200.5)*"],
        "Unknown": ["$1e2", "12d", None],
        "Empty": None,
    }
    no_multiplier_doc = document(
        2, {"Quarter Ending:": ["3/31/2013"], "A": ["1"]}, mult=None
    )
    raw = [document(1, data), no_multiplier_doc]
    assert rows(plan("clean_cells", raw_statements=raw).drop("token")) == [
        (1, "Net Income Applicable to", 0, "money", -1200500.0, None, None),
        (1, "Period Ending:", 0, "date", None, JUNE, None),
        (1, "Period Ending:", 1, "date", None, None, "bad_date"),
        (1, "Quarter:", 0, "text", None, None, None),
        (1, "Unknown", 0, "money", 100000.0, None, None),
        (1, "Unknown", 1, "money", None, None, "bad_amount"),
        (1, "Unknown", 2, "money", None, None, "bad_amount"),
        (2, "A", 0, "money", None, None, None),
        (2, "Quarter Ending:", 0, "date", None, MARCH, None),
    ]


def test_label_rules_apply_to_cleaning_and_validation(plan, tmp_path):
    rules = make_rows("label value_kind n_dropped", ("Goodwill", "money", 2))
    table = pa.Table.from_pylist(rules, to_arrow_schema(LABEL_RULE_SCHEMA))
    pq.write_table(table, tmp_path / "label_rules.parquet")
    raw = [document(1, {"Goodwill": ["see", "note", "$3"]})]
    assert rows(plan("clean_cells", raw_statements=raw), "idx", "amount") == [
        (0, 3000.0)
    ]
    assert rows(plan("validate_statements", raw_statements=raw), "status") == [("ok",)]


def test_price_urls_exclude_symbols_with_any_price_line(plan):
    company_rows = companies("X:A", "x:a", "X:B&C", "X:B&C", None)
    result_df = plan(
        "price_urls", companies=company_rows, price_lines=[price_line(1, 1, None)]
    )
    url = "https://market.example/finance/historical?q={}&startdate=Jan+1%2C+1970&output=csv"
    assert rows(result_df) == [
        (symbol, url.format(symbol)) for symbol in ("X:B&C", "x:a")
    ]


def test_only_valid_records_of_eligible_kinds_create_keys(plan):
    records = [
        feed_record(1, "company", stock_symbol="X:A ", sector_catid="LISTED"),
        feed_record(2, "sector", catid="K", fields={"parent_catid": "PARENT"}),
        feed_record(3, "price", stock_symbol="X:P", date=JUNE),
        feed_record(4, "core", stock_symbol="X:UNDATED", duration=1),
        feed_record(5, "eps", stock_symbol="X:E"),
    ]
    sectors = make_rows("sector_id catid", (1, "K"), (2, None))
    result_df = plan(
        "ensure_keys", feed_records=records, companies=companies("X:A"), sectors=sectors
    )
    assert rows(result_df) == [
        ("company", "X:A", False),
        ("company", "X:A ", True),
        ("company", "X:P", True),
        ("sector", "K", False),
        ("sector", "LISTED", True),
        ("sector", "PARENT", True),
    ]


# Sector 3 is reachable from root sector 1 both directly and via 2, and forms a cycle with 2.
# Sector 5 is a parent of 1 but is unreachable from the root.
EDGES = make_rows(
    "parent_id child_id",
    (None, 1),
    (1, 2),
    (2, 3),
    (1, 3),
    (3, 2),
    (3, 9),
    (5, 1),
    (2, None),
)
SECTORS = make_rows("sector_id catid", *((n, f"K{n}") for n in (1, 2, 3, 4, 5)))


def test_sector_depth_uses_shortest_path(plan):
    result_df = plan("reachable_sectors", sectors=SECTORS, sector_edges=EDGES)
    assert rows(result_df.drop("name")) == [
        (1, "K1", 0),
        (2, "K2", 1),
        (3, "K3", 1),
        (9, None, 2),
    ]


def test_rollup_counts_company_once_per_ancestor_sector(plan):
    company_rows = make_rows(
        "company_id sector_id industry_id", (1, 1, 3), (2, 2, None), (3, 5, None)
    )
    core = make_rows(
        "row_id company_id duration period_ending sales net_income",
        (1, 1, 2, JUNE, 99.0, 99.0),
        (2, 1, 2, JUNE, 10.0, None),
        (3, 1, 2, MARCH, 99.0, 99.0),
        (4, 2, 1, JUNE, 99.0, 99.0),
        (5, 3, 2, MARCH, 5.0, 1.0),
    )
    tables = {"sectors": SECTORS, "sector_edges": EDGES, "companies": company_rows}
    assert rows(
        plan("sector_financial_rollup", **tables, core_financials=core).drop("catid")
    ) == [
        *((sector, 2, 1, 10.0, None) for sector in (1, 2, 3)),
        (4, 0, 0, None, None),
        (5, 3, 2, 15.0, 1.0),
    ]


WIDE_ROWS = make_rows(
    "row_id company_id period_ending quarter_ending total_revenue goodwill",
    (1, 1, None, JUNE, 1.0, 5.0),
    (2, 1, None, JUNE, 0.0, None),
    (3, 1, JUNE, None, None, 3.0),
    (4, 1, JUNE, MARCH, None, None),
    (5, 1, None, None, 7.0, None),
)


def test_core_financials_use_latest_multiplier_per_statement_type(plan):
    statements = [
        statement(2, 1, {}, mult=1e3),
        statement(1, 1, {}, mult=1.0, idx=9),
        statement(3, 3, {}, mult=1e6, period_ending=JUNE, quarter_ending=None),
        statement(4, 1, {}, mult=7.0, stock_symbol="x:a"),
    ]
    tables = {
        "companies": companies("X:A"),
        "full_financials": WIDE_ROWS,
        "period_statements": statements,
    }
    multiplier_cols = ("income_statement_multiplier", "cash_flow_statement_multiplier")
    result_df = plan("to_core_financials", **tables)
    assert rows(
        result_df, "row_id", "period_ending", "duration", "sales", *multiplier_cols
    ) == [
        (1, JUNE, 1, 1.0, 1e3, None),
        (2, JUNE, 1, 0.0, 1e3, None),
        (3, JUNE, 2, None, None, 1e6),
        (4, MARCH, 1, None, None, None),
    ]


def test_vertical_financials_unpivot_latest_row_including_zeros(plan):
    assert rows(
        plan("vertical_financials", full_financials=WIDE_ROWS).drop("company_id")
    ) == [
        (None, None, "total_revenue", "Total revenue", 7.0),
        (None, JUNE, "total_revenue", "Total revenue", 0.0),
        (JUNE, None, "goodwill", "Goodwill", 3.0),
    ]


def test_accounting_identities_allow_one_dollar_tolerance_and_skip_nulls(plan):
    cash_flow_cols = "net_operating_cash_flow net_cash_flow_from_investing net_cash_flow_from_financing"
    earnings_cols = (
        "earnings_before_tax earnings_before_interest_and_tax interest_expense"
    )
    wide_rows = [
        *make_rows(
            "row_id gross_profit total_revenue cost_of_revenue",
            (1, 7, 9, 3),
            (2, 4.5, 9, 3),
        ),
        *make_rows(
            "row_id total_assets total_liabilities total_equity",
            (3, 9, 1),
            (4, 9, 1, 2),
        ),
        *make_rows(f"row_id {earnings_cols}", (5, 9, 7, 2)),
        *make_rows(
            f"row_id net_cash_flow {cash_flow_cols} effect_of_exchange_rate",
            (6, 9, 1, 2, 3, 3),
        ),
        *make_rows(f"row_id net_cash_flow {cash_flow_cols}", (7, 9, 1, 2, 3)),
    ]
    assert rows(
        plan("check_accounting_identities", full_financials=wide_rows).drop(
            "company_id"
        )
    ) == [
        (2, "gross_profit", 4.5, 6.0),
        (4, "total_assets", 9.0, 3.0),
        (5, "earnings_before_tax", 9.0, 5.0),
        (7, "net_cash_flow", 9.0, 6.0),
    ]


def test_consolidation_compares_latest_price_per_source_by_fetch_time(plan):
    days = [date(2013, 7, day) for day in (1, 2, 3, 4)]
    early_fetch = datetime(2013, 11, 1)
    stored = make_rows(
        "row_id company_id date close", (1, 1, days[0], 1.0), (2, 1, days[1], 1.0)
    )
    lines = [price_line(5, day, f"{day}-Jul-13,,,,-,") for day in (2, 3, 4)]
    lines.append(price_line(6, 1, "4-Jul-13,,,,6,") | {"fetched_at": early_fetch})
    records = [
        feed_record(
            seq, "price", fetched_at, stock_symbol="X:A", date=days[seq], close=9.0
        )
        for seq, fetched_at in (
            (1, early_fetch),
            (2, FETCHED_AT),
            (3, datetime(2013, 11, 2)),
        )
    ]
    landed = {"price_lines": lines, "feed_records": records}
    result_df = plan(
        "consolidate_prices", companies=companies("X:A"), daily_prices=stored, **landed
    )
    assert rows(result_df, "date", "close", "source", "seq") == [
        (days[0], 1.0, "stored", None),
        (days[1], None, "download", 5),
        (days[2], 9.0, "feed", 2),
        (days[3], 9.0, "feed", 3),
    ]


def test_coverage_counts_landed_rows_by_symbol_and_distinct_dates_by_id(plan):
    latest_fetch = datetime(2013, 11, 9)
    result_df = plan(
        "company_coverage",
        companies=companies("X:A", "X:A", None),
        landed_pages=[
            page(1, "eps", None, stock_symbol="X:A", fetched_at=latest_fetch),
            page(2, "eps", "", stock_symbol="X:A"),
            page(3, "home", ""),
        ],
        raw_statements=[document(1, None), document(2, None, stock_symbol=None)],
        core_financials=make_rows(
            "company_id duration period_ending",
            (1, 1, JUNE),
            (1, 1, JUNE),
            (1, 1),
            (2, 2, JUNE),
        ),
        full_financials=WIDE_ROWS,
        daily_prices=make_rows("company_id date", (3, MARCH), (3, JUNE), (3, JUNE)),
    )
    assert rows(result_df) == [
        (1, "X:A", 2, latest_fetch, 1, 1, 0, 5, 0, None),
        (2, "X:A", 2, latest_fetch, 1, 0, 1, 0, 0, None),
        (3, None, 0, None, 0, 0, 0, 0, 2, JUNE),
    ]


def test_duplicate_companies_are_linked_by_symbol_or_normalized_name(plan):
    company_rows = make_rows(
        "company_id stock_symbol name",
        (1, "X:A", "Été  Co"),
        (2, "Y:A", " ÉTÉ co "),
        (3, "Y:A", "Renamed"),
        (4, "y:a", "Ete Co"),
        (5, None, " "),
        (6, None, ""),
    )
    actual = rows(plan("link_duplicate_companies", companies=company_rows))
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_ticker_collisions_require_distinct_symbols(plan):
    company_rows = companies("X:A", "X:A", "Y:Z:A", "A", "X:a", "X:B", "X:B", None)
    actual = rows(plan("ticker_collisions", companies=company_rows))
    assert actual == [("A", "A", 3, 1), ("X:A", "A", 3, 2), ("Y:Z:A", "A", 3, 1)]


def test_failed_fetch_is_not_counted_as_page_change(plan):
    landed = [
        page(n, "home", html, "u")
        for n, html in enumerate(["a", "", "a", "A", "a", None])
    ]
    result_df = plan(
        "page_refetch_changes", landed_pages=[*landed, page(9, "home", None, "U")]
    )
    assert rows(result_df) == [("U", 1, 0, 0, None), ("u", 6, 2, 2, 4)]


def test_price_revisions_ignore_formatting_differences(plan):
    lines = [
        price_line(1, 9, "30-Jun-13,,,,1.50,7"),
        *[price_line(2, 1, "30-Jun-13,,,,1.5,7")] * 2,
        price_line(2, 2, "30-Jun-13,,,,-,8"),
        price_line(3, 1, "30-Jun-13,,,,bad,9"),
        price_line(4, 1, "31-Mar-13,-,,,2.0,1"),
        price_line(5, 1, "31-Mar-13,,,,2,1"),
    ]
    result_df = plan("price_revisions", price_lines=lines)
    assert rows(result_df) == [("X:A", JUNE, 3, 2, 1.5, 7, None, 8)]


def test_split_reconciliation_prefers_matching_ratio_over_closer_date(plan):
    days = [date(2013, 7, day) for day in (1, 2, 3, 4)]
    split_prices = [
        (company_id, day, close)
        for company_id in (1, 3, 4)
        for day, close in zip(days, (8, 8, 4, 4))
    ]
    notices = make_rows(
        "notice_id company_id kind effective_date new_shares old_shares",
        (1, 1, "split", days[2], 3, 1),
        (2, 2, "SPLIT ", date(2013, 8, 2), 200, 100),
        (3, 1, "split", date(2013, 8, 2), 2, 1),
        (4, 3, "split", JUNE, 2, 0),
        (5, 4, "split", date(2013, 8, 3), 2, 1),
        (6, 4, "rights", days[2], 2, 1),
        (7, None, "split", None, 2, 1),
    )
    result_df = plan(
        "reconcile_split_notices",
        companies=companies("X:A", "X:A", None, None),
        daily_prices=make_rows("company_id date close", *split_prices),
        corporate_actions=notices,
    )
    assert rows(result_df, "company_id", "notice_id", "days_off", "outcome") == [
        (None, 7, None, "not_in_prices"),
        (1, 1, None, "not_in_prices"),
        (1, 2, 30, "announced"),
        (3, 4, -3, "terms_differ"),
        (4, None, None, "unannounced"),
        (4, 5, None, "not_in_prices"),
    ]
