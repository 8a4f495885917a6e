"""Tests that the HTML parsing plans match a plain Python reference implementation."""

from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.plans import (
    common_sql,
    pages,
    prices_sql,
    statements,
    statements_sql,
    warehouse,
)
from tests import plain_pages as plain
from tests.builders import make_arrow_table
from tests.comparison import assert_same_rows, connect, rows
from tests.plain_warehouse import directory


@pytest.mark.parametrize(
    ("plan", "extract"),
    [
        (pages.extract_sector_links, plain.sector_links),
        (pages.extract_sector_names, plain.sector_names),
        (pages.extract_companies, plain.companies),
        (pages.extract_eps, plain.eps_records),
    ],
)
def test_extracted_records(spark, data_dir, plan, extract):
    assert_same_rows(rows(plan(spark, data_dir)), extract(data_dir))


def test_table_rows(spark, data_dir):
    filings = plain.read_pages_of_kind(data_dir, "statement", "eps")
    expected = [value for page in filings for value in plain.iter_table_values(page)]
    assert_same_rows(rows(pages.extract_table_rows(spark, data_dir)), expected)


def test_multipliers(spark, data_dir):
    expected = [
        (p["seq"], plain.multiplier(p))
        for p in plain.read_pages_of_kind(data_dir, "statement")
    ]
    assert_same_rows(rows(pages.extract_multipliers(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "plan", [pages.extract_raw_statements, pages.load_statement_pages]
)
def test_raw_documents(spark, data_dir, plan):
    expected = [
        (*header, label, idx, token)
        for *header, data in map(dict.values, plain.documents(data_dir))
        for label, tokens in data.items()
        for idx, token in enumerate(tokens)
    ]
    assert_same_rows(rows(plan(spark, data_dir)), expected)


def test_sector_urls(spark, data_dir):
    landed_urls = {page["url"] for page in plain.read_pages(data_dir)}
    expected = {
        (url, kind)
        for _, url, kind in plain.extract_crawl_links(data_dir)
        if url not in landed_urls
    }
    assert_same_rows(rows(pages.sector_urls(spark, data_dir)), expected)


def test_next_eps_urls(spark, data_dir):
    landed_urls = {page["url"] for page in plain.read_pages(data_dir)}
    seqs_with_eps = {record[0] for record in plain.eps_records(data_dir)}
    expected = set()
    for page in plain.read_pages_of_kind(data_dir, "eps"):
        symbol = page["stock_symbol"]
        page_number = page["page"]
        if page["seq"] in seqs_with_eps and None not in (symbol, page_number):
            url = f"https://filings.example/eps?ticker={symbol.split(':')[-1]}&page={page_number + 1}"
            if url not in landed_urls:
                expected.add((symbol, page_number + 1, url))
    assert_same_rows(rows(pages.next_eps_urls(spark, data_dir)), expected)


def test_crawl_trace(spark, data_dir):
    links = plain.extract_crawl_links(data_dir)
    frontier, hops, distance = (
        {p["url"] for p in plain.read_pages_of_kind(data_dir, "home")},
        {},
        0,
    )
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            target for source, target, _ in links if source in frontier
        } - hops.keys()
        distance += 1
    landed_urls = {
        page["url"]
        for page in plain.read_pages_of_kind(data_dir, "home", "sector", "sector_next")
    }
    expected = [
        (url, hops.get(url), url in landed_urls)
        for url in landed_urls | {link[1] for link in links}
    ]
    assert_same_rows(rows(pages.trace_sector_crawl(spark, data_dir)), expected)


def test_directory_load(spark, data_dir):
    assert_same_rows(
        rows(pages.load_sector_directory(spark, data_dir)),
        _build_expected_directory(data_dir),
    )


def test_pages_to_financials(spark, data_dir):
    companies = connect(data_dir).table("companies").to_arrow_table()
    expected = _build_expected_financials(data_dir, companies)
    assert_same_rows(rows(statements.pages_to_financials(spark, data_dir)), expected)


def test_warehouse_refresh(spark, data_dir):
    listed_companies = {
        row[1]: (row[3], row[2])
        for row in _build_expected_directory(data_dir)
        if row[0] == "company"
    }
    company_rows = [
        {"company_id": n, "stock_symbol": symbol}
        for n, symbol in enumerate(listed_companies)
    ]
    periods = {
        row[:3]
        for row in _build_expected_financials(
            data_dir, make_arrow_table("companies", company_rows)
        )
    }
    prices = connect(data_dir).sql(prices_sql.LOAD_PRICE_HISTORY).fetchall()
    n_periods = Counter(p[0] for p in periods)
    n_prices = Counter(p[0] for p in prices)
    expected = [
        (
            symbol,
            *listed_companies.get(symbol, (None, None)),
            n_periods[symbol],
            max(
                (day for p in periods if p[0] == symbol for day in p[1:] if day),
                default=None,
            ),
            n_prices[symbol],
            max((p[1] for p in prices if p[0] == symbol), default=None),
        )
        for symbol in listed_companies.keys() | n_prices.keys()
    ]
    assert_same_rows(rows(warehouse.refresh_warehouse(spark, data_dir)), expected)


def _build_expected_directory(data_dir: str) -> list[tuple]:
    sectors, edges, companies = directory(data_dir)
    return [
        *(("sector", catid, None, name, None) for catid, name in sectors.items()),
        *(("edge", *edge, None, None) for edge in edges),
        *(("company", symbol, *fields) for symbol, fields in companies.items()),
    ]


def _build_expected_financials(data_dir: str, companies: pa.Table) -> list[tuple]:
    """Run the processing, merge and ratio SQL on documents from the reference extractor."""
    documents = make_arrow_table("raw_statements", list(plain.documents(data_dir)))
    connection = connect(data_dir, raw_statements=documents, companies=companies)
    connection.sql(f"""
        CREATE TABLE processed AS
        SELECT seq, idx, stock_symbol, duration, doc_type,
               max(date_value) FILTER (label = 'Period Ending:') AS period_ending,
               max(date_value) FILTER (label = 'Quarter Ending:') AS quarter_ending,
               max(token) FILTER (label = 'Quarter:') AS quarter_label,
               map_from_entries(list((display_name, amount))) AS amounts
        FROM ({statements_sql.CLEAN_CELLS}) JOIN label_dictionary USING (label)
        JOIN ({statements_sql.CLASSIFY_BY_POSITION}) USING (seq)
        SEMI JOIN (FROM ({statements_sql.VALIDATE_STATEMENTS}) WHERE status = 'ok') USING (seq)
        GROUP BY ALL;
        CREATE OR REPLACE VIEW period_statements AS FROM processed;
    """)
    ratio_inputs = {
        "sales": "total_revenue",
        "cost_of_goods_sold": "cost_of_revenue",
        "current_assets": "total_current_assets",
        "current_liabilities": "total_current_liabilities",
        "operating_cash_flow": "net_operating_cash_flow",
        "net_income": "net_income",
        "shareholder_net_income": "shareholder_net_income",
        "cash_and_equivalents": "cash_and_equivalents",
        "short_term_debt": "short_term_debt",
        "long_term_debt": "long_term_debt",
        "capital_expenditures": "capital_expenditures",
    }
    line_item_exprs = ", ".join(
        f"max(amount) FILTER (column_name = '{column}') OVER period AS {alias}"
        for alias, column in ratio_inputs.items()
    )
    latest_eps = {
        (record[3], record[5]): record[6] for record in plain.eps_records(data_dir)
    }
    eps_columns = ["stock_symbol", "quarter_ending", "eps"]
    connection.register(
        "figures", pa.table([*zip(*latest_eps), list(latest_eps.values())], eps_columns)
    )
    return connection.sql(f"""
        SELECT stock_symbol, period_ending, quarter_ending, quarter, column_name, amount, eps,
               {common_sql.RATIOS}
        FROM (
            SELECT *, {line_item_exprs}
            FROM ({statements_sql.build_statement_merge_sql("(FROM full_financials WHERE false)")})
            WINDOW period AS (PARTITION BY company_id, period_ending, quarter_ending)
        ) JOIN companies USING (company_id) LEFT JOIN figures USING (stock_symbol, quarter_ending)
    """).fetchall()
