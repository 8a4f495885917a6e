"""Tests for warehouse load jobs: auxiliary tables, quarantine, reruns and resumed runs."""

from datetime import date

import pytest

from ledgerloom import tables
from ledgerloom.jobs import feed, financials, refresh, relational, statements
from ledgerloom.jobs.listings import load_listings
from ledgerloom.jobs.prices import load_price_lines
from tests.builders import (
    JUNE,
    make_table_html,
    document,
    feed_record,
    page,
    price_line,
    run,
    statement,
    read_wide_by_company,
)
from tests.comparison import rows

COMPANY = {"company_id": 7, "stock_symbol": "X:A", "name": "Acme", "sector_id": 1}
SECTORS = [
    {"sector_id": 1, "catid": "K"},
    {"sector_id": 4, "catid": "K"},
    {"sector_id": 5},
]
LISTING = """
<div class="sfe-section"><a href="/help">Help</a></div>
<table id="main"><td align="right">
<a href="?q=X:LISTED">Listed</a><a href="?q=">Nameless</a></table>
"""
INCOME = {"Quarter Ending:": ["6/30/2013"], "Net Income": ["$2"]}
INCOME_PAGE = make_table_html(*([label, *values] for label, values in INCOME.items()))


def make_income_page(seq: int, symbol: str = "X:A") -> dict:
    return page(
        seq, "statement", INCOME_PAGE, stock_symbol=symbol, duration=1, doc_type=1
    )


def read_quarantine_rows(warehouse, *columns: str) -> list[tuple]:
    return rows(warehouse.read(tables.QUARANTINE), *columns)


def test_imports_quarantine_rows_without_a_natural_key(inputs, warehouse):
    job_inputs = inputs(
        sectors=SECTORS,
        sector_edges=[
            {"edge_id": 2, "child_id": 5},
            {"edge_id": 3, "parent_id": 5, "child_id": 1},
        ],
        companies=[COMPANY, {"company_id": 8}],
        daily_prices=[
            {"row_id": n, "company_id": n, "date": JUNE, "close": 1.5}
            for n in (7, 8, 9)
        ],
    )
    run(relational.import_directory, job_inputs, warehouse)
    run(relational.import_histories, job_inputs, warehouse)
    assert rows(warehouse.read(tables.SECTOR_EDGES)) == [(None, "K")]
    assert rows(warehouse.read(tables.DAILY_PRICES), "stock_symbol", "close") == [
        ("X:A", 1.5)
    ]
    assert read_quarantine_rows(warehouse, "stage", "seq") == [
        ("import_companies", 8),
        ("import_daily_prices", 8),
        ("import_daily_prices", 9),
        ("import_sector_edges", 2),
        ("import_sectors", 5),
    ]


def test_load_listings_is_idempotent(inputs, warehouse):
    job_inputs = inputs(
        landed_pages=[page(1, "sector", LISTING, "https://x.example/?catid=us-NEW")]
    )
    for _ in range(2):
        run(load_listings, job_inputs, warehouse)
    assert rows(warehouse.read(tables.SECTORS)) == [("NEW", None)]
    assert rows(warehouse.read(tables.COMPANIES)) == [
        ("X:LISTED", "Listed", "NEW", None)
    ]
    assert read_quarantine_rows(warehouse, "stage", "detail") == [
        ("extract_companies", "Nameless"),
        ("extract_sector_links", "/help"),
    ]


def test_price_loads_upsert_incrementally(inputs, warehouse):
    existing_prices = [
        {"row_id": day, "company_id": 7, "date": date(2013, 11, day), "close": 1.0}
        for day in (1, 2)
    ]
    first_batch = [
        price_line(5, 1, "Date,Open,High,Low,Close,Volume"),
        price_line(5, 2, "2-Nov-13,-,-,-,2,0"),
        price_line(5, 3, "3-Nov-13,-,-,-,3,0"),
        price_line(6, 1, "cut off", "X:BAD"),
    ]
    second_batch = [
        *first_batch,
        price_line(7, 1, "3-Nov-13,-,-,-,-,0"),
        price_line(8, 1, "3-Nov-13,,,,4,", "X:NEW"),
    ]
    for batch in (first_batch, second_batch):
        job_inputs = inputs(
            companies=[COMPANY], daily_prices=existing_prices, price_lines=batch
        )
        run(load_price_lines, job_inputs, warehouse)
    assert rows(
        warehouse.read(tables.DAILY_PRICES).selectExpr(
            "stock_symbol", "day(date)", "close"
        )
    ) == [
        ("X:A", 1, 1.0),
        ("X:A", 2, 2.0),
        ("X:A", 3, None),
        ("X:NEW", 3, 4.0),
    ]
    assert rows(warehouse.read(tables.COMPANIES), "stock_symbol", "name") == [
        ("X:A", "Acme"),
        ("X:NEW", None),
    ]
    assert read_quarantine_rows(warehouse, "reason", "detail") == [
        ("bad_shape", "cut off")
    ]


def test_page_loads_retain_existing_rows_without_duplicates(inputs, warehouse):
    eps_page = page(
        3, "eps", make_table_html(["EPS", "1&nbsp;(6/30/2013)", "x&nbsp;(6/30/2013)"])
    )
    run(
        statements.load_statement_pages,
        inputs(landed_pages=[make_income_page(1), eps_page]),
        warehouse,
    )
    run(
        statements.load_statement_pages,
        inputs(landed_pages=[make_income_page(2), eps_page]),
        warehouse,
    )
    assert rows(warehouse.read(tables.PAGE_DOCUMENTS), "seq") == [(1,), (2,)]
    assert rows(warehouse.read(tables.PAGE_EPS), "seq", "eps") == [(3, 1.0)]
    assert read_quarantine_rows(warehouse, "seq", "reason") == [(3, "bad_amount")]


def test_documents_are_routed_to_one_table_and_statements_merge_into_wide_table(
    inputs, warehouse
):
    raw_documents = [
        document(1, INCOME, doc_type=None),
        *(document(n, None, doc_type=None) for n in range(2, 8)),
    ]
    pending = [
        statement(0, 2, {"Goodwill": 5.0}),
        statement(9, 1, {}, stock_symbol="X:UNKNOWN"),
    ]
    job_inputs = inputs(
        raw_statements=raw_documents, period_statements=pending, companies=[COMPANY]
    )
    run(statements.process_documents, job_inputs, warehouse)
    run(financials.transfer_statements, job_inputs, warehouse)
    assert rows(warehouse.read(tables.STATEMENTS), "seq", "duration", "doc_type") == [
        (1, 1, 1)
    ]
    assert rows(warehouse.read(tables.EPS_DOCUMENTS)) == rows(
        job_inputs["raw_statements"].filter("seq = 7")
    )
    assert read_quarantine_rows(warehouse, "seq", "reason") == [
        *((seq, "no_data") for seq in range(2, 7)),
        (9, "unknown_company"),
    ]
    wide_df = read_wide_by_company(job_inputs, warehouse)
    assert rows(wide_df, "company_id", "net_income", "goodwill") == [(7, 2000.0, 5.0)]


def test_rebuild_clears_statement_sets_without_new_rows(inputs, warehouse):
    run(
        statements.process_documents,
        inputs(raw_statements=[document(1, INCOME)]),
        warehouse,
    )
    rebuild_inputs = inputs(raw_statements=[document(2, INCOME, doc_type=3)])
    run(statements.write_statements, rebuild_inputs, warehouse, rebuild=True)
    assert rows(warehouse.read(tables.STATEMENTS), "seq", "doc_type") == [(2, 3)]


def test_feed_records_are_routed_by_kind_and_create_missing_companies(
    inputs, warehouse
):
    records = [
        feed_record(1, "price", stock_symbol="X:P", date=JUNE, close=2.0),
        feed_record(2, "core", stock_symbol="X:C", duration=1, period_ending=JUNE),
        feed_record(3, "eps", stock_symbol="X:E", eps=0.5),
        feed_record(4, "price", stock_symbol="X:UNDATED"),
        feed_record(5, "PRICE"),
    ]
    job_inputs = inputs(feed_records=records * 2)
    for job in (feed.file_records, feed.apply_to_prices, feed.apply_to_core_financials):
        run(job, job_inputs, warehouse)
    assert rows(warehouse.read(tables.FEED_RECORDS["eps"])) == [
        (3, 0, "X:E", None, None, 0.5)
    ]
    assert read_quarantine_rows(warehouse, "seq", "reason") == [
        (4, "null_key"),
        (5, "unknown_kind"),
    ]
    assert rows(warehouse.read(tables.COMPANIES), "stock_symbol") == [
        ("X:C",),
        ("X:P",),
    ]


def test_published_ids_are_stable_across_runs(inputs, warehouse):
    for symbol in ("X:Z", "X:B"):
        records = [
            feed_record(1, "company", stock_symbol=symbol, sector_catid="NEW"),
            feed_record(2, "sector", catid="NEW", fields={"parent_catid": "K"}),
        ]
        edges = [{"edge_id": 3, "child_id": 1}]
        job_inputs = inputs(
            sectors=SECTORS,
            sector_edges=edges,
            companies=[COMPANY],
            feed_records=records,
        )
        run(feed.apply_to_directory, job_inputs, warehouse)
        run(relational.publish_directory, job_inputs, warehouse)
    assert rows(warehouse.read(tables.PUBLISHED_SECTORS)) == [
        (4, "K", None),
        (6, "NEW", None),
    ]
    assert rows(warehouse.read(tables.PUBLISHED_SECTOR_EDGES)) == [
        (3, None, 4),
        (4, 4, 6),
    ]
    assert rows(
        warehouse.read(tables.PUBLISHED_COMPANIES),
        "company_id",
        "stock_symbol",
        "sector_id",
    ) == [
        (7, "X:A", 4),
        (8, "X:Z", 6),
        (9, "X:B", 6),
    ]


def test_publish_directory_fails_on_unknown_sector(spark, inputs, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            tables.SECTOR_EDGES,
            spark.sql("SELECT 'GONE' parent_catid, 'K' child_catid"),
        )
    with pytest.raises(ValueError, match="GONE"):
        run(relational.publish_directory, inputs(sectors=SECTORS), warehouse)
    assert not warehouse.snapshot().has(tables.PUBLISHED_SECTORS)


def test_refresh_resumes_after_last_completed_stage(inputs, warehouse, monkeypatch):
    job_inputs = inputs(
        landed_pages=[
            page(1, "sector", LISTING),
            make_income_page(2, "X:LISTED"),
            make_income_page(3, "X:A"),
        ],
        price_lines=[price_line(1, 1, "8-Nov-13,1,1,1,1,1")],
    )

    def load_then_interrupt(inputs, transaction):
        statements.load_statement_pages(inputs, transaction)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(refresh.STAGES, "statements", load_then_interrupt)
        refresh.refresh(job_inputs, warehouse)
    assert not warehouse.snapshot().has(tables.PAGE_DOCUMENTS)

    assert refresh.refresh(job_inputs, warehouse) == ["statements", "prices"]
    assert refresh.refresh(job_inputs, warehouse) == list(refresh.STAGES)
    assert rows(warehouse.read(tables.PAGE_DOCUMENTS), "seq") == [(2,), (3,)]
    assert rows(
        warehouse.read(tables.FULL_FINANCIALS), "stock_symbol", "net_income"
    ) == [
        ("X:LISTED", 2000.0),
    ]
    assert rows(warehouse.read(tables.COMPANIES), "stock_symbol") == [
        ("X:A",),
        ("X:LISTED",),
    ]

    assert refresh.refresh(job_inputs, warehouse, ["prices"]) == ["prices"]
    with pytest.raises(ValueError, match="Unknown stages"):
        refresh.refresh(job_inputs, warehouse, ["quotes"])


def test_explicitly_run_stage_is_not_skipped_by_next_refresh(inputs, warehouse):
    assert refresh.refresh(inputs(), warehouse, ["directory"]) == ["directory"]
    job_inputs = inputs(landed_pages=[page(1, "sector", LISTING)])
    assert refresh.refresh(job_inputs, warehouse) == list(refresh.STAGES)
    assert rows(warehouse.read(tables.COMPANIES), "stock_symbol") == [("X:LISTED",)]
