"""Tests for incremental loads into a populated warehouse: late, replayed and empty batches."""

from datetime import date, datetime

import pyarrow.parquet as pq

from ledgerloom import tables
from ledgerloom.jobs import feed, financials, statements
from ledgerloom.jobs.arrivals import load_incremental
from ledgerloom.jobs.listings import load_listings
from ledgerloom.jobs.prices import load_price_lines
from ledgerloom.plans import companies, pages
from ledgerloom.plans.statements import (
    process_statements,
    reprocess_quarantined_documents,
)
from ledgerloom.plans.warehouse import refresh_warehouse
from tests.builders import (
    JUNE,
    make_arrow_table,
    make_table_html,
    get_dictionary_path,
    document,
    feed_record,
    page,
    price_line,
    run,
    statement,
    read_wide_by_company,
    write_inputs,
)
from tests.comparison import rows

COMPANY = {"company_id": 7, "stock_symbol": "X:A"}
INCOME_STATEMENT = {"Quarter Ending:": ["6/30/2013"], "Net Income": ["$2"]}


def listing(seq: int, name: str, symbol: str = "X:A") -> dict:
    table_html = f'<table id="main"><td align="right"><a href="?q={symbol}">{name}'
    html = f"<title>{name} - Site</title>{table_html}"
    return page(seq, "sector", html, "https://x.example/?catid=K")


def make_income_page(seq: int, doc_type: int | None = 1, symbol: str = "X:A") -> dict:
    html = make_table_html(
        ["Quarter Ending:", f"6/{seq}/2013"], ["Net Income", f"${seq}"]
    )
    return page(
        seq, "statement", html, stock_symbol=symbol, duration=1, doc_type=doc_type
    )


def download(seq: int) -> list[dict]:
    return [price_line(seq, 1, f"30-Jun-13,,,,{seq}0,")]


def test_replayed_download_is_noop_but_late_arriving_lines_are_applied(
    inputs, warehouse
):
    for seq in (1, 2):
        run(load_price_lines, inputs(price_lines=download(seq)), warehouse)
    snapshot_before = warehouse.snapshot()
    run(load_price_lines, inputs(price_lines=download(1)), warehouse)
    assert (
        warehouse.snapshot().partitions_changed(tables.DAILY_PRICES, snapshot_before)
        == set()
    )

    late_batch = [
        *download(1),
        price_line(1, 2, "30-Jun-13,,,,11,"),
        price_line(1, 65, "2-Jan-70,,,,1,"),
    ]
    run(load_price_lines, inputs(price_lines=late_batch), warehouse)
    assert rows(warehouse.read(tables.DAILY_PRICES), "date", "close") == [
        (date(1970, 1, 2), 1.0),
        (JUNE, 20.0),
    ]


def test_stale_listings_and_feed_records_do_not_overwrite_names(inputs, warehouse):
    def read_names() -> list[tuple]:
        return rows(warehouse.read(tables.SECTORS), "name") + rows(
            warehouse.read(tables.COMPANIES), "name"
        )

    def make_rename_records(seq: int) -> list[dict]:
        return [feed_record(seq, "company", stock_symbol="X:A", name=f"Feed {seq}")]

    for landed in ([listing(2, "New")], [listing(1, "Old"), listing(2, "New")]):
        run(load_listings, inputs(landed_pages=landed), warehouse)
    assert read_names() == [("New",), ("New",)]
    run(feed.apply_to_companies, inputs(feed_records=make_rename_records(9)), warehouse)
    run(load_listings, inputs(), warehouse)
    run(feed.apply_to_companies, inputs(feed_records=make_rename_records(1)), warehouse)
    assert read_names() == [("New",), ("Feed 9",)]


def test_page_is_parsed_once_even_if_it_produced_no_documents(inputs, warehouse):
    run(
        statements.load_statement_pages,
        inputs(landed_pages=[page(1, "statement", "")]),
        warehouse,
    )
    rerun_inputs = inputs(landed_pages=[make_income_page(1), make_income_page(2)])
    run(statements.load_statement_pages, rerun_inputs, warehouse)
    assert rows(warehouse.read(tables.PAGE_DOCUMENTS), "seq") == [(2,)]


def test_document_processing_is_idempotent_with_large_label_dictionary(
    spark, tmp_path, warehouse
):
    data_dir = write_inputs(
        tmp_path, raw_statements=[document(1, INCOME_STATEMENT | {"Line 4999": ["$3"]})]
    )
    entries = pq.read_table(get_dictionary_path()).to_pylist()
    entries += [dict.fromkeys(entries[0], f"Line {i}") for i in range(5000)]
    pq.write_table(
        make_arrow_table("label_dictionary", entries),
        f"{data_dir}/label_dictionary.parquet",
    )
    for _ in range(2):
        result_df = process_statements(spark, data_dir, warehouse.root.path(""))
        assert rows(result_df, "display_name", "amount") == [
            ("Line 4999", 3e3),
            ("Net income", 2e3),
        ]


def test_second_refresh_propagates_new_data_to_reports(
    spark, tmp_path_factory, warehouse
):
    warehouse_path = warehouse.root.path("")
    stored_price = {"row_id": 4, "company_id": 7, "date": JUNE}
    second_batch = {
        "price_lines": [price_line(2, 1, "1-Jul-13,,,,5,")],
        "landed_pages": [listing(1, "B", "X:B")],
    }
    for landed, expected_counts in (
        ({"price_lines": download(1)}, [1]),
        (second_batch, [2, 0]),
    ):
        input_dir = tmp_path_factory.mktemp("inputs")
        data_dir = write_inputs(
            input_dir, companies=[COMPANY], daily_prices=[stored_price], **landed
        )
        price_counts = rows(
            refresh_warehouse(spark, data_dir, warehouse_path),
            "stock_symbol",
            "n_prices",
        )
        assert [count for _, count in price_counts] == expected_counts

    prices_df = companies.company_prices(spark, data_dir, warehouse_path)
    assert rows(prices_df, "company_id", "row_id", "close") == [
        (7, 4, 10.0),
        (7, 5, 5.0),
        (8, None, None),
    ]
    assert ("X:B",) in rows(
        pages.statement_urls(spark, data_dir, warehouse_path), "stock_symbol"
    )


def test_transfer_rerun_matches_late_arriving_company(inputs, warehouse):
    unmatched = [statement(1, 1, {"Net income": 5.0}, stock_symbol="X:B")]
    job_inputs = inputs(
        companies=[COMPANY],
        period_statements=unmatched,
        landed_pages=[listing(1, "B", "X:B")],
    )
    for job in (
        financials.transfer_statements,
        load_listings,
        financials.transfer_statements,
    ):
        run(job, job_inputs, warehouse)
    assert rows(
        read_wide_by_company(job_inputs, warehouse), "company_id", "net_income"
    ) == [(8, 5.0)]
    assert rows(warehouse.read(tables.QUARANTINE)) == []


def test_incremental_load_logs_runs_and_quarantines_statements_until_company_exists(
    inputs, warehouse
):
    load_incremental(inputs(landed_pages=[make_income_page(3)]), warehouse)
    assert rows(warehouse.read(tables.QUARANTINE), "reason") == [("unknown_company",)]
    load_incremental(
        inputs(landed_pages=[make_income_page(3)], price_lines=download(1)), warehouse
    )
    assert rows(warehouse.read(tables.QUARANTINE)) == []
    assert rows(warehouse.read(tables.RUN_LOG).filter("n_rows > 0")) == [
        (2, "companies", 1, 1, 0, None),
        (2, "financials", 1, 1, 0, None),
        (2, "prices", 1, 1, 0, 10.0),
    ]


def test_late_arriving_untyped_page_evicts_sixth_page_from_wide_table(
    inputs, warehouse
):
    for seqs in (range(2, 8), [1]):
        job_inputs = inputs(
            companies=[COMPANY],
            landed_pages=[make_income_page(seq, None) for seq in seqs],
        )
        run(financials.merge_pages, job_inputs, warehouse)
    actual = rows(warehouse.read(tables.FULL_FINANCIALS), "net_income")
    assert actual == [(1000.0 * seq,) for seq in range(1, 7)]


def test_accepted_suggestions_release_documents_from_quarantine(
    spark, tmp_path, warehouse
):
    raw = [
        document(1, INCOME_STATEMENT),
        document(
            2,
            {
                "PERIOD ENDING:": ["Trend", "6/30/2013"],
                "Goodwil": ["$1"],
                "Godwill": ["$2"],
            },
        ),
        document(3, {"Goodwill": ["$3"], "GOODWILL": ["$4", "$5"]}),
        document(4, {"Goodwil": ["$1"], "Inventory": []}),
        document(5, {"z" * 30: ["$1"]}),
        document(6, {"Quarter": ["0", "2"], "Goodwil": ["$1"], "Godwill": ["$2"]}),
    ]
    data_dir = write_inputs(tmp_path, raw_statements=raw)
    warehouse_path = warehouse.root.path("")
    output_tables = (
        tables.STATEMENTS,
        tables.QUARANTINE,
        tables.LABEL_DICTIONARY,
        tables.LABEL_RULES,
    )
    states = []
    for _ in range(2):
        result_df = reprocess_quarantined_documents(spark, data_dir, warehouse_path)
        assert rows(result_df, "seq", "status", "quarter_label", "amount") == [
            (2, "bad_amount", None, None),
            (3, "ok", None, 3000.0),
            (4, "ragged", None, None),
            (5, "unknown_label", None, None),
            (6, "ok", "2", 2000.0),
        ]
        states.append([rows(warehouse.read(table)) for table in output_tables])
    assert states[0] == states[1]


def test_overridden_feed_price_is_restored_when_download_is_superseded(
    inputs, warehouse
):
    def make_fetch_time(day: int) -> datetime:
        return datetime(2013, 11, day)

    record = feed_record(
        1, "price", make_fetch_time(5), stock_symbol="X:A", date=JUNE, close=1.0
    )
    steps = [
        (
            load_price_lines,
            {"price_lines": [download(5)[0] | {"fetched_at": make_fetch_time(6)}]},
            50.0,
        ),
        (feed.apply_to_prices, {"feed_records": [record]}, 50.0),
        (
            load_price_lines,
            {"price_lines": [download(6)[0] | {"fetched_at": make_fetch_time(5)}]},
            1.0,
        ),
    ]
    for job, landed, expected_close in steps:
        run(job, inputs(**landed), warehouse)
        assert rows(warehouse.read(tables.DAILY_PRICES), "close") == [(expected_close,)]
