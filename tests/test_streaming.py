"""Tests for streams across restarts, with late records, duplicates and replayed batches."""

import os
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import tables
from ledgerloom.jobs.feed import apply_to_companies
from ledgerloom.jobs.financials import get_merged_and_pending, waiting_statements
from ledgerloom.sources.filesystem import Folder
from ledgerloom.streaming.catalog import STREAMS
from tests.builders import (
    JUNE,
    MARCH,
    make_arrow_table,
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

COMPANY = {"company_id": 7, "stock_symbol": "X:A", "name": "Stored", "industry_id": 1}


@pytest.fixture
def deliver(inputs, warehouse, tmp_path):
    """Write one Parquet file per list of rows, then run the stream until all are processed."""
    core = {
        "row_id": 1,
        "company_id": 7,
        "duration": 1,
        "period_ending": JUNE,
        "net_income": 3.0,
    }
    job_inputs = inputs(
        companies=[COMPANY],
        sectors=[{"sector_id": 1, "catid": "K"}],
        core_financials=[core],
    )
    inbox, file_counter = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_and_run(stream: str, *files: list[dict], age_days: int = 0) -> None:
        job = STREAMS[stream]
        for records in files:
            path = inbox / f"{next(file_counter)}.parquet"
            pq.write_table(make_arrow_table(job.source, records), path)
            mtime = path.stat().st_mtime - age_days * 86400
            os.utime(path, (mtime, mtime))
        job.run(inbox, job_inputs, warehouse, max_files_per_batch=1)

    return write_and_run


@pytest.fixture
def crash_after_commit(deliver, monkeypatch):
    """Deliver a file, then crash after the warehouse commit but before Spark's batch commit."""
    create_text = Folder.create_text

    def commit_then_crash(folder, name, text):
        create_text(folder, name, text)
        raise InterruptedError("made-up crash")

    def deliver_and_crash(stream: str, records: list[dict]) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", commit_then_crash)
            deliver(stream, records)

    return deliver_and_crash


def test_feed_merges_late_duplicate_and_replayed_records(
    deliver, crash_after_commit, warehouse
):
    period = {"stock_symbol": "X:A", "duration": 1, "period_ending": JUNE}
    duplicates = [
        feed_record(3, "eps", stock_symbol="X:E", eps=0.5),
        feed_record(4, "headline"),
    ]
    newer = [
        feed_record(8, "core", **period, fields={"sales": None}),
        feed_record(9, "company", stock_symbol="X:A", name="New", sector_catid="S"),
        feed_record(7, "price", stock_symbol="X:P", date=JUNE, close=7.0),
    ]
    late = [
        feed_record(1, "core", **period, fields={"sales": 1.0, "eps": 2.0}),
        feed_record(2, "company", stock_symbol="X:A", name="Old"),
        feed_record(5, "price", stock_symbol="X:P", date=JUNE, close=5.0),
        feed_record(6, "sector", catid="S", fields={"parent_catid": "K"}),
    ]
    deliver("feed", newer + duplicates)
    crash_after_commit("feed", late + duplicates)
    folders_before = warehouse.snapshot().folders(tables.FEED_RECORDS["eps"])
    deliver("feed")
    assert warehouse.snapshot().folders(tables.FEED_RECORDS["eps"]) == folders_before

    assert rows(
        warehouse.read(tables.CORE_FINANCIALS), "sales", "eps", "net_income"
    ) == [
        (None, 2.0, 3.0),
    ]
    assert rows(warehouse.read(tables.COMPANIES)) == [
        ("X:A", "New", "S", "K"),
        ("X:P", None, None, None),
    ]
    assert rows(warehouse.read(tables.SECTORS), "catid") == [("K",), ("S",)]
    assert rows(warehouse.read(tables.SECTOR_EDGES)) == [("K", "S")]
    assert rows(warehouse.read(tables.DAILY_PRICES), "close") == [(7.0,)]
    assert rows(warehouse.read(tables.FEED_RECORDS["eps"]), "seq") == [(3,)]
    assert rows(warehouse.read(tables.QUARANTINE), "seq", "reason") == [
        (4, "unknown_kind")
    ]


def test_prices_update_after_each_batch_regardless_of_file_age(deliver, warehouse):
    bad_line = price_line(1, 9, "made-up bad line")
    deliver("price_lines", [price_line(2, 1, "8-Nov-13,,,,2,"), bad_line])
    assert rows(warehouse.read(tables.DAILY_PRICES), "close") == [(2.0,)]
    late = [
        price_line(1, 1, "8-Nov-13,,,,1,"),
        price_line(1, 2, "2-Jan-70,,,,0.5,"),
        bad_line,
    ]
    deliver("price_lines", late, age_days=30)
    assert rows(
        warehouse.read(tables.DAILY_PRICES, with_lineage=True), "date", "close", "seq"
    ) == [
        (date(1970, 1, 2), 0.5, 1),
        (date(2013, 11, 8), 2.0, 2),
    ]
    assert rows(warehouse.read(tables.QUARANTINE), "detail") == [("made-up bad line",)]


def test_later_income_statement_does_not_overwrite_cash_flow(
    deliver, inputs, warehouse
):
    income = statement(
        2, 1, {"Net income": 4.0, "Total revenue": 9.0}, quarter_label="2nd"
    )
    deliver("statements", [statement(1, 3, {"Net income": 5.0})])
    deliver("statements", [income, statement(3, 1, {}, stock_symbol="X:UNKNOWN")])
    wide_df = read_wide_by_company(inputs(companies=[COMPANY]), warehouse)
    assert rows(wide_df, "company_id", "quarter", "net_income", "total_revenue") == [
        (7, 2, 5.0, 9.0)
    ]
    assert rows(warehouse.read(tables.QUARANTINE), "seq", "reason") == [
        (3, "unknown_company")
    ]


def test_replayed_page_batch_is_counted_once(deliver, crash_after_commit, warehouse):
    def make_eps_pages(seq: int) -> list[dict]:
        return [
            page(
                seq,
                "eps",
                make_table_html(["EPS", f"{seq}&nbsp;(6/30/2013)"]),
                stock_symbol="X:A",
            ),
        ]

    crash_after_commit("latest_eps", make_eps_pages(5))
    deliver("latest_eps", make_eps_pages(1))
    assert rows(warehouse.read(tables.LATEST_EPS)) == [("X:A", JUNE, 5.0, 5, 2)]


def test_completeness_uses_seq_order_not_arrival_order(deliver, warehouse):
    def make_document(seq: int, slot: int) -> dict:
        return document(
            seq, {"Goodwill": []}, duration=1 + slot // 3, doc_type=1 + slot % 3
        )

    deliver(
        "statement_completeness",
        [make_document(n, n) for n in range(5)] + [document(5, {})],
    )
    assert rows(warehouse.read(tables.STATEMENT_COMPLETENESS)) == [("X:A", 5, 5, None)]
    deliver("statement_completeness", [make_document(90, 5)], [make_document(40, 5)])
    assert rows(warehouse.read(tables.STATEMENT_COMPLETENESS)) == [("X:A", 7, 6, 40)]


def test_late_records_are_counted_once_in_their_hourly_window(deliver, warehouse):
    old_time = datetime(2013, 3, 10, 2, 30)
    new_time = datetime(2013, 11, 8, 9)
    duplicate = feed_record(1, None, old_time)
    deliver(
        "feed_activity",
        [duplicate, feed_record(9, "eps", new_time, stock_symbol="X:A")],
    )
    deliver("feed_activity", [duplicate, feed_record(2, None, old_time)])
    assert rows(warehouse.read(tables.FEED_ACTIVITY)) == [
        (datetime(2013, 3, 10, 2), "unknown_kind", 2, 2),
        (new_time, "eps", 1, 9),
    ]
    assert not warehouse.root.exists("streams/feed_activity/state")


def test_correction_to_older_date_does_not_change_latest_quote(deliver, warehouse):
    deliver(
        "latest_quotes",
        [feed_record(1, "price", stock_symbol="X:A", date=JUNE, close=None)],
    )
    later_records = [
        feed_record(2, "price", stock_symbol="X:A", date=MARCH, close=9.0),
        feed_record(3, "eps", stock_symbol="X:A", period_ending=MARCH, eps=0.5),
    ]
    deliver("latest_quotes", later_records)
    assert rows(warehouse.read(tables.LATEST_QUOTES)) == [
        ("X:A", JUNE, None, MARCH, 0.5)
    ]


def test_duplicate_feed_file_does_not_rewrite_tables(deliver, warehouse):
    records = [
        feed_record(1, "price", stock_symbol="X:A", date=JUNE),
        feed_record(2, "headline"),
    ]
    deliver("feed", records)
    paths_before = warehouse.root.matches("tables/*/*")
    deliver("feed", records)
    assert warehouse.root.matches("tables/*/*") == paths_before


def test_late_records_insert_update_and_delete_log_entries(
    deliver, crash_after_commit, warehouse
):
    def core_update(seq: int, **fields: float | None) -> dict:
        period = {"stock_symbol": "X:A", "duration": 1, "period_ending": JUNE}
        return feed_record(seq, "core", **period, fields=fields)

    def read_core_changes() -> list[tuple]:
        core_df = warehouse.read(tables.CHANGE_LOG).filter("entity = 'core'")
        return rows(core_df, "seq", "old_value", "new_value")

    deliver(
        "change_log",
        [core_update(20, net_income=3.0), core_update(40, net_income=5.0, unknown=1.0)],
    )
    assert read_core_changes() == [(40, 3.0, 5.0)]
    crash_after_commit(
        "change_log",
        [core_update(10, net_income=None), core_update(40, net_income=5.0)],
    )
    assert read_core_changes() == [(10, 3.0, None), (20, None, 3.0), (40, 3.0, 5.0)]
    deliver("change_log", [core_update(30, net_income=4.0)] * 2)
    assert read_core_changes()[2:] == [(30, 3.0, 4.0), (40, 4.0, 5.0)]

    renames = [
        feed_record(n, "company", stock_symbol="X:A", name="New") for n in (2**21, 50)
    ]
    deliver(
        "change_log",
        [core_update(35, net_income=5.0, eps=None), renames[0]],
        renames[1:],
    )
    assert read_core_changes() == [
        (10, 3.0, None),
        (20, None, 3.0),
        (30, 3.0, 4.0),
        (35, 4.0, 5.0),
    ]
    assert rows(warehouse.read(tables.CHANGE_LOG).filter("entity != 'core'")) == [
        (50, 0, "name", "company", "X:A", None, None, None, None, "Stored", "New")
    ]


def test_pending_statement_is_merged_once_feed_adds_its_company(
    inputs, warehouse, tmp_path
):
    job_inputs = inputs(companies=[COMPANY, COMPANY | {"company_id": 8}])
    file_counter = count()

    def write_and_run(table: str, records: list[dict]) -> list[tuple]:
        (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
        path = tmp_path / "inbox" / table / f"{next(file_counter)}.parquet"
        pq.write_table(make_arrow_table(table, records), path)
        STREAMS["waiting_statements"].run(tmp_path / "inbox", job_inputs, warehouse)
        status_df = get_merged_and_pending(job_inputs, warehouse.snapshot())
        return rows(status_df, "stock_symbol", "status", "n_statements", "net_income")

    early = statement(1, 3, {"Net income": 5.0}, stock_symbol="X:NEW")
    others = [
        statement(2, 1, {"Net income": 2.0}),
        statement(3, 1, {}, stock_symbol=None),
    ]
    known_row = ("X:A", "known", 1, 2.0)
    pending_row = ("X:NEW", "waiting", 1, None)
    assert write_and_run("period_statements", [early, early, *others]) == [
        known_row,
        pending_row,
    ]
    write_and_run(
        "period_statements",
        [early, statement(4, 1, {"Net income": 4.0}, stock_symbol="X:NEW")],
    )
    assert rows(waiting_statements(warehouse.snapshot()), "seq") == [(1,), (4,)]

    price_record = feed_record(1, "price", stock_symbol="X:NEW", date=JUNE)
    assert write_and_run("feed_records", [price_record]) == [
        known_row,
        ("X:NEW", "discovered", 2, 5.0),
    ]
    assert rows(warehouse.read(tables.QUARANTINE), "seq", "stock_symbol") == [(3, None)]


def test_statement_stream_picks_up_company_added_by_batch_load(
    deliver, inputs, warehouse
):
    deliver("statements", [statement(1, 1, {"Net income": 1.0}, stock_symbol="X:NEW")])
    company_record = feed_record(1, "company", stock_symbol="X:NEW")
    run(apply_to_companies, inputs(feed_records=[company_record]), warehouse)
    deliver("statements", [statement(2, 2, {"Goodwill": 2.0}, stock_symbol="X:NEW")])
    assert rows(warehouse.read(tables.FULL_FINANCIALS), "net_income", "goodwill") == [
        (1.0, 2.0)
    ]
