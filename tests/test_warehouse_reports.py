"""Tests for warehouse-backed reports and the cost of reads and incremental updates."""

import re

import pyarrow.parquet as pq
import pytest

from ledgerloom import tables
from ledgerloom.jobs import feed, financials, relational
from ledgerloom.jobs.prices import load_price_lines
from ledgerloom.plans import companies, statements, warehouse_sql
from ledgerloom.plans.warehouse import publish_bucketed_tables, publish_history_tables
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse
from tests.builders import (
    JUNE,
    MARCH,
    feed_record,
    price_line,
    run,
    statement,
    read_wide_by_company,
    write_inputs,
)
from tests.comparison import assert_matches_sql, rows
from tests.settings import changed_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def wide_row(row_id: int, company_id: int, **amounts: float) -> dict:
    return {
        "row_id": row_id,
        "company_id": company_id,
        "quarter_ending": JUNE,
        **amounts,
    }


def test_transferred_statements_appear_in_reports_and_audit(spark, tmp_path, warehouse):
    symbols = {1: "X:A", 2: "X:TWICE", 3: "X:TWICE", 4: None}
    valid_income = {"total_revenue": 9.0, "cost_of_revenue": 4.0, "gross_profit": 5.0}
    unbalanced = {"total_assets": 9.0, "total_liabilities": 1.0, "total_equity": 1.0}
    data_dir = write_inputs(
        tmp_path,
        companies=[
            {"company_id": n, "stock_symbol": symbol} for n, symbol in symbols.items()
        ],
        full_financials=[
            wide_row(10, 1, inventory=1.0),
            wide_row(11, 1, goodwill=7.0, **valid_income, **unbalanced),
            *(
                wide_row(10 + company_id, company_id, net_income=1.0)
                for company_id in (2, 3, 4, 5)
            ),
        ],
        period_statements=[
            statement(
                1, 1, {"Total revenue": 20.0, "Gross profit": 5.0, "Net income": 5.0}
            ),
            statement(2, 2, {"Total equity": 8.0, "Goodwill": None}),
            statement(3, 1, {"Net income": 6.0}, quarter_ending=MARCH),
            statement(4, 1, {"Net income": 99.0}, stock_symbol="X:TWICE"),
        ],
    )
    location = warehouse.root.path("")
    audit_df = statements.audit_statement_transfer(spark, data_dir, location)
    assert rows(audit_df.drop("period_ending", "name")) == [
        (1, MARCH, "X:A", True, 1, 0, 0, 0, 0, 0),
        (1, JUNE, "X:A", False, 1, 1, 2, 1, 1, 1),
        *((n, JUNE, symbols.get(n), False, 0, 0, 0, 0, 0, 0) for n in (2, 3, 4, 5)),
    ]
    expected_incomes = [
        (1, MARCH, 6.0),
        (1, JUNE, 5.0),
        *((n, JUNE, 1.0) for n in (2, 3, 4, 5)),
    ]
    expected_counts = {
        companies.company_full_financials: 5,
        statements.vertical_financials: 6,
    }
    for report, n_rows in expected_counts.items():
        result_df = report(spark, data_dir, location).filter(
            "column_name = 'net_income'"
        )
        assert (
            rows(result_df, "company_id", "quarter_ending", "amount")
            == expected_incomes[:n_rows]
        )
    completed_df = statements.complete_core_financials(spark, data_dir, location)
    assert (
        rows(completed_df, "company_id", "period_ending", "net_income")
        == expected_incomes
    )


def test_imported_rows_keep_ids_without_overwriting_merged_statements(
    inputs, warehouse
):
    job_inputs = inputs(
        companies=[{"company_id": 1, "stock_symbol": "X:A"}],
        full_financials=[
            wide_row(10, 1, goodwill=1.0, inventory=2.0, net_income=3.0),
            wide_row(11, 1, goodwill=4.0) | {"quarter_ending": None},
        ],
        period_statements=[
            statement(1, 2, {"Goodwill": None, "Inventory": 5.0}),
            statement(2, 2, {"Goodwill": 6.0}, quarter_ending=MARCH),
        ],
    )
    for job in (financials.merge_delivered, relational.import_histories):
        run(job, job_inputs, warehouse)
        result_df = read_wide_by_company(job_inputs, warehouse)
        assert rows(
            result_df, "row_id", "company_id", "goodwill", "inventory", "net_income"
        ) == [
            (10, 1, None, 5.0, 3.0),
            (11, 1, 4.0, None, None),
            (12, 1, 6.0, None, None),
        ]


def test_published_rows_keep_existing_ids_or_get_new_unique_ids(spark, data_dir):
    published = publish_history_tables(spark, data_dir).toArrow()
    assert_matches_sql(
        published.drop(["row_id"]), data_dir, warehouse_sql.PUBLISHED_HISTORY_KEYS
    )
    for table_name in ("core_financials", "daily_prices"):
        max_id = max(
            pq.read_table(f"{data_dir}/{table_name}.parquet")["row_id"].to_pylist()
        )
        table_rows = [
            row for row in published.to_pylist() if row["target_table"] == table_name
        ]
        assert len({row["row_id"] for row in table_rows}) == len(table_rows)
        assert all(
            row["row_id"] == row["kept_row_id"] or row["row_id"] > max_id
            for row in table_rows
        )


def test_price_report_uses_plain_scan_and_avoids_shuffle_once_published(
    spark, small_dir, tmp_path, table, plan_of
):
    inputs = Inputs(spark, small_dir)
    location = str(tmp_path / "it's here")
    warehouse = Warehouse(spark, location)
    run(load_price_lines, inputs, warehouse)
    prices_df = companies.company_prices(spark, small_dir, location)
    assert not re.findall(
        "Window|rangepartitioning|ExistingRDD|Subquery|sf0.01", plan_of(prices_df)
    )

    with changed_settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in plan_of(
            publish_bucketed_tables(spark, small_dir, location)
        )
        for report in (companies.company_prices, companies.company_core_financials):
            plan = plan_of(report(spark, small_dir, location))
            assert (
                "SortMergeJoin" in plan
                and "Bucketed: true" in plan
                and "Exchange" not in plan
            )
    before = rows(prices_df)
    assert rows(companies.company_prices(spark, small_dir, location)) == before
    assert spark.catalog.listTables() == []

    # A new line rewrites few rows, keeps all IDs, and makes reports bypass the stale published copy.
    new_line_df = table(
        "price_lines", [price_line(10**9, 1, "2-Dec-13,,,,5,", before[0][1])]
    )
    old_snapshot = warehouse.snapshot()
    run(load_price_lines, inputs.replacing(price_lines=lambda: new_line_df), warehouse)
    changed_partitions = warehouse.snapshot().partitions_changed(
        tables.DAILY_PRICES, old_snapshot
    )
    assert old_snapshot.read(
        tables.DAILY_PRICES, partitions=changed_partitions
    ).count() < 0.05 * len(before)
    after = rows(companies.company_prices(spark, small_dir, location))
    assert [row[-2] for row in set(after) - set(before)] == [5.0]
    assert len({row[3] for row in after}) == len({row[3] for row in before}) + 1


def test_unchanged_feed_writes_no_files(inputs, warehouse):
    records = [
        feed_record(1, "core", stock_symbol="X:A", duration=1, period_ending=JUNE),
        feed_record(2, "price", stock_symbol="X:B", date=JUNE),
    ]
    job_inputs = inputs(feed_records=records)
    paths_per_run = []
    for _ in range(2):
        run(feed.apply_to_core_financials, job_inputs, warehouse)
        run(feed.apply_to_prices, job_inputs, warehouse)
        paths_per_run.append(warehouse.root.matches("*/*/*"))
    assert paths_per_run[0] == paths_per_run[1]


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (feed.file_records, tables.FEED_RECORDS["company"]),
        (feed.apply_to_sectors, tables.SECTORS),
        (feed.apply_to_edges, tables.SECTOR_EDGES),
        (feed.apply_to_companies, tables.COMPANIES),
        (feed.apply_to_directory, tables.COMPANIES),
        (feed.apply_to_all_tables, tables.DAILY_PRICES),
    ],
)
def test_feed_load_accepts_late_records_and_is_idempotent(
    inputs, warehouse, job, target
):
    def make_records(name: str, seq: int) -> list[dict]:
        return [
            feed_record(seq, "sector", catid=name, fields={"parent_catid": None}),
            feed_record(seq + 1, "company", stock_symbol=f"X:{name}"),
            feed_record(seq + 2, "price", stock_symbol=f"X:{name}", date=JUNE),
        ]

    run(job, inputs(feed_records=make_records("B", 10)), warehouse)
    extended_inputs = inputs(feed_records=make_records("A", 1) + make_records("B", 10))
    run(job, extended_inputs, warehouse)
    paths_before = warehouse.root.matches("*/*/*")
    run(job, extended_inputs, warehouse)
    assert warehouse.root.matches("*/*/*") == paths_before
    assert warehouse.read(target).count() == 2


def test_new_price_for_known_company_does_not_rewrite_directory_tables(
    inputs, warehouse
):
    folders_per_run = []
    for seq, day in enumerate((MARCH, JUNE)):
        record = feed_record(seq, "price", stock_symbol="X:A", date=day)
        run(feed.apply_to_all_tables, inputs(feed_records=[record]), warehouse)
        folders_per_run.append(
            [warehouse.snapshot().folders(table) for table in tables.DIRECTORY]
        )
    assert folders_per_run[0] == folders_per_run[1]
    assert rows(warehouse.read(tables.DAILY_PRICES), "date") == [(MARCH,), (JUNE,)]


def test_published_prices_are_reused_after_directory_update(
    spark, tmp_path, warehouse, plan_of
):
    data_dir = write_inputs(
        tmp_path,
        companies=[{"company_id": 7, "stock_symbol": "X:A", "name": "Old"}],
        price_lines=[
            price_line(1, 1, "2-Dec-13,,,,5,"),
            price_line(2, 1, "2-Dec-13,,,,6,", "X:C"),
        ],
        feed_records=[
            feed_record(seq, "company", stock_symbol=f"X:{letter}", name="New")
            for seq, letter in enumerate("ABC")
        ],
    )
    job_inputs = Inputs(spark, data_dir)
    price_tables = [tables.DAILY_PRICES]
    run(load_price_lines, job_inputs, warehouse)
    run(relational.publish_histories, job_inputs, warehouse, histories=price_tables)
    folders_before = warehouse.snapshot().folders(tables.PUBLISHED_DAILY_PRICES)
    run(feed.apply_to_companies, job_inputs, warehouse)

    with changed_settings(spark, NO_BROADCAST_CONF):
        report_df = companies.company_prices(spark, data_dir, warehouse.root.path(""))
        plan = plan_of(report_df)
        # Each join shuffles only the companies side and reads prices with a bucketed scan.
        n_joins = plan.count("SortMergeJoin")
        assert plan.count("Bucketed: true") == plan.count("Exchange") == n_joins > 0
        assert rows(report_df, "stock_symbol", "close") == [
            ("X:A", 5.0),
            ("X:B", None),
            ("X:C", 6.0),
        ]
    run(relational.publish_histories, job_inputs, warehouse, histories=price_tables)
    assert warehouse.snapshot().folders(tables.PUBLISHED_DAILY_PRICES) == folders_before
    assert rows(warehouse.read(tables.PUBLISHED_COMPANIES), "name") == [("New",)] * 3


def test_imported_id_replaces_previously_assigned_id(spark, inputs, warehouse):
    with warehouse.transaction() as transaction:
        symbols_df = spark.sql("SELECT explode(array('X:A', 'X:B')) AS stock_symbol")
        transaction.upsert(tables.COMPANIES, symbols_df)
    job_inputs = inputs(companies=[{"company_id": 7, "stock_symbol": "X:A"}])
    for _ in range(2):
        result_df = relational.current_table(
            tables.COMPANIES, job_inputs, warehouse.snapshot()
        )
        assert rows(result_df, "company_id", "stock_symbol") == [(7, "X:A"), (9, "X:B")]
        run(relational.publish_directory, job_inputs, warehouse)
