"""Tests for repairing and merging rejected statements, and how later loads handle the repairs."""

from ledgerloom import tables
from ledgerloom.jobs import financials
from ledgerloom.jobs.recovery import recover_statements
from ledgerloom.plans.consolidation import recover_rejected_statements
from tests.builders import (
    JUNE,
    MARCH,
    make_table_html,
    document,
    page,
    run,
    statement,
    write_inputs,
)
from tests.comparison import rows

COMPANIES = [
    {"company_id": n, "stock_symbol": f"X:{name}"} for n, name in enumerate("ABC")
]


def make_untyped_document(seq: int, label: str) -> dict:
    data = {"Quarter Ending:": ["6/30/2013"], label: ["$1"], "Net Income": [f"${seq}"]}
    return document(seq, data, doc_type=None)


def test_repairs_recover_only_unambiguous_data(spark, tmp_path, warehouse):
    # The cash flow statement is first, so positional inference would treat it as the income statement.
    labels = ["Net Cash Flow-Operating", "Total Revenue", "Goodwill"]
    raw = [make_untyped_document(seq, label) for seq, label in enumerate(labels, 1)]
    html = make_table_html(
        ["Quarter Ending:", "6/30/2013", "3/31/2013"],
        ["Net Income", "$1", "$1"],
        ["Net Income", "", "$7"],
        ["Goodwill", "$8"],  # One cell is missing, so the value's period is ambiguous
    )
    data_dir = write_inputs(
        tmp_path,
        companies=COMPANIES,
        raw_statements=raw,
        landed_pages=[
            page(4, "statement", html, stock_symbol="X:B", duration=1, doc_type=1)
        ],
        period_statements=[
            statement(5, 1, {"Net income": 5.0}, stock_symbol="x:c "),
            statement(6, 2, {"Goodwill": 6.0}, stock_symbol="X:CC"),
        ],
    )
    for _ in range(2):
        recovered_df = recover_rejected_statements(
            spark, data_dir, warehouse.root.path("")
        )
        assert rows(
            recovered_df, "seq", "repair", "stock_symbol", "doc_type", "n_amounts"
        ) == [
            (1, "alignment", "X:A", 3, 2),
            (2, "alignment", "X:A", 1, 2),
            (4, "grid", "X:B", 1, 1),
            (5, "symbol", "X:C", 1, 1),
        ]
        merged_df = warehouse.read(tables.FULL_FINANCIALS)
        assert rows(
            merged_df, "stock_symbol", "quarter_ending", "net_income", "goodwill"
        ) == [
            ("X:A", JUNE, 1000.0, None),
            ("X:B", MARCH, 7000.0, None),
            ("X:C", JUNE, 5.0, None),
        ]
        quarantined = rows(warehouse.read(tables.QUARANTINE), "seq", "reason")
        assert quarantined == [(3, "too_few_documents"), (6, "unknown_company")]


def test_manually_accepted_fuzzy_symbol_match_is_applied(spark, inputs, warehouse):
    unmatched = statement(1, 2, {"Goodwill": 6.0}, stock_symbol="X:CC")
    job_inputs = inputs(companies=COMPANIES, period_statements=[unmatched])
    run(financials.merge_delivered, job_inputs, warehouse)
    accepted_df = spark.sql("SELECT 'X:CC' AS stock_symbol, 'X:C' AS suggested_symbol")
    run(recover_statements, job_inputs, warehouse, accepted_symbols=accepted_df)
    for table in (tables.FULL_FINANCIALS, tables.SOURCED_STATEMENTS):
        assert rows(warehouse.read(table), "stock_symbol") == [("X:C",)]
    assert rows(warehouse.read(tables.QUARANTINE)) == []


def test_later_validation_result_overrides_repair(inputs, warehouse):
    raw = [
        make_untyped_document(1, "Net Cash Flow-Operating"),
        *(make_untyped_document(n, "Goodwill") for n in range(2, 7)),
    ]
    for job in (financials.merge_documents, recover_statements):
        run(job, inputs(companies=COMPANIES, raw_statements=raw[:1]), warehouse)
    run(
        financials.merge_documents,
        inputs(companies=COMPANIES, raw_statements=raw),
        warehouse,
    )
    stored = rows(warehouse.read(tables.SOURCED_STATEMENTS), "seq", "doc_type")
    assert stored == list(enumerate([1, 2, 3, 1, 2, 3], 1))
