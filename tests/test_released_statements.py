"""Tests for merging statements quarantined for an unknown company with the batch that releases them."""

from ledgerloom import tables
from ledgerloom.streaming.ingest import _merge_statements
from tests.builders import run, statement
from tests.comparison import rows

REVENUE, INCOME = "Total revenue", "Net income"


def test_released_and_new_statements_merge_in_single_write(inputs, table, warehouse):
    unmatched = statement(1, 1, {REVENUE: 1.0})
    new = statement(2, 1, {INCOME: 2.0})
    run(
        _merge_statements,
        inputs(),
        warehouse,
        statements=table("period_statements", [unmatched]),
    )
    n_writes_before = len(warehouse.root.matches("tables/full_financials/write=*"))

    inputs_with_company = inputs(companies=[{"company_id": 1, "stock_symbol": "X:A"}])
    run(
        _merge_statements,
        inputs_with_company,
        warehouse,
        statements=table("period_statements", [new]),
    )
    assert rows(
        warehouse.read(tables.FULL_FINANCIALS), "total_revenue", "net_income"
    ) == [(1, 2)]
    assert (
        len(warehouse.root.matches("tables/full_financials/write=*"))
        == n_writes_before + 1
    )
