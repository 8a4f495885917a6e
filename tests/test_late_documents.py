"""Tests that filtered and out-of-order loads of raw documents match a single full load."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs import financials
from ledgerloom.jobs.statements import process_documents
from ledgerloom.plans.statements import process_selected_documents
from ledgerloom.sources.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    get_dictionary_path,
    document,
    run,
    write_inputs,
)
from tests.comparison import rows

COMPANIES = [{"company_id": 7, "stock_symbol": "X:A"}]


def untyped(seq: int) -> dict:
    """Build a document with no doc_type. All share one period, so inferred types set precedence."""
    data = {"Quarter Ending:": ["6/30/2013"], "Net Income": [f"${seq}"]}
    return document(seq, None if seq == 3 else data, doc_type=None)


def stored(warehouse: Warehouse) -> list[list[tuple]]:
    statements_df = warehouse.read(tables.STATEMENTS)
    return [
        rows(statements_df, "seq", "duration", "doc_type"),
        rows(warehouse.read(tables.EPS_DOCUMENTS), "seq"),
        rows(warehouse.read(tables.QUARANTINE), "seq", "reason"),
        rows(warehouse.read(tables.FULL_FINANCIALS), "net_income"),
    ]


EXPECTED_SINGLE_LOAD = [
    [(1, 1, 1), (2, 1, 2), (4, 2, 1), (5, 2, 2), (6, 2, 3)],
    [(7,), (8,)],
    [(3, "no_data")],
    [(6000.0,)],
]


@pytest.mark.parametrize(
    "deliveries",
    [[range(1, 9)], [range(2, 8), range(1, 9)], [[8, 7, 6], [3, 4, 5], [1, 2]]],
    ids=["at once", "the collection grows", "only what is new"],
)
def test_any_delivery_order_matches_single_load(inputs, warehouse, deliveries):
    for seqs in deliveries:
        job_inputs = inputs(
            companies=COMPANIES, raw_statements=list(map(untyped, seqs))
        )
        run(financials.merge_documents, job_inputs, warehouse)
    assert stored(warehouse) == EXPECTED_SINGLE_LOAD


def test_transfer_retracts_stale_values_of_reprocessed_documents(inputs, warehouse):
    for seqs in (range(2, 8), range(1, 9)):
        job_inputs = inputs(
            companies=COMPANIES, raw_statements=list(map(untyped, seqs))
        )
        run(process_documents, job_inputs, warehouse)
        run(financials.transfer_statements, job_inputs, warehouse)
    assert stored(warehouse) == EXPECTED_SINGLE_LOAD
    assert rows(
        warehouse.read(tables.FULL_FINANCIALS, with_lineage=True), "serial"
    ) == [(1,)]


def test_filtered_load_preserves_positions_and_skips_other_documents(
    spark, tmp_path, warehouse
):
    data_dir = write_inputs(tmp_path, raw_statements=list(map(untyped, range(1, 9))))
    warehouse_path = warehouse.root.path("")
    overlapping_filters = ["seq IN (5, 7)", "seq IN (3, 5)"]
    result_df = process_selected_documents(
        spark, data_dir, warehouse_path, overlapping_filters
    )
    assert rows(result_df.drop("stock_symbol")) == [
        (3, 2, "no_data", 1, 3, 0, None),
        (5, 1, "ok", 2, 2, 1, 5000.0),
        (7, 1, "eps", None, None, 0, None),
    ]
    assert stored(warehouse)[:3] == [[(5, 2, 2)], [(7,)], [(3, "no_data")]]
    result_df = process_selected_documents(
        spark, data_dir, warehouse_path, ["false", F.col("seq") > 0]
    )
    assert stored(warehouse)[:3] == EXPECTED_SINGLE_LOAD[:3] and rows(
        result_df.filter("seq = 1"), "run"
    ) == [(4,)]


def test_rejected_document_is_revalidated_only_when_dictionary_changes(
    inputs, warehouse
):
    job_inputs = inputs(raw_statements=[document(1, {"Gold": ["$1"]})])
    for _ in range(2):
        run(process_documents, job_inputs, warehouse)
    assert rows(warehouse.read(tables.VERDICTS), "run", "status") == [
        (1, "unknown_label")
    ]

    entries = pq.read_table(get_dictionary_path()).to_pylist()
    entries.append(dict.fromkeys(entries[0], "Gold"))
    pq.write_table(
        make_arrow_table("label_dictionary", entries),
        job_inputs.path("label_dictionary"),
    )
    run(process_documents, job_inputs, warehouse)
    assert stored(warehouse)[:3] == [[(1, 1, 1)], [], []]
