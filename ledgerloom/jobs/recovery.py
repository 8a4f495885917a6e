"""Recover rejected statements using repairs that are too risky for the regular loads.

Each repair requires supporting evidence, and its results are recorded in ``RECOVERED_STATEMENTS``.
If a later load revalidates one of the documents, the new validation result replaces the repair.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs import financials
from ledgerloom.jobs.common import (
    load_label_dictionary,
    read_known_companies,
    read_quarantined,
    release_from_quarantine,
)
from ledgerloom.jobs.statements import VALIDATE_DOCUMENTS, read_all_documents
from ledgerloom.operators import alignment, grids, statements, symbols, wide
from ledgerloom.scratch import checkpoint
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Transaction

_VALIDATION_STAGE_BY_SOURCE = {
    wide.DOCUMENTS: VALIDATE_DOCUMENTS,
    wide.PAGES: financials.VALIDATE_PAGES,
}


def recover_statements(
    inputs: Inputs, transaction: Transaction, accepted_symbols: DataFrame | None = None
) -> None:
    """Repair quarantined statements, merge them into the wide table, and release them.

    - ``alignment`` infers document types for symbols with too few documents to type by position.
    - ``grid`` reparses ragged pages by cell position.
    - ``symbol`` replaces a pending statement's ``stock_symbol`` with its accepted
      ``suggested_symbol``. By default, a suggestion is accepted if it is the only candidate that
      differs just in case or surrounding whitespace.
    """
    repairs = {
        "alignment": _realign_rejected_documents(inputs, transaction),
        "grid": _reparse_rejected_pages(inputs, transaction),
        "symbol": _repair_stock_symbols(inputs, transaction, accepted_symbols),
    }
    tagged_repairs = (
        rows.withColumn("repair", F.lit(name)) for name, rows in repairs.items()
    )
    recovered = checkpoint(reduce(DataFrame.unionByName, tagged_repairs))
    if recovered.isEmpty():
        return
    for source, stage in _VALIDATION_STAGE_BY_SOURCE.items():
        source_rows = recovered.filter(F.col("source") == source)
        release_from_quarantine(
            transaction,
            read_quarantined(transaction, stage).join(source_rows, "seq", "left_semi"),
        )
    financials.merge_repaired_statements(inputs, transaction, recovered.drop("repair"))
    transaction.append(tables.RECOVERED_STATEMENTS, recovered)


def _realign_rejected_documents(inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    quarantined = read_quarantined(snapshot, VALIDATE_DOCUMENTS).filter(
        F.col("reason") == "too_few_documents"
    )
    raw_documents = read_all_documents(inputs, snapshot)
    symbol_documents = raw_documents.join(
        quarantined.select("stock_symbol").distinct(), "stock_symbol"
    )
    typed_documents = alignment.with_aligned_types(
        raw_documents.join(quarantined, "seq", "left_semi"), symbol_documents
    )
    validated = statements.validate_documents(
        typed_documents, load_label_dictionary(inputs, snapshot)
    )
    return wide.tag_source(statements.to_statements(validated), wide.DOCUMENTS)


def _reparse_rejected_pages(inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    quarantined = read_quarantined(snapshot, financials.VALIDATE_PAGES).filter(
        F.col("reason") == "ragged"
    )
    grid = grids.extract_statement_grid(
        inputs["landed_pages"].join(quarantined, "seq", "left_semi")
    )
    documents = statements.with_roles(snapshot.read(tables.PAGE_DOCUMENTS))
    reparsed = grids.to_statements(
        grid, documents, load_label_dictionary(inputs, snapshot)
    )
    return wide.tag_source(reparsed, wide.PAGES)


def _repair_stock_symbols(
    inputs: Inputs, snapshot: Snapshot, accepted_symbols: DataFrame | None
) -> DataFrame:
    pending = financials.waiting_statements(snapshot)
    if accepted_symbols is None:
        companies = read_known_companies(inputs, snapshot)
        suggestions = symbols.suggest_symbol_repairs(companies, pending, max_distance=0)
        accepted_symbols = suggestions.filter(F.col("n_candidates") == 1)
    symbol_mapping = accepted_symbols.groupBy("stock_symbol").agg(
        F.min("suggested_symbol").alias("repaired")
    )
    matched = pending.join(symbol_mapping.dropna(), "stock_symbol")
    return matched.drop("stock_symbol").withColumnRenamed("repaired", "stock_symbol")
