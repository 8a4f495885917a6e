"""Batch loads of the mixed record feed. ``streaming.ingest`` is the streaming equivalent.

Figures and per-kind records are processed once per key, and the directory is written only where it
changes. Rerunning on an unchanged feed therefore writes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import (
    upsert_changed_rows,
    upsert_table,
    register_new_rows,
    quarantine,
)
from ledgerloom.operators import feed
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction


def file_records(inputs: Inputs, transaction: Transaction) -> None:
    """Write each record kind to its own table, and quarantine records that cannot be stored."""
    records = register_new_rows(
        transaction, "filed_records", inputs["feed_records"], "pos"
    )
    for kind, table in tables.FEED_RECORDS.items():
        transaction.upsert(table, feed.select_records(records, kind))
    quarantine(transaction, feed.feed_rejects(records))


def apply_to_sectors(inputs: Inputs, transaction: Transaction) -> None:
    """Update sector names, and insert missing sectors referenced by the feed."""
    updates = feed.directory_updates(inputs["feed_records"])
    upsert_changed_rows(inputs, transaction, tables.SECTORS, updates.sectors)


def apply_to_edges(inputs: Inputs, transaction: Transaction) -> None:
    """Insert parent-child edges missing from the sector graph."""
    updates = feed.directory_updates(inputs["feed_records"])
    upsert_changed_rows(inputs, transaction, tables.SECTOR_EDGES, updates.edges)


def apply_to_companies(inputs: Inputs, transaction: Transaction) -> None:
    """Update company names and sectors, and insert missing companies referenced by the feed."""
    updates = feed.directory_updates(inputs["feed_records"])
    upsert_changed_rows(inputs, transaction, tables.COMPANIES, updates.companies)


def apply_to_directory(inputs: Inputs, transaction: Transaction) -> None:
    """Update sectors, edges and companies together."""
    _merge_directory(inputs, transaction, inputs["feed_records"])


def apply_to_core_financials(inputs: Inputs, transaction: Transaction) -> None:
    """Merge partial core statements field by field, and insert any missing companies."""
    records = _get_unmerged_records(inputs, transaction, "core")
    upsert_table(
        inputs, transaction, tables.CORE_FINANCIALS, feed.core_updates(records)
    )
    _mark_companies_listed(inputs, transaction, feed.select_records(records, "core"))


def apply_to_prices(inputs: Inputs, transaction: Transaction) -> None:
    """Upsert daily prices, and insert any missing companies."""
    updates = feed.price_updates(_get_unmerged_records(inputs, transaction, "price"))
    upsert_table(inputs, transaction, tables.DAILY_PRICES, updates)
    _mark_companies_listed(inputs, transaction, updates)


def apply_to_all_tables(inputs: Inputs, transaction: Transaction) -> None:
    """Update the directory, core financials and prices together."""
    records = register_new_rows(
        transaction, "applied_records", inputs["feed_records"], "pos"
    )
    merge_records(inputs, transaction, records)


def merge_records(inputs: Inputs, transaction: Transaction, records: DataFrame) -> None:
    """Merge the given records into all tables, even if they were already processed."""
    upsert_table(inputs, transaction, tables.DAILY_PRICES, feed.price_updates(records))
    upsert_table(
        inputs, transaction, tables.CORE_FINANCIALS, feed.core_updates(records)
    )
    _merge_directory(inputs, transaction, records)


def _merge_directory(
    inputs: Inputs, transaction: Transaction, records: DataFrame
) -> None:
    for table, updates in zip(tables.DIRECTORY, feed.directory_updates(records)):
        upsert_changed_rows(inputs, transaction, table, updates)


def _get_unmerged_records(
    inputs: Inputs, transaction: Transaction, kind: str
) -> DataFrame:
    """Return the unmerged records of the given kind, and record them as processed."""
    records = inputs["feed_records"].filter(F.col("kind") == kind)
    return register_new_rows(transaction, f"merged_{kind}_records", records, "pos")


def _mark_companies_listed(
    inputs: Inputs, transaction: Transaction, records: DataFrame
) -> None:
    """Ensure that each symbol has a company that is marked as listed."""
    listed = transaction.read(tables.COMPANIES, with_lineage=True).filter("is_listed")
    unlisted = (
        records.select("stock_symbol")
        .distinct()
        .join(listed, "stock_symbol", "left_anti")
    )
    upsert_table(
        inputs,
        transaction,
        tables.COMPANIES,
        unlisted.withColumn("is_listed", F.lit(True)),
    )
