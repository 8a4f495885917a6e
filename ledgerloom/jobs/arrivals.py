"""Incremental load of pages and price lines, with a run log of inserted and updated row counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs import financials
from ledgerloom.jobs.common import import_table
from ledgerloom.jobs.listings import load_listings
from ledgerloom.jobs.prices import load_price_lines
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.wide import EPS_KEY
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Table, Warehouse

# Target name -> (table, column whose absolute values are summed as a control total).
_TARGET_TABLES = {
    "sectors": (tables.SECTORS, None),
    "edges": (tables.SECTOR_EDGES, None),
    "companies": (tables.COMPANIES, None),
    "financials": (tables.FULL_FINANCIALS, "total_revenue"),
    "prices": (tables.DAILY_PRICES, "close"),
}
_RUN_PROGRESS_KEY = "arrivals/run"


def load_incremental(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load unprocessed pages and price lines into the warehouse and append to the run log.

    The table updates and log entries are committed atomically. Statements are also matched against
    companies created by the price load.
    """
    with warehouse.transaction() as transaction:
        for table in (*tables.DIRECTORY, tables.DAILY_PRICES):
            import_table(inputs, transaction, table)
    with warehouse.transaction() as transaction:
        load_listings(inputs, transaction)
        load_price_lines(inputs, transaction)
        with transaction.gathering(tables.FULL_FINANCIALS):
            financials.merge_pending_statements(inputs, transaction)
            financials.merge_pages(inputs, transaction)

        run_id = transaction.progress[_RUN_PROGRESS_KEY] = (
            transaction.progress.get(_RUN_PROGRESS_KEY, 0) + 1
        )
        log_entries = (
            _count_changes(transaction.start, transaction, *target_spec).withColumns(
                {"run": F.lit(run_id), "target": F.lit(target)}
            )
            for target, target_spec in _TARGET_TABLES.items()
        )
        transaction.append(tables.RUN_LOG, reduce(DataFrame.union, log_entries))


def _count_changes(
    before: Snapshot, after: Snapshot, table: Table, total_col: str | None
) -> DataFrame:
    """Return one run log row of counts and a control total, diffing only rewritten partitions."""
    has_eps = table is tables.FULL_FINANCIALS
    partitions = after.partitions_changed(table, since=before)
    if has_eps:
        partitions |= after.partitions_changed(tables.QUARTERLY_EPS, since=before)

    def read_keyed_rows(snapshot: Snapshot, alias: str) -> DataFrame:
        df = snapshot.read(table, partitions=partitions)
        if has_eps:
            df = lookup(
                df, snapshot.read(tables.QUARTERLY_EPS, partitions=partitions), EPS_KEY
            )
        return df.select(*table.rule.key, F.struct("*").alias(alias))

    change_flags = lookup(
        read_keyed_rows(after, "new"), read_keyed_rows(before, "old"), table.rule.key
    ).select(
        F.col("old").isNull().alias("added"),
        (F.col("old") != F.col("new")).alias("changed"),
    )
    amount = F.abs(total_col) if total_col else F.lit(None).cast("double")
    current_rows = after.read(table).select(
        F.lit(True).alias("counted"), amount.alias("amount")
    )
    return current_rows.unionByName(change_flags, allowMissingColumns=True).agg(
        F.count_if("counted").alias("n_rows"),
        F.count_if("added").alias("n_added"),
        F.count_if("changed").alias("n_changed"),
        F.sum("amount").alias("abs_total"),
    )
