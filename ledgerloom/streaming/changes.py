"""Incrementally maintain the change log from feed records, correcting it for late arrivals.

Lateness is unbounded, so every assignment to a field must be retained. This history is stored in a
table rather than keyed stream state, where a frequently updated field would become one ever-growing
value in a single task. Each micro-batch replays every affected field from its earliest new record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import tables
from ledgerloom.jobs.common import read_input_table, register_new_rows
from ledgerloom.operators import changes
from ledgerloom.scratch import checkpoint
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.runner import build_warehouse_writer


def log_changes(
    records: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that keeps ``CHANGE_LOG`` current after each batch, in any arrival order.

    Initial field values come from the relational input tables as of the first run.
    """
    with warehouse.transaction() as transaction:
        if not transaction.has(tables.STARTING_VALUES):
            source_tables = (tables.CORE_FINANCIALS, tables.SECTORS, tables.COMPANIES)
            starting_df = changes.starting_values(
                *(read_input_table(table, inputs) for table in source_tables)
            )
            transaction.replace(tables.STARTING_VALUES, starting_df)

    tracked_df = records.filter(F.col("kind").isin(*changes.LOGGED_KINDS))
    return build_warehouse_writer(tracked_df, warehouse, "change_log", _apply_batch)


def _apply_batch(batch: DataFrame, _: int, transaction: Transaction) -> None:
    new_records_df = register_new_rows(
        transaction, "logged_records", transaction.keep(batch), "pos"
    )
    new_assignments_df = checkpoint(changes.assignments(new_records_df))
    affected_partitions = transaction.partitions_of(
        tables.ASSIGNMENTS, new_assignments_df
    )
    if not affected_partitions:
        return
    starting_df, history_df = (
        transaction.read(table, partitions=affected_partitions)
        for table in (tables.STARTING_VALUES, tables.ASSIGNMENTS)
    )
    transaction.append(tables.ASSIGNMENTS, new_assignments_df)
    replayed_df = checkpoint(
        changes.replay_assignments(starting_df, history_df, new_assignments_df)
    )

    def replace_replayed_entries(log_df: DataFrame) -> DataFrame:
        unchanged_df = log_df.join(replayed_df, list(changes.CHANGE_KEY), "left_anti")
        return unchanged_df.unionByName(changes.to_change_log_entries(replayed_df))

    transaction.rewrite(tables.CHANGE_LOG, replayed_df, replace_replayed_entries)
