"""Shared helpers for load jobs: running a job, reading base state, upserting and quarantining."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators import rekey
from ledgerloom.operators.directory import Directory
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.labels import LabelDictionary
from ledgerloom.operators.merge import LatestFields, find_missing_keys
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Table, Transaction, Warehouse

Job = Callable[[Inputs, Transaction], None]


def run_job(
    job: Job, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Run a job in a single transaction and return the updated warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        job(Inputs(spark, data_dir), transaction)
    return warehouse


def read_input_table(table: Table, inputs: Inputs) -> DataFrame:
    """Read the relational input for a warehouse table, with one row per natural key."""
    match table:
        case tables.SECTORS:
            return rekey.sectors_by_natural_key(inputs["sectors"])
        case tables.SECTOR_EDGES:
            return rekey.edges_by_natural_key(inputs["sector_edges"], inputs["sectors"])
        case tables.COMPANIES:
            companies = rekey.companies_by_natural_key(
                inputs["companies"], inputs["sectors"]
            )
            return companies.withColumn("is_listed", F.lit(True))
    return rekey.history_by_natural_key(
        inputs[table.name], inputs["companies"], table.rule.key
    )


def is_imported(table: Table, snapshot: Snapshot) -> bool:
    """Return whether the table's relational input has already been imported."""
    return f"imports/{table.name}" in snapshot.progress


def get_max_imported_id(table: Table, inputs: Inputs, snapshot: Snapshot) -> int:
    """Return the relational input's maximum id at import time. New ids continue from it."""
    if (recorded_max_id := snapshot.progress.get(f"imports/{table.name}")) is not None:
        return recorded_max_id
    return inputs[table.name].agg(F.max(table.id_column)).first()[0] or 0


def stored(
    table: Table, inputs: Inputs, snapshot: Snapshot, with_lineage=False
) -> DataFrame:
    """Return the table's current state: its relational input with all loaded updates applied."""
    rows = snapshot.read(table, with_lineage=True)
    if not is_imported(table, snapshot):
        input_rows = read_input_table(table, inputs)
        if not snapshot.has(table):
            rows = rows.unionByName(input_rows, allowMissingColumns=True)
        elif isinstance(table.rule, LatestFields):
            rows = table.rule.on_top_of(rows, input_rows)
        else:
            rows = table.rule.apply(rows, input_rows)
    return rows if with_lineage else rows.select(*table.schema.names)


def read_directory(inputs: Inputs, snapshot: Snapshot) -> Directory:
    """Read the current state of the three directory tables."""
    return Directory(*(stored(table, inputs, snapshot) for table in tables.DIRECTORY))


def read_known_companies(
    inputs: Inputs, snapshot: Snapshot, only_listed: bool = False
) -> DataFrame:
    """Read companies from the warehouse, or from the input table if not yet imported."""
    if not is_imported(tables.COMPANIES, snapshot):
        return inputs["companies"]
    companies = snapshot.read(tables.COMPANIES, with_lineage=True)
    return companies.filter("is_listed") if only_listed else companies


def load_label_dictionary(inputs: Inputs, snapshot: Snapshot) -> LabelDictionary:
    """Return the input label dictionary, extended with the warehouse's accepted aliases."""
    if not snapshot.has(tables.LABEL_DICTIONARY):
        return inputs.dictionary
    labels = snapshot.read(tables.LABEL_DICTIONARY)
    rules = snapshot.read(tables.LABEL_RULES)
    return inputs.dictionary.extended(LabelDictionary(labels.filter("is_alias"), rules))


def import_table(inputs: Inputs, transaction: Transaction, table: Table) -> None:
    """Import the relational input, giving precedence to existing rows. Later calls are no-ops."""
    if not is_imported(table, transaction):
        _write_import(
            inputs, transaction, table, stored(table, inputs, transaction, True)
        )


def upsert_table(
    inputs: Inputs, transaction: Transaction, table: Table, updates: DataFrame
) -> None:
    """Upsert updates into a keyed table.

    The first load imports the relational input in the same write. Later loads rewrite only the
    affected partitions.
    """
    if is_imported(table, transaction):
        transaction.upsert(table, updates)
        return
    if table is tables.DAILY_PRICES:
        # The merge rule already keeps the latest imported row, so skipping deduplication here
        # avoids a shuffle of the largest table.
        input_rows = rekey.rekey_by_symbol(inputs[table.name], inputs["companies"])
        existing = transaction.read(table, True).unionByName(
            input_rows, allowMissingColumns=True
        )
    else:
        existing = stored(table, inputs, transaction, with_lineage=True)
    _write_import(inputs, transaction, table, table.rule.apply(existing, updates))


def upsert_changed_rows(
    inputs: Inputs, transaction: Transaction, table: Table, updates: DataFrame
) -> None:
    """Like ``upsert_table``, for updates that mostly repeat stored rows or only name existing keys.

    Updates are first applied to the matching rows to detect changes. Partitions are rewritten only
    for keys whose values or lineage change.
    """
    if is_imported(table, transaction):
        key = table.rule.key
        updates = transaction.keep(updates)
        partition_rows = transaction.read(
            table, True, transaction.partitions_of(table, updates)
        )
        existing = lookup(
            partition_rows, updates.select(*key).distinct(), key, "left_semi"
        )
        changed = (
            table.rule.apply(existing, updates)
            .select(existing.columns)
            .subtract(existing)
        )
        updates = transaction.keep(
            lookup(updates, changed.select(*key), key, "left_semi")
        )
    upsert_table(inputs, transaction, table, updates)


def insert_missing_companies(
    inputs: Inputs, transaction: Transaction, rows: DataFrame
) -> None:
    """Insert an unlisted, key-only company for each symbol missing from the directory."""
    missing = find_missing_keys(
        transaction.read(tables.COMPANIES), rows, "stock_symbol"
    )
    upsert_table(
        inputs,
        transaction,
        tables.COMPANIES,
        missing.withColumn("is_listed", F.lit(False)),
    )


def register_new_rows(
    transaction: Transaction,
    ledger_name: str,
    rows: DataFrame,
    position_column: str | None = None,
) -> DataFrame:
    """Return the rows not yet in the named ledger, and record them as processed.

    Rows are keyed by ``seq`` and ``position_column``. Keys are tracked individually because a
    high-water mark would miss late-arriving rows. New rows are identified from the key columns
    alone, before any other column is read.
    """
    ledger = tables.make_ledger_table(ledger_name)
    position_expr = position_column or "0"
    block = F.expr(f"shiftright({position_expr}, 6)")
    bit = F.expr(f"shiftleft(1L, {position_expr})")
    bitmaps = rows.groupBy("seq", block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    if not transaction.has(ledger):
        transaction.replace(ledger, bitmaps)
        return rows

    seen_bitmaps = transaction.read(
        ledger, partitions=transaction.partitions_of(ledger, rows)
    )
    new_bitmaps = transaction.keep(
        bitmaps.join(
            seen_bitmaps.withColumnRenamed("bits", "seen"), ["seq", "block"], "left"
        )
        .selectExpr("seq", "block", "bits & ~coalesce(seen, 0) AS bits")
        .filter(F.col("bits") != 0)
    )
    min_seq, max_seq = new_bitmaps.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return rows.limit(0)
    transaction.upsert(ledger, new_bitmaps)
    candidates = rows.filter(F.col("seq").between(min_seq, max_seq)).withColumn(
        "block", block
    )
    is_new = F.col("bits").bitwiseAND(bit) != 0
    return (
        candidates.join(new_bitmaps, ["seq", "block"])
        .filter(is_new)
        .select(*rows.columns)
    )


def quarantine(transaction: Transaction, *rejects: DataFrame) -> None:
    """Upsert rejected rows into the quarantine table."""
    transaction.upsert(tables.QUARANTINE, reduce(DataFrame.union, rejects))


def read_quarantined(snapshot: Snapshot, stage: str | Column) -> DataFrame:
    """Read the quarantined rows that match a stage name or a filter condition."""
    condition = F.col("stage") == stage if isinstance(stage, str) else stage
    return snapshot.read(tables.QUARANTINE).filter(condition)


def release_from_quarantine(transaction: Transaction, rejects: DataFrame) -> None:
    """Delete the given rejects from the quarantine table."""
    key = ["stage", "seq", "pos", "idx"]
    reject_keys = rejects.select(*key)
    transaction.rewrite(
        tables.QUARANTINE,
        reject_keys,
        lambda rows: lookup(rows, reject_keys, key, "anti"),
    )


def _write_import(
    inputs: Inputs, transaction: Transaction, table: Table, rows: DataFrame
) -> None:
    transaction.replace(table, rows)
    transaction.note(
        f"imports/{table.name}", lambda: get_max_imported_id(table, inputs, transaction)
    )
