"""Import relational tables into the warehouse and publish them back in the relational schema."""

import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import (
    import_table,
    read_input_table,
    is_imported,
    get_max_imported_id,
    quarantine,
    stored,
    read_directory,
)
from ledgerloom.jobs.reports import with_eps_and_stats
from ledgerloom.operators import rekey
from ledgerloom.operators.directory import EDGE_KEY
from ledgerloom.operators.merge import SERIAL
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.sources.database import Database
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Table, Transaction, Warehouse

# The tables that each table references by foreign key, directly or transitively.
_REFERENCED_TABLES = {
    tables.SECTORS: (),
    **dict.fromkeys((tables.SECTOR_EDGES, tables.COMPANIES), (tables.SECTORS,)),
    **dict.fromkeys(tables.HISTORY_TABLES, (tables.COMPANIES, tables.SECTORS)),
}


def get_current_inputs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Inputs:
    """Return the inputs; given a warehouse, the six relational tables reflect its current state."""
    inputs = Inputs(spark, data_dir)
    if warehouse_dir is None:
        return inputs
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    readers = {
        table.name: partial(current_table, table, inputs, snapshot)
        for table in tables.PUBLISHED
    }
    return inputs.replacing(**readers)


def current_table(table: Table, inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    """Return a warehouse table in the relational schema, with the ids assigned at write time.

    An up-to-date published copy is preferred, since it joins on ``company_id`` without a shuffle.
    The input table is read directly if no load has modified it or any table it references.
    """
    schema = INPUT_SCHEMAS[table.name]
    if _is_published(table, snapshot):
        rows = snapshot.read(tables.PUBLISHED[table])
    elif _is_untouched(table, snapshot):
        rows = inputs[table.name]
    elif table is tables.FULL_FINANCIALS and _is_untouched(tables.COMPANIES, snapshot):
        # Companies that share a symbol are not yet deduplicated, so imported rows keep their
        # original company_id.
        rows = _resolve_ids(table, inputs, snapshot)
        rows = rows.withColumn(
            "company_id", F.coalesce("imported_company_id", "company_id")
        )
        rows = rows.to(schema).union(snapshot.read(tables.DISPLACED_FINANCIALS))
    else:
        rows = _resolve_ids(table, inputs, snapshot)
    return rows.to(schema)


def import_directory(inputs: Inputs, transaction: Transaction) -> None:
    """Import sectors, edges and companies by natural key; quarantine rows with a null key."""
    for table in tables.DIRECTORY:
        import_table(inputs, transaction, table)
    edges = rekey.with_catids(inputs["sector_edges"], inputs["sectors"], "child")
    quarantine(
        transaction,
        _get_null_key_rejects(inputs["sectors"], "sectors", "sector_id", "catid"),
        _get_null_key_rejects(edges, "sector_edges", "edge_id", "child_catid"),
        _get_null_key_rejects(
            inputs["companies"], "companies", "company_id", "stock_symbol"
        ),
    )


def import_histories(inputs: Inputs, transaction: Transaction) -> None:
    """Import the financial and price tables by stock symbol; quarantine rows with a null symbol."""
    rejects = []
    for table in tables.HISTORY_TABLES:
        import_table(inputs, transaction, table)
        rows = rekey.with_symbols(inputs[table.name], inputs["companies"])
        rejects.append(
            _get_null_key_rejects(rows, table.name, "row_id", "stock_symbol")
        )
    quarantine(transaction, *rejects)


def publish_directory(inputs: Inputs, transaction: Transaction) -> None:
    """Publish the directory in the relational schema. Previously assigned ids never change."""
    for table in tables.DIRECTORY:
        import_table(inputs, transaction, table)
    _require_known_sectors(*read_directory(inputs, transaction))
    for table in tables.DIRECTORY:
        _publish(table, inputs, transaction)


def publish_histories(
    inputs: Inputs,
    transaction: Transaction,
    histories: Sequence[Table] = tables.HISTORY_TABLES,
) -> None:
    """Publish statements, prices and the directory they reference in the relational schema.

    Previously stored periods and days keep their ``row_id``. The wide table is enriched with EPS
    and the ranker statistics. If any row has no matching company, nothing is published. Companies
    and histories are bucketed and sorted by ``company_id``, and reports read each published copy
    until a load changes its source table. Unchanged tables are not rewritten.
    """
    publish_directory(inputs, transaction)
    for table in histories:
        _publish(table, inputs, transaction)
    companies = transaction.read(tables.PUBLISHED_COMPANIES)
    for table in histories:
        company_ids = (
            transaction.read(tables.PUBLISHED[table]).select("company_id").distinct()
        )
        if not company_ids.join(companies, "company_id", "left_anti").isEmpty():
            raise ValueError(
                f"Table {table.name} has rows whose company the directory lacks."
            )


def export_published(snapshot: Snapshot, database: Database, suffix: str) -> None:
    """Export each published table with a database counterpart to a new table ending in ``suffix``."""
    for table, published in tables.PUBLISHED.items():
        if snapshot.has(published) and table.name in database.tables:
            database.write_table(
                snapshot.read(published), database.tables[table.name] + suffix
            )


def _publish(table: Table, inputs: Inputs, transaction: Transaction) -> None:
    # Until a table is imported, its rows also depend on the input, which may have changed.
    if is_imported(table, transaction) and _is_published(table, transaction):
        return
    rows = _resolve_ids(table, inputs, transaction)
    if table is tables.FULL_FINANCIALS:
        rows = with_eps_and_stats(rows, transaction)
    transaction.replace(tables.PUBLISHED[table], rows)
    transaction.progress[f"published/{table.name}"] = _get_table_version(
        table, transaction
    )


def _is_published(table: Table, snapshot: Snapshot) -> bool:
    return snapshot.progress.get(f"published/{table.name}") == _get_table_version(
        table, snapshot
    )


def _get_table_version(table: Table, snapshot: Snapshot) -> int:
    """Return a checksum of the table's folders, which tracks content as folders are never reused.

    Referenced tables are excluded: publishing resolved every foreign key, and those ids are stable.
    Renaming or adding a company therefore does not invalidate the published histories.
    """
    source_tables = (
        (table, tables.QUARTERLY_EPS) if table is tables.FULL_FINANCIALS else (table,)
    )
    folders = [snapshot.folders(source_table) for source_table in source_tables]
    return zlib.crc32(repr(folders).encode())


def _is_untouched(table: Table, snapshot: Snapshot) -> bool:
    return not any(map(snapshot.has, (table, *_REFERENCED_TABLES[table])))


def _resolve_ids(table: Table, inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    """Return the table with its surrogate ids and foreign keys resolved."""

    def read_with_ids(source_table: Table) -> DataFrame:
        if not snapshot.has(source_table):
            return read_input_table(source_table, inputs)
        new_id = F.col(SERIAL) + get_max_imported_id(source_table, inputs, snapshot)
        rows = stored(source_table, inputs, snapshot, with_lineage=True)
        return rows.withColumn(
            source_table.id_column, F.coalesce(source_table.id_column, new_id)
        )

    rows = read_with_ids(table)
    if table is tables.SECTOR_EDGES:
        return rekey.with_sector_ids(
            rows, read_with_ids(tables.SECTORS), "parent", "child"
        )
    if table is tables.COMPANIES:
        return rekey.with_sector_ids(
            rows, read_with_ids(tables.SECTORS), "sector", "industry"
        )
    if table in tables.HISTORY_TABLES:
        company_ids = read_with_ids(tables.COMPANIES).select(
            "stock_symbol", "company_id"
        )
        rows = rows.withColumnRenamed("company_id", "imported_company_id")
        return rows.join(company_ids, "stock_symbol", "left")
    return rows


def _get_null_key_rejects(
    rows: DataFrame, source: str, id_column: str, key_column: str
) -> DataFrame:
    null_key_rows = rows.filter(F.col(key_column).isNull())
    return to_rejects(
        null_key_rows, f"import_{source}", "null_key", seq=F.col(id_column)
    )


def _require_known_sectors(
    sectors: DataFrame, edges: DataFrame, companies: DataFrame
) -> None:
    """Raise if an edge or company references an unknown sector.

    An unknown catid would silently become a null id, and a null parent id means top level.
    """
    edge_catids = edges.select(F.explode(F.array(*EDGE_KEY)))
    company_catids = companies.select(
        F.explode(F.array("sector_catid", "industry_catid"))
    )
    referenced_catids = edge_catids.union(company_catids).toDF("catid").distinct()
    if (
        example := referenced_catids.dropna()
        .join(sectors, "catid", "left_anti")
        .first()
    ):
        raise ValueError(
            f"The directory points to sectors that it lacks, such as {example.catid}."
        )
