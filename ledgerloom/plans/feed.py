"""Plans that apply the mixed-record feed to the stored tables or preview its changes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import tables
from ledgerloom.jobs import feed as jobs
from ledgerloom.jobs.common import read_input_table, run_job, stored
from ledgerloom.operators import changes, directory, feed
from ledgerloom.operators.merge import ARRIVAL_ORDER
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse


def route_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each record kind to its own table and return the route of every record."""
    run_job(jobs.file_records, spark, data_dir, warehouse_dir)
    routed = feed.route_items(Inputs(spark, data_dir)["feed_records"])
    return routed.select(*ARRIVAL_ORDER, "route", "entity_key").distinct()


def ensure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sector and company keys, flagging those found only in the feed as new."""
    inputs = Inputs(spark, data_dir)
    updates = feed.directory_updates(inputs["feed_records"])
    sector_keys = directory.list_keys(
        "sector", inputs["sectors"], updates.sectors, "catid"
    )
    company_keys = directory.list_keys(
        "company", inputs["companies"], updates.companies, "stock_symbol"
    )
    return sector_keys.union(company_keys)


def upsert_sectors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into the sector table and return the updated table."""
    return run_job(jobs.apply_to_sectors, spark, data_dir, warehouse_dir).read(
        tables.SECTORS
    )


def union_sector_edges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the feed's edges to the sector graph and return all edges, flagging the new ones."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        existing_edges = stored(tables.SECTOR_EDGES, inputs, transaction)
        jobs.apply_to_edges(inputs, transaction)
    return directory.union_sector_edges(
        existing_edges, warehouse.read(tables.SECTOR_EDGES)
    )


def upsert_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into the company table and return the updated table."""
    return run_job(jobs.apply_to_companies, spark, data_dir, warehouse_dir).read(
        tables.COMPANIES
    )


def upsert_core_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's partial statements into core financials and return the updated table."""
    warehouse = run_job(jobs.apply_to_core_financials, spark, data_dir, warehouse_dir)
    return warehouse.read(tables.CORE_FINANCIALS)


def upsert_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into the daily price table and return the updated table."""
    return run_job(jobs.apply_to_prices, spark, data_dir, warehouse_dir).read(
        tables.DAILY_PRICES
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's field-level changes to core financials, excluding no-op updates."""
    inputs = Inputs(spark, data_dir)
    return changes.core_change_log(
        read_input_table(tables.CORE_FINANCIALS, inputs), inputs["feed_records"]
    )


def directory_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sector and company renames and sector reassignments, excluding no-ops."""
    inputs = Inputs(spark, data_dir)
    return changes.directory_change_log(
        read_input_table(tables.SECTORS, inputs),
        read_input_table(tables.COMPANIES, inputs),
        inputs["feed_records"],
    )
