"""Plans that merge all batch and streaming sources into one wide table and one price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.functions.ratios import DERIVED_COLUMNS
from ledgerloom.jobs import feed, financials, recovery, relational
from ledgerloom.jobs.common import import_table
from ledgerloom.jobs.listings import load_listings
from ledgerloom.jobs.prices import backfill_price_lines
from ledgerloom.operators import rekey
from ledgerloom.operators.wide import unpivot_amounts
from ledgerloom.schemas import AMOUNT_COLUMNS, WIDE_DATES
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.catalog import STREAMS


def consolidate_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge statements from all four sources into the stored wide table and return it unpivoted."""
    warehouse = Warehouse(spark, warehouse_dir)
    _merge_all_sources(Inputs(spark, data_dir), warehouse)
    return unpivot_amounts(warehouse.read(tables.FULL_FINANCIALS))


def publish_full_financials(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Consolidate the wide table, publish it with ids, EPS and metrics, and summarize each row.

    ``kept_row_id`` and ``kept_company_id`` hold the id if it already existed in the input tables,
    and are null otherwise.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _merge_all_sources(inputs, warehouse)
    with warehouse.transaction() as transaction:
        relational.publish_histories(inputs, transaction, [tables.FULL_FINANCIALS])

    published = rekey.with_symbols(
        warehouse.read(tables.PUBLISHED_FULL_FINANCIALS),
        warehouse.read(tables.PUBLISHED_COMPANIES),
    )
    id_cols = []
    for table_name, column in (
        ("full_financials", "row_id"),
        ("companies", "company_id"),
    ):
        max_input_id = inputs[table_name].agg(F.max(column)).scalar()
        id_cols += [
            column,
            F.when(F.col(column) <= max_input_id, F.col(column)).alias(
                f"kept_{column}"
            ),
        ]
    amounts = F.array_compact(F.array(*AMOUNT_COLUMNS))
    abs_total = F.aggregate(
        amounts, F.lit(0.0), lambda total, amount: total + F.abs(amount)
    )
    return published.select(
        "stock_symbol",
        *WIDE_DATES,
        *id_cols,
        "quarter",
        F.size(amounts).alias("n_amounts"),
        F.when(F.size(amounts) > 0, abs_total).alias("abs_total"),
        "eps",
        *DERIVED_COLUMNS,
    )


def recover_rejected_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new data, repair and merge rejected statements, and return all recovered so far."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        _merge_batches(inputs, transaction)
    with warehouse.transaction() as transaction:
        recovery.recover_statements(inputs, transaction)
    recovered = warehouse.read(tables.RECOVERED_STATEMENTS)
    header_cols = [
        "repair",
        "source",
        "seq",
        "pos",
        "idx",
        "stock_symbol",
        "duration",
        "doc_type",
    ]
    return recovered.select(
        *header_cols, *WIDE_DATES, F.size("amounts").alias("n_amounts")
    )


def consolidate_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Load downloads and stream the feed into one price table; return each row with its source."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    backfill_price_lines(inputs, warehouse, n_batches)
    STREAMS["feed_prices"].follow_input(inputs, warehouse)
    source = F.coalesce("source", F.lit("stored")).alias("source")
    prices = warehouse.read(tables.DAILY_PRICES, with_lineage=True)
    return prices.select(*tables.DAILY_PRICES.schema.names, source, "seq")


def _merge_all_sources(inputs: Inputs, warehouse: Warehouse) -> None:
    with warehouse.transaction() as transaction:
        import_table(inputs, transaction, tables.FULL_FINANCIALS)
        load_listings(inputs, transaction)
        feed.apply_to_directory(inputs, transaction)
        _merge_batches(inputs, transaction)
    STREAMS["feed_statements"].follow_input(inputs, warehouse)


def _merge_batches(inputs: Inputs, transaction: Transaction) -> None:
    with transaction.gathering(tables.FULL_FINANCIALS):
        financials.merge_pending_statements(inputs, transaction)
        financials.merge_documents(inputs, transaction)
        financials.merge_delivered(inputs, transaction)
        financials.merge_pages(inputs, transaction)
