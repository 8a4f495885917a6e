"""Streaming jobs that upsert into the large warehouse tables.

The target tables serve as the state. Each row tracks its source record, and the record with the
highest precedence wins regardless of arrival order. There is therefore no watermark to drop late
corrections, and each micro-batch rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import tables
from ledgerloom.jobs import feed as feed_jobs
from ledgerloom.jobs import financials
from ledgerloom.jobs.common import import_table, register_new_rows, quarantine
from ledgerloom.operators import feed, prices
from ledgerloom.operators.merge import find_missing_keys
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.runner import build_warehouse_writer

FEED_TARGETS = (*tables.DIRECTORY, tables.CORE_FINANCIALS, tables.DAILY_PRICES)


def ingest_feed(
    records: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert feed records into the company directory, core financials, prices and filings."""
    with warehouse.transaction() as transaction:
        for table in FEED_TARGETS:
            import_table(inputs, transaction, table)

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        new_records_df = register_new_rows(
            transaction, "ingested_records", transaction.keep(batch_df), "pos"
        )
        feed_jobs.merge_records(inputs, transaction, new_records_df)
        for kind in ("statement", "eps"):
            transaction.upsert(
                tables.FEED_RECORDS[kind], feed.select_records(new_records_df, kind)
            )
        quarantine(transaction, feed.feed_rejects(new_records_df))

    return build_warehouse_writer(records, warehouse, "feed", apply_batch)


def ingest_feed_prices(
    records: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert only the feed's price records into the price table, creating any missing companies."""

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        cached_df = transaction.keep(batch_df)
        feed_jobs.apply_to_prices(
            inputs.replacing(feed_records=lambda: cached_df), transaction
        )

    prices_df = records.filter(F.col("kind") == "price")
    return build_warehouse_writer(prices_df, warehouse, "feed_prices", apply_batch)


def ingest_feed_statements(
    records: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge feed statements and EPS into the wide table, using the current company directory."""

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        financials.merge_feed_records(inputs, transaction, transaction.keep(batch_df))

    filings_df = records.filter(F.col("kind").isin("statement", "eps"))
    return build_warehouse_writer(filings_df, warehouse, "feed_statements", apply_batch)


def ingest_price_lines(
    lines: DataFrame, _: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert downloaded lines into the (possibly empty) price table and quarantine invalid ones."""

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        cleaned_df = transaction.share(batch_df)
        updates_df = prices.price_updates(cleaned_df)
        transaction.upsert(tables.DAILY_PRICES, updates_df)
        quarantine(transaction, prices.cleaned_price_rejects(cleaned_df))
        new_companies_df = find_missing_keys(
            transaction.read(tables.COMPANIES), updates_df, "stock_symbol"
        )
        transaction.append(
            tables.COMPANIES, new_companies_df.withColumn("is_listed", F.lit(False))
        )

    cleaned_df = prices.drop_valid_line_text(prices.clean_prices(lines))
    return build_warehouse_writer(cleaned_df, warehouse, "price_lines", apply_batch)


def ingest_statements(
    statements: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge statements into the wide table, prioritizing type over arrival order across batches.

    Each micro-batch uses the current company directory and retries pending statements.
    """

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        _merge_statements(inputs, transaction, transaction.keep(batch_df))

    return build_warehouse_writer(statements, warehouse, "statements", apply_batch)


def ingest_statements_and_companies(
    arrivals: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge statements and directory updates. Statements stay pending until their company exists.

    Each row of ``arrivals`` holds a ``period_statements`` or ``feed_records`` struct. Because both
    share one stream, a new company and its pending statements are committed together, even if the
    batch contains no statements. Pending statements never expire and never create companies.
    """

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        cached_df = transaction.keep(batch_df)
        records, statements = (
            cached_df.dropna(subset=name).select(f"{name}.*")
            for name in ("feed_records", "period_statements")
        )
        feed_jobs.apply_to_directory(
            inputs.replacing(feed_records=lambda: records), transaction
        )
        _merge_statements(inputs, transaction, statements)

    return build_warehouse_writer(
        arrivals, warehouse, "waiting_statements", apply_batch
    )


def count_feed_activity(
    records: DataFrame, _: Inputs, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate each micro-batch against earlier records and add it to the hourly counts.

    Processed keys are tracked in a bitmap table, from which each batch reads only its own ``seq``
    range. The stream itself is stateless.
    """

    def apply_batch(batch_df: DataFrame, _: int, transaction: Transaction) -> None:
        new_records_df = register_new_rows(
            transaction, "counted_records", transaction.keep(batch_df), "pos"
        )
        transaction.upsert(
            tables.FEED_ACTIVITY, transaction.keep(feed.hourly_activity(new_records_df))
        )

    routed_df = feed.route_items(records).select("seq", "pos", "fetched_at", "route")
    return build_warehouse_writer(routed_df, warehouse, "feed_activity", apply_batch)


def _merge_statements(
    inputs: Inputs, transaction: Transaction, statements: DataFrame
) -> None:
    batch_inputs = inputs.replacing(period_statements=lambda: statements)
    with transaction.gathering(tables.FULL_FINANCIALS):
        financials.merge_pending_statements(inputs, transaction)
        financials.merge_delivered(batch_inputs, transaction)
