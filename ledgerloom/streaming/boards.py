"""Live summary tables maintained by stateful streaming aggregations.

No watermark is set because late records must still be counted, so the state holds one row per
result row. Use the RocksDB state store, as configured in ``session``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators import feed, pages
from ledgerloom.operators.merge import ARRIVAL_ORDER
from ledgerloom.operators.statements import SLOTS
from ledgerloom.schemas import DOC_TYPES, DURATIONS
from ledgerloom.sources.warehouse import Table, Transaction, Warehouse
from ledgerloom.streaming.runner import build_warehouse_writer


def publish(
    summary_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated rows into ``table``."""

    def apply_batch(
        updates_df: DataFrame, batch_id: int, transaction: Transaction
    ) -> None:
        transaction.upsert(
            table, transaction.keep(updates_df.withColumn("batch_id", F.lit(batch_id)))
        )

    return build_warehouse_writer(summary_df, warehouse, table.name, apply_batch)


def latest_eps(landed_pages: DataFrame) -> DataFrame:
    """Return the latest EPS value and the record count for each symbol and quarter."""
    eps_df = pages.extract_eps(pages.scrape_filings(landed_pages, ["eps"]))
    group_key = ["stock_symbol", "period_ending"]
    sortable_eps = F.struct(*pages.EPS_ORDER, "eps")
    return (
        eps_df.dropna(subset="stock_symbol")
        .groupBy(*group_key)
        .agg(F.max(sortable_eps).alias("last"), F.count("*").alias("n_records"))
        .select(*group_key, "last.eps", "last.seq", "n_records")
    )


def statement_completeness(raw: DataFrame) -> DataFrame:
    """Count how many of each symbol's six statements arrived, with the ``seq`` completing the set."""
    duration = F.col("duration")
    doc_type = F.col("doc_type")
    valid_df = raw.dropna(subset="stock_symbol").filter(
        (F.size("data") > 0) & duration.isin(*DURATIONS) & doc_type.isin(*DOC_TYPES)
    )
    first_seqs = [
        F.min(F.when((duration == d) & (doc_type == t), F.col("seq"))) for d, t in SLOTS
    ]
    per_symbol_df = valid_df.groupBy("stock_symbol").agg(
        F.count("*").alias("n_documents"),
        F.array_compact(F.array(*first_seqs)).alias("filled"),
    )
    return per_symbol_df.select(
        "stock_symbol",
        "n_documents",
        F.size("filled").alias("n_slots"),
        F.when(F.size("filled") == len(SLOTS), F.array_max("filled")).alias(
            "complete_seq"
        ),
    )


def latest_quotes(records: DataFrame) -> DataFrame:
    """Return each symbol's latest close and quarterly EPS, ignoring corrections to older dates."""

    def build_sortable_struct(date_col: str, value_col: str) -> Column:
        return F.struct(date_col, *ARRIVAL_ORDER, value_col)

    closes_df = feed.select_records(records, "price").select(
        "stock_symbol", build_sortable_struct("date", "close").alias("quote")
    )
    earnings_df = (
        feed.select_records(records, "eps")
        .dropna(subset="period_ending")
        .select(
            "stock_symbol",
            build_sortable_struct("period_ending", "eps").alias("report"),
        )
    )
    return (
        closes_df.unionByName(earnings_df, allowMissingColumns=True)
        .groupBy("stock_symbol")
        .agg(F.max("quote").alias("quote"), F.max("report").alias("report"))
        .select(
            "stock_symbol",
            "quote.date",
            "quote.close",
            "report.period_ending",
            "report.eps",
        )
    )
