"""Load downloaded price files."""

from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import (
    insert_missing_companies,
    upsert_table,
    register_new_rows,
    quarantine,
)
from ledgerloom.operators import prices
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction, Warehouse


def load_price_lines(inputs: Inputs, transaction: Transaction) -> None:
    """Upsert valid price lines, quarantine invalid ones, and insert any missing companies.

    Previously loaded lines are skipped, and each new line is parsed only once.
    """
    lines = register_new_rows(
        transaction, "price_lines", inputs["price_lines"], "line_no"
    )
    cleaned = transaction.share(prices.drop_valid_line_text(prices.clean_prices(lines)))
    updates = prices.price_updates(cleaned)
    upsert_table(inputs, transaction, tables.DAILY_PRICES, updates)
    quarantine(transaction, prices.cleaned_price_rejects(cleaned))
    insert_missing_companies(inputs, transaction, updates)


def backfill_price_lines(inputs: Inputs, warehouse: Warehouse, n_batches: int) -> None:
    """Backfill a large archive in batches of ``seq`` ranges.

    Each batch runs in its own transaction, so a failure rolls back only that batch.
    """
    lines = inputs["price_lines"]
    min_seq, max_seq = lines.agg(F.min("seq"), F.max("seq")).fillna(0).first()
    batch_size = (max_seq - min_seq) // n_batches + 1
    for start in range(min_seq, max_seq + 1, batch_size):
        batch = lines.filter(
            F.col("seq").between(start, min(start + batch_size - 1, max_seq))
        )
        with warehouse.transaction() as transaction:
            load_price_lines(
                inputs.replacing(price_lines=lambda batch=batch: batch), transaction
            )
