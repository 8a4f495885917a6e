"""Maintain the fetch log and derive the downloader's refetch schedule from it."""

from ledgerloom import tables
from ledgerloom.jobs.common import register_new_rows
from ledgerloom.operators import freshness, refetch
from ledgerloom.operators.refetch import Budget
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction


def log_fetches(inputs: Inputs, transaction: Transaction) -> None:
    """Add new fetches to the log. Each page is hashed once and each line is parsed once.

    The input can therefore be the full archive or just the latest delivery, in any order. A
    download whose lines span several deliveries is logged as a single fetch.
    """
    pages = register_new_rows(transaction, "logged_pages", inputs["landed_pages"])
    lines = register_new_rows(
        transaction, "logged_price_lines", inputs["price_lines"], "line_no"
    )
    transaction.upsert(
        tables.FETCH_LOG, transaction.keep(refetch.build_fetch_history(pages, lines))
    )


def plan_refetches(
    inputs: Inputs, transaction: Transaction, budget_seconds: Budget = None
) -> None:
    """Write the refetch time and request for each logged page and price history."""
    log_fetches(inputs, transaction)
    gains = refetch.expected_gains(transaction.read(tables.FETCH_LOG))
    transaction.replace(
        tables.REFETCH_SCHEDULE, refetch.schedule_refetches(gains, budget_seconds)
    )


def share_budget(
    inputs: Inputs, transaction: Transaction, budget_seconds: Budget = None
) -> None:
    """Write the daily fetch rate of each logged URL for a continuous crawl."""
    log_fetches(inputs, transaction)
    change_rates = freshness.estimate_change_rates(transaction.read(tables.FETCH_LOG))
    transaction.replace(
        tables.FETCH_RATES,
        freshness.allocate_fetch_budget(change_rates, budget_seconds),
    )
