"""Jobs that build company summaries, audit reports and the downloader's fetch list."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.functions.ratios import RANKER_STATS
from ledgerloom.jobs.relational import current_table
from ledgerloom.jobs.reports import with_eps_and_stats
from ledgerloom.jobs.statements import load_eps_figures
from ledgerloom.operators import fetch_lists, fundamentals, market, pages, quality, wide
from ledgerloom.operators.fetch_lists import PRICE_KIND
from ledgerloom.operators.merge import latest
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Transaction


def summarize_companies(transaction: Transaction) -> None:
    """Write each company's sector, latest annual metrics and ranks, and latest price indicators."""
    annual = transaction.read(tables.FULL_FINANCIALS).filter(
        F.col("quarter_ending").isNull() & F.col("period_ending").isNotNull()
    )
    stats = with_eps_and_stats(annual, transaction).select(
        "stock_symbol", "period_ending", *RANKER_STATS
    )
    latest_stats = transaction.keep(latest(stats, ["stock_symbol"], ["period_ending"]))
    ranks = (
        fundamentals.rank_stats(latest_stats.drop("period_ending"))
        .groupBy("stock_symbol")
        .agg(*(F.max(F.when(F.col("stat") == s, F.col("rank"))) for s in RANKER_STATS))
        .toDF("stock_symbol", *(f"{stat}_rank" for stat in RANKER_STATS))
    )

    prices = transaction.read(tables.DAILY_PRICES).filter(F.col("close") > 0)
    trends = latest(
        market.compute_indicators(prices, "stock_symbol"), ["stock_symbol"], ["date"]
    )
    sectors = transaction.read(tables.SECTORS).toDF("sector_catid", "sector_name")
    transaction.replace(
        tables.COMPANY_SUMMARIES,
        transaction.read(tables.COMPANIES)
        .join(sectors, "sector_catid", "left")
        .join(latest_stats, "stock_symbol", "left")
        .join(ranks, "stock_symbol", "left")
        .join(trends.withColumnRenamed("date", "price_date"), "stock_symbol", "left"),
    )


def plan_crawl(inputs: Inputs, transaction: Transaction) -> None:
    """Write all pending requests to the fetch list, deduplicated per company."""
    companies = transaction.read(tables.COMPANIES)
    landed_pages = inputs["landed_pages"]
    eps_figures = load_eps_figures(inputs, transaction)
    requests = [
        fetch_lists.statement_urls(companies, landed_pages),
        fetch_lists.price_urls(companies, inputs["price_lines"]).withColumn(
            "kind", F.lit(PRICE_KIND)
        ),
        fetch_lists.pending_sector_urls(
            pages.scrape_listings(landed_pages), landed_pages
        ),
        fetch_lists.next_eps_urls(eps_figures, landed_pages).withColumn(
            "kind", F.lit("eps")
        ),
    ]
    all_requests = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), requests
    )
    transaction.replace(tables.FETCH_LIST, all_requests.distinct())


def audit_wide_table(inputs: Inputs, transaction: Transaction) -> None:
    """Write a row-level diff between the current reporting table and the relational input."""
    companies, current_rows = (
        current_table(table, inputs, transaction)
        for table in (tables.COMPANIES, tables.FULL_FINANCIALS)
    )
    audit = quality.compare_wide_rows(
        wide.latest_wide_rows(inputs["full_financials"]), current_rows
    )
    transaction.replace(
        tables.TRANSFER_AUDIT, audit.join(companies, "company_id", "left")
    )
