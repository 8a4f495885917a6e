"""Control totals for reconciling the warehouse after a load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators.fundamentals import add_ranker_stats
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.wide import EPS_KEY, COMPACT_TO_WIDE_NAMES
from ledgerloom.schemas import WIDE_DATES
from ledgerloom.sources.warehouse import Snapshot

# Feed target -> (table, entity key column, column to sum).
_FEED_TOTALS = {
    "sectors": (tables.SECTORS, "catid", None),
    "edges": (tables.SECTOR_EDGES, "child_catid", None),
    "companies": (tables.COMPANIES, "stock_symbol", None),
    "core": (tables.CORE_FINANCIALS, "stock_symbol", "sales"),
    "prices": (tables.DAILY_PRICES, "stock_symbol", "close"),
    "statements": (tables.FEED_RECORDS["statement"], "stock_symbol", "mult"),
    "eps": (tables.FEED_RECORDS["eps"], "stock_symbol", "eps"),
}

# Published history table -> (row count alias, column to sum).
_PUBLISHED_TOTALS = {
    tables.PUBLISHED_CORE_FINANCIALS: ("n_core_rows", "sales"),
    tables.PUBLISHED_FULL_FINANCIALS: ("n_wide_rows", "total_revenue"),
    tables.PUBLISHED_DAILY_PRICES: ("n_prices", "close"),
}


def with_eps_and_stats(wide_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Enrich wide rows with the quarter's latest EPS, the share count and ranker statistics."""
    return add_ranker_stats(
        lookup(wide_df, snapshot.read(tables.QUARTERLY_EPS), EPS_KEY),
        COMPACT_TO_WIDE_NAMES,
    )


def compute_company_coverage(snapshot: Snapshot) -> DataFrame:
    """Return the count and latest date of each company's financial periods and prices."""
    period_stats_df = (
        snapshot.read(tables.FULL_FINANCIALS)
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("n_periods"),
            F.max(F.greatest(*WIDE_DATES)).alias("last_period"),
        )
    )
    price_stats_df = (
        snapshot.read(tables.DAILY_PRICES)
        .groupBy("stock_symbol")
        .agg(F.count("*").alias("n_prices"), F.max("date").alias("last_price_date"))
    )
    return (
        snapshot.read(tables.COMPANIES)
        .drop("industry_catid")
        .join(period_stats_df, "stock_symbol", "left")
        .join(price_stats_df, "stock_symbol", "left")
        .fillna({"n_periods": 0, "n_prices": 0})
    )


def compute_feed_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, name and checksum per feed target and entity (sector or company)."""
    target_dfs = []
    for target, (table, key_col, measure_col) in _FEED_TOTALS.items():
        name = F.col("name") if "name" in table.schema.names else F.lit(None)
        amount = F.abs(measure_col) if measure_col else F.lit(None)
        target_dfs.append(
            snapshot.read(table).select(F.lit(target), key_col, name, amount)
        )
    return (
        reduce(DataFrame.union, target_dfs)
        .toDF("target", "entity_key", "name", "amount")
        .groupBy("target", "entity_key", "name")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total"))
        .select("target", "entity_key", "n_rows", "name", "total")
    )


def compute_published_totals(snapshot: Snapshot) -> DataFrame:
    """Return each published company's row count and sum of absolute values per history table."""
    report_df = snapshot.read(tables.PUBLISHED_COMPANIES).select(
        "company_id", "stock_symbol"
    )
    for table, (count_col, measure_col) in _PUBLISHED_TOTALS.items():
        agg_exprs = F.count("*").alias(count_col), F.sum(F.abs(measure_col)).alias(
            measure_col
        )
        totals_df = snapshot.read(table).groupBy("company_id").agg(*agg_exprs)
        report_df = report_df.join(totals_df, "company_id", "left").fillna(
            {count_col: 0}
        )
    return report_df
