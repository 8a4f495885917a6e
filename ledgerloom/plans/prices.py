"""Plans that load downloaded price lines and analyze the daily price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import read_known_companies, quarantine
from ledgerloom.jobs.prices import load_price_lines
from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.operators import actions, backtest, market, prices, sketches
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse


def clean_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return deduplicated price lines with typed values or an error status; quarantine rejects."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        quarantine(transaction, prices.price_rejects(inputs["price_lines"]))
    return (
        prices.clean_prices(inputs["price_lines"]).drop("line", "fetched_at").distinct()
    )


def load_price_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the downloaded prices and return the price table, flagging newly created companies."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        known_companies = read_known_companies(inputs, transaction)
        load_price_lines(inputs, transaction)
    company_flags = known_companies.select(
        "stock_symbol", F.lit(False).alias("new_company")
    ).distinct()
    flagged_prices = lookup(
        warehouse.read(tables.DAILY_PRICES), company_flags, ["stock_symbol"]
    )
    return flagged_prices.fillna({"new_company": True})


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days with conflicting values across or within downloads."""
    return prices.price_revisions(Inputs(spark, data_dir)["price_lines"])


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: symbols with a disproportionate share of the downloaded lines."""
    return sketches.find_frequent_symbols(Inputs(spark, data_dir)["price_lines"])


def approx_traded_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of traded companies per month, per year and overall."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return sketches.approx_traded_company_counts(inputs["daily_prices"])


def monthly_price_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily prices into monthly OHLCV bars."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.monthly_price_bars(inputs["daily_prices"])


def price_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily return, moving averages and drawdown over each company's price history."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.price_indicators(inputs["daily_prices"])


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Adjust closing prices and volumes for stock splits detected in the price history."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.split_adjusted_prices(inputs["daily_prices"])


def reconcile_split_notices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile splits detected in the prices with announced splits, flagging mismatches."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    adjusted_prices = market.split_adjusted_prices(inputs["daily_prices"])
    return actions.reconcile_split_notices(
        adjusted_prices, inputs["corporate_actions"], inputs["companies"]
    )


def sector_price_index(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute an equal-weighted daily price index per sector."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.sector_price_index(inputs["daily_prices"], inputs["companies"])


def market_beta(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each company's beta and correlation to the market from daily returns."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.market_beta(inputs["daily_prices"])


def daily_valuation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each company's daily valuation from the latest quarter public as of that day."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.daily_valuation(inputs["daily_prices"], inputs["core_financials"])


def quarter_price_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each fiscal quarter's earnings to the stock's price and volume summary for it."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return market.quarter_price_summary(
        inputs["core_financials"], inputs["daily_prices"]
    )


def backtest_ranker_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest monthly returns of quintile portfolios per statistic, using point-in-time data."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return backtest.backtest_ranker_stats(
        inputs["core_financials"], inputs["daily_prices"]
    )
