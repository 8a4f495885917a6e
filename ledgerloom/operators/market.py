"""Bars, indicators, indexes and valuations over daily prices.

Windows partitioned by company or sector run on one row per date. Each partition is therefore
bounded at about 25,000 trading days per century, regardless of how many duplicates are stored.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import positive, relative_change
from ledgerloom.operators.fundamentals import (
    add_ranker_stats,
    deduplicate_periods,
    with_trailing_sums,
)
from ledgerloom.operators.joins import join_date_ranges, lookup
from ledgerloom.operators.merge import latest
from ledgerloom.schemas import QUARTERLY

SHORT_MEAN, LONG_MEAN = 20, 200

# A price change across a longer trading halt is not treated as a daily return.
MAX_RETURN_GAP_DAYS = 7

# Days after quarter end at which its figures are considered public and stale, respectively.
PUBLIC_AFTER_DAYS, STALE_AFTER_DAYS = 45, 400

QUARTER_LOOKBACK_DAYS = 90

# Common split ratios, as new shares per old share. Values below 1 are reverse splits.
SPLIT_RATIOS = (
    1.5,
    2.0,
    3.0,
    4.0,
    5.0,
    10.0,
    20.0,
    1 / 2,
    1 / 3,
    1 / 4,
    1 / 5,
    1 / 10,
    1 / 20,
)
SPLIT_VOLUME_DAYS = 5


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return the latest row for each company and date."""
    return latest(prices, ["company_id", "date"], ["row_id"])


def valid_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate prices and keep the rows with a positive close."""
    return deduplicate_prices(prices).filter(F.col("close") > 0)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the close-to-close ``daily_return``, excluding returns across trading halts."""
    by_date = Window.partitionBy("company_id").orderBy("date")
    within_max_gap = (
        F.datediff("date", F.lag("date").over(by_date)) <= MAX_RETURN_GAP_DAYS
    )
    change = relative_change(F.col("close"), F.lag("close").over(by_date))
    returns = valid_closes(prices).withColumn(
        "daily_return", F.when(within_max_gap, change)
    )
    return returns.select("company_id", "date", "daily_return").dropna(
        subset="daily_return"
    )


def monthly_price_bars(prices: DataFrame) -> DataFrame:
    """Aggregate prices into OHLCV bars per company and calendar month, ignoring nulls."""

    def date_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("date"))

    return (
        deduplicate_prices(prices)
        .groupBy("company_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
        )
    )


def price_indicators(prices: DataFrame) -> DataFrame:
    """Compute daily return, 20- and 200-day moving averages and drawdown for each company."""
    return compute_indicators(valid_closes(prices), "company_id")


def compute_indicators(closes: DataFrame, partition_col: str) -> DataFrame:
    """Compute ``price_indicators`` given one positive close per ``partition_col`` and date."""
    close = F.col("close")
    by_date = Window.partitionBy(partition_col).orderBy("date")
    short_sum = F.sum(close).over(by_date.rowsBetween(1 - SHORT_MEAN, 0))
    closes = closes.withColumn(
        "_sum", F.when(F.row_number().over(by_date) >= SHORT_MEAN, short_sum)
    )
    # Spark recomputes a sliding frame for every row, so build the long sum from lagged short sums.
    long_sum = reduce(
        add,
        (
            F.lag("_sum", offset).over(by_date)
            for offset in range(0, LONG_MEAN, SHORT_MEAN)
        ),
    )
    peak = F.max(close).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    return closes.select(
        partition_col,
        "date",
        close,
        relative_change(close, F.lag(close).over(by_date)).alias("daily_return"),
        (F.col("_sum") / SHORT_MEAN).alias(f"mean_{SHORT_MEAN}"),
        (long_sum / LONG_MEAN).alias(f"mean_{LONG_MEAN}"),
        relative_change(close, peak).alias("drawdown"),
    )


def split_adjusted_prices(prices: DataFrame, tolerance: float = 0.04) -> DataFrame:
    """Back-adjust closes and volumes for stock splits, setting ``split_ratio`` on each split date.

    A candidate split is a sustained price move that matches one of ``SPLIT_RATIOS`` within
    ``tolerance``; a single bad tick does not qualify. Its ``split_status`` is ``confirmed`` or
    ``unconfirmed``, and only confirmed splits are applied. A candidate is unconfirmed on the second
    or last day of a history, where a neighbouring close is missing. A 3-for-2 split, which can be
    confused with a drop on bad news, is also unconfirmed unless volume rose proportionally.
    """
    by_date = Window.partitionBy("company_id").orderBy("date")
    close, ratio = F.col("close"), F.col("_ratio")
    prev2_close, prev_close, next_close = (
        F.lag(close, offset).over(by_date) for offset in (2, 1, -1)
    )
    volume_before, volume_after = (
        F.avg("volume").over(by_date.rowsBetween(start, start + SPLIT_VOLUME_DAYS - 1))
        for start in (-SPLIT_VOLUME_DAYS, 0)
    )
    matched_ratio = F.coalesce(
        *(F.when(F.abs(F.col("_drop") / r - 1) <= tolerance, r) for r in SPLIT_RATIOS)
    )
    sustained_drop = F.coalesce(prev2_close, prev_close) / F.coalesce(next_close, close)
    is_candidate = (
        F.datediff("date", F.lag("date").over(by_date)) <= MAX_RETURN_GAP_DAYS
    ) & (F.abs(sustained_drop / ratio - 1) <= 3 * tolerance)
    passes_volume_check = (ratio != 1.5) | F.try_divide(
        volume_after, volume_before
    ).between(1.2, 2)
    is_confirmed = (
        prev2_close.isNotNull() & next_close.isNotNull() & passes_volume_check
    )
    status = F.when(
        is_candidate, F.when(is_confirmed, "confirmed").otherwise("unconfirmed")
    )
    confirmed_ratio = F.when(F.col("split_status") == "confirmed", ratio)
    later_days = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = F.coalesce(
        F.product(confirmed_ratio).over(later_days), F.lit(1.0)
    )
    return (
        valid_closes(prices)
        .withColumn("_drop", prev_close / close)
        .withColumn("_ratio", matched_ratio)
        .withColumn("split_status", status)
        .select(
            "company_id",
            "date",
            "close",
            F.when(F.col("split_status").isNotNull(), ratio).alias("split_ratio"),
            "split_status",
            (F.col("close") / adjustment_factor).alias("adjusted_close"),
            (F.col("volume") * adjustment_factor).alias("adjusted_volume"),
        )
    )


def sector_price_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per sector with a base level of 100."""
    constituents = companies.select("company_id", "sector_id").filter(
        F.col("sector_id").isNotNull()
    )
    sector_returns = (
        daily_returns(prices)
        .join(constituents, "company_id")
        .groupBy("sector_id", "date")
        .agg(
            F.count("*").alias("n_companies"),
            F.count_if(F.col("daily_return") > 0).alias("n_advancing"),
            (1 + F.avg("daily_return")).alias("growth_factor"),
        )
    )
    cumulative_window = Window.partitionBy("sector_id").orderBy("date")
    return sector_returns.withColumn(
        "index_level", 100 * F.product("growth_factor").over(cumulative_window)
    )


def market_beta(prices: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each company's beta and correlation against equal-weighted daily market returns."""
    returns = daily_returns(prices)
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("market_return"))

    def nonzero_variance(col_name: str) -> Column:
        return F.when(F.min(col_name) < F.max(col_name), F.var_pop(col_name))

    covariance = F.covar_pop("daily_return", "market_return")
    stock_variance = nonzero_variance("daily_return")
    market_variance = nonzero_variance("market_return")
    return (
        lookup(returns, market, ["date"])
        .groupBy("company_id")
        .agg(
            F.count("*").alias("n_returns"),
            F.try_divide(covariance, market_variance).alias("beta"),
            F.try_divide(covariance, F.sqrt(stock_variance * market_variance)).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_returns") >= min_returns)
    )


def daily_valuation(prices: DataFrame, core: DataFrame) -> DataFrame:
    """Compute daily market value and trailing P/E from the figures public as of each date."""
    period_end = F.col("period_ending")
    next_period_end = F.lead(period_end).over(
        Window.partitionBy("company_id").orderBy(period_end)
    )
    last_day = F.least(
        F.date_add(period_end, STALE_AFTER_DAYS),
        F.date_add(next_period_end, PUBLIC_AFTER_DAYS - 1),
    )
    quarters = add_ranker_stats(
        with_trailing_sums(deduplicate_periods(core, QUARTERLY))
    ).select(
        "company_id",
        period_end,
        "shares_outstanding",
        "ttm_eps",
        last_day.alias("last_day"),
    )
    joined = join_date_ranges(
        deduplicate_prices(prices),
        quarters,
        ["company_id"],
        day=F.col("date"),
        first_day=F.date_add(period_end, PUBLIC_AFTER_DAYS),
        last_day=F.col("last_day"),
        how="left",
    )
    price = positive(F.col("close"))
    return joined.select(
        "company_id",
        "date",
        "close",
        period_end,
        (price * positive(F.col("shares_outstanding"))).alias("market_value"),
        (price / positive(F.col("ttm_eps"))).alias("price_earnings"),
    )


def quarter_price_summary(core: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize EPS, mean close, price return and volume per company and fiscal quarter."""
    key_cols = ["company_id", "period_ending"]
    quarters = deduplicate_periods(core, QUARTERLY).select(*key_cols, "eps")
    quarter_prices = join_date_ranges(
        valid_closes(prices),
        quarters.select(*key_cols),
        ["company_id"],
        day=F.col("date"),
        first_day=F.date_sub("period_ending", QUARTER_LOOKBACK_DAYS),
        last_day=F.col("period_ending"),
    )
    trading_stats = quarter_prices.groupBy(*key_cols).agg(
        F.count("*").alias("n_days"),
        F.avg("close").alias("mean_close"),
        relative_change(F.max_by("close", "date"), F.min_by("close", "date")).alias(
            "price_return"
        ),
        F.sum("volume").alias("total_volume"),
    )
    return quarters.join(trading_stats, key_cols, "left").fillna({"n_days": 0})
