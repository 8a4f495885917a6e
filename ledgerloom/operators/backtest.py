"""Backtest the ranker statistics on point-in-time data to avoid look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.ratios import RANKER_STATS
from ledgerloom.operators.fundamentals import (
    add_ranker_stats,
    deduplicate_periods,
    rank_stats,
)
from ledgerloom.operators.joins import join_date_ranges, lookup
from ledgerloom.operators.market import valid_closes
from ledgerloom.operators.projection import melt
from ledgerloom.schemas import ANNUAL
from ledgerloom.scratch import checkpoint

# Days after the period end at which annual figures are considered public, and then stale.
PUBLIC_AFTER_DAYS, STALE_AFTER_DAYS = 90, 500
N_PORTFOLIOS = 5


def monthly_return_factors(prices: DataFrame) -> DataFrame:
    """Return each company's last close of a month divided by that of the previous month."""
    month_window = Window.partitionBy("company_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    factor = F.when(is_consecutive, F.col("close") / F.lag("close").over(month_window))
    return (
        valid_closes(prices)
        .groupBy("company_id", F.trunc("date", "month").alias("month_start"))
        .agg(F.max_by("close", "date").alias("close"))
        .select("company_id", "month_start", factor.alias("factor"))
        .dropna(subset="factor")
    )


def backtest_ranker_stats(core: DataFrame, prices: DataFrame) -> DataFrame:
    """Return mean growth and a base-100 index per statistic, month and quintile (1 is best)."""
    date_window = Window.partitionBy("company_id").orderBy("period_ending")
    superseded_after = F.date_add(
        F.lead("period_ending").over(date_window), PUBLIC_AFTER_DAYS - 1
    )
    annual_stats = add_ranker_stats(deduplicate_periods(core, ANNUAL)).select(
        "company_id",
        *RANKER_STATS,
        F.date_add("period_ending", PUBLIC_AFTER_DAYS).alias("since"),
        F.least(F.date_add("period_ending", STALE_AFTER_DAYS), superseded_after).alias(
            "until"
        ),
    )
    date_columns = [F.col(name) for name in ("month_start", "since", "until")]
    point_in_time = join_date_ranges(
        monthly_return_factors(prices), annual_stats, ["company_id"], *date_columns
    )
    holdings = checkpoint(point_in_time.select("month_start", "factor", *RANKER_STATS))

    ranking_key = ["stat", "month_start"]
    counts = holdings.groupBy("month_start").agg(
        *(F.count(s).alias(s) for s in RANKER_STATS)
    )
    ranked = lookup(
        rank_stats(holdings, ["month_start"]),
        melt(counts, RANKER_STATS, "stat", "n"),
        ranking_key,
    )
    quintile = F.expr(f"int(1 + {N_PORTFOLIOS} * (rank - 1) div n)").alias("quintile")
    cumulative_window = Window.partitionBy("stat", "quintile").orderBy("month_start")
    return (
        ranked.groupBy(*ranking_key, quintile)
        .agg(F.count("*").alias("n_companies"), F.avg("factor").alias("growth_factor"))
        .withColumn(
            "index_level", 100 * F.product("growth_factor").over(cumulative_window)
        )
    )
