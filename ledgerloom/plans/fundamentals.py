"""Plans that rank, screen and compare companies on their core financials."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.relational import get_current_inputs
from ledgerloom.operators import fundamentals
from ledgerloom.schemas import CORE_VALUES


def add_ranker_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the share count and the six ranker statistics for each core statement."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    core_financials = inputs["core_financials"]
    return fundamentals.add_ranker_stats(core_financials).drop(*CORE_VALUES)


def rank_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank companies on each statistic for their latest fiscal year, overall and by sector."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.rank_companies(inputs["core_financials"], inputs["companies"])


def screen_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return companies with high gross, net and cash margins, with their streak in years."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.screen_companies(inputs["core_financials"])


def sector_benchmarks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales and margin benchmarks by sector and year, with market-wide rollup rows."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.sector_benchmarks(
        inputs["core_financials"], inputs["companies"]
    )


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate market-wide quantiles of each ranker statistic."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.ratio_quantiles(inputs["core_financials"])


def trailing_twelve_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute trailing twelve-month (TTM) sales, net income, operating cash flow and EPS."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.trailing_twelve_months(inputs["core_financials"])


def yearly_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year growth in sales, net income and EPS."""
    inputs = get_current_inputs(spark, data_dir, warehouse_dir)
    return fundamentals.yearly_growth(inputs["core_financials"])
