"""Approximate counts over the largest tables, shuffling mergeable sketches instead of raw keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a relative standard error of about 0.8 percent.
_HLL_PRECISION = 14

# Per-partition sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def approx_traded_company_counts(prices: DataFrame) -> DataFrame:
    """Estimate the number of distinct companies that traded per month, per year and overall."""
    monthly_sketches = (
        prices.filter(F.col("volume") > 0)
        .groupBy(F.trunc("date", "month").alias("month"), _merge_group())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("company_id", _HLL_PRECISION).alias("companies"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("est_companies"),
        )
    )


def find_frequent_symbols(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every symbol with at least ``min_share`` of the lines, and none with under half that.

    Frequent-items sketches that track ``40 / min_share`` symbols have a combined error below a
    quarter of ``min_share``, so a threshold of ``0.75 * min_share`` separates the two cases.
    """
    max_items_tracked = math.ceil(40 / min_share)
    lines_with_symbol = lines.filter(F.col("stock_symbol").isNotNull())
    estimates = (
        lines_with_symbol.groupBy(_merge_group())
        .agg(
            F.expr(
                f"approx_top_k(stock_symbol, {max_items_tracked}, {max_items_tracked})"
            ).alias("frequent")
        )
        .select(F.inline("frequent").alias("stock_symbol", "n_lines"))
        .groupBy("stock_symbol")
        .agg(F.sum("n_lines").alias("est_lines"))
        .withColumn("total_lines", lines_with_symbol.agg(F.count("*")).scalar())
    )
    return estimates.filter(
        F.col("est_lines") >= 0.75 * min_share * F.col("total_lines")
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
