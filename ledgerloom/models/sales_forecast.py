"""Forecast next quarter's sales with a single regression fitted across all companies.

The model predicts the log change since a company's last quarter. Its baseline is the same change in
earlier years (seasonality), and it learns a correction from that seasonality, the long-run trend,
and the last quarter's deviation from the trend. The fit is a ridge regression with a Huber loss, so
every training row contributes, no outlier can dominate, and sparse data gives a small correction.
"""

import math
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.fundamentals import deduplicate_periods
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.schemas import QUARTERLY
from ledgerloom.scratch import checkpoint

MIN_HISTORY = 5

_DAYS_PER_QUARTER = 365.25 / 4
_LOG_UNIT_STEP = math.log(1000)
_FEATURES = ("1", "season", "trend", "stray")
_FIT_ITERATIONS = 6
_MAX_LOG = 700.0  # keeps exp() from overflowing a double


def forecast_quarterly_sales(
    core: DataFrame,
    test_from: date = date(2013, 1, 1),
    huber_delta: float = 0.05,
    l2_penalty: float = 0.1,
) -> DataFrame:
    """Fit on quarters ending before ``test_from`` and forecast each later one from its history.

    The loss is linear for log errors above ``huber_delta``, and ``l2_penalty`` shrinks the
    correction towards zero.
    """
    examples = checkpoint(_build_examples(core))
    is_test = F.col("period_ending") >= test_from
    log_forecast = F.col("last_level") + _change(
        _fit(examples.filter(~is_test), huber_delta, l2_penalty)
    )
    return examples.filter(is_test).select(
        "company_id",
        "period_ending",
        F.col("sales").alias("actual_sales"),
        "naive_sales",
        F.exp(
            F.greatest(F.lit(-_MAX_LOG), F.least(F.lit(_MAX_LOG), log_forecast))
        ).alias("forecast_sales"),
    )


def _fit(training: DataFrame, huber_delta: float, l2_penalty: float) -> np.ndarray:
    """Fit by iteratively reweighted least squares, aggregating to one row of 20 sums per iteration.

    Rows with extreme features have high leverage even if their error is small, so they are also
    downweighted.
    """
    n_features = len(_FEATURES)
    pairs = product(_FEATURES, (*_FEATURES, "(label - season)"))
    sum_exprs = [
        f"coalesce(sum(weight * {left} * {right}), 0)" for left, right in pairs
    ]
    leverage = F.expr(" + ".join(f"{name} * {name}" for name in _FEATURES))
    weights = np.zeros(n_features)
    for _ in range(_FIT_ITERATIONS):
        error = F.greatest(F.abs(F.col("label") - _change(weights)), F.lit(huber_delta))
        totals = (
            training.withColumn("weight", huber_delta / error / leverage)
            .selectExpr(*sum_exprs)
            .first()
        )
        system = np.reshape(totals, (n_features, n_features + 1))
        weights = np.linalg.solve(
            system[:, :-1] + l2_penalty * np.eye(n_features), system[:, -1]
        )
    return weights


def _change(weights: np.ndarray) -> Column:
    terms = (weight * F.expr(name) for weight, name in zip(weights.tolist(), _FEATURES))
    return sum(terms, F.col("season"))


def _build_examples(core: DataFrame) -> DataFrame:
    """Build features from all prior quarters and a log-change label, given enough history."""
    date_window = Window.partitionBy("company_id").orderBy("period_ending")
    history_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    quarters = (
        deduplicate_periods(core, QUARTERLY)
        .filter(F.col("sales") > 0)
        .select(
            "company_id",
            "period_ending",
            "sales",
            F.lag("sales").over(date_window).alias("naive_sales"),
            F.collect_list("period_ending").over(history_window).alias("ends"),
            F.collect_list(F.log("sales")).over(history_window).alias("logs"),
        )
        .filter(F.size("logs") >= MIN_HISTORY)
    )

    def normalize_unit(level: Column) -> Column:
        """Correct a log value parsed with the wrong unit multiplier (off by a power of 1000)."""
        return level - _LOG_UNIT_STEP * F.rint(
            (level - F.col("median")) / _LOG_UNIT_STEP
        )

    def quarters_ago(period_end: Column) -> Column:
        return F.rint(F.datediff("period_ending", period_end) / _DAYS_PER_QUARTER).cast(
            "int"
        )

    def level_at(lag: Column) -> Column:
        return F.get("levels", F.array_position("ages", lag).cast("int") - 1)

    history = with_columns_evaluated_once(
        with_columns_evaluated_once(
            quarters, median=F.sort_array("logs")[(F.size("logs") / 2).cast("int")]
        ),
        levels=F.reverse(F.transform("logs", normalize_unit)),
        ages=F.reverse(F.transform("ends", quarters_ago)),
    )
    last_level = F.col("levels")[0]
    gap = F.col("ages")[0]
    slope = F.try_divide(
        last_level - F.element_at("levels", -1), F.element_at("ages", -1) - gap
    )
    seasonal_lags = F.sequence(
        F.lit(4), F.greatest(F.lit(4), F.element_at("ages", -1)), F.lit(4)
    )
    seasonal_changes = F.transform(
        seasonal_lags, lambda lag: level_at(lag) - level_at(lag + gap)
    )
    history = with_columns_evaluated_once(
        history, slope=slope, seasons=F.array_compact(seasonal_changes)
    )

    seasonality = F.try_divide(
        F.aggregate("seasons", F.lit(0.0), lambda acc, x: acc + x), F.size("seasons")
    )
    trend = F.col("slope") * gap
    trend_deviation = last_level - level_at(gap + 4) - 4 * F.col("slope")
    return history.select(
        "company_id",
        "period_ending",
        "sales",
        "naive_sales",
        last_level.alias("last_level"),
        F.coalesce(seasonality, trend, F.lit(0.0)).alias("season"),
        F.coalesce(trend, F.lit(0.0)).alias("trend"),
        F.coalesce(trend_deviation, F.lit(0.0)).alias("stray"),
        (normalize_unit(F.log("sales")) - last_level).alias("label"),
    )
