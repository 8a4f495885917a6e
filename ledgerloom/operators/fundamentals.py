"""Rankings, screens, benchmarks and trends over core statements.

Per-company windows run only after ``deduplicate_periods`` has left one row per date. Partition size
is then bounded by the date range, regardless of how many restatements are stored.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import relative_change
from ledgerloom.functions.ratios import (
    LOWER_IS_BETTER,
    MARGINS,
    RANKER_STATS,
    compute_ranker_stats,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import latest
from ledgerloom.operators.ordering import exact_medians, value_rank_ranges
from ledgerloom.operators.projection import melt
from ledgerloom.schemas import ANNUAL, CORE_VALUES, DURATIONS, QUARTERLY
from ledgerloom.scratch import checkpoint

PERIOD_KEY = ["company_id", "period_ending", "duration"]
DEFAULT_SCREEN = {"gross_margin": 0.5, "net_margin": 0.1, "cash_king_margin": 0.1}
TRAILING_MEASURES = ("sales", "net_income", "operating_cash_flow", "eps")
GROWTH_MEASURES = ("sales", "net_income", "eps")

# Fiscal periods may end on the last Saturday of a month, so their lengths vary by several days.
QUARTER_DAYS = (80, 100)
YEAR_DAYS = (350, 380)


def deduplicate_periods(core: DataFrame, *durations: int) -> DataFrame:
    """Return the latest row per company and dated period for the given durations."""
    return latest(_filter_dated_periods(core, *durations), PERIOD_KEY, ["row_id"])


def latest_annual_statements(core: DataFrame) -> DataFrame:
    """Return each company's most recent annual statement."""
    return latest(
        _filter_dated_periods(core, ANNUAL), ["company_id"], ["period_ending", "row_id"]
    )


def add_ranker_stats(
    statements: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the share count and ranker statistics. Pass ``column_mapping`` for wide statements."""
    return statements.withColumns(compute_ranker_stats(column_mapping))


def fill_gaps(core: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill missing values and periods in core statements from ``fallback``.

    Non-null values in ``core`` are never overwritten. ``n_filled`` counts the filled values.
    """
    fallback_values = deduplicate_periods(fallback, *DURATIONS).select(
        *PERIOD_KEY, F.struct(*CORE_VALUES).alias("spare")
    )
    n_filled_sql = " + ".join(
        f"int({name} IS NULL AND spare.{name} IS NOT NULL)" for name in CORE_VALUES
    )
    coalesce_exprs = [
        f"coalesce({name}, spare.{name}) AS {name}" for name in CORE_VALUES
    ]
    joined = deduplicate_periods(core, *DURATIONS).join(
        fallback_values, PERIOD_KEY, "full"
    )
    return joined.selectExpr(
        *PERIOD_KEY, f"{n_filled_sql} AS n_filled", *coalesce_exprs
    )


def margin_profiles(core: DataFrame) -> DataFrame:
    """Return the latest annual margins, clipped to [-1, 1], for companies that have all three."""
    complete_rows = add_ranker_stats(latest_annual_statements(core)).dropna(
        subset=MARGINS
    )
    clipped_margins = (
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), name)).alias(name)
        for name in MARGINS
    )
    return complete_rows.select("company_id", *clipped_margins)


def rank_companies(core: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank each company on every statistic of its latest year, overall and within its sector."""
    annual_stats = _with_sector(
        add_ranker_stats(latest_annual_statements(core)), companies
    )
    scores = _unpivot_scores(
        checkpoint(annual_stats.select("company_id", "sector_id", *RANKER_STATS))
    )

    ranks = value_rank_ranges(_expand_scopes(scores), ["stat", "sector_id"], "score")
    overall_ranks = ranks.filter(F.col("sector_id").isNull()).select(
        "stat", "score", F.col("first").alias("overall_rank")
    )
    sector_ranks = ranks.filter(F.col("sector_id").isNotNull()).select(
        "stat", "sector_id", "score", F.col("first").alias("sector_rank")
    )
    ranked = lookup(scores, overall_ranks, ["stat", "score"])
    return lookup(ranked, sector_ranks, ["stat", "sector_id", "score"]).select(
        "company_id", "stat", "stat_value", "sector_id", "overall_rank", "sector_rank"
    )


def rank_stats(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-null ranker statistics and rank them within ``group_cols``. Ties share a rank."""
    scores = _unpivot_scores(df)
    partition_cols = ["stat", *group_cols]
    ranks = value_rank_ranges(scores, partition_cols, "score").withColumnRenamed(
        "first", "rank"
    )
    return lookup(scores, ranks.drop("last"), [*partition_cols, "score"]).drop("score")


def screen_companies(
    core: DataFrame, minimums: Mapping[str, float] = DEFAULT_SCREEN
) -> DataFrame:
    """Return companies whose latest year meets all ``minimums``, with their streak in years."""
    meets_minimums = reduce(
        and_, (F.col(stat) >= minimum for stat, minimum in minimums.items())
    )
    annual_stats = add_ranker_stats(deduplicate_periods(core, ANNUAL)).withColumn(
        "passes", meets_minimums.eqNullSafe(True)
    )
    latest_first_window = Window.partitionBy("company_id").orderBy(
        F.desc("period_ending")
    )
    return (
        annual_stats.withColumn(
            "unbroken", F.bool_and("passes").over(latest_first_window)
        )
        .groupBy("company_id")
        .agg(
            F.max("period_ending").alias("last_period"),
            F.count("*").alias("n_years"),
            F.count_if("passes").alias("n_passing"),
            F.count_if("unbroken").alias("streak"),
        )
        .filter(F.col("streak") > 0)
    )


def sector_benchmarks(core: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute yearly sales, pooled net margin and exact median gross margin by sector and overall."""
    annual = _filter_dated_periods(core, ANNUAL).withColumn(
        "fiscal_year", F.year("period_ending")
    )
    latest_per_year = latest(
        annual, ["company_id", "fiscal_year"], ["period_ending", "row_id"]
    )
    group_cols = ["sector_id", "fiscal_year"]
    annual_stats = _with_sector(add_ranker_stats(latest_per_year), companies)
    scoped_stats = _expand_scopes(
        checkpoint(
            annual_stats.select(*group_cols, "sales", "net_income", "gross_margin")
        )
    )

    sales = F.col("sales")
    income = F.col("net_income")
    pooled_margin = F.try_divide(
        F.sum(F.when(sales.isNotNull(), income)),
        F.sum(F.when(income.isNotNull(), sales)),
    )
    totals = scoped_stats.groupBy(*group_cols).agg(
        F.count("*").alias("n_companies"),
        F.sum(sales).alias("total_sales"),
        pooled_margin.alias("pooled_net_margin"),
    )
    scope = F.when(F.col("sector_id").isNull(), "market").otherwise("sector")
    medians = exact_medians(
        scoped_stats, group_cols, "gross_margin", "median_gross_margin"
    )
    return lookup(totals, medians, group_cols).select(scope.alias("scope"), "*")


def ratio_quantiles(
    core: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate market-wide quantiles of each statistic, with rank error at most ``1 / accuracy``."""
    stats = add_ranker_stats(deduplicate_periods(core, *DURATIONS)).select(
        "duration", *RANKER_STATS
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    summaries = (
        melt(stats, RANKER_STATS, "stat", "value")
        .groupBy("duration", "stat")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return summaries.select(
        "*", F.explode(estimates_by_percentile).alias("percent", "estimate")
    ).select("duration", "stat", "percent", "n_values", "estimate")


def with_trailing_sums(quarters: DataFrame) -> DataFrame:
    """Add ``has_full_year`` and, where it is true, the ``ttm_*`` sums of the last four quarters."""
    date_window = Window.partitionBy("company_id").orderBy("period_ending")

    def last_four_quarters(name: str) -> list:
        return [F.lag(name, offset).over(date_window) for offset in range(4)]

    period_ends = last_four_quarters("period_ending")
    interval_days = [
        F.datediff(later, earlier)
        for later, earlier in zip(period_ends, period_ends[1:])
    ]
    has_full_year = reduce(
        and_, (days.between(*QUARTER_DAYS) for days in interval_days)
    )
    sums = {
        f"ttm_{name}": reduce(add, last_four_quarters(name))
        for name in TRAILING_MEASURES
    }
    sums["ttm_eps"] = F.round(sums["ttm_eps"], 4)
    full_year_sums = {
        name: F.when(has_full_year, total) for name, total in sums.items()
    }
    return quarters.withColumns({"has_full_year": has_full_year, **full_year_sums})


def trailing_twelve_months(core: DataFrame) -> DataFrame:
    """Return trailing sums over four consecutive quarters, excluding windows that span a gap."""
    return (
        with_trailing_sums(deduplicate_periods(core, QUARTERLY))
        .filter("has_full_year")
        .select(
            "company_id",
            "period_ending",
            *(f"ttm_{name}" for name in TRAILING_MEASURES),
        )
    )


def yearly_growth(core: DataFrame) -> DataFrame:
    """Compute year-over-year growth of sales, net income and EPS."""
    min_days, max_days = YEAR_DAYS
    prior_year_window = (
        Window.partitionBy("company_id", "duration")
        .orderBy(F.unix_date("period_ending"))
        .rangeBetween(-max_days, -min_days)
    )
    prior = {
        name: F.last(name).over(prior_year_window)
        for name in ("period_ending", *GROWTH_MEASURES)
    }
    return deduplicate_periods(core, *DURATIONS).select(
        "company_id",
        "duration",
        "period_ending",
        prior["period_ending"].alias("prior_period"),
        *(
            relative_change(F.col(name), prior[name]).alias(f"{name}_growth")
            for name in GROWTH_MEASURES
        ),
    )


def _filter_dated_periods(core: DataFrame, *durations: int) -> DataFrame:
    return core.filter(
        F.col("period_ending").isNotNull() & F.col("duration").isin(*durations)
    )


def _unpivot_scores(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null statistic, with a ``score`` where lower is better."""
    value = F.col("stat_value")
    score = F.when(F.col("stat").isin(*LOWER_IS_BETTER), value).otherwise(-value)
    return melt(df, RANKER_STATS, "stat", "stat_value").withColumn("score", score)


def _with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    return df.join(companies.select("company_id", "sector_id"), "company_id", "left")


def _expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row for the whole market (null ``sector_id``) and for its own sector, if any."""
    scopes = F.array_distinct(F.array(F.lit(None), "sector_id"))
    return df.withColumn("sector_id", F.explode(scopes))
