"""Coverage reports: stored data per company, gaps in history, and changes between fetches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_lag
from ledgerloom.schemas import ANNUAL, QUARTERLY

# Maximum number of days allowed between consecutive dates in each series.
EXPECTED_INTERVAL_DAYS = {"quarterly": 100, "annual": 380, "prices": 5}


def history_gaps(core: DataFrame, prices: DataFrame) -> DataFrame:
    """Find gaps in each company's quarterly, annual and price history.

    The window runs over distinct dates, so partition size is bounded by the date range.
    """
    duration = F.col("duration")
    series = F.when(duration == QUARTERLY, "quarterly").when(
        duration == ANNUAL, "annual"
    )
    dates = (
        core.select("company_id", series, "period_ending")
        .union(prices.select("company_id", F.lit("prices"), "date"))
        .toDF("company_id", "series", "gap_before")
        .dropna()
        .distinct()
    )
    date_window = Window.partitionBy("company_id", "series").orderBy("gap_before")
    intervals = dates.select(
        "company_id",
        "series",
        F.lag("gap_before").over(date_window).alias("gap_after"),
        "gap_before",
    )
    max_gap_days = F.map_from_arrays(
        F.lit(list(EXPECTED_INTERVAL_DAYS)),
        F.lit(list(EXPECTED_INTERVAL_DAYS.values())),
    )
    return intervals.withColumn(
        "gap_days", F.datediff("gap_before", "gap_after")
    ).filter(F.col("gap_days") > max_gap_days[F.col("series")])


def company_coverage(
    companies: DataFrame,
    pages: DataFrame,
    raw: DataFrame,
    core: DataFrame,
    wide: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Report record counts and freshness per company. Tables are aggregated before joining."""

    def count_periods(duration: int) -> Column:
        return F.count(F.when(F.col("duration") == duration, F.col("period_ending")))

    counts_by_symbol = [
        pages.groupBy("stock_symbol").agg(
            F.count("*").alias("n_pages"), F.max("fetched_at").alias("last_fetched")
        ),
        raw.groupBy("stock_symbol").agg(F.count("*").alias("n_documents")),
    ]
    counts_by_id = [
        core.select("company_id", "duration", "period_ending")
        .distinct()
        .groupBy("company_id")
        .agg(
            count_periods(QUARTERLY).alias("n_quarters"),
            count_periods(ANNUAL).alias("n_years"),
        ),
        wide.groupBy("company_id").agg(F.count("*").alias("n_wide_rows")),
        prices.groupBy("company_id").agg(
            F.count_distinct("date").alias("n_price_days"),
            F.max("date").alias("last_price_date"),
        ),
    ]
    report = companies.select("company_id", "stock_symbol")
    for counts in counts_by_symbol:
        report = lookup(report, counts.dropna(subset="stock_symbol"), ["stock_symbol"])
    for counts in counts_by_id:
        report = report.join(counts, "company_id", "left")
    return report.fillna(0, [name for name in report.columns if name.startswith("n_")])


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """Return fetch, version and change counts per URL, with its latest non-empty fetch.

    Pages are compared by SHA-256 digest to avoid shuffling HTML.
    """
    digests = _non_empty_pages(pages).select(
        "url", "seq", F.unhex(F.sha2("html", 256)).alias("digest")
    )
    version_stats = (
        with_lag(digests, ["url"], ["seq"], F.col("digest"), "previous")
        .groupBy("url")
        .agg(
            F.count_distinct("digest").alias("n_versions"),
            F.count_if(F.col("digest") != F.col("previous")).alias("n_changes"),
            F.max("seq").alias("latest_seq"),
        )
    )
    fetch_counts = pages.groupBy("url").agg(F.count("*").alias("n_fetches"))
    return fetch_counts.join(version_stats, "url", "left").fillna(
        {"n_versions": 0, "n_changes": 0}
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest non-empty fetch of each URL."""
    latest_seqs = _non_empty_pages(pages).groupBy("url").agg(F.max("seq").alias("seq"))
    return pages.join(latest_seqs.select("seq"), "seq", "left_semi")


def _non_empty_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("html") != "")
