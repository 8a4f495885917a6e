"""Schedule refetches of stored pages and price histories based on how often each has changed.

A URL that changed n times during its observation period has an estimated change rate of
(n + 1) / (period + one week), so a URL fetched only once starts at one change per week. The
``gain`` of a fetch is that rate times the age of the latest copy: the expected number of changes
since it was fetched.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.literals import string_map_literal
from ledgerloom.functions.urls import fill_template
from ledgerloom.operators.fetch_lists import DEFAULT_SITE, PRICE_KIND, SiteUrls
from ledgerloom.operators.merge import AggregateByKey
from ledgerloom.operators.ordering import with_lag, with_row_number
from ledgerloom.operators.prices import clean_prices
from ledgerloom.scratch import checkpoint

PRIOR_SECONDS = 7 * 24 * 60 * 60

URL_KEY = ("url", "source")
_REQUEST_COLUMNS = ("kind", "stock_symbol", "duration", "doc_type", "page")

# Merge the parts of a download by keeping the latest fetch time and the latest trading day.
MERGE_FETCHES = AggregateByKey(
    (*URL_KEY, "seq", *_REQUEST_COLUMNS), {"fetched_at": "max", "version": "max"}
)

# Fetch time budget in seconds: one limit for every host, or a mapping of host to limit.
Budget = int | Mapping[str, int] | None


def build_fetch_history(
    pages: DataFrame, price_lines: DataFrame, site: SiteUrls = DEFAULT_SITE
) -> DataFrame:
    """Return one row per fetch, with its request and content ``version`` (null if it failed).

    A page's version is a digest of its HTML, which avoids shuffling page bodies. A price download's
    version is its latest valid trading day, and its fetch time is that of its last line. Downloads
    without a symbol have a null ``url``.
    """
    digest = F.when(F.col("html") != "", F.unhex(F.sha2("html", 256))).alias("version")
    source = F.lit("page").alias("source")
    page_fetches = pages.select(
        "url", source, "seq", "fetched_at", digest, *_REQUEST_COLUMNS
    )
    price_fetches = (
        clean_prices(price_lines)
        .groupBy("stock_symbol", "seq")
        .agg(F.max("fetched_at").alias("fetched_at"), F.max("date").alias("version"))
    )
    price_fetch_cols = {
        "url": fill_template(site.prices, symbol=F.col("stock_symbol")),
        "source": F.lit("price"),
        "kind": F.lit(PRICE_KIND),
        "version": F.col("version").cast("string").cast("binary"),
    }
    return page_fetches.unionByName(
        price_fetches.withColumns(price_fetch_cols), allowMissingColumns=True
    )


def latest_requests(fetches: DataFrame) -> DataFrame:
    """Return the request metadata of the latest fetch for each URL."""
    request = F.max_by(F.struct(*_REQUEST_COLUMNS), "seq").alias("request")
    latest_df = fetches.dropna(subset="url").groupBy(*URL_KEY).agg(request)
    return latest_df.select(*URL_KEY, "request.*")


def expected_gains(fetches: DataFrame, prior_seconds: int = PRIOR_SECONDS) -> DataFrame:
    """Return each URL's latest request, ``n_changes``, ``last_fetched`` and expected ``gain``.

    Failed fetches are ignored; a URL with no successful fetch has a null ``last_fetched`` and
    ``gain``. Age is measured up to the latest fetch of any URL, so the result does not depend on
    the current time. ``fetches`` is scanned several times and should be materialized.
    """
    successful_fetches = fetches.dropna(subset="version").drop(*_REQUEST_COLUMNS)
    change_stats = (
        with_lag(successful_fetches, URL_KEY, ["seq"], F.col("version"), "previous")
        .groupBy(*URL_KEY)
        .agg(
            F.count_if(F.col("version") != F.col("previous")).alias("n_changes"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    age_seconds = seconds_between(
        F.col("last_fetched"), fetches.agg(F.max("fetched_at")).scalar()
    )
    observed_seconds = seconds_between(F.col("first_fetched"), F.col("last_fetched"))
    return (
        latest_requests(fetches)
        .join(change_stats, list(URL_KEY), "left")
        .select(
            *URL_KEY,
            *_REQUEST_COLUMNS,
            F.zeroifnull("n_changes").alias("n_changes"),
            "last_fetched",
            (
                (F.col("n_changes") + 1)
                * age_seconds
                / (observed_seconds + prior_seconds)
            ).alias("gain"),
        )
    )


def schedule_refetches(gains: DataFrame, budget_seconds: Budget = None) -> DataFrame:
    """Add each URL's ``host`` and ``start_second``, limited to one request per second per host.

    URLs with no successful fetch come first, then the rest by descending gain. ``budget_seconds``
    caps the schedule length for every host or, if it is a mapping, for the listed hosts.
    """
    queue_df = checkpoint(with_host(gains).withColumn("loss", -F.col("gain")))
    ranked_df = with_row_number(queue_df, ["host"], ["loss", *URL_KEY], "place")
    schedule = ranked_df.select(
        *gains.columns, "host", (F.col("place") - 1).alias("start_second")
    )
    limit = host_budget(budget_seconds)
    return schedule.filter(limit.isNull() | (F.col("start_second") < limit))


def with_host(df: DataFrame) -> DataFrame:
    """Add the ``host`` of each ``url``, or an empty string if it has none."""
    return df.withColumn("host", F.coalesce(F.get(F.split("url", "/"), 2), F.lit("")))


def host_budget(budget_seconds: Budget) -> Column:
    """Return the budget in seconds for each row's ``host``, or null if it is unlimited."""
    if isinstance(budget_seconds, Mapping):
        limits = string_map_literal(
            {host: str(seconds) for host, seconds in budget_seconds.items()}
        )
        return limits[F.col("host")].cast("long")
    return F.lit(budget_seconds).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` columns.

    Avoids ``timestamp_diff``, which would apply a time zone.
    """
    return (end - start).cast("long")
