"""Estimate each URL's change rate and allocate the fetch budget to maximise freshness.

Changes are modelled as a Poisson process with a constant rate per URL. A fetch only shows whether
the page changed since the previous fetch, so counting changes would underestimate the rate of URLs
that change faster than they are fetched. Instead, each candidate rate is weighted by its likelihood
given the URL's fetch history and by its prior probability among URLs of the same kind.

A page that changes at rate r and is fetched at random at rate f is fresh for a fraction
f / (f + r) of the time; evenly spaced fetches do slightly better. For a fixed fetch budget, total
freshness is maximised at f = level * sqrt(r) - r (Azar et al., 2018).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import refetch
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_lag, with_running_total
from ledgerloom.scratch import checkpoint, loop_steps

DAY_SECONDS = 24 * 60 * 60
# In changes per day, from once every 512 days to once every 45 minutes.
CANDIDATE_RATES = tuple(2.0**power for power in range(-9, 6))
N_ITERATIONS = 6
UNIFORM_SHARE = 0.2

_RATE_INDICES = range(len(CANDIDATE_RATES))


def estimate_change_rates(
    fetches: DataFrame, n_iterations: int = N_ITERATIONS
) -> DataFrame:
    """Return each URL's latest request and posterior mean ``changes_per_day``.

    ``fetches`` is the output of ``build_fetch_history``. Valid fetches are compared in time order:
    ``n_refetches`` counts those with a previous fetch, and ``n_changes`` those that differ from it.
    A URL with no refetches gets the mean rate of its kind. Each kind's prior is fitted with
    ``n_iterations`` of expectation-maximisation, each a single scan that shuffles only per-kind
    sums. A low iteration count avoids overfitting kinds with few URLs.
    """
    with loop_steps(fetches.sparkSession) as checkpoint_step:
        requests = refetch.latest_requests(fetches)
        urls = checkpoint_step(
            requests.join(_rate_likelihoods(fetches), list(refetch.URL_KEY), "left")
        )
        likelihoods = urls.select("kind", "fits").dropna(subset="fits")
        priors = likelihoods.withColumnRenamed("fits", "prior").limit(0)
        # Additive smoothing: spread one pseudo-observation over all rates so no prior is zero.
        smoothed_counts = F.array(
            *(
                F.expr(f"sum(weights[{i}] / total)") + 1 / len(CANDIDATE_RATES)
                for i in _RATE_INDICES
            )
        )
        for _ in range(n_iterations):
            priors = checkpoint_step(
                _with_posterior_weights(likelihoods, priors)
                .groupBy("kind")
                .agg(smoothed_counts.alias("prior"))
            )

        weighted_sum_sql = " + ".join(
            f"weights[{i}] * {rate}D" for i, rate in enumerate(CANDIDATE_RATES)
        )
        return checkpoint(
            _with_posterior_weights(urls, priors).select(
                *requests.columns,
                *(
                    F.zeroifnull(name).alias(name)
                    for name in ("n_refetches", "n_changes")
                ),
                F.expr(f"({weighted_sum_sql}) / total").alias("changes_per_day"),
            )
        )


def allocate_fetch_budget(
    rates: DataFrame,
    budget_seconds: refetch.Budget = None,
    uniform_share: float = UNIFORM_SHARE,
) -> DataFrame:
    """Add each URL's ``host``, its allocated ``fetches_per_day`` and the resulting ``freshness``.

    Each host allows one request per second for ``budget_seconds`` per day, or all day by default.
    A ``uniform_share`` of that budget is split evenly across its URLs, because the optimal
    allocation alone would starve the fastest-changing ones. The remainder is allocated exactly,
    regardless of how many URLs the host has.
    """
    limits = (
        budget_seconds.values()
        if isinstance(budget_seconds, Mapping)
        else [budget_seconds]
    )
    if not 0 <= uniform_share <= 1 or any((limit or 0) < 0 for limit in limits):
        raise ValueError(
            "The even share must lie within 0 to 1, and no budget may be negative."
        )
    budget = F.coalesce(refetch.host_budget(budget_seconds), F.lit(DAY_SECONDS))
    rate = F.col("changes_per_day")
    min_frequency = F.col("least")
    n_urls = F.col("count")
    rates_with_host = refetch.with_host(rates)
    host_minimums = rates_with_host.groupBy("host").agg(
        (uniform_share * budget / F.count("*")).alias("least")
    )
    rate_groups = lookup(
        rates_with_host.groupBy("host", "changes_per_day").count(),
        host_minimums,
        ["host"],
    )

    # Water-filling: as the level rises, URLs exceed their minimum frequency in ``rises_at`` order.
    # Each prefix of that order exhausts the budget at some level; the lowest one is the solution.
    running_totals = rate_groups.withColumn(
        "rises_at", (min_frequency + rate) / F.sqrt(rate)
    )
    for name, weight in {"offset": min_frequency + rate, "slope": F.sqrt(rate)}.items():
        order_cols = ["rises_at", "changes_per_day"]
        running_totals = with_running_total(
            running_totals, ["host"], order_cols, n_urls * weight, name
        )
    level = ((1 - uniform_share) * budget + F.col("offset")) / F.col("slope")
    host_levels = running_totals.groupBy("host", "least").agg(
        F.min(level).alias("level")
    )

    frequency = F.greatest(min_frequency, F.col("level") * F.sqrt(rate) - rate)
    return lookup(rates_with_host, host_levels, ["host"]).select(
        *rates_with_host.columns,
        frequency.alias("fetches_per_day"),
        (frequency / (frequency + rate)).alias("freshness"),
    )


def _rate_likelihoods(fetches: DataFrame) -> DataFrame:
    """Return counts and ``fits``, the relative likelihood of each rate, per refetched URL."""
    valid_fetches = fetches.select(
        *refetch.URL_KEY, "fetched_at", "seq", "version"
    ).dropna()
    observation = F.struct("fetched_at", "version")
    fetch_pairs = with_lag(
        valid_fetches, refetch.URL_KEY, ["fetched_at", "seq"], observation, "previous"
    )
    # Clamp gaps to at least one second: a change in zero time has zero likelihood at every rate.
    gap_seconds = refetch.seconds_between(
        F.col("previous.fetched_at"), F.col("fetched_at")
    )
    refetches = fetch_pairs.dropna(subset="previous").select(
        *refetch.URL_KEY,
        (F.greatest(gap_seconds, F.lit(1)) / DAY_SECONDS).alias("days"),
        (F.col("version") != F.col("previous.version")).alias("changed"),
    )
    log_likelihoods = (
        F.expr(f"sum(IF(changed, ln(-expm1(-{r}D * days)), -{r}D * days))")
        for r in CANDIDATE_RATES
    )
    url_stats = refetches.groupBy(*refetch.URL_KEY).agg(
        F.count("*").alias("n_refetches"),
        F.count_if("changed").alias("n_changes"),
        F.array(*log_likelihoods).alias("logs"),
    )
    relative_likelihoods = F.array(
        *(F.expr(f"exp(logs[{i}] - array_max(logs))") for i in _RATE_INDICES)
    )
    return url_stats.withColumn("fits", relative_likelihoods).drop("logs")


def _with_posterior_weights(urls: DataFrame, priors: DataFrame) -> DataFrame:
    """Add posterior ``weights`` and their ``total``. A missing likelihood or prior is uniform."""
    weights = (
        F.expr(f"coalesce(fits[{i}], 1) * coalesce(prior[{i}], 1)")
        for i in _RATE_INDICES
    )
    weighted = lookup(urls, priors, ["kind"]).withColumn("weights", F.array(*weights))
    return weighted.withColumn(
        "total", F.expr(" + ".join(f"weights[{i}]" for i in _RATE_INDICES))
    )
