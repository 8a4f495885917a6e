"""Test change rates on simulated pages with known rates, and fetch budgets against greedy search."""

import heapq
import math
import random
from datetime import timedelta
from statistics import mean

import pyarrow as pa
import pytest

from ledgerloom import tables
from ledgerloom.jobs import refetches
from ledgerloom.operators import freshness, refetch
from tests.builders import FETCHED_AT, page, run
from tests.comparison import rows
from tests.settings import changed_settings


def simulate_page_fetches(
    true_rates: dict[tuple[str, str], float], n_fetches: int
) -> list[dict]:
    rng, pages = random.Random(3), []
    for (kind, url), rate in true_rates.items():
        fetched_at, version = FETCHED_AT, 0
        for _ in range(n_fetches):
            days = rng.choice([0.25, 1, 3])
            fetched_at += timedelta(days=days)
            version += rng.random() > math.exp(-rate * days)
            pages.append(page(0, kind, str(version), url, fetched_at=fetched_at))
    rng.shuffle(pages)
    return [record | {"seq": seq} for seq, record in enumerate(pages)]


def allocate_budget_greedily(
    rates: list[float], budget: float, even_share: float
) -> list[float]:
    """Allocate the budget in small steps, each to the URL with the largest marginal freshness gain."""
    n_steps = 100_000
    allocations = [even_share * budget / len(rates)] * len(rates)
    heap = sorted(
        (-rate / (allocations[n] + rate) ** 2, n) for n, rate in enumerate(rates)
    )
    for _ in range(n_steps):
        n = heap[0][1]
        allocations[n] += (1 - even_share) * budget / n_steps
        heapq.heapreplace(heap, (-rates[n] / (allocations[n] + rates[n]) ** 2, n))
    return allocations


def test_estimates_change_rates_when_most_changes_are_unobserved(table):
    true_rates = {("eps", f"fast{n}"): 3.0 for n in range(30)}
    true_rates |= {("statement", f"slow{n}"): 0.05 for n in range(30)}
    true_rates["statement", "restless"] = 1.0
    never_refetched = [
        page(-1, "eps", "a", "new eps"),
        page(-2, "statement", None, "failed statement"),
    ]
    pages_df = table(
        "landed_pages", simulate_page_fetches(true_rates, 60) + never_refetched
    )
    rates_df = freshness.estimate_change_rates(
        refetch.build_fetch_history(pages_df, table("price_lines", []))
    )
    estimates = dict(rows(rates_df, "url", "changes_per_day"))

    # A naive count of observed changes would be capped at the fetch rate of about 0.7 per day.
    assert mean(estimates[f"fast{n}"] for n in range(30)) == pytest.approx(
        3.0, rel=0.15
    )
    assert mean(estimates[f"slow{n}"] for n in range(30)) == pytest.approx(
        0.05, rel=0.25
    )
    assert 0.5 <= estimates["restless"] <= 2
    assert (
        estimates["new eps"] == pytest.approx(3.0, rel=0.15)
        and estimates["failed statement"] < 0.3
    )
    assert rows(rates_df.groupBy("n_refetches").count()) == [(0, 2), (59, 61)]


@pytest.mark.parametrize("even_share", [0, 0.3])
def test_per_host_budget_allocation_matches_greedy_search(spark, even_share):
    rng = random.Random(4)
    budgets = {"tight": 40, "closed": 0}
    rates_by_host = {
        "tight": [rng.choice([0.5, 30.0, 2 ** rng.uniform(-9, 5)]) for _ in range(120)],
        "closed": [1.0, 2.0],
        "free": [0.01, 1.0, 9.0],
    }
    url_rates = [
        {"url": f"https://{host}/{n:03}", "changes_per_day": rate}
        for host, rates in rates_by_host.items()
        for n, rate in enumerate(rates)
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rates_df = spark.createDataFrame(pa.Table.from_pylist(url_rates))
        allocations_df = freshness.allocate_fetch_budget(rates_df, budgets, even_share)
        allocations = rows(allocations_df, "host", "url", "fetches_per_day")
    for host, rates in rates_by_host.items():
        budget = budgets.get(host, freshness.DAY_SECONDS)
        actual = [frequency for name, _, frequency in allocations if name == host]
        assert sum(actual) == pytest.approx(budget)
        expected = allocate_budget_greedily(rates, budget, even_share)
        assert actual == pytest.approx(expected, abs=1e-9 + budget / 20_000)


@pytest.mark.parametrize("settings", [(-1, 0.2), ({"host": -1}, 0.2), (None, 1.5)])
def test_rejects_invalid_budget_settings(spark, settings):
    with pytest.raises(ValueError, match="budget"):
        freshness.allocate_fetch_budget(spark.range(0), *settings)


def test_empty_inputs_produce_no_fetch_rates(inputs, warehouse):
    run(refetches.share_budget, inputs(), warehouse)
    assert rows(warehouse.read(tables.FETCH_RATES)) == []
