"""Hand-computed tests for change rates, expected gains and per-host refetch schedules."""

from datetime import datetime, timedelta

import pytest

from ledgerloom import tables
from ledgerloom.jobs import refetches
from ledgerloom.operators import refetch
from ledgerloom.operators.fetch_lists import DEFAULT_SITE
from tests.builders import page, price_line, run
from tests.comparison import rows

# DST ends during this date range in the test time zone; it must not add an hour to the intervals.
START = datetime(2013, 11, 1)
BUSY, CALM, BROKEN = (
    f"https://filings.example/{name}" for name in ("busy", "calm", "broken")
)
PRICES = DEFAULT_SITE.prices.format(symbol="X:A")


def on(day_offset: float) -> dict:
    return {"fetched_at": START + timedelta(days=day_offset)}


PAGES = [
    page(1, "eps", "a", BUSY, **on(0), stock_symbol="Y:OLD", page=1),
    page(2, "eps", "b", BUSY, **on(7)),
    page(3, "eps", "", BUSY, **on(9)),
    page(4, "eps", "b", BUSY, **on(5)),
    page(5, "eps", "a", BUSY, **on(6), stock_symbol="X:A", page=2),
    page(
        6, "statement", "c", CALM, **on(0), stock_symbol="X:A", duration=2, doc_type=3
    ),
    page(7, "statement", None, BROKEN, **on(1)),
    page(8, "home", "d", "no host", **on(14)),
]
PRICE_LINES = [
    price_line(1, 1, "1-Nov-13,,,,1,") | on(0),
    *[price_line(1, 2, "31-Oct-13,,,,1,") | on(1)] * 2,
    price_line(2, 1, "1-Nov-13,,,,2,") | on(2),
    price_line(3, 1, "4-Nov-13,,,,3,") | on(4),
    price_line(4, 1, "Date,Open,High,Low,Close,Volume") | on(20),
    price_line(5, 1, "4-Nov-13,,,,3,", None) | on(21.00001),
]


@pytest.fixture
def gains(table):
    history_df = refetch.build_fetch_history(
        table("landed_pages", PAGES), table("price_lines", PRICE_LINES)
    )
    return refetch.expected_gains(history_df)


def test_schedule_orders_failures_first_then_by_descending_gain(inputs, warehouse):
    run(
        refetches.plan_refetches,
        inputs(landed_pages=PAGES, price_lines=PRICE_LINES),
        warehouse,
    )
    schedule_df = warehouse.read(tables.REFETCH_SCHEDULE)
    assert rows(
        schedule_df, "host", "start_second", "url", "n_changes", "last_fetched", "gain"
    ) == [
        ("", 0, "no host", 0, *on(14).values(), 1 * 7 / 7),
        ("filings.example", 0, BROKEN, 0, None, None),
        ("filings.example", 1, BUSY, 2, *on(7).values(), 3 * 14 / (7 + 7)),
        ("filings.example", 2, CALM, 0, START, 1 * 21 / 7),
        ("market.example", 0, PRICES, 1, *on(4).values(), 2 * 17 / (3 + 7)),
    ]
    assert rows(
        schedule_df.dropna(subset="stock_symbol"), *tables.FETCH_LIST.schema.names
    ) == [
        (BUSY, "eps", "X:A", None, None, 2),
        (CALM, "statement", "X:A", 2, 3, None),
        (PRICES, "price", "X:A", None, None, None),
    ]


@pytest.mark.parametrize(
    ("budget", "left_out"),
    [
        (1, {BUSY, CALM}),
        ({"filings.example": 2, "": 0}, {CALM, "no host"}),
        ({}, set()),
    ],
)
def test_budget_limits_refetches_per_host(gains, budget, left_out):
    scheduled_urls = {
        url for (url,) in rows(refetch.schedule_refetches(gains, budget), "url")
    }
    assert scheduled_urls == {BUSY, CALM, BROKEN, PRICES, "no host"} - left_out


def test_fetch_log_is_order_independent_and_idempotent(inputs, warehouse, table):
    # The first download spans both batches, and the second batch repeats a page from the first.
    for pages, lines in ((PAGES[3:], PRICE_LINES[1:]), (PAGES[:4], PRICE_LINES[:1])):
        run(
            refetches.log_fetches,
            inputs(landed_pages=pages, price_lines=lines),
            warehouse,
        )
    expected_df = refetch.build_fetch_history(
        table("landed_pages", PAGES), table("price_lines", PRICE_LINES)
    )
    assert rows(warehouse.read(tables.FETCH_LOG), *expected_df.columns) == rows(
        expected_df
    )

    paths_before = warehouse.root.matches("*/*/*")
    run(
        refetches.log_fetches,
        inputs(landed_pages=PAGES, price_lines=PRICE_LINES),
        warehouse,
    )
    assert warehouse.root.matches("*/*/*") == paths_before


def test_empty_input_produces_empty_schedule(inputs, warehouse):
    run(refetches.plan_refetches, inputs(), warehouse)
    assert rows(warehouse.read(tables.REFETCH_SCHEDULE)) == []
