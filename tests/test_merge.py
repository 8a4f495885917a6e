"""Tests that merge rules match applying the same updates sequentially to a dict."""

import random

import pytest

from ledgerloom import tables
from ledgerloom.operators import changes, feed
from ledgerloom.operators.merge import find_missing_keys
from ledgerloom.schemas import CORE_KEY
from tests.builders import JUNE, feed_record
from tests.comparison import sort_rows, rows

FIELDS = ("sales", "eps", "net_income")


def make_core_record(seq: int, fields: dict | None, symbol: str = "X:A") -> dict:
    return feed_record(
        seq, "core", stock_symbol=symbol, duration=1, period_ending=JUNE, fields=fields
    )


@pytest.fixture
def merged(table, warehouse):
    """Return a function that merges record batches into an empty core financials table."""

    def merge_batches(*batches: list[dict]):
        target_df = warehouse.read(tables.CORE_FINANCIALS, with_lineage=True)
        for records in batches:
            target_df = feed.MERGE_CORE.apply(
                target_df, feed.core_updates(table("feed_records", records))
            )
        return target_df

    return merge_batches


def test_batched_merge_matches_sequential_updates(merged):
    rng = random.Random(3)
    records = [
        make_core_record(
            seq,
            {
                name: rng.choice([None, 1.0, 2.0, 3.0])
                for name in FIELDS
                if rng.random() < 0.4
            },
            symbol=f"X:{rng.randrange(25)}",
        )
        for seq in range(150)
    ]
    expected = {}
    for record in records:
        expected.setdefault(record["core"]["stock_symbol"], {}).update(
            record["core"]["fields"]
        )

    records_with_duplicates = records + rng.sample(records, 50)
    rng.shuffle(records_with_duplicates)
    batches = (records_with_duplicates[start::3] for start in range(3))
    assert rows(merged(*batches), "stock_symbol", *FIELDS) == sort_rows(
        (symbol, *map(fields.get, FIELDS)) for symbol, fields in expected.items()
    )


def test_null_overwrites_but_absent_field_does_not(merged):
    existing = [make_core_record(0, {"sales": 1.0, "eps": 2.0, "net_income": 3.0})]
    updates = [
        make_core_record(1, {"sales": None, "EPS": 9.0}),
        make_core_record(2, None, "X:NEW"),
    ]
    assert rows(merged(existing, updates), "stock_symbol", *FIELDS) == [
        ("X:A", None, 2.0, 3.0),
        ("X:NEW", None, None, None),
    ]


def test_change_log_excludes_no_op_updates(table, merged):
    updates = [
        {"sales": 10.0, "eps": 2.0},
        {"sales": 10.0},
        {"sales": 11.0},
        {"eps": None},
        {"eps": None},
    ]
    records = [make_core_record(seq, fields) for seq, fields in enumerate(updates)] * 2
    existing_df = merged([make_core_record(99, {"eps": 2.0})])
    change_log_df = changes.core_change_log(existing_df, table("feed_records", records))
    assert rows(change_log_df.drop("pos", *CORE_KEY)) == [
        (0, "sales", None, 10.0),
        (2, "sales", 10.0, 11.0),
        (3, "eps", 2.0, None),
    ]


def test_each_missing_key_gets_one_placeholder_row(table):
    existing_df = table("sectors", [{"catid": "A", "name": "Energy"}])
    references_df = table(
        "sectors", [{"catid": catid, "name": "x"} for catid in ("A", "a", "a", None)]
    )
    assert rows(
        find_missing_keys(existing_df, references_df, "catid"), "catid", "name"
    ) == [("a", None)]
