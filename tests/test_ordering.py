"""Tests for range-sliced windows against plain Python, with a hot key spanning most slices."""

import random
import statistics
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ordering
from tests.comparison import assert_same_rows, rows
from tests.settings import changed_settings

RNG = random.Random(5)
ROWS = [
    {
        "key": RNG.choice(["hot"] * 6 + [None, None, "a", f"single {n}"]),
        "step": n * n * RNG.choice([-1, 1]),
        "value": RNG.choice([None, 1.0, 1.0, float(RNG.randrange(60))]),
    }
    for n in range(600)
]
GROUPS = {
    key: list(group)
    for key, group in groupby(
        sorted(ROWS, key=lambda row: (str(row["key"]), row["step"])),
        lambda row: row["key"],
    )
}
VALUES = {
    key: sorted(row["value"] for row in group if row["value"] is not None)
    for key, group in GROUPS.items()
}


@pytest.fixture
def frame(spark):
    """Yield ROWS as a DataFrame, with AQE coalescing disabled so small slices stay separate."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(pa.Table.from_pylist(ROWS))


def test_hot_key_is_split_into_balanced_slices(frame):
    slice_sizes_df = (
        ordering.with_range_slices(frame, ["key", "step"]).groupBy("_slice").count()
    )
    assert max(size for (size,) in rows(slice_sizes_df, "count")) < len(ROWS) / 6


def test_row_numbers(frame):
    expected = [
        (row["step"], n) for group in GROUPS.values() for n, row in enumerate(group, 1)
    ]
    assert_same_rows(
        rows(ordering.with_row_number(frame, ["key"], ["step"], "n"), "step", "n"),
        expected,
    )


def test_row_numbers_without_partition_key(frame):
    numbered = rows(ordering.with_row_number(frame, [], ["step"], "n"), "step", "n")
    assert [n for _, n in numbered] == list(range(1, len(ROWS) + 1))


def test_lag_crosses_slice_boundaries(frame):
    expected = [
        (row["step"], previous_row.get("value"))
        for group in GROUPS.values()
        for previous_row, row in zip([{}, *group], group)
    ]
    lagged_df = ordering.with_lag(frame, ["key"], ["step"], F.col("value"), "before")
    assert_same_rows(rows(lagged_df, "step", "before"), expected)


def test_tied_values_share_rank_range(frame):
    expected = [
        (key, value, values.index(value) + 1, values.index(value) + values.count(value))
        for key, values in VALUES.items()
        for value in set(values)
    ]
    assert_same_rows(
        rows(ordering.value_rank_ranges(frame, ["key"], "value")), expected
    )


def test_medians(frame):
    steps_df = frame.withColumn("value", F.col("step").cast("double"))
    expected = [
        (key, float(statistics.median(r["step"] for r in group)))
        for key, group in GROUPS.items()
    ]
    assert_same_rows(
        rows(ordering.exact_medians(steps_df, ["key"], "value", "median")), expected
    )
    expected_with_ties = [
        (key, statistics.median(values)) for key, values in VALUES.items() if values
    ]
    assert_same_rows(
        rows(ordering.exact_medians(frame, ["key"], "value", "median")),
        expected_with_ties,
    )
