"""Tests that the nearest neighbour search matches a brute-force search over all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.operators.neighbours import nearest_neighbours
from ledgerloom.plans import models
from ledgerloom.plans.common_sql import LATEST_ANNUAL_STATEMENTS
from tests.comparison import assert_same_rows, connect, rows
from tests.settings import changed_settings

RNG = np.random.default_rng(2)
SKEWED_POINTS = np.vstack(
    [
        RNG.uniform(-1, 1, (150, 3)),
        RNG.normal(0.3, 1e-7, (150, 3)),
        RNG.integers(-2, 3, (100, 3)) / 2,
        np.full((200, 3), 0.25),
    ]
)


def brute_force_neighbours(ids: list[int], points: np.ndarray) -> list[tuple]:
    expected = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :5
        ]
        expected += [
            (query_id, peer_id, distance, rank)
            for rank, (distance, peer_id) in enumerate(nearest, 1)
        ]
    return expected


@pytest.mark.parametrize(
    "points", [SKEWED_POINTS, SKEWED_POINTS[:3]], ids=["clumps and copies", "too few"]
)
def test_nearest_neighbours_matches_brute_force(spark, points):
    ids = RNG.permutation(len(points)).tolist()
    points_df = spark.createDataFrame(
        pa.table({"id": ids, **dict(zip("xyz", points.T.copy()))})
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(nearest_neighbours(points_df, "id", ["x", "y", "z"], 5))
    assert_same_rows(actual, brute_force_neighbours(ids, points))


def test_similar_companies(spark, small_dir):
    margins = "[gross_margin, net_margin, cash_king_margin]"
    query = f"SELECT company_id, {margins} FROM {LATEST_ANNUAL_STATEMENTS} WHERE list_count({margins}) = 3"
    ids, profiles = zip(*connect(small_dir).sql(query).fetchall())
    expected = brute_force_neighbours(list(ids), np.clip(profiles, -1, 1))
    assert_same_rows(rows(models.similar_companies(spark, small_dir)), expected)
