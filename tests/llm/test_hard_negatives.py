"""Test Strassen multiplication and hard negative mining against exact integer arithmetic."""

import math
from itertools import starmap
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import strassen
from ledgerloom.llm.hard_negatives import mine_hard_negatives
from tests.comparison import rows
from tests.llm.corpus import make_df

VECTOR_COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def brute_force_triplets(vectors: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label)
        for n, vector, label in vectors
    ]
    triplets = []
    for anchor, anchor_vec, anchor_label in (
        row for row in quantized if row[0] % anchor_stride == 0
    ):
        candidates = (row for row in quantized if row[0] != anchor)
        scored = [
            (sum(starmap(mul, zip(anchor_vec, v))), n, label)
            for n, v, label in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, positive, _ in [row for row in scored if row[2] == anchor_label][
            :5
        ]:
            negatives = (r for r in scored if r[2] != anchor_label)
            in_range = [
                r for r in negatives if 30 * pos_score <= 100 * r[0] <= 90 * pos_score
            ]
            for rank, (neg_score, negative, _) in enumerate(in_range[:10], 1):
                triplets.append(
                    (anchor, positive, rank, negative, pos_score, neg_score)
                )
    return sorted(triplets)


def run_mining(
    spark, vectors: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    is_anchor = F.col("vec_id") % anchor_stride == 0
    return rows(
        mine_hard_negatives(
            make_df(spark, VECTOR_COLUMNS, vectors), is_anchor, **options
        )
    )


@given(st.integers(0, 20), st.integers(0, 20), st.integers(0, 70))
def test_inner_products_are_exact_beyond_double_precision_for_any_shape(
    n_left, n_right, dim
):
    rng = np.random.default_rng(dim)
    left, right = (rng.integers(-(2**28), 2**28, (n, dim)) for n in (n_left, n_right))
    expected = left.astype(object) @ right.astype(object).T
    assert strassen.inner_products(left, right).tolist() == expected.tolist()


def test_intermediate_overflow_does_not_affect_result():
    tile = np.diag([3_000_000_000] * 2)
    assert strassen.inner_products(tile, tile).tolist() == [
        [9 * 10**18, 0],
        [0, 9 * 10**18],
    ]


def test_each_recursion_level_uses_seven_multiplications_for_single_row(monkeypatch):
    levels, multiply = [], strassen._multiply
    monkeypatch.setattr(
        strassen, "_multiply", lambda *a: levels.append(a[2]) or multiply(*a)
    )
    strassen.inner_products(np.ones((1, 64), np.int64), np.ones((1, 64), np.int64))
    assert [levels.count(level) for level in (2, 1, 0)] == [1, 7, 49]


def test_score_range_is_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {1: 100, 2: 91, 4: 90, 3: 90, 5: 30, 6: 29}
    vectors = [
        (0, [1 / 256], 0),
        *((n, [s / 256], int(n > 1)) for n, s in scores.items()),
    ]
    assert run_mining(spark, vectors, 100) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 90),
        (0, 1, 3, 5, 100, 30),
    ]


@pytest.mark.parametrize(
    ("count", "every", "block_rows"), [(600, 3, 150), (12_000, 80, 32_768)]
)
def test_triplets_match_brute_force_for_any_block_size(spark, count, every, block_rows):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 5)) / 40
    labels = rng.integers(0, 9, count)
    vectors[::3], labels[: count // 3] = vectors[0], 0
    input_rows = list(zip(range(-60, count), vectors.tolist(), labels.tolist()))
    assert run_mining(
        spark, input_rows, every, block_rows=block_rows
    ) == brute_force_triplets(input_rows, every)


def test_handles_edge_case_duplicate_and_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [], 0),
        (3, [-1.0, -1.0], 0),
        (4, [0.0, 0.0], 1),
        (5, [0.25, 0.25, 7.0], 1),
        (6, [-0.001, 0.5] + [0.0] * 300, 2),
        (7, [1e7, 1.0], 3),
        (8, [1e7, 2.0], 3),
        (9, [5e6 + 0.01, 3.0], 4),
    ]
    invalid_vectors = [None, [0.5, None], [0.5, np.nan], [np.inf, 0.5], [1e300, 0.5]]
    invalid_rows = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    invalid_rows += [(30, [0.5], None), (None, [0.5], 1)]
    assert (
        run_mining(spark, [*valid_rows, *valid_rows[:6], *invalid_rows], 1)
        == brute_force_triplets(valid_rows, 1)
        != []
    )


def test_returns_no_triplets_without_rows_anchors_or_positives(spark):
    for vectors in ([], [(1, [1.0], 0), (3, [1.0], 0)], [(0, [1.0], 0), (1, [0.5], 1)]):
        assert run_mining(spark, vectors, 2) == []
