"""Test small-world graph search against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.queries import group_similar_embeddings
from ledgerloom.llm.similar_vectors import AuditedIndex, find_similar_vector_groups
from ledgerloom.llm.small_world import SmallWorld
from tests.comparison import rows
from tests.llm.corpus import make_df, read_table_rows

VECTOR_COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count: int) -> np.ndarray:
    """Generate random unit vectors with near-threshold pairs and a third in one dense cluster."""
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(count // 2, 32)))
    copies = np.vstack([base[: count // 6], np.tile(base[0], (count // 3, 1))])
    vectors = np.vstack([base, copies + rng.normal(scale=0.028, size=copies.shape)])
    return l2_normalize(vectors[rng.permutation(len(vectors))])


def brute_force_clusters(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    ids = groups = np.arange(len(vectors))
    while (
        groups != (min_groups := np.where(adjacency, groups, len(ids)).min(axis=1))
    ).any():
        groups = min_groups
    return list(zip(ids, adjacency.sum(axis=1) - 1, groups, ids == groups))


def test_graph_search_has_high_recall_with_narrow_beam():
    vectors = generate_clustered_vectors(2400).astype(np.float32)
    graph = SmallWorld.restore(vectors[:2000], SmallWorld.build(vectors[:2000]).links)
    actual = set(zip(*graph.within(vectors[2000:], 0.98, beam=32)))
    expected = set(zip(*np.nonzero(vectors[2000:] @ vectors[:2000].T >= 0.98001)))
    assert len(graph.layers) > 1 and len(expected - actual) <= 0.005 * len(expected)
    assert len({query for query, _ in actual}) >= 0.99 * len(
        {query for query, _ in expected}
    )


def test_audit_widens_beam_when_recall_is_too_low():
    # With high dimensionality and a low similarity threshold, a narrow beam search misses matches.
    vectors = l2_normalize(np.random.default_rng(5).normal(size=(6000, 128)))
    narrow, audited = (
        AuditedIndex.build(vectors, 0.7, min_recall) for min_recall in (0.0, 0.995)
    )
    assert narrow.recall(0.7) < 0.995 <= audited.recall(0.7)
    assert narrow.beam < audited.beam < len(vectors)


@pytest.mark.parametrize("size", [1, 2, 31, 33, 70])
def test_search_is_exact_when_beam_width_equals_graph_size(size):
    vectors = generate_clustered_vectors(140)[:size].astype(np.float32)
    actual = SmallWorld.build(vectors).within(vectors, 0.9, beam=size)
    assert sorted(zip(*actual)) == list(zip(*np.nonzero(vectors @ vectors.T >= 0.9)))


@pytest.mark.parametrize("shard_rows", [300, 70])
def test_groups_match_brute_force_with_shards_duplicates_and_labels(spark, shard_rows):
    vectors = generate_clustered_vectors(900)
    vectors = np.vstack([vectors, vectors[:50], 3 * vectors[:20]])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    input_df = make_df(
        spark,
        VECTOR_COLUMNS,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result_df = find_similar_vector_groups(input_df, shard_rows=shard_rows)
    assert rows(result_df) == brute_force_clusters(vectors, labels)


def test_corpus_embedding_groups_match_brute_force(spark, small_dir):
    input_rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in input_rows]) for name in ("embedding", "label")
    )
    assert rows(group_similar_embeddings(spark, small_dir)) == brute_force_clusters(
        vectors, labels
    )


def test_invalid_rows_form_singleton_groups(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in input_rows]
    input_rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    assert rows(
        find_similar_vector_groups(make_df(spark, VECTOR_COLUMNS, input_rows))
    ) == [
        singletons[-1],
        *singletons[:-1],
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
    ]
    assert rows(find_similar_vector_groups(make_df(spark, VECTOR_COLUMNS, []))) == []
