"""Test iterative graph algorithms against a pure-Python breadth-first search."""

import random

import pyarrow as pa
import pytest

from ledgerloom.operators import graph
from tests.comparison import sort_rows, rows


@pytest.fixture
def frame(spark):
    def build_df(records: list[tuple]):
        columns = {
            f"c{n}": pa.array(column, pa.int64())
            for n, column in enumerate(zip(*records))
        }
        return spark.createDataFrame(pa.table(columns))

    return build_df


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record one entry per ``graph.checkpoint`` call to count an algorithm's iterations."""
    calls, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: calls.append(1) or checkpoint(df)
    )
    return calls


def compute_hop_counts(edges: list[tuple], roots: set) -> dict:
    hops, frontier = {}, set(roots)
    while frontier:
        hops |= dict.fromkeys(frontier, len(set(hops.values())))
        frontier = (
            {target for source, target in edges if source in frontier}
            - hops.keys()
            - {None}
        )
    return hops


def generate_random_graphs(n_graphs: int, n_nodes: int) -> list[tuple]:
    """Generate increasingly dense disjoint graphs with self-loops, duplicate edges and cycles.

    Node IDs in graph ``n`` start at ``100 * n``.
    """
    rng = random.Random(11)
    return [
        (100 * n + rng.randrange(n_nodes), 100 * n + rng.randrange(n_nodes))
        for n in range(n_graphs)
        for _ in range(n_nodes // 2 + n)
    ] + [(None, 1), (0, None)]


def test_shortest_hops(frame):
    edges = generate_random_graphs(40, 20)
    roots = {100 * n + offset for n in range(41) for offset in (0, n % 3)}
    result_df = graph.shortest_hops(
        frame(edges), frame([(root,) for root in [*roots, None]])
    )
    assert dict(rows(result_df)) == compute_hop_counts(edges, roots)


def test_long_chain_converges_in_few_iterations(frame, passes):
    edges = [(n, n + 1) for n in range(500)] + [(500, 3), (0, 250)]
    assert dict(
        rows(graph.shortest_hops(frame(edges), frame([(0,)])))
    ) == compute_hop_counts(edges, {0})
    assert len(passes) <= 12


def test_transitive_closure(frame):
    edges = generate_random_graphs(12, 10) + [(5000 + n, 5001 + n) for n in range(20)]
    expected = [
        (source, target, hops + 1)
        for source in {source for source, _ in edges} - {None}
        for target, hops in compute_hop_counts(
            edges, {t for s, t in edges if s == source} - {None}
        ).items()
    ]
    assert rows(graph.transitive_closure(frame(edges))) == sort_rows(expected)


def test_connected_components(frame, passes):
    edges = generate_random_graphs(15, 20) + [(5000 + n, 5001 + n) for n in range(60)]
    undirected = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(compute_hop_counts(undirected, {node}))
        for node, _ in undirected
        if node is not None
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert rows(graph.connected_components(frame(edges))) == sort_rows(expected)
    assert len(passes) <= 9
