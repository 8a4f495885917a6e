"""Test strongly connected components against a reference implementation of Tarjan's algorithm."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.operators import graph
from ledgerloom.plans.pages import find_link_cycles
from tests import plain_pages
from tests.comparison import rows


def tarjan_components(edges: list[tuple], nodes=()) -> list[tuple]:
    successors = defaultdict(set)
    dfs_index = {}
    lowlink = {}
    stack = []
    components = {}
    for source, target in edges:
        successors[source].add(target)

    def visit(node) -> None:
        dfs_index[node] = lowlink[node] = len(dfs_index)
        stack.append(node)
        for target in successors[node] - {None}:
            if target not in dfs_index:
                visit(target)
            if target not in components:
                lowlink[node] = min(lowlink[node], lowlink[target])
        if lowlink[node] == dfs_index[node]:
            members = [stack.pop() for _ in stack[stack.index(node) :]]
            on_cycle = len(members) > 1 or node in successors[node]
            components.update(
                dict.fromkeys(members, (min(members), len(members), on_cycle))
            )

    for node in {*nodes, *(endpoint for edge in edges for endpoint in edge)} - {None}:
        if node not in dfs_index:
            visit(node)
    return sorted((node, *component) for node, component in components.items())


def compute_components(spark, edges: list[tuple]) -> list[tuple]:
    endpoints = [pa.array([edge[i] for edge in edges], pa.int64()) for i in (0, 1)]
    return rows(
        graph.strongly_connected_components(
            spark.createDataFrame(pa.table(endpoints, ["a", "b"]))
        )
    )


def test_matches_tarjan_on_random_graphs_chained_cycles_hubs_and_null_endpoints(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(170)]
    for cycle_start in range(200, 240, 4):
        edges += [
            *pairwise(range(cycle_start, cycle_start + 5)),
            (cycle_start + 2, cycle_start),
        ]
    edges += [(300, spoke) for spoke in range(301, 400)] + [
        (n, 300) for n in range(301, 400, 2)
    ]
    edges += [
        (500, 500),
        (500, 501),
        (500, 501),
        (None, 502),
        (503, None),
        (None, None),
    ]
    assert compute_components(spark, edges) == tarjan_components(edges)
    assert compute_components(spark, []) == []


def test_long_chains_and_cycles_converge_in_few_iterations(spark, monkeypatch):
    iterations, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: iterations.append(1) or checkpoint(df)
    )
    actual = compute_components(spark, [*pairwise(range(2000)), (1500, 501)])
    cycle = range(501, 1501)
    assert actual == [
        (n, 501, 1000, True) if n in cycle else (n, n, 1, False) for n in range(2000)
    ]
    assert len(iterations) < 40


def test_find_link_cycles_matches_tarjan_on_sector_and_page_graphs(spark, data_dir):
    edge_table = pq.read_table(
        f"{data_dir}/sector_edges.parquet", columns=["parent_id", "child_id"]
    )
    sector_edges = list(
        zip(*(ids.cast(pa.string()).to_pylist() for ids in edge_table.columns))
    )
    links = [link[:2] for link in plain_pages.extract_crawl_links(data_dir)]
    urls = [
        page["url"]
        for page in plain_pages.read_pages_of_kind(
            data_dir, "home", "sector", "sector_next"
        )
    ]
    assert rows(find_link_cycles(spark, data_dir)) == [
        *(("pages", *row) for row in tarjan_components(links, urls)),
        *(("sectors", *row) for row in tarjan_components(sector_edges)),
    ]
