"""Check the single-task and iterative-join graph algorithms against brute-force results."""

import random
import re

import pytest

from joblens.operators import graph, graph_joins
from tests.support import collect_sorted_tuples
from tests.test_query_plans import get_query_plan


@pytest.fixture(params=[graph.SMALL_SCOPE_EDGES, 20])
def either_way(request, monkeypatch):
    """Vary the edge threshold: at 20, scope "big" uses joins and scope "small" a single task."""
    monkeypatch.setattr(graph, "SMALL_SCOPE_EDGES", request.param)


def make_edges() -> list[tuple]:
    rng = random.Random(3)
    cycle = [(n, (n + 1) % 7) for n in range(7)]
    branch_with_cycles = [(3, 10), (10, 11), (11, 12), (12, 11), (12, 13), (13, 13)]
    star = [(n, 20) for n in range(21, 30)]
    random_edges = [(rng.randrange(40, 60), rng.randrange(40, 60)) for _ in range(28)]
    big_edges = cycle + cycle + branch_with_cycles + star + random_edges
    small_edges = [(0, 1), (1, 0), (1, 2), (5, 5), (6, 7)]
    edges_by_scope = {"big": big_edges, "small": small_edges}
    return [
        ((scope, src), (scope, dst))
        for scope, edges in edges_by_scope.items()
        for src, dst in edges
    ]


EDGES = make_edges()
NODE_SCHEMA = "struct<home: string, id: int>"


def create_edges_df(spark, edges):
    rows = [(source[0], source, target) for source, target in edges]
    return spark.createDataFrame(
        rows, f"scope string, source {NODE_SCHEMA}, target {NODE_SCHEMA}"
    )


def compute_distances(start, edges) -> dict:
    distances = {start: 0}
    for _ in edges:
        for source, target in edges:
            if source in distances:
                distances[target] = min(
                    distances.get(target, len(edges)), distances[source] + 1
                )
    return distances


def find_strongly_connected_components(edges) -> set[frozenset]:
    reachable = {
        node: compute_distances(node, edges) for edge in edges for node in edge
    }
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    return {component for component in components if len(component) > 1}


def group_nodes_by_label(labels_df) -> set[frozenset]:
    rows = collect_sorted_tuples(labels_df, "node", "label")
    assert len(rows) == len(dict(rows))
    groups = {
        frozenset(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }
    return {group for group in groups if len(group) > 1}


@pytest.mark.usefixtures("either_way")
def test_reachable_returns_shortest_distances_per_origin(spark, monkeypatch):
    monkeypatch.setattr(graph_joins, "_FOUND_LEVELS", 3)
    monkeypatch.setattr(graph_joins, "BUCKET_EDGES", 1)
    monkeypatch.setattr(graph, "STARTS_PER_TASK", 1)
    origins = [("big", 0), ("big", 21), ("big", 45), ("big", 99), ("small", 1)]
    start_df = create_edges_df(spark, [(node, node) for node in origins]).toDF(
        "scope", "origin", "node"
    )
    expected = [
        (o, node, d) for o in origins for node, d in compute_distances(o, EDGES).items()
    ]
    reachable_df = graph.reachable(start_df, create_edges_df(spark, EDGES))
    assert sorted(collect_sorted_tuples(reachable_df)) == sorted(expected)


@pytest.mark.usefixtures("either_way")
def test_connected_components(spark):
    labels_df = graph.connected_components(create_edges_df(spark, EDGES))
    assert group_nodes_by_label(labels_df) == find_strongly_connected_components(
        EDGES + [edge[::-1] for edge in EDGES]
    )


@pytest.mark.usefixtures("either_way")
def test_strongly_connected_components(spark):
    labels_df = graph.strongly_connected_components(create_edges_df(spark, EDGES))
    assert group_nodes_by_label(labels_df) == find_strongly_connected_components(EDGES)


def test_frontier_join_does_not_shuffle_bucketed_edges(spark):
    (edges_df,) = graph_joins._bucket_edges(
        spark.range(100).selectExpr("id AS node", "id AS target")
    )
    joined_df = spark.range(10).toDF("node").hint("merge").join(edges_df, "node")
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(joined_df))) == 1


def test_traversal_has_no_depth_limit(spark):
    cycle_df = create_edges_df(
        spark, [(("s", n), ("s", (n + 1) % 5000)) for n in range(5000)]
    )
    start_df = cycle_df.filter("source.id = 0").selectExpr("scope", "source AS node")
    assert (
        graph.reachable(start_df, cycle_df).selectExpr("max(distance)").first()[0]
        == 4999
    )
    component_sizes_df = (
        graph.strongly_connected_components(cycle_df).groupBy("label").count()
    )
    assert collect_sorted_tuples(component_sizes_df, "count") == [(5000,)]
