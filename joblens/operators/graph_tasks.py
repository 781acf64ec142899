"""In-memory graph searches for scopes known to be small enough for a single task."""

import itertools
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000

SearchFunction = Callable[[list[tuple]], Iterator[tuple]]


def _neighbours(pairs: Iterable[tuple]) -> dict[str, list[str]]:
    adjacency = defaultdict(list)
    for node, neighbour in pairs:
        adjacency[node].append(neighbour)
    return adjacency


def _bfs_levels(
    frontier: set[str], adjacency: dict, visited: set[str]
) -> Iterator[set[str]]:
    while frontier := frontier - visited:
        visited.update(frontier)
        yield frontier
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        }


def _flood_fill(roots: Iterable[str], adjacency: dict) -> Iterator[tuple]:
    """Yield ``(node, root)`` pairs, assigning each node to the first root that reaches it."""
    visited = set()
    for root in roots:
        yield from (
            (node, root)
            for level in _bfs_levels({root}, adjacency, visited)
            for node in level
        )


def reachable(rows: list[tuple]) -> Iterator[tuple]:
    successors = _neighbours(edge for *edge, is_start in rows if not is_start)
    for origin, start_nodes in _neighbours(
        edge for *edge, is_start in rows if is_start
    ).items():
        for distance, level in enumerate(
            _bfs_levels(set(start_nodes), successors, set())
        ):
            yield from ((origin, node, distance) for node in level)


def connected_components(edges: list[tuple]) -> Iterator[tuple]:
    adjacency = _neighbours([*edges, *(edge[::-1] for edge in edges)])
    return _flood_fill(adjacency, adjacency)


def strongly_connected_components(edges: list[tuple]) -> Iterator[tuple]:
    """Run Kosaraju's algorithm: flood-fill the transposed graph in reverse DFS postorder."""
    successors = _neighbours(edges)
    postorder = []
    visited = set()
    stack = [(None, iter(successors))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_node)
            stack.append((next_node, iter(successors.get(next_node, ()))))
    return _flood_fill(
        reversed(postorder[:-1]), _neighbours(edge[::-1] for edge in edges)
    )


def search_each_scope(
    search: SearchFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``search`` on one scope at a time. Rows must be sorted by scope, their first column."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    groups = itertools.groupby(rows, itemgetter(0))
    results = (
        result for _, group in groups for result in search([row[1:] for row in group])
    )
    while chunk := list(itertools.islice(results, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema)
