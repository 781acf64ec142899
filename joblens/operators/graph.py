"""Graph searches with no depth limit, for graphs that are partitioned into scopes.

Edges have ``scope``, ``source`` and ``target`` columns. Nodes are structs, and edges never cross
scopes (such as projects or jobs). Almost all scopes are small, so scanning the full dataset once
per hop of the longest path would be wasteful. Scopes are therefore counted first: each small scope
is searched in a single task after one shuffle, and only large scopes use iterative joins, after
their nodes are assigned numeric ids.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from joblens.operators import graph_joins, graph_tasks
from joblens.operators.merge import delete_matching, keep_matching, union_all
from joblens.operators.partitioning import find_hot_keys
from joblens.operators.snapshots import snapshot

# Scopes with at most this many distinct edges are searched in a single task.
SMALL_SCOPE_EDGES = 50_000
STARTS_PER_TASK = 500
_MAX_EDGE_COPIES = 16
_EDGES_PER_TASK = 1_000_000

_DISTANCE_SCHEMA = pa.schema(
    {"origin": pa.string(), "node": pa.string(), "distance": pa.int32()}
)
_LABEL_SCHEMA = pa.schema({"node": pa.string(), "label": pa.string()})


def _encode_edges(
    rows: DataFrame, source: Column | str = "source", target: str = "target"
) -> DataFrame:
    # Hash collisions are harmless: the colliding scopes are just searched together.
    return rows.select(
        F.xxhash64("scope").alias("scope"),
        F.to_json(source).alias("source"),
        F.to_json(target).alias("target"),
    )


def _decode_json_columns(rows: DataFrame, **types: DataType) -> DataFrame:
    return rows.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in types.items()}
    )


def _split_scopes_by_origin(rows: DataFrame) -> DataFrame:
    """Salt scopes that have many origins, replicating their edges to every salt value.

    The output for such a scope can be far larger than its input, and too large for a single task.
    """
    hot_scopes = find_hot_keys(
        [rows.where(F.col("is_start"))], ["scope"], STARTS_PER_TASK
    )
    if not hot_scopes.count:
        return rows
    required_salts = F.coalesce(F.ceil(F.col("_rows")[0] / STARTS_PER_TASK), F.lit(1))
    num_salts = F.least(required_salts, F.lit(_MAX_EDGE_COPIES))
    origin_salt = F.array(F.pmod(F.xxhash64("source"), num_salts))
    salts = F.when(F.col("is_start"), origin_salt).otherwise(
        F.sequence(F.lit(0), num_salts - 1)
    )
    return (
        rows.join(hot_scopes.lookup, "scope", "left")
        .withColumn("band", F.explode(salts))
        .select(
            F.xxhash64("scope", "band").alias("scope"), "source", "target", "is_start"
        )
    )


def _search_with_numeric_ids(
    edges: DataFrame, join_search: Callable[[DataFrame], DataFrame], result: pa.Schema
) -> DataFrame:
    """Search on numeric ids instead of node strings, since every iteration shuffles the nodes."""
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("text")
    ).distinct()
    node_ids = snapshot(
        nodes.withColumn("number", F.monotonically_increasing_id())
    ).rows

    def remap_nodes(
        rows: DataFrame, columns: list[str], from_col: str, to_col: str
    ) -> DataFrame:
        for column in columns:
            lookup = node_ids.select(
                F.col(from_col).alias(column), F.col(to_col).alias("_other")
            )
            rows = (
                rows.join(lookup, column)
                .drop(column)
                .withColumnRenamed("_other", column)
            )
        return rows

    id_edges = remap_nodes(edges, ["source", "target"], "text", "number").select(
        *edges.columns
    )
    id_results = join_search(snapshot(id_edges).rows)
    node_cols = [field.name for field in result if field.type == pa.string()]
    return remap_nodes(id_results, node_cols, "number", "text")


def _run_graph_search(
    edges: DataFrame,
    local_search: graph_tasks.SearchFunction,
    join_search: Callable[[DataFrame], DataFrame],
    result: pa.Schema,
    *,
    has_origins: bool = False,
) -> DataFrame:
    edge_snapshot = snapshot(edges.distinct())
    small_scope_edges = edge_snapshot.rows
    large_results = []
    if edge_snapshot.count > SMALL_SCOPE_EDGES:
        large_scopes = find_hot_keys([edge_snapshot.rows], ["scope"], SMALL_SCOPE_EDGES)
        if large_scopes.count:
            scope_keys = large_scopes.lookup.select("scope")
            small_scope_edges = delete_matching(edge_snapshot.rows, scope_keys)
            large_scope_edges = snapshot(
                keep_matching(edge_snapshot.rows, scope_keys).drop("scope")
            ).rows
            large_results.append(
                _search_with_numeric_ids(large_scope_edges, join_search, result)
            )
    if has_origins:
        small_scope_edges = _split_scopes_by_origin(small_scope_edges)
    num_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_snapshot.count // _EDGES_PER_TASK,
    )
    partitioned = small_scope_edges.repartition(
        num_tasks, "scope"
    ).sortWithinPartitions("scope")
    search = partial(graph_tasks.search_each_scope, local_search, result)
    return union_all(
        partitioned.mapInArrow(search, from_arrow_schema(result)), *large_results
    )


def reachable(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start``, with its minimum hop count as ``distance``.

    ``start`` has ``scope`` and ``node`` columns. If it also has an ``origin`` column, each origin
    is searched independently and the result includes the origin each node was reached from.
    """
    col_types = {
        c.name: c.dataType for c in start.schema if c.name in ("origin", "node")
    }
    start_rows = _encode_edges(
        start, "origin" if "origin" in col_types else F.struct(), "node"
    )
    edge_rows = _encode_edges(edges).withColumn("is_start", F.lit(False))
    rows = edge_rows.unionByName(start_rows.withColumn("is_start", F.lit(True)))
    search_fns = graph_tasks.reachable, graph_joins.reachable
    distances = _run_graph_search(
        rows, *search_fns, _DISTANCE_SCHEMA, has_origins="origin" in col_types
    )
    return _decode_json_columns(distances, **col_types).select(*col_types, "distance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a string ``label`` per ``node`` identifying its weakly connected component.

    Nodes that are not connected to any other node may be omitted.
    """
    search_fns = graph_tasks.connected_components, graph_joins.connected_components
    labels = _run_graph_search(_encode_edges(edges), *search_fns, _LABEL_SCHEMA)
    return _decode_json_columns(labels, node=edges.schema["source"].dataType)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return a string ``label`` per ``node`` identifying its strongly connected component.

    Nodes that are not on a cycle with any other node may be omitted.
    """
    search_fns = (
        graph_tasks.strongly_connected_components,
        graph_joins.strongly_connected_components,
    )
    labels = _run_graph_search(_encode_edges(edges), *search_fns, _LABEL_SCHEMA)
    return _decode_json_columns(labels, node=edges.schema["source"].dataType)
