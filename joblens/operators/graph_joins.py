"""Graph searches implemented as iterative joins, for scopes of any size.

Neighbours are only aggregated or joined, never collected into a list, so node degree is unbounded.
Each iteration ends by writing a snapshot to the shared directory.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.operators.merge import keep_matching, union_all
from joblens.operators.partitioning import find_hot_keys
from joblens.operators.snapshots import Snapshot, bucketed_snapshot, snapshot

# Target number of edges per bucket. Nodes with more edges than this are excluded from bucketing.
BUCKET_EDGES = 5_000_000
# Number of BFS levels between snapshots of the visited set and of the results, respectively.
_SEEN_LEVELS = 4
_FOUND_LEVELS = 32
# Trimming continues while each pass retains at most this fraction of the edges.
_TRIM_RETENTION_THRESHOLD = 0.9


def _bucket_edges(steps: DataFrame) -> list[DataFrame]:
    """Bucket edges by ``node``, keeping hub edges separate so Spark can split their skewed join."""
    num_buckets = max(
        steps.sparkSession.sparkContext.defaultParallelism,
        steps.count() // BUCKET_EDGES,
    )
    hubs = find_hot_keys([steps], ["node"], BUCKET_EDGES)
    if not hubs.count:
        return [bucketed_snapshot(steps, ["node"], num_buckets)]
    non_hub_edges, hub_edges = (
        steps.join(hubs.lookup, "node", how) for how in ("left_anti", "left_semi")
    )
    return [
        bucketed_snapshot(non_hub_edges, ["node"], num_buckets),
        snapshot(hub_edges).rows,
    ]


def reachable(rows: DataFrame) -> DataFrame:
    """Run a breadth-first search from all origins, joining each frontier to the bucketed edges."""
    edges = rows.filter(~F.col("is_start")).select(
        F.col("source").alias("node"), "target"
    )
    edge_tables = _bucket_edges(edges)
    frontier = rows.filter(F.col("is_start")).select(
        F.col("source").alias("origin"), F.col("target").alias("node")
    )
    visited = frontier
    distances = frontier.withColumn("distance", F.lit(0))
    for distance in itertools.count(1):
        out_edges = union_all(
            *(frontier.join(edge_table, "node") for edge_table in edge_tables)
        )
        neighbours = out_edges.select("origin", F.col("target").alias("node"))
        unvisited = snapshot(
            neighbours.distinct().join(visited, ["origin", "node"], "left_anti")
        )
        if not unvisited.count:
            return distances
        frontier = unvisited.rows
        visited = visited.unionByName(frontier)
        distances = distances.unionByName(
            frontier.withColumn("distance", F.lit(distance))
        )
        if distance % _SEEN_LEVELS == 0:
            # Drop origins whose search has finished to avoid shuffling them again.
            visited = snapshot(keep_matching(visited, frontier.select("origin"))).rows
        if distance % _FOUND_LEVELS == 0:
            distances = snapshot(distances).rows


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for end in ("source", "target"):
        edges = edges.join(
            labels.withColumnsRenamed({"node": end, "label": f"{end}_label"}), end
        )
    return edges


def _links(edges: DataFrame, one: str, other: str) -> Snapshot:
    return snapshot(
        edges.filter(F.col(one) != F.col(other))
        .select(
            F.least(one, other).alias("source"), F.greatest(one, other).alias("target")
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node is merged into its neighbour with the smallest hash, which fully contracts any graph
    in a logarithmic number of passes. Each hash seed is used for two passes, so a star graph
    contracts in at most two.
    """
    links = _links(edges, "source", "target")
    contractions = []
    while links.count:
        seed = F.lit(len(contractions) // 2)
        source_has_min_hash = F.xxhash64(seed, "source") < F.xxhash64(seed, "target")
        candidate_labels = links.rows.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.when(source_has_min_hash, F.col("source"))
            .otherwise(F.col("target"))
            .alias("label"),
        )
        min_label = F.min_by("label", F.xxhash64(seed, "label")).alias("label")
        contractions.append(
            snapshot(candidate_labels.groupBy("node").agg(min_label)).rows
        )
        links = _links(
            _label_endpoints(links.rows, contractions[-1]),
            "source_label",
            "target_label",
        )

    labels = contractions.pop() if contractions else links.rows.toDF("node", "label")
    for contraction in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = contraction.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _trim_dangling_edges(edges: Snapshot) -> Snapshot:
    """Repeatedly drop edges with no predecessor or no successor, until a pass removes too few."""
    while edges.count:
        with_predecessor = keep_matching(
            edges.rows, edges.rows.select(F.col("target").alias("source"))
        )
        non_sink_nodes = edges.rows.select(F.col("source").alias("target"))
        trimmed = snapshot(keep_matching(with_predecessor, non_sink_nodes))
        if trimmed.count > _TRIM_RETENTION_THRESHOLD * edges.count:
            return trimmed
        edges = trimmed
    return edges


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum-hash ancestor and descendant, including the node itself."""
    forward = F.col("forward")
    node = F.col("node")
    label = F.col("label")
    arcs = edges.withColumn("forward", F.explode(F.lit([True, False]))).select(
        "forward",
        F.when(forward, F.col("source")).otherwise(F.col("target")).alias("node"),
        F.when(forward, F.col("target")).otherwise(F.col("source")).alias("next"),
    )
    labels = arcs.select(
        F.explode(F.lit([True, False])).alias("forward"), "node", node.alias("label")
    ).distinct()
    while True:
        propagated = labels.join(arcs, ["forward", "node"]).select(
            "forward", F.col("next").alias("node"), "label"
        )
        # Pointer jumping: reachability is transitive, so long paths converge in few iterations.
        jump_lookup = labels.select(
            "forward", node.alias("label"), label.alias("further")
        )
        jumped = labels.join(jump_lookup, ["forward", "label"]).select(
            "forward", "node", F.col("further").alias("label")
        )
        min_labels = (
            labels.withColumn("previous", label)
            .unionByName(propagated.unionByName(jumped), allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(
                F.min(F.struct(F.xxhash64(F.lit(seed), label), label))["label"].alias(
                    "label"
                ),
                F.max("previous").alias("previous"),
            )
        )
        updated = snapshot(
            min_labels, total_of=(label != F.col("previous")).cast("int")
        )
        labels = updated.rows.drop("previous")
        if not updated.total:
            break
    return labels.groupBy("node").agg(
        F.struct(
            F.max(F.when(forward, label)).alias("ancestor"),
            F.max(F.when(~forward, label)).alias("descendant"),
        ).alias("label")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components by trimming and bidirectional label propagation.

    If a node's minimum-hash ancestor is also its minimum-hash descendant, it is in that node's
    component. Nodes that differ in either label cannot share a cycle, so the edges between them
    are dropped and the search repeats on the remaining graph.
    """
    remaining = snapshot(edges.filter(F.col("source") != F.col("target")))
    components = remaining.rows.toDF("node", "label").limit(0)
    seeds = itertools.count()
    is_resolved = F.col("label.ancestor") == F.col("label.descendant")
    while (remaining := _trim_dangling_edges(remaining)).count:
        labels = _propagate_min_labels(remaining.rows, next(seeds))
        resolved = labels.filter(is_resolved).select(
            "node", F.col("label.ancestor").alias("label")
        )
        components = components.unionByName(resolved)
        remaining = snapshot(
            _label_endpoints(remaining.rows, labels.filter(~is_resolved))
            .filter(F.col("source_label") == F.col("target_label"))
            .select("source", "target")
        )
    return components
