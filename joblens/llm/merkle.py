"""A Merkle manifest for a dataset: one root hash, with a short inclusion proof per document.

Each source has a tree over its documents, and a top tree covers the per-source roots (*subroots*).
An internal node is the SHA-256 of a *sibling group* of up to ``fanout`` concatenated hex digests.

Every tree is stored as a log in postorder, the order in which its nodes are completed when leaves
are appended one by one. A node's position in the log can be derived from the sizes of the subtrees
to its left. Tasks can therefore write aligned blocks of the log without coordination, and proofs
are fetched by computed position instead of pointer traversal.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from joblens.llm.ranking import add_prefix_sum, integer_divide
from joblens.operators.merge import build_lookup_table, union_all
from joblens.operators.snapshots import snapshot
from joblens.scratch import new_scratch_path

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE_ID = -1
# Number of tree levels that a task builds on top of each aligned block of nodes.
BLOCK_LEVELS = 2

_DIGEST_HEX_LENGTH = 64
_NODES_PER_BATCH = 10_000
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_LOG_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "n_leaves": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
        "position": pa.int64(),
        "digest": pa.string(),
    }
)


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        root: The root hash to publish; None for an empty table.
        columns: The document columns included in each leaf hash.
        max_leaves: The number of leaves in the largest source.
        leaves: ``doc_id``, ``source``, ``leaf``, and location: ``tree``, ``n_leaves``, ``index``.
        trees: ``source``, ``tree`` (its rank), ``n_leaves`` and ``subroot``.
        log: Every node: ``tree``, ``n_leaves``, ``level``, ``index``, ``position``, ``digest``.
    """

    root: str | None
    fanout: int
    columns: list[str]
    n_trees: int
    max_leaves: int
    leaves: DataFrame
    trees: DataFrame
    log: DataFrame


@dataclass(frozen=True)
class PostorderLayout:
    """Index arithmetic for the postorder logs of trees with at most ``max_leaves`` leaves.

    A node is identified by the columns ``n_leaves`` (of its tree), ``level`` and ``index``.
    """

    fanout: int
    max_leaves: int

    @property
    def spans(self) -> list[int]:
        """The number of leaves under a full node at each level, up to the maximum height."""
        spans = [1]
        while spans[-1] < self.max_leaves:
            spans.append(spans[-1] * self.fanout)
        return spans

    @property
    def max_height(self) -> int:
        return len(self.spans) - 1

    @property
    def span(self) -> Column:
        return F.get(F.lit(self.spans).cast("array<long>"), "level")

    @property
    def height(self) -> Column:
        return sum((F.col("n_leaves") > span).cast("int") for span in self.spans)

    @property
    def position(self) -> Column:
        """A node's postorder position: nodes in full subtrees to its left, plus its descendants."""
        leaf_offset = F.col("index") * self.span
        subtree_leaves = F.least(self.span, F.col("n_leaves") - leaf_offset)
        n_preceding = sum(integer_divide(leaf_offset, span) for span in self.spans)
        descendant_counts = (
            F.when(
                F.col("level") > level, integer_divide(subtree_leaves + span - 1, span)
            ).otherwise(0)
            for level, span in enumerate(self.spans)
        )
        return n_preceding + sum(descendant_counts)


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of the columns, each encoded as ``<byte count>:<text>``, or ``-`` if null."""
    texts = (F.col(column).cast("string") for column in columns)
    fields = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def _iter_completed_nodes(fanout: int, nodes: Iterator[tuple]) -> Iterator[tuple]:
    """Consume whole blocks of sorted nodes and yield each node as soon as it is complete."""
    pending_siblings = defaultdict(list)
    for tree, n_leaves, level, index, position, digest in nodes:
        if level == 0:
            yield tree, n_leaves, level, index, position, digest
        for level in range(level, level + BLOCK_LEVELS):
            last_index = (n_leaves - 1) // fanout**level
            if last_index == 0:
                break
            pending_siblings[level].append(digest)
            if len(pending_siblings[level]) < fanout and index < last_index:
                break
            digest = sha256("".join(pending_siblings.pop(level)).encode()).hexdigest()
            index, position = index // fanout, position + 1
            yield tree, n_leaves, level + 1, index, position, digest


def _build_blocks(
    fanout: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    nodes = _iter_completed_nodes(fanout, rows)
    while chunk := list(islice(nodes, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(_LOG_SCHEMA)))


def _write_logs(leaves: DataFrame, layout: PostorderLayout, path: str) -> DataFrame:
    """Write the trees over ``leaves`` in tiers of aligned blocks and return their root nodes."""
    schema, tiers = from_arrow_schema(_LOG_SCHEMA), []
    nodes = leaves.withColumn("level", F.lit(0)).withColumn("position", layout.position)
    for base_level in range(0, max(layout.max_height, 1), BLOCK_LEVELS):
        (
            nodes.where(F.col("level") == base_level)
            .select(*_LOG_SCHEMA.names)
            .repartition("tree", integer_divide("index", layout.fanout**BLOCK_LEVELS))
            .sortWithinPartitions("tree", "index")
            .mapInArrow(partial(_build_blocks, layout.fanout), schema)
            .write.parquet(f"{path}-{base_level}")
        )
        nodes = leaves.sparkSession.read.schema(schema).parquet(f"{path}-{base_level}")
        tiers.append(nodes)
    return union_all(*tiers).where(F.col("level") == layout.height)


def build_manifest(
    documents: DataFrame,
    path: str | None = None,
    fanout: int = 16,
    columns: Sequence[str] = LEAF_COLUMNS,
) -> Manifest:
    """Write the manifest of ``documents`` to a new directory ``path``, by default in scratch space.

    Leaves are sorted by ``doc_id`` within each source, and subroots by source in byte order. Each
    sibling group is hashed into a parent, including a trailing group of one, until a single root
    remains. No text is shuffled, no task has to process an entire source, and the root does not
    depend on row order or partitioning.

    Null and empty strings hash differently in every column, and long texts are not truncated. Null
    sources and ids sort first. Ties on both are broken by leaf hash, and each duplicate row gets
    its own leaf. Only ``columns`` are hashed. An empty table has no root.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "manifest")
    hashed = snapshot(
        documents.select(
            "doc_id",
            F.struct("source").alias("owner"),
            leaf_digest(columns).alias("leaf"),
            F.monotonically_increasing_id().alias("repeat"),
        )
    ).rows
    source_sizes = snapshot(
        hashed.groupBy("owner").agg(F.count("*").alias("n_leaves"))
    ).rows
    trees = snapshot(add_prefix_sum(source_sizes, "tree", ["owner"]))
    max_leaves = source_sizes.agg(F.max("n_leaves")).first()[0] or 0

    indexed_leaves = (
        add_prefix_sum(hashed, "index", ["doc_id", "leaf", "repeat"], ["owner"])
        .join(trees.lookup, "owner")
        .select("doc_id", "owner.source", "leaf", "tree", "n_leaves", "index")
    )
    indexed_leaves.write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves").withColumnRenamed("leaf", "digest")
    subroots = _write_logs(
        leaves, PostorderLayout(fanout, max_leaves), f"{path}/log/sources"
    )
    trees.rows.join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree"
    ).select("owner.source", "tree", "n_leaves", "subroot").write.parquet(
        f"{path}/trees"
    )

    top_leaves = spark.read.parquet(f"{path}/trees").select(
        F.lit(TOP_TREE_ID).cast("long").alias("tree"),
        F.lit(trees.count).cast("long").alias("n_leaves"),
        F.col("tree").alias("index"),
        F.col("subroot").alias("digest"),
    )
    # Write ``head`` last as a commit marker, so any readable manifest is complete.
    _write_logs(
        top_leaves, PostorderLayout(fanout, trees.count), f"{path}/log/top"
    ).agg(
        F.max("digest").alias("root"),
        F.lit(fanout).alias("fanout"),
        F.lit(list(columns)).alias("columns"),
        F.lit(trees.count).cast("long").alias("n_trees"),
        F.lit(max_leaves).cast("long").alias("max_leaves"),
    ).write.parquet(
        f"{path}/head"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest that ``build_manifest`` wrote to ``path``."""
    log_reader = spark.read.schema(from_arrow_schema(_LOG_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    return Manifest(
        **spark.read.parquet(f"{path}/head").first().asDict(),
        leaves=spark.read.parquet(f"{path}/leaves"),
        trees=spark.read.parquet(f"{path}/trees"),
        log=log_reader.parquet(f"{path}/log"),
    )


def _fetch_sibling_groups(
    manifest: Manifest, leaves: DataFrame, layout: PostorderLayout
) -> DataFrame:
    """Look up the sibling groups on the paths from ``leaves`` to the root by their log positions.

    Returns one row per group, keyed by its parent node, with the concatenated ``digests``.
    """
    fanout = manifest.fanout
    levels = list(enumerate(layout.spans))[1:]
    top_tree_columns = F.lit(TOP_TREE_ID).alias("tree"), F.lit(manifest.n_trees).alias(
        "n_leaves"
    )
    start_nodes = leaves.select("tree", "n_leaves", "index").unionByName(
        leaves.select(*top_tree_columns, F.col("tree").alias("index"))
    )
    first_child = F.col("index") * fanout
    last_child = F.least(
        first_child + fanout - 1, integer_divide(F.col("n_leaves") - 1, layout.span)
    )
    sorted_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ]
    return (
        start_nodes.withColumn("index", integer_divide("index", fanout) * fanout)
        .distinct()
        .withColumn(
            "level", F.explode(F.lit([level for level, _ in levels]).cast("array<int>"))
        )
        .where(F.col("level") <= layout.height)
        .withColumn("index", integer_divide("index", layout.span))
        .distinct()
        .select(F.struct("tree", "n_leaves", "level", "index").alias("node"), "*")
        .withColumn("level", F.col("level") - 1)
        .withColumn("index", F.explode(F.sequence(first_child, last_child)))
        .select("node", "tree", layout.position.alias("position"))
        .join(manifest.log.select("tree", "position", "digest"), ["tree", "position"])
        .groupBy("node")
        .agg(F.array_join(sorted_digests, "").alias("digests"))
        .select("node.*", "digests")
    )


def _extend_proofs(
    nodes: DataFrame, parents: DataFrame, manifest: Manifest, layout: PostorderLayout
) -> DataFrame:
    """Add a ``proof`` to each node: its sibling digests, followed by its parent's proof."""
    tree, level = F.col("tree"), F.col("level")
    # A subroot is treated as a leaf of the top tree.
    child_key = F.when(level < layout.height, F.struct(tree, level, "index")).when(
        tree != TOP_TREE_ID,
        F.struct(
            F.lit(TOP_TREE_ID).alias("tree"),
            F.lit(0).alias("level"),
            tree.alias("index"),
        ),
    )
    sibling_groups = parents.select(
        F.col("tree").alias("_tree"),
        (level - 1).alias("_level"),
        F.col("index").alias("_run"),
        F.col("digests").alias("_digests"),
        F.col("proof").alias("_above"),
    )
    join_condition = [
        F.col("_child.tree") == F.col("_tree"),
        F.col("_child.level") == F.col("_level"),
        integer_divide("_child.index", manifest.fanout) == F.col("_run"),
    ]
    offset = (F.col("_child.index") % manifest.fanout * _DIGEST_HEX_LENGTH).cast("int")
    siblings = F.struct(
        F.substr("_digests", F.lit(1), offset).alias("before"),
        F.substr("_digests", offset + _DIGEST_HEX_LENGTH + 1).alias("after"),
    )
    proof = F.when(
        F.col("_digests").isNotNull(), F.concat(F.array(siblings), "_above")
    ).when(tree.isNotNull(), F.array())
    return (
        nodes.withColumn("_child", child_key)
        .join(sibling_groups, join_condition, "left")
        .select(*nodes.columns, proof.cast(_PROOF_TYPE).alias("proof"))
    )


def add_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add an inclusion ``proof`` to rows that have a leaf's ``tree``, ``n_leaves`` and ``index``.

    A proof has one step per level from the leaf to the root, holding the concatenated sibling
    digests ``before`` and ``after`` the node. It is null when ``tree`` is null. Proofs are
    propagated top-down one level at a time, so each parent joins only with its direct children and
    leaf proofs are never shuffled.
    """
    layout = PostorderLayout(
        manifest.fanout, max(manifest.max_leaves, manifest.n_trees)
    )
    top_height = PostorderLayout(manifest.fanout, manifest.n_trees).max_height
    source_height = PostorderLayout(manifest.fanout, manifest.max_leaves).max_height
    depth_offset = F.when(F.col("tree") != TOP_TREE_ID, top_height).otherwise(0)
    depth = depth_offset + layout.height - F.col("level")
    sibling_groups = snapshot(
        _fetch_sibling_groups(manifest, leaves.where(F.col("tree").isNotNull()), layout)
    ).rows

    proofs_by_depth = [
        sibling_groups.where(depth == 0).withColumn(
            "proof", F.array().cast(_PROOF_TYPE)
        )
    ]
    for current_depth in range(1, top_height + source_height):
        extended = _extend_proofs(
            sibling_groups.where(depth == current_depth),
            proofs_by_depth[-1],
            manifest,
            layout,
        )
        proofs_by_depth.append(snapshot(extended).rows)
    leaf_parents = union_all(*proofs_by_depth).where(F.col("level") == 1)
    nodes = leaves.withColumn("level", F.lit(0))
    return _extend_proofs(nodes, leaf_parents, manifest, layout).drop("level")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. This is all a verifier has to compute."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify ``documents``, such as a delivered copy or one shard, against the manifest's root.

    Returns one row per input row: ``doc_id``, ``source``, the matching ``leaf``, ``subroot`` and
    ``proof`` from the manifest, the expected ``root``, the ``folded_root`` recomputed from the
    row's current content and that proof, and ``verified``, which is true if the two roots match.

    If a source has duplicate ids, a row matches the first leaf with the same hash, falling back to
    the first leaf with the same id, so duplicate rows share a proof. A row whose id and source are
    not in the manifest gets nulls and fails verification. Other columns are ignored, and empty
    input produces an empty result.
    """
    document_key = F.struct("doc_id", "source").alias("owner")
    input_leaves = documents.select(
        document_key, leaf_digest(manifest.columns).alias("presented")
    )
    manifest_leaves = manifest.leaves.select(
        document_key,
        F.col("leaf").alias("presented"),
        F.struct("index", "tree", "leaf").alias("place"),
    )
    lookup_by_hash = build_lookup_table(
        manifest_leaves, ["presented"], F.min("place").alias("same_leaf")
    )
    lookup_by_key = build_lookup_table(
        manifest_leaves, ["owner"], F.min("place").alias("same_owner")
    )
    resolved_leaves = snapshot(
        input_leaves.join(lookup_by_hash, "presented", "left")
        .join(lookup_by_key, "owner", "left")
        .withColumn("place", F.coalesce("same_leaf", "same_owner"))
        .select("owner.*", "presented", "place.*")
        .join(manifest.trees.drop("source"), "tree", "left")
    ).rows
    root = F.lit(manifest.root).cast("string")
    return (
        add_proofs(manifest, resolved_leaves)
        .select(
            "doc_id",
            "source",
            "leaf",
            "subroot",
            "proof",
            root.alias("root"),
            compute_root_from_proof("presented", "proof").alias("folded_root"),
        )
        .withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
    )


def verification_report(original: DataFrame, delivered: DataFrame) -> DataFrame:
    """Report whether each ``delivered`` document matches ``original``, with its proof's digest."""
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    return verify_documents(build_manifest(original), delivered).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
