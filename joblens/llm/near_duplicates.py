"""Near-duplicate detection: an exact Jaccard self-join on word n-grams with vertical partitioning.

Each document is represented as a set of *shingles* (word n-grams), stored as 64-bit fingerprints.
The fingerprint space is range-partitioned into ``NUM_FRAGMENTS`` fragments, which splits every
document into the same number of *segments*. The overlap between two documents is computed per
fragment and summed per pair (following Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017).

Comparing all pairs that share a shingle would be quadratic in the frequency of each common line.
Five filters prune the candidate pairs without changing the connected components:

1. Documents that share too few shingles with the rest of the corpus are pruned. For most
   documents, the first few fragments are enough to prove this.
2. Documents with identical shingle sets are deduplicated into one *node*.
3. Two nodes can match only if they share one of their rarest shingles (prefix filter), and enough
   more frequent shingles follow it in both (position filter). A shared passage counts as one
   shingle here, and oversized lists are split on subsequent shingles (see ``prefix_lists``).
4. The Hamming distance between two nodes' parity signatures is a lower bound on the number of
   shingles they differ in (the bitmap filter of Sandes, Teodoro and Melo, 2020). Large sets
   saturate a fixed-width signature, so their pairs are rechecked with signatures that scale with
   set size.
5. When only components are needed, pairs already connected by other edges are skipped, so a large
   cluster of near duplicates costs about one comparison per member.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.llm.prefix_lists import PrefixLists, meets_jaccard_threshold
from joblens.operators.graph_joins import connected_components
from joblens.operators.snapshots import snapshot

NUM_FRAGMENTS = 16
# Approximate nodes per band. Prefix lists are split into bands that are compared in separate tasks.
BAND_NODES = 1000
# Maximum shingles per 64-bit signature word. Larger sets are rechecked with a wider signature.
SHINGLES_PER_WORD = 32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FRAGMENT_STARTS = np.arange(NUM_FRAGMENTS, dtype=np.uint64) * np.uint64(
    2**64 // NUM_FRAGMENTS
)
_SHINGLE_SCHEMA = "size long, digest binary, segments array<array<long>>"


def _hash_shingles(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text."""
    words = content.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    sorted_hashes = np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
    )
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _segment_batches(
    shingle_words: int, fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with its shingle set's size, digest and first ``fragments`` segments."""
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(max_chunksize=500):
            sizes = []
            digests = []
            values = [np.empty(0, np.uint64)]
            lengths = [[0]]
            for content in batch["content"].to_pylist():
                shingles = _hash_shingles(content or b"", shingle_words)
                bounds = np.append(
                    shingles.searchsorted(_FRAGMENT_STARTS), len(shingles)
                )
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                values.append(shingles[: bounds[fragments]])
                lengths.append(np.diff(bounds[: fragments + 1]))
            segments = pa.ListArray.from_arrays(
                np.concatenate(lengths).cumsum(), np.concatenate(values).view(np.int64)
            )
            doc_segments = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * fragments, segments
            )
            yield (
                batch.drop_columns("content")
                .append_column("size", pa.array(sizes, pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("segments", doc_segments)
            )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files once its output is written instead of waiting for GC."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _select_candidate_sets(shingled_docs: DataFrame, percent: int) -> DataFrame:
    """Return one ``node`` per distinct shingle set that the scanned fragments cannot rule out."""
    unique_shingle_counts = (
        shingled_docs.select(
            "doc_id", F.explode(F.flatten("segments")).alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    # Counts are per doc_id, not per row, so rows with a duplicate doc_id are never pruned.
    pruned_docs = (
        shingled_docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.max("size").alias("size"))
        .join(unique_shingle_counts, "doc_id")
        .filter(F.col("rows") == 1)
        .filter(100 * (F.col("size") - F.col("private")) < percent * F.col("size"))
    )
    return (
        shingled_docs.filter(F.col("size") > 0)
        .join(pruned_docs, "doc_id", "left_anti")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("example"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_pivot_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each prefix list member with the list's pivot if they could meet the threshold."""
    max_overlap = F.least("rest", "pivot.rest")
    return (
        members.filter(F.col("node") != F.col("pivot.node"))
        .filter(
            meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("pivot.size"), percent
            )
        )
        .select(F.col("pivot.node").alias("source"), F.col("node").alias("target"))
        .distinct()
    )


def _shingle_bit_mask() -> Column:
    position = F.col("shingle").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _build_bitmap_signatures(segments: DataFrame) -> DataFrame:
    """Build an XOR bitmap per ``node``: one 64-bit word per fragment, one bit flip per shingle."""
    mask = _shingle_bit_mask()
    words = (
        F.bit_xor(F.when(F.col("fragment") == n, mask).otherwise(0))
        for n in range(NUM_FRAGMENTS)
    )
    return (
        segments.select("node", "fragment", F.explode("shingles").alias("shingle"))
        .groupBy("node")
        .agg(F.array(*words).alias("signature"))
    )


def _filter_by_wide_signatures(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Reapply the bitmap filter to pairs that need a wider signature of ``words`` 64-bit words."""
    is_wide = F.col("words") > NUM_FRAGMENTS
    pairs_snapshot = snapshot(pairs, total_of=is_wide.cast("int"))
    if not pairs_snapshot.total:
        return pairs_snapshot.rows.select("source", "target")
    wide_pairs = pairs_snapshot.rows.filter(is_wide)
    node_widths = wide_pairs.select(
        F.explode(F.array("source", "target")).alias("node"), "words"
    ).distinct()
    bit_masks = (
        node_widths.join(segments, "node")
        .select("node", "words", F.explode("shingles").alias("shingle"))
        .select(
            "node",
            "words",
            F.pmod(F.shiftright("shingle", 6), "words"),
            _shingle_bit_mask(),
        )
    )
    word_index = F.explode(F.sequence(F.lit(0), F.col("words") - 1))
    zero_words = node_widths.select(
        "*", word_index.alias("word"), F.lit(0).alias("bits")
    )
    signatures = snapshot(
        zero_words.union(bit_masks)
        .groupBy("node", "words", "word")
        .agg(F.bit_xor("bits").alias("bits"))
        .groupBy("node", "words")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "signature"
            )
        )
    ).rows
    for side in ("source", "target"):
        wide_pairs = wide_pairs.join(
            signatures.toDF(side, "words", f"{side}_signature"), [side, "words"]
        )
    word_distances = F.zip_with(
        "source_signature",
        "target_signature",
        lambda a, b: F.bit_count(a.bitwiseXOR(b)),
    )
    hamming_distance = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
    max_overlap = F.shiftright(F.col("sizes") - hamming_distance, 1)
    return (
        wide_pairs.filter(
            meets_jaccard_threshold(max_overlap, F.col("sizes"), F.lit(0), percent)
        )
        .select("source", "target")
        .union(pairs_snapshot.rows.filter(~is_wide).select("source", "target"))
    )


def _find_cross_component_pairs(
    prefix_lists: PrefixLists, segments: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs in each prefix list that could connect two different components.

    Only members outside a list's largest component probe for matches, so pairs within that
    component are never generated.
    """
    candidates = snapshot(
        prefix_lists.contested(labels)
        .withColumn("bands", F.ceil(F.col("members") / BAND_NODES))
        .join(_build_bitmap_signatures(segments), "node")
    ).rows
    probe_nodes = candidates.filter(F.col("label") != F.col("largest")).select(
        "list",
        F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("band"),
        F.struct("node", "size", "rest", "label", "signature").alias("stray"),
    )
    banded_nodes = candidates.withColumn(
        "band", F.pmod(F.xxhash64("node"), F.col("bands"))
    )
    hamming_distance = sum(
        F.bit_count(F.col("signature")[n].bitwiseXOR(F.col("stray.signature")[n]))
        for n in range(NUM_FRAGMENTS)
    )
    signature_bound = F.shiftright(
        F.col("size") + F.col("stray.size") - hamming_distance, 1
    )
    max_overlap = F.least("rest", "stray.rest", signature_bound)
    # Round the width up to a power of two so a node needs only one or two widths for all its pairs.
    log2_width = F.ceil(F.log2(F.greatest("size", "stray.size") / SHINGLES_PER_WORD))
    pairs = (
        banded_nodes.join(probe_nodes, ["list", "band"])
        .filter(
            (F.col("label") == F.col("largest"))
            | (F.col("stray.label") < F.col("label"))
        )
        .filter(
            meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("stray.size"), percent
            )
        )
        .select(
            F.least("stray.node", "node").alias("source"),
            F.greatest("stray.node", "node").alias("target"),
            (F.col("size") + F.col("stray.size")).alias("sizes"),
            F.pow(2, log2_width).cast("long").alias("words"),
        )
        .distinct()
    )
    return _filter_by_wide_signatures(pairs, segments, percent)


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's per-fragment overlap and keep the pairs that meet the Jaccard threshold."""
    source_segments, target_segments = (
        segments.select(
            F.col("node").alias(side),
            "fragment",
            F.col("size").alias(f"{side}_size"),
            F.col("shingles").alias(f"{side}_shingles"),
        )
        for side in ("source", "target")
    )
    partial_overlap = F.size(F.array_intersect("source_shingles", "target_shingles"))
    return (
        pairs.join(target_segments, "target")
        .join(source_segments, ["source", "fragment"])
        .groupBy("source", "target", "source_size", "target_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(
            meets_jaccard_threshold(
                F.col("overlap"), F.col("source_size"), F.col("target_size"), percent
            )
        )
    )


def _label_connected_components(segments: DataFrame, percent: int) -> DataFrame:
    """Assign a ``label`` to each matched ``node`` using pivot pairs, then cross-component pairs."""
    prefix_lists = PrefixLists(segments, percent)
    pivot_edges = snapshot(
        _links(_build_pivot_pairs(prefix_lists.members, percent), segments, percent)
    ).rows
    labels = snapshot(connected_components(pivot_edges)).rows

    cross_pairs = snapshot(
        _find_cross_component_pairs(prefix_lists, segments, labels, percent)
    )
    if not cross_pairs.count:
        return labels
    cross_edges = snapshot(_links(cross_pairs.rows, segments, percent))
    if not cross_edges.count:
        return labels
    label_edges = labels.select(
        F.col("node").alias("source"), F.col("label").alias("target")
    )
    return connected_components(
        label_edges.unionByName(cross_edges.rows.select("source", "target"))
    )


def _partition_vertically(
    documents: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set size and digest, the nodes, and their segments by fragment."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("content"),
    )
    # Scan a fraction of the hash space 1.5x the maximum unique-shingle ratio of a matching document.
    n_scan_fragments = min(
        NUM_FRAGMENTS, 1 + NUM_FRAGMENTS * 3 * (100 - percent) // 200
    )
    shingled_docs = snapshot(
        texts.mapInArrow(
            partial(_segment_batches, shingle_words, n_scan_fragments),
            f"doc_id long, text_hash long, {_SHINGLE_SCHEMA}",
        )
    ).rows
    nodes = snapshot(_select_candidate_sets(shingled_docs, percent)).rows
    # The node table grows with the corpus, so use a sort-merge join instead of a broadcast.
    segments = snapshot(
        texts.select(F.struct("doc_id", "text_hash").alias("example"), "content")
        .join(nodes.hint("merge"), "example")
        .dropDuplicates(["example", "node"])
        .select("node", "content")
        .mapInArrow(
            partial(_segment_batches, shingle_words, NUM_FRAGMENTS),
            f"node long, {_SHINGLE_SCHEMA}",
        )
        .select("node", "size", F.posexplode("segments").alias("fragment", "shingles"))
        .filter(F.size("shingles") > 0)
    ).rows
    return shingled_docs, nodes, segments


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    A set is identified by the smallest ``doc_id`` that has it. Returns the pairs (``left_id``,
    ``right_id``, ``overlap``, ``similarity``) and one row per input row (``doc_id``, ``set_id``).
    Edge cases are handled as in ``find_near_duplicates``. Prefer that function when only the
    clusters are needed, since the number of pairs in a cluster is quadratic in its size.
    """
    with _eager_shuffle_cleanup(documents.sparkSession):
        shingled_docs, nodes, segments = _partition_vertically(
            documents, shingle_words, percent
        )
        prefix_lists = PrefixLists(segments, percent)
        empty_labels = nodes.select("node", F.col("node").alias("label")).limit(0)
        pairs = _find_cross_component_pairs(
            prefix_lists, segments, empty_labels, percent
        )
        edges = snapshot(_links(pairs, segments, percent)).rows

    for side in ("source", "target"):
        ids = nodes.select(
            F.col("node").alias(side), F.col("example.doc_id").alias(f"{side}_id")
        )
        edges = edges.join(ids, side)
    union_size = F.col("source_size") + F.col("target_size") - F.col("overlap")
    similar_sets = edges.select(
        F.least("source_id", "target_id").alias("left_id"),
        F.greatest("source_id", "target_id").alias("right_id"),
        "overlap",
        (F.col("overlap") / union_size).alias("similarity"),
    )
    membership = shingled_docs.join(nodes, "digest", "left").select(
        "doc_id", F.coalesce("example.doc_id", "doc_id").alias("set_id")
    )
    return similar_sets, membership


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents into connected components, where an edge is a Jaccard similarity of at
    least ``percent``.

    Texts are split on ASCII whitespace and compared case-insensitively (A to Z only). A text with
    fewer than ``shingle_words`` words forms a single shingle. Long texts are not truncated.

    Returns one row per input row: ``doc_id``, ``text_hash`` (its ``xxhash64``, to distinguish rows
    that share an id), ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and
    ``component_size`` (its row count). A null or blank text has no shingles and forms a singleton
    component. Duplicate rows are treated like any other duplicates, and ``component_id`` is null
    only if every ``doc_id`` in the component is null. Other columns are ignored, and empty input
    produces an empty result.
    """
    with _eager_shuffle_cleanup(documents.sparkSession):
        shingled_docs, nodes, segments = _partition_vertically(
            documents, shingle_words, percent
        )
        labels = _label_connected_components(segments, percent)

        labeled_sets = snapshot(
            shingled_docs.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .join(nodes, "digest")
            .join(labels, "node", "left")
            .select(
                "digest",
                "first_id",
                "copies",
                F.coalesce("label", "node").alias("label"),
            )
        ).rows
        components = snapshot(
            labeled_sets.groupBy("label").agg(
                F.min("first_id").alias("component_id"),
                F.sum("copies").alias("component_size"),
            )
        ).rows

    return shingled_docs.join(
        labeled_sets.join(components, "label"), "digest", "left"
    ).select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are each kept
    if that id is their ``component_id``.
    """
    retained_keys = (
        find_near_duplicates(documents, shingle_words, percent)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.struct("doc_id", "text_hash").alias("key"))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")
    )
    return (
        documents.select(join_key.alias("key"), F.struct("*").alias("row"))
        .join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and near-duplicate cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(documents).drop("text_hash")
