"""Prefix-filter posting lists: any two similar sets share a list, and few dissimilar sets do.

Shingles that occur in exactly the same sets, such as those of a shared passage, form a *bundle* and
are indexed once. Bundles are ordered by ascending frequency, and a set is indexed under each bundle
that could be its first in common with a similar set (the prefix filter). A list with many
unconnected sets is split by the second possible common bundle, then by the third, for as long as
that lowers the estimated cost.

The input is ``segments``: rows with a set's ``node``, its ``size`` and a subset of its
``shingles``. Each list entry has a ``rest`` column, an upper bound on the overlap between its set
and a candidate matched through that list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from joblens.operators.merge import union_all
from joblens.operators.snapshots import snapshot

# Shuffling one list entry costs about as much as this many pairwise comparisons.
ENTRY_COST = 16
# Try to split lists that have more than this many entries outside their largest component.
CROWDED_ENTRIES = 128
# An entry with more candidate next bundles than this is not replicated; it is compared with its
# whole list instead.
LOOKAHEAD = 16

# Sentinel label for entries that have moved to sublists and are compared with each other there.
_MOVED = -1


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check that the Jaccard similarity is at least ``percent``, using exact integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _build_shingle_bundles(segments: DataFrame) -> DataFrame:
    """Return each node's bundles: minimum ``shingle``, ``weight`` in shingles and set ``count``.

    A single shuffle by shingle serves both the aggregation and the join back to the nodes. Spark
    reuses the exchange only if both branches read the same rows and columns.
    """
    occurrences = (
        segments.select("node", "size", F.explode("shingles").alias("shingle"))
        .filter(F.col("shingle").isNotNull())
        .repartition("shingle")
    )
    # Identify the sets that contain a shingle by an order-independent 128-bit digest.
    digest_cols = ("holders_low", "holders_high")
    digest_aggs = (
        F.bit_xor(F.xxhash64("node", "size", F.lit(name))).alias(name)
        for name in digest_cols
    )
    bundles = (
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("count"), *digest_aggs)
        .filter(F.col("count") > 1)
        .groupBy("count", *digest_cols)
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .drop(*digest_cols)
    )
    return occurrences.join(bundles, "shingle")


def _descending_frequency_window() -> WindowSpec:
    return Window.partitionBy("node").orderBy(F.desc("count"), F.desc("shingle"))


def _add_bundle_positions(node_bundles: DataFrame) -> DataFrame:
    """Add ``place``: the number of the node's shingles in this bundle and all later ones."""
    running_window = _descending_frequency_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return node_bundles.withColumn("place", F.sum("weight").over(running_window))


def _compute_list_stats(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each list's entry count (``members``), most common label and comparison ``cost``.

    ``largest`` is the most common label, and ``strays`` counts the entries with any other label.
    """
    return (
        entries.groupBy(*key, "label")
        .agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
        .groupBy(*key)
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("strays"),
            F.max_by("label", "count").alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        .withColumn("cost", F.col("strays").cast("double") * F.col("members"))
    )


class PrefixLists:
    """Prefix-filter posting lists for a Jaccard similarity of at least ``percent``.

    ``members`` holds the entries of the unsplit lists: ``list``, ``node``, ``size``, ``rest`` and
    ``pivot``. The pivot is the list member with the fewest rarer shingles, which in a group of
    near-duplicates is the one closest to their common original.
    """

    def __init__(self, segments: DataFrame, percent: int):
        self._percent = percent
        self._held = snapshot(_build_shingle_bundles(segments)).rows
        self.members = snapshot(self._first_lists()).rows

    def contested(self, labels: DataFrame) -> DataFrame:
        """Return the entries of lists that span several components, given some nodes' ``label``.

        Any two nodes that could link two components share a ``list`` under different labels. Each
        entry also has its list's entry count (``members``) and most common label (``largest``).
        """
        entries = snapshot(
            self.members.join(labels, "node", "left")
            .select(
                "list",
                "node",
                "size",
                "rest",
                F.coalesce("label", "node").alias("label"),
            )
            .withColumn("place", F.col("rest"))
        ).rows
        is_oversized = F.col("strays") > CROWDED_ENTRIES
        finalized = []
        lookahead = None
        while True:
            multi_label_lists = _compute_list_stats(entries, ["list"]).filter(
                F.col("strays") > 0
            )
            list_stats = snapshot(multi_label_lists, total_of=is_oversized.cast("int"))
            entries = entries.join(list_stats.rows, "list")
            if not list_stats.total:
                break
            entries_to_split = entries.filter(is_oversized)
            if lookahead is None:
                lookahead = snapshot(
                    self._outlook(entries_to_split.select("node").distinct())
                ).rows
            split_entries = snapshot(
                self._finer_lists(entries_to_split, lookahead)
            ).rows
            accepted_splits = snapshot(
                _compute_list_stats(split_entries, ["parent", "parent_cost", "list"])
                .groupBy("parent", "parent_cost")
                .agg(F.sum(F.col("cost") + ENTRY_COST * F.col("members")).alias("cost"))
                .filter(F.col("cost") < F.col("parent_cost"))
                .select("parent")
            )
            if not accepted_splits.count:
                break
            finalized.append(
                entries.join(accepted_splits.lookup.toDF("list"), "list", "left_anti")
            )
            entries = split_entries.join(
                accepted_splits.lookup, "parent", "left_semi"
            ).drop("parent", "parent_cost")
        return union_all(entries, *finalized).select(
            "list", "node", "size", "rest", "label", "members", "largest"
        )

    def _first_lists(self) -> DataFrame:
        prefixes = snapshot(
            _add_bundle_positions(self._held)
            .select(
                F.col("shingle").alias("list"),
                "node",
                "size",
                F.col("place").alias("rest"),
            )
            .filter(100 * F.col("rest") >= self._percent * F.col("size"))
        ).rows
        rarer_count = (F.col("size") - F.col("rest")).alias("rarer")
        list_stats = snapshot(
            prefixes.groupBy("list")
            .agg(
                F.count("*").alias("members"),
                F.min("size").alias("smallest"),
                F.min(F.struct(rarer_count, "size", "node", "rest")).alias("pivot"),
            )
            .filter(F.col("members") > 1)
        ).rows
        return (
            prefixes.join(list_stats, "list")
            .filter(
                meets_jaccard_threshold(
                    F.col("rest"), F.col("size"), F.col("smallest"), self._percent
                )
            )
            .select("list", "node", "size", "rest", "pivot")
        )

    def _outlook(self, nodes: DataFrame) -> DataFrame:
        """Return the next bundles (``ahead``) and the position ``beyond`` them, per node ``place``.

        ``ahead`` always ends with a sentinel at position zero, for sharing no further bundle.
        """
        next_bundles = F.collect_list(F.struct("shingle", "place")).over(
            _descending_frequency_window().rowsBetween(-LOOKAHEAD, -1)
        )
        sentinel = F.struct(
            F.lit(None).cast("long").alias("shingle"), F.lit(0).alias("place")
        )
        return _add_bundle_positions(
            self._held.join(nodes, "node", "left_semi")
        ).select(
            "node",
            "place",
            (F.col("place") - F.col("weight")).alias("after"),
            F.concat(next_bundles, F.array(sentinel)).alias("ahead"),
            F.lag("place", LOOKAHEAD + 1)
            .over(_descending_frequency_window())
            .alias("beyond"),
        )

    def _finer_lists(self, entries: DataFrame, lookahead: DataFrame) -> DataFrame:
        """Replicate each entry to a sublist for every bundle that it could share next.

        A copy stays in the parent list, where it is compared only with entries that could not move.
        """

        def max_overlap_from(position: Column) -> Column:
            return F.col("rest") - F.col("after") + position

        def can_meet_threshold(position: Column) -> Column:
            overlap = max_overlap_from(position)
            return meets_jaccard_threshold(
                overlap, F.col("size"), F.greatest("smallest", overlap), self._percent
            )

        def build_entry(*values: Column) -> Column:
            return F.struct(*values).cast(
                "struct<list long, rest long, place long, label long>"
            )

        def build_child_entry(bundle: Column) -> Column:
            position = bundle["place"]
            return build_entry(
                F.xxhash64(key, bundle["shingle"]),
                max_overlap_from(position),
                position,
                label,
            )

        key, label = F.col("list"), F.col("label")
        can_move = F.col("after").isNotNull() & ~can_meet_threshold(
            F.col("beyond")
        ).eqNullSafe(True)
        parent_entry = build_entry(
            key, F.col("rest"), F.lit(0), F.when(can_move, _MOVED).otherwise(label)
        )
        child_entries = F.transform(
            F.filter("ahead", lambda bundle: can_meet_threshold(bundle["place"])),
            build_child_entry,
        )
        return entries.join(lookahead, ["node", "place"], "left").select(
            key.alias("parent"),
            F.col("cost").alias("parent_cost"),
            "node",
            "size",
            F.inline(
                F.concat(
                    F.array(parent_entry),
                    F.when(can_move, child_entries).otherwise(F.array()),
                )
            ),
        )
