"""Mix data sources according to target weights, using a low-discrepancy schedule.

The mix is a sequence of *slots*. Each source's documents are shuffled into a stream, truncated at
the source's target word count and split into fixed-size *blocks*; only the last block may be
shorter. Slots get points from the golden ratio sequence: the fractional parts of successive
multiples of the golden ratio. The points are sorted and assigned to sources by cumulative block
count, and a source's k-th slot holds its k-th block. Every source therefore gets exactly the slots
it needs, and the points are distributed evenly enough that any contiguous range of the mix, not
just the mix as a whole, is within a few slots of the target weights.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblens.llm.ranking import add_prefix_sum, integer_divide
from joblens.operators.snapshots import Snapshot, snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Use a decimal because a double would lose fractional precision at high slot indices.
GOLDEN_FRACTION = Decimal("0.618033988749894848")
# Number of ranges each source is split into so that prefix sums can run in parallel.
NUM_RANGES = 1024

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A mix plan, keyed by ``document``: a struct of the id and a hash of source and text.

    ``documents`` has one row per document: ``document``, ``source``, ``size``, ``source_size``,
    ``target`` (the source's target word count) and ``taken`` (the document's word count in the mix,
    including repeats).

    ``schedule`` has one row per document chunk in a slot: ``slot``, ``slot_offset``,
    ``source``, ``document``, ``size``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    schedule: DataFrame


def _document_key() -> Column:
    # Match the key's type as read back from a file, or joining on it would reshuffle the texts.
    key = F.struct("doc_id", F.xxhash64("source", "text"))
    return key.cast("struct<doc_id: long, content_hash: long>")


def _add_prefix_sum(
    df: DataFrame, value_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``value_col`` within each ``source_rank``.

    Rows are ordered by ``range`` and then by ``order_cols``. Each window partition holds either one
    range of a source or one total per range, so no task has to process an entire source.
    """
    frame = (Window.unboundedPreceding, -1)
    range_window = (
        Window.partitionBy("source_rank").orderBy("range").rowsBetween(*frame)
    )
    row_window = (
        Window.partitionBy("source_rank", "range")
        .orderBy(*order_cols)
        .rowsBetween(*frame)
    )
    offsets = (
        df.groupBy("source_rank", "range")
        .agg(F.sum(value_col).alias("total"))
        .select(
            "source_rank", "range", F.sum("total").over(range_window).alias("offset")
        )
    )
    sum_within_range = F.coalesce(F.sum(value_col).over(row_window), F.lit(0))
    return (
        df.withColumn("preceding", sum_within_range)
        .join(offsets, ["source_rank", "range"])
        .withColumn("preceding", F.col("preceding") + F.coalesce("offset", F.lit(0)))
        .drop("offset")
    )


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight, iteratively redistributing any excess over a ``cap``."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = (
            sources.filter(F.col("weight") > 0)
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if n_capped <= prev_n_capped or uncapped_weight is None:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    block_words: int,
) -> Snapshot:
    """Compute each source's ``target``, rounded target (``words``) and offset (``blocks_before``).

    The snapshot's total is the number of blocks across all sources.
    """
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0))
    else:
        weight_index = (F.col("source_rank") % len(weights)).cast("int")
        weight = F.get(F.lit([float(w) for w in weights]), weight_index)
    source_sizes = snapshot(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        F.col("source_size"),
    )
    weighted_sources = snapshot(
        add_prefix_sum(
            source_sizes.rows, "source_rank", [F.asc_nulls_last("source")]
        ).withColumns(
            {"weight": weight.cast("double"), "cap": max_repeats * F.col("source_size")}
        )
    ).rows
    words_per_weight = _compute_words_per_weight(
        weighted_sources, share * source_sizes.total
    )
    n_blocks = integer_divide(F.col("words") + block_words - 1, block_words)
    targets = weighted_sources.withColumn(
        "target",
        F.least(F.col("cap").cast("double"), F.col("weight") * words_per_weight),
    ).withColumn("words", F.round("target").cast("long"))
    return snapshot(
        add_prefix_sum(targets, "blocks_before", ["source_rank"], amount=n_blocks),
        n_blocks,
    )


def _rank_slots(point_sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots.

    ``point_sources`` maps each ``point_rank`` to a ``source_rank``.
    """
    points = point_sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"),
        ((F.col("id") + 1).cast("decimal(18, 0)") * F.lit(GOLDEN_FRACTION) % 1).alias(
            "point"
        ),
    )
    assigned_slots = snapshot(
        add_prefix_sum(points, "point_rank", ["point", "slot"])
        .join(point_sources, "point_rank")
        .select(
            "slot",
            "source_rank",
            integer_divide("slot", n_slots // NUM_RANGES + 1).alias("range"),
            F.lit(1).alias("blocks"),
        )
    ).rows
    ranked_slots = _add_prefix_sum(assigned_slots, "blocks", ["slot"])
    return ranked_slots.select("slot", "source_rank", F.col("preceding").alias("block"))


def _build_shuffled_blocks(
    doc_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into chunks at block boundaries."""
    n_epochs = integer_divide(
        F.col("words") + F.col("source_size") - 1, F.col("source_size")
    )
    doc_epochs = (
        doc_targets.filter((F.col("size") > 0) & (F.col("words") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("draw", F.xxhash64("document", "epoch", F.lit(seed)))
        .withColumn(
            "range", F.col("epoch") * NUM_RANGES + F.pmod("draw", F.lit(NUM_RANGES))
        )
        .drop("source_size", "target")
    )
    start = F.col("preceding")
    end = F.least(F.col("preceding") + F.col("size"), "words")
    blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    chunk_start = F.greatest(start, block_start)
    return (
        _add_prefix_sum(doc_epochs, "size", ["draw", "document"])
        .filter(start < end)
        .withColumn("block", F.explode(blocks))
        .select(
            "source_rank",
            "blocks_before",
            "block",
            (chunk_start - block_start).alias("slot_offset"),
            "source",
            "document",
            "size",
            "epoch",
            (chunk_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - chunk_start).alias("n_words"),
        )
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Schedule a fraction ``share`` of the corpus's words, sampling sources by weight.

    ``weights`` is either a mapping from source to weight (missing sources get zero) or a sequence
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_repeats`` times its word count, and the excess is redistributed to the others by weight.
    Every source, however small, meets its target to the nearest word, and all its documents are
    used before any is repeated. The block size is ``block_words`` regardless of corpus size. The
    text column never goes through a Spark shuffle, and the same rows and ``seed`` produce the same
    mix regardless of storage layout.

    Null and empty texts have size zero and are never scheduled; long texts span multiple blocks.
    A null source is treated as a regular source. Ties in the random order are broken by id and
    content hash. Rows are deduplicated on id, source and text, and a null ``doc_id`` is allowed.
    Other columns are ignored, and empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_repeats < 1
        or block_words < 1
    ):
        raise ValueError(
            "needs weights and a share of zero or more, and repeats and blocks of one"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = snapshot(
        documents.select(
            _document_key().alias("document"), "source", word_count.alias("size")
        ).distinct()
    ).rows
    sources = _compute_source_targets(
        doc_sizes, weights, share, max_repeats, block_words
    )

    source_lookup = sources.lookup.withColumnRenamed("source", "name").drop(
        "weight", "cap"
    )
    doc_targets = snapshot(
        doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
            "name"
        )
    ).rows
    chunks = snapshot(_build_shuffled_blocks(doc_targets, block_words, seed)).rows
    point_sources = chunks.filter(F.col("slot_offset") == 0).select(
        "source_rank", (F.col("blocks_before") + F.col("block")).alias("point_rank")
    )
    schedule = chunks.join(
        _rank_slots(point_sources, sources.total), ["source_rank", "block"]
    ).select(
        "slot",
        "slot_offset",
        "source",
        "document",
        "size",
        "epoch",
        "first_word",
        "n_words",
    )
    usage = schedule.groupBy("document").agg(F.sum("n_words").alias("taken"))
    planned_docs = doc_targets.join(usage, "document", "left").select(
        "document",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )
    return MixPlan(planned_docs, schedule)


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix as whole documents with all columns, one row per occurrence, in slot order.

    A source's last block may end partway through a document. That document is included if at least
    half of it was scheduled.
    """
    occurrences = (
        mix.schedule.groupBy("document", "epoch", "size")
        .agg(
            F.min(F.struct("slot", "slot_offset")).alias("begins"),
            F.sum("n_words").alias("scheduled"),
        )
        .filter(2 * F.col("scheduled") >= F.col("size"))
    )
    return (
        documents.select(_document_key().alias("document"), F.struct("*").alias("row"))
        .dropDuplicates(["document"])
        .join(occurrences, "document")
        .orderBy("begins.slot", "begins.slot_offset")
        .select("row.*")
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document with round-robin source weights of 1, 2 and 3."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(documents, weights=(1, 2, 3)).documents.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )
