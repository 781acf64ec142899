"""Boilerplate line removal and rule-based document quality filtering.

``drop_boilerplate_lines`` removes lines that repeat across many pages of a host.
``evaluate_quality`` decides which documents to keep. Both count 64-bit line hashes per host, so
counting never shuffles text. Both also tolerate skewed hosts and lines: counts are partially
aggregated before the shuffle, and the joins are between plain tables, so Spark can split hot keys.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from joblens.operators.snapshots import snapshot

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

_NUMBER = re.compile(r"[0-9]+")
_METRICS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "lines": pa.list_(
            pa.struct({"position": pa.int32(), "line": pa.int64(), "words": pa.int32()})
        ),
    }
)


def _page_key(host_column: str) -> Column:
    """Build a join key that tolerates null or duplicate ids; a struct makes the join null-safe."""
    return F.struct("doc_id", F.xxhash64(host_column, "text").alias("content_hash"))


def _remove_lines(pages: DataFrame) -> DataFrame:
    """Remove the lines at the ``removed`` positions from ``row.text``, in linear time."""
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda i: F.col("lines")[i]), "\n"
    )
    has_removals = F.size("removed") > 0
    text = F.when(has_removals, cleaned_text).otherwise(F.col("row.text"))
    return pages.withColumn(
        "lines", F.when(has_removals, F.split("row.text", "\n"))
    ).select(F.col("row").withField("text", text).alias("row"), "removed")


def drop_boilerplate_lines(
    documents: DataFrame,
    host_column: str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    count_column: str | None = "n_removed_lines",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site
    would qualify. Text is split on line feeds, and lines are trimmed before comparison. A line
    counts once per page. Blank lines and lines at exactly ``max_ratio`` are kept. With
    ``copies_count_once``, identical texts within a host are deduplicated before counting, so a
    copied article is not mistaken for boilerplate. Long texts are processed without truncation,
    in time linear in their line count.

    Returns every input row with the cleaned ``text``. Unless ``count_column`` is None, that column
    is added or overwritten with the number of removed lines. Null text stays null, and a page with
    all lines removed becomes empty; both count as pages. Rows with a null host are grouped as one
    site. Duplicate rows count as separate pages, a null ``doc_id`` is allowed, and empty input
    produces an empty result.
    """

    def hash_unless_blank(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    pages = snapshot(
        documents.select(
            _page_key(host_column).alias("page"),
            F.xxhash64(host_column).alias("site"),
            F.transform(F.split("text", "\n"), hash_unless_blank).alias("lines"),
        )
    ).rows
    pages_to_count = pages
    if copies_count_once:
        contents = pages.select("page.content_hash", "site", "lines")
        pages_to_count = snapshot(
            contents.dropDuplicates(["content_hash", "site"])
        ).rows
    site_sizes = pages_to_count.groupBy("site").agg(F.count("*").alias("site_pages"))
    frequent_lines = (
        pages_to_count.select(
            "site", F.explode(F.array_distinct("lines")).alias("line")
        )
        .where(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    boilerplate = snapshot(
        frequent_lines.join(snapshot(site_sizes).rows, "site")
        .where(F.col("line_pages") / F.col("site_pages") > max_ratio)
        .select("site", "line")
    ).rows
    removals = (
        pages.select("page", "site", F.posexplode("lines").alias("position", "line"))
        .join(boilerplate, ["site", "line"])
        .groupBy("page")
        .agg(F.collect_set("position").alias("removed"))
    )
    rows = documents.select(
        _page_key(host_column).alias("page"), F.struct("*").alias("row")
    )
    cleaned = _remove_lines(rows.join(removals, "page", "left"))
    if count_column:
        n_removed = F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
        cleaned = cleaned.withColumn(
            "row", F.col("row").withField(count_column, n_removed)
        )
    return cleaned.select("row.*")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated n-grams. A line is removed as boilerplate if it appears in more than
    ``max_line_documents`` of a host's documents and in more than ``max_line_share`` of them. After
    removal, at least ``min_words`` words and ``min_remaining_share`` of all words must remain.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.03
    min_remaining_share: float = 0.3


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams of ``WINDOW_WORDS`` words that occur more than once."""
    ngrams = list(zip(*(words[start:] for start in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    covered = covered_until = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            covered += start + WINDOW_WORDS - max(start, covered_until)
            covered_until = start + WINDOW_WORDS
    return covered


def _compute_metrics(content: bytes) -> dict:
    words, lines, distinct_lines = [], [], set()
    for position, line in enumerate(content.split(b"\n")):
        if line_words := line.split():
            line_text = b" ".join(line_words).decode(errors="replace")
            normalised = _NUMBER.sub("0", line_text.casefold())
            line_hash = xxhash.xxh3_64_intdigest(normalised.encode()) - 2**63
            lines.append((position, line_hash, len(line_words)))
            distinct_lines.add(line)
            words += line_words
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(content) - len(content.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(distinct_lines),
        "n_repeat_words": _count_repeated_words(words),
        "lines": lines,
    }


def _compute_metrics_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _compute_metrics(content.as_py() or b"") for content in batch["content"]
        ]
        metrics = pa.RecordBatch.from_pylist(rows, _METRICS_SCHEMA)
        yield pa.record_batch(
            [batch["page"], batch["site"], *metrics.columns],
            ["page", "site", *_METRICS_SCHEMA.names],
        )


def evaluate_quality(
    documents: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, detect per-host boilerplate, and flag the documents to keep.

    Lines are compared after normalising case, whitespace and numbers. Identical texts within a host
    are deduplicated before counting, so copies do not turn each other's lines into boilerplate.

    Returns one row per input row:

    * ``doc_id`` and ``page``, the join key used by ``apply_quality_rules``;
    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words``;
    * ``base_failed``: the document is too short or too repetitive before boilerplate removal;
    * ``removed`` (the positions of its boilerplate lines) and ``n_remaining_words``;
    * ``depleted``: too few words remain after boilerplate removal;
    * ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Null text has zero words and fails. Long texts are not truncated. A value exactly at a threshold
    passes. Rows with a null host are grouped as one site. Duplicate rows get the same result, a
    null ``doc_id`` is allowed, other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select(
        _page_key(host_column).alias("page"),
        F.xxhash64(host_column).alias("site"),
        F.col("text").cast("binary").alias("content"),
    )
    schema = StructType(
        [*texts.drop("content").schema, *from_arrow_schema(_METRICS_SCHEMA)]
    )
    metrics = snapshot(texts.mapInArrow(_compute_metrics_batches, schema)).rows

    distinct_documents = snapshot(
        metrics.select("page.content_hash", "site", "lines").dropDuplicates(
            ["content_hash", "site"]
        )
    ).rows
    site_sizes = distinct_documents.groupBy("site").agg(
        F.count("*").alias("site_documents")
    )
    frequent_lines = (
        distinct_documents.select(
            "site", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_documents"))
        .where(F.col("line_documents") > thresholds.max_line_documents)
    )
    boilerplate = snapshot(
        frequent_lines.join(snapshot(site_sizes).rows, "site")
        .where(
            F.col("line_documents") / F.col("site_documents")
            > thresholds.max_line_share
        )
        .select("site", "line")
    ).rows
    removals = snapshot(
        distinct_documents.select("content_hash", "site", F.inline("lines"))
        .join(boilerplate, ["site", "line"])
        .groupBy("content_hash", "site")
        .agg(
            F.sort_array(F.collect_list("position")).alias("removed"),
            F.sum("words").alias("removed_words"),
        )
    ).rows

    n_words = F.col("n_words")
    n_remaining = F.col("n_remaining_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return (
        metrics.withColumn("content_hash", F.col("page.content_hash"))
        .join(removals, ["content_hash", "site"], "left")
        .select(
            "page.doc_id",
            "page",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            ((n_words < thresholds.min_words) | too_repetitive).alias("base_failed"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
            (n_words - F.coalesce("removed_words", F.lit(0))).alias(
                "n_remaining_words"
            ),
        )
        .withColumn(
            "depleted",
            (n_remaining < thresholds.min_words)
            | (
                F.try_divide(n_remaining, n_words) < thresholds.min_remaining_share
            ).eqNullSafe(True),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def apply_quality_rules(
    documents: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns and boilerplate removed."""
    quality_results = evaluate_quality(documents, host_column, thresholds)
    passing_pages = (
        quality_results.where(F.col("kept"))
        .select("page", "removed")
        .dropDuplicates(["page"])
    )
    rows = documents.select(
        _page_key(host_column).alias("page"), F.struct("*").alias("row")
    )
    return _remove_lines(rows.join(passing_pages, "page")).select("row.*")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its source's boilerplate lines removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_boilerplate_lines(documents.select("doc_id", "source", "text"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return evaluate_quality(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "depleted",
        F.size("removed").cast("long").alias("n_removed_lines"),
        "n_remaining_words",
    )
