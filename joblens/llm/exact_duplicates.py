"""Exact deduplication that uses salting to handle skew from heavily duplicated texts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _group_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_content = pa.Table.from_batches([batch]).group_by(
            "content", use_threads=False
        )
        aggregated = by_content.aggregate([("doc_id", "list")])
        yield from pa.table(
            {"content": aggregated["content"], "members": aggregated["doc_id_list"]}
        ).to_batches()


def find_exact_duplicates(
    documents: DataFrame, salts: int = 64, digest: Column | None = None
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Duplicates are aggregated in three stages, so that no task processes every copy of a text:
    within each scan batch, within ``salts`` buckets per digest, and across the representatives of
    those buckets. Every stage compares the full text. The ``digest``, an expression over the
    binary column ``content`` (SHA-256 by default), is only used to co-locate candidate duplicates.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.
    Null text is treated as an empty string, and long texts are not truncated. A null ``doc_id``
    ranks lowest. Duplicate rows each count, and exactly one row per group is ``kept`` even when ids
    tie. Other columns are ignored, and empty input produces an empty result.
    """
    contents = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("content"),
    )
    batch_groups = (
        contents.mapInArrow(
            _group_duplicates_in_batches, "content binary, members array<long>"
        )
        .withColumn("members", F.sort_array("members", asc=False))
        .withColumn("local_id", F.col("members")[0])
        .withColumn("digest", F.sha2("content", 256) if digest is None else digest)
        .withColumn("salt", F.pmod(F.xxhash64("local_id"), F.lit(salts)))
    )

    # On a hash collision, ``variant`` distinguishes the different texts that share a digest.
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    salt_window = Window.partitionBy("digest", "salt", "variant").orderBy(
        F.desc("local_id")
    )
    full_salt_window = salt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    salted = batch_groups.withColumn("variant", variant).withColumns(
        {
            "place": F.row_number().over(salt_window),
            "salt_id": F.max("local_id").over(full_salt_window),
            "salt_size": F.sum(F.size("members")).over(full_salt_window),
        }
    )

    # Shuffle text only for each bucket's representative. Other rows get single-row partitions.
    is_representative = F.col("place") == 1
    cross_salt_window = Window.partitionBy("digest", "content", "bystander")
    combined = salted.withColumns(
        {
            "content": F.when(is_representative, F.col("content")),
            "bystander": F.when(
                ~is_representative, F.struct("salt", "variant", "place")
            ),
        }
    ).withColumns(
        {
            "keep_id": F.max("salt_id").over(cross_salt_window),
            "group_size": F.sum("salt_size").over(cross_salt_window),
        }
    )

    # Propagate each representative's result to the other rows in its salt bucket.
    propagation_window = Window.partitionBy("digest", "salt", "variant")
    resolved = combined.select(
        "members",
        "digest",
        "place",
        F.max("keep_id").over(propagation_window).alias("keep_id"),
        F.max("group_size").over(propagation_window).alias("group_size"),
    )
    is_kept = (
        is_representative
        & (F.col("position") == 0)
        & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    return resolved.select(
        "*", F.posexplode("members").alias("position", "doc_id")
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained id and the size of each document's duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_exact_duplicates(documents).withColumnRenamed("digest", "text_sha256")
