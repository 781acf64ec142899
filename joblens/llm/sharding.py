"""Split documents into size-bounded shards using extendible hashing.

Every row has an *address*, the hash of its key. A bucket holds the addresses that share a bit
prefix. Starting from a single bucket, each bucket that exceeds the size limit splits on its next
bit. As a corpus grows, a row therefore either stays in its shard or moves to a descendant of it.

A bucket ID is its bit prefix with a leading 1 bit, so the root is 1, the children of ``b`` are
``2b`` and ``2b + 1``, and an address is the ID of a bucket at the maximum depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblens.operators.snapshots import snapshot
from joblens.scratch import new_scratch_path

ADDRESS_BITS = 62
# Number of tree levels resolved by each aggregation pass.
LEVELS_PER_PASS = 12
MAX_SHARD_BYTES = 32 * 2**20
ROW_KEY = ("doc_id", "text")


def _hash_address(key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - ADDRESS_BITS).bitwiseOR(
        1 << ADDRESS_BITS
    )


def _ancestor_bucket(bucket: Column, levels_up: Column) -> Column:
    return F.call_function("shiftright", bucket, levels_up)


def build_shard_directory(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Recursively split buckets with more than ``max_bytes`` of text and list the leaf buckets.

    Returns ``shard`` (``s`` followed by the bucket's bit prefix), ``bucket``, ``depth``,
    ``n_documents``, ``n_bytes`` (UTF-8) and ``oversized``. Only rows with equal keys cannot be
    separated: a text over the limit, or duplicates of a row that together exceed it, get a dedicated
    shard flagged ``oversized``. A bucket of exactly ``max_bytes`` fits, a null text counts as zero
    bytes, and null keys hash like any other. Empty buckets are omitted, so an empty input has no
    shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = snapshot(
        documents.select(
            _hash_address(key).alias("address"),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
        )
    ).rows
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = (F.col("depth") == 0) | (
        (F.sum("n_bytes").over(sibling_window) > max_bytes)
        & (F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window))
    )
    directory = None
    for min_depth in range(0, ADDRESS_BITS + 1, LEVELS_PER_PASS):
        max_depth = min(min_depth + LEVELS_PER_PASS - 1, ADDRESS_BITS)
        deepest_bucket = F.shiftright("address", ADDRESS_BITS - max_depth)
        buckets = snapshot(
            pending.groupBy(deepest_bucket.alias("deepest"))
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("n_bytes").alias("n_bytes"),
                F.min("address").alias("lowest"),
                F.max("address").alias("highest"),
            )
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(
                "depth",
                _ancestor_bucket(F.col("deepest"), max_depth - F.col("depth")).alias(
                    "bucket"
                ),
            )
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_bytes").alias("n_bytes"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
            )
            .withColumn("exists", parent_splits)
            .filter(F.col("exists"))
            .withColumn("oversized", F.col("n_bytes") > max_bytes)
            .withColumn(
                "splits", F.col("oversized") & (F.col("lowest") < F.col("highest"))
            )
        ).rows
        leaf_buckets = buckets.filter(~F.col("splits"))
        directory = (
            leaf_buckets if directory is None else directory.unionByName(leaf_buckets)
        )
        buckets_to_split = buckets.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("bucket")
        if buckets_to_split.isEmpty():
            break
        pending = snapshot(
            pending.join(
                buckets_to_split, deepest_bucket == F.col("bucket"), "left_semi"
            )
        ).rows
    shard_name = F.concat(F.lit("s"), F.substr(F.bin("bucket"), F.lit(2)))
    return directory.select(
        shard_name.alias("shard"),
        "bucket",
        "depth",
        "n_documents",
        "n_bytes",
        "oversized",
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    max_bytes: int = MAX_SHARD_BYTES,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Write every row to its shard and return a DataFrame that reads the written shards.

    Each shard from ``build_shard_directory`` becomes one Parquet file in
    ``folder/shards/shard=NAME``. The shard directory is written last, to ``folder/directory``, and
    serves as the completion marker. Neither path may already exist. All columns are preserved,
    except that an existing ``shard`` column is overwritten.

    The rows are shuffled once, on the address prefix at the minimum shard depth. This co-locates
    each shard with its few directory entries in one task, so the directory is never collected.
    """
    spark = documents.sparkSession
    directory = build_shard_directory(documents, max_bytes, key)
    min_depth = directory.agg(F.min("depth")).first()[0] or 0
    directory_entries = directory.select(
        _ancestor_bucket(F.col("bucket"), F.col("depth") - min_depth).alias("root"),
        "shard",
        "bucket",
        "depth",
    )
    sharded = (
        documents.select(
            _hash_address(key).alias("address"), F.struct("*").alias("row")
        )
        .withColumn("root", F.shiftright("address", ADDRESS_BITS - min_depth))
        .repartition("root")
        .join(directory_entries, "root")
        .filter(
            _ancestor_bucket(F.col("address"), ADDRESS_BITS - F.col("depth"))
            == F.col("bucket")
        )
        .select(F.col("row").withField("shard", F.col("shard")).alias("row"))
        .select("row.*")
    )
    sharded.write.partitionBy("shard").parquet(f"{folder}/shards", compression="zstd")
    directory.write.parquet(f"{folder}/directory")
    return spark.read.schema(sharded.schema).parquet(f"{folder}/shards")


def shard_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each document's shard and that shard's size."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = folder or new_scratch_path(spark, "shards")
    sharded = write_shards(documents, folder)
    directory = spark.read.parquet(f"{folder}/directory").select(
        "shard",
        "depth",
        F.col("n_documents").alias("shard_documents"),
        F.col("n_bytes").alias("shard_bytes"),
        "oversized",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        sharded.select("doc_id", n_bytes.alias("n_bytes"), "shard")
        .join(directory, "shard")
        .select("doc_id", "n_bytes", *directory.columns)
    )
