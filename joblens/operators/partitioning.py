"""Partitioning and skew handling for workloads where input size is a poor estimate of cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.operators.merge import disable_broadcast, union_all
from joblens.operators.snapshots import Snapshot, snapshot

TILE_ROWS = 1000
INPUT_BATCH_BYTES = 4 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def ensure_min_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, unique_column)


def limit_input_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python tasks to about ``INPUT_BATCH_BYTES``.

    Spark's default lets a batch hold thousands of whole files. The setting is read only at
    execution time, so it stays set for the session. A user-configured limit is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, INPUT_BATCH_BYTES)


def find_hot_keys(
    dfs: Sequence[DataFrame], key_columns: Sequence[str], threshold: int
) -> Snapshot:
    """Return the keys whose total row count across ``dfs`` exceeds ``threshold``.

    The ``_rows`` column is an array of the key's row count in each DataFrame.
    """
    keys_df = union_all(
        *(df.select(*key_columns, F.lit(i).alias("_frame")) for i, df in enumerate(dfs))
    )
    counts_per_df = F.array(
        *(F.count_if(F.col("_frame") == i) for i in range(len(dfs)))
    )
    counts_df = keys_df.groupBy(*key_columns).agg(
        F.count("*").alias("_total"), counts_per_df.alias("_rows")
    )
    return snapshot(counts_df.filter(F.col("_total") > threshold).drop("_total"))


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on many-to-many keys, salting hot keys on both sides.

    Such a key produces far more output than input, so Spark's skew join handling misses it. Each
    side of a hot key is salted into buckets of about ``TILE_ROWS`` rows, and each pair of buckets
    is joined separately. A row is replicated once per salt bucket on the other side.
    """
    join_keys = list(join_keys)
    hot_keys = find_hot_keys([left, right], join_keys, TILE_ROWS)
    if not hot_keys.count:
        return disable_broadcast(left).join(right, join_keys)
    salted_keys = [*join_keys, "_band0", "_band1"]
    salt_counts = [
        F.greatest(F.ceil(F.col("_rows")[side] / TILE_ROWS), F.lit(1))
        for side in (0, 1)
    ]

    def add_salt(df: DataFrame, side: int, other_side: int) -> DataFrame:
        return (
            df.join(hot_keys.lookup, join_keys, "left")
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), salt_counts[side]).alias(
                    f"_band{side}"
                ),
                F.explode(F.sequence(F.lit(0), salt_counts[other_side] - 1)).alias(
                    f"_band{other_side}"
                ),
            )
            .repartition(get_task_count(df.sparkSession), *salted_keys)
        )

    joined_df = disable_broadcast(add_salt(left, 0, 1)).join(
        add_salt(right, 1, 0), salted_keys
    )
    return joined_df.drop("_band0", "_band1")
