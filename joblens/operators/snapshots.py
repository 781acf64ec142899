"""Materialize intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from joblens.scratch import new_scratch_path

BROADCAST_ROWS = 20_000
# Matches Spark's default bucket limit.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized to shared storage, with metrics observed during the write."""

    rows: DataFrame
    count: int
    total: int

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a broadcast hint if its row count is small. Assumes narrow rows."""
        return F.broadcast(self.rows) if self.count <= BROADCAST_ROWS else self.rows


def snapshot(df: DataFrame, total_of: Column | None = None) -> Snapshot:
    """Materialize ``df`` to truncate its lineage, counting rows and summing ``total_of``.

    Unlike a checkpoint, a written table has accurate size statistics, so Spark broadcasts it only
    when it is small, and size estimates do not compound across loop iterations.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "snapshot")
    observation = Observation()
    total = F.coalesce(F.sum(F.lit(0) if total_of is None else total_of), F.lit(0))
    metrics = F.count("*").alias("count"), total.alias("total")
    df.observe(observation, *metrics).write.parquet(path)
    return Snapshot(spark.read.schema(df.schema).parquet(path), **observation.get)


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run independent functions in threads so their snapshots overlap, and return the results."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def bucketed_snapshot(
    df: DataFrame,
    key_columns: Sequence[str],
    num_buckets: int,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key_columns`` to avoid later shuffles on that key.

    With ``in_order``, buckets are also sorted by the key, so later sorts on it take a single pass.

    Spark reads bucketing metadata only from catalog tables. The catalog entry is dropped
    immediately, and the files remain in shared storage like those of any snapshot.
    """
    spark = df.sparkSession
    num_buckets = min(num_buckets, MAX_BUCKETS)
    table_name = f"joblens_buckets_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, *key_columns).write.bucketBy(
        num_buckets, *key_columns
    )
    if in_order:
        writer = writer.sortBy(*key_columns)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
