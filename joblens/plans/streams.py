"""Structured Streaming jobs that watch a directory for new Parquet files.

By default a job processes the files added since its last run on the same target, then stops and
returns its table. With an ``interval`` it keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from joblens import tables
from joblens.sources.store import AuditStore
from joblens.streaming import executions, files, parameters

_FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": 1000, "recursiveFileLookup": True}


def follow_job_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest a stream of job files, keeping only each job's current version."""
    warehouse = AuditStore(spark, data_dir, target).warehouse
    reader = spark.readStream.schema(tables.WORKSPACE_FILES.schema).options(
        **_FILE_STREAM_OPTIONS
    )
    stream_df = reader.parquet(source)
    files.follow_job_files(stream_df, warehouse, interval).awaitTermination()
    return warehouse.read(files.CURRENT_JOB_FILES.name, files.CURRENT_JOB_FILES.schema)


def follow_parameters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert streamed audit rows into a keyed parameter table, handling duplicates and late data."""
    warehouse = AuditStore(spark, data_dir, target).warehouse
    reader = spark.readStream.schema(tables.PARAMETERS.schema).options(
        **_FILE_STREAM_OPTIONS
    )
    stream_df = reader.parquet(source)
    parameters.follow_parameters(stream_df, warehouse, interval).awaitTermination()
    return warehouse.read(
        parameters.LIVE_PARAMETERS.name, parameters.LIVE_PARAMETERS.schema
    )


def follow_executions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str,
    interval: str | None = None,
) -> DataFrame:
    """Stream the scheduler's log, counting each job's runs and failures per day."""
    store = AuditStore(spark, data_dir, target)
    reader = spark.readStream.schema(tables.EXECUTIONS.schema).options(
        **_FILE_STREAM_OPTIONS
    )
    stream_df = reader.parquet(source)
    registry = store.read(tables.REGISTRY)
    executions.follow_executions(
        stream_df, registry, store.warehouse, interval
    ).awaitTermination()
    return store.read(executions.DAILY_RUNS)
