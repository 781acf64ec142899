"""Aggregate the scheduler's execution log stream into daily run and failure counts per job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from joblens.ingest.upkeep import get_registered_jobs
from joblens.operators.constraints import REJECT_REASON, reject_null_keys
from joblens.operators.merge import keep_matching, mark_matching
from joblens.plans.steps import Step
from joblens.sources.warehouse import Partitions, PartitionUpdate, Warehouse
from joblens.streaming.tables import build_reject_step, start
from joblens.tables import JOB, Table

_JOB_DAY_KEY = (*JOB, "run_day")

SEEN_EXECUTIONS = Table(
    "live_executions",
    "nameproject namejob run_day:date execution_id:long failed:flag last_start:time",
    (*_JOB_DAY_KEY, "execution_id"),
)
DAILY_RUNS = Table(
    "live_daily_runs",
    """nameproject namejob run_day:date runs:long failed_runs:long last_start:time
    is_registered:flag""",
    _JOB_DAY_KEY,
)
REJECTED_EXECUTIONS = "live_executions_rejected"


def follow_executions(
    executions_df: DataFrame,
    registry_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains ``DAILY_RUNS`` from the scheduler's log.

    The table holds distinct and failed run counts per job and day, and whether the job is
    registered. An execution is logged several times, possibly weeks apart, so executions are
    deduplicated into ``SEEN_EXECUTIONS`` and each micro-batch recomputes the days it affects.
    """
    warehouse = warehouse.as_sole_writer()

    def plan_batch(batch_df: DataFrame, _run_id: str) -> list[list[Step]]:
        checked_df = reject_null_keys(
            batch_df, ["generatedprojectname", "jobname", "started_at"]
        )
        valid_df = checked_df.filter(F.col(REJECT_REASON).isNull()).select(
            F.col("generatedprojectname").alias("nameproject"),
            F.col("jobname").alias("namejob"),
            F.col("started_at").cast("date").alias("run_day"),
            "execution_id",
            F.col("run_status")
            .isin("ERROR", "KILLED")
            .eqNullSafe(True)
            .alias("failed"),
            F.col("started_at").alias("last_start"),
        )

        def read_affected_partitions() -> tuple[DataFrame, Partitions]:
            partitions = warehouse.partitions_of(SEEN_EXECUTIONS.name, valid_df)
            existing_df = warehouse.read(
                SEEN_EXECUTIONS.name, SEEN_EXECUTIONS.schema, partitions=partitions
            )
            return existing_df, partitions

        def build_executions_update() -> PartitionUpdate:
            existing_df, partitions = read_affected_partitions()
            merged_df = (
                existing_df.unionByName(valid_df)
                .groupBy(*SEEN_EXECUTIONS.key)
                .agg(
                    F.bool_or("failed").alias("failed"),
                    F.max("last_start").alias("last_start"),
                )
            )
            return PartitionUpdate(merged_df, SEEN_EXECUTIONS.owner, partitions)

        def build_daily_runs_update() -> PartitionUpdate:
            job_days_df, (existing_df, _) = (
                valid_df.select(*_JOB_DAY_KEY),
                read_affected_partitions(),
            )
            counts_df = (
                keep_matching(existing_df, job_days_df)
                .groupBy(*_JOB_DAY_KEY)
                .agg(
                    F.count("*").alias("runs"),
                    F.count_if("failed").alias("failed_runs"),
                    F.max("last_start").alias("last_start"),
                )
            )
            daily_runs_df = mark_matching(
                counts_df, get_registered_jobs(registry_df), "is_registered"
            )
            return warehouse.replacing(
                DAILY_RUNS.name, DAILY_RUNS.owner, job_days_df, daily_runs_df
            )

        return [
            [
                Step("upsert", SEEN_EXECUTIONS.name, build_executions_update),
                build_reject_step(REJECTED_EXECUTIONS, lambda: checked_df),
            ],
            [Step("upsert", DAILY_RUNS.name, build_daily_runs_update)],
        ]

    return start(executions_df, warehouse, DAILY_RUNS.name, plan_batch, interval)
