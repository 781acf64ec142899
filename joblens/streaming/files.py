"""Ingest a stream of job files, keeping only the current version of each job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from joblens.functions.flags import flag
from joblens.ingest.shredding import extract_active_nodes, select_component_rows, unnest
from joblens.operators.merge import delete_matching, keep_matching
from joblens.operators.partitioning import ensure_min_parallelism
from joblens.plans.steps import Step
from joblens.sources import workspace
from joblens.sources.warehouse import Partitions, PartitionUpdate, Warehouse
from joblens.streaming.tables import build_reject_step, start
from joblens.tables import Table

# Staging table for the parsed files of the latest micro-batch.
BATCH_FILES = "live_batch_files"
# This table's side output holds the quarantined files from all micro-batches.
ARRIVED_FILES = "live_arrived_files"
CURRENT_JOB_FILES = Table(
    "live_job_files",
    "namejob nameproject version file_path files:long active_nodes:long parameters:long",
    ("namejob",),
)
CURRENT_JOB_PARAMETERS = Table(
    "live_job_parameters",
    """file_path nameproject namejob aud_componentname aud_componentvalue aud_field
    aud_nameelementnode aud_show:flag aud_valueelementnode""",
)

_PARSED_PARTS = ("parameters",)


def follow_job_files(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the current file and parameters of each job.

    ``CURRENT_JOB_FILES`` holds the current file per job name, its node and parameter counts, and
    the number of valid ``files`` received. ``CURRENT_JOB_PARAMETERS`` holds those files' parameters;
    rows from superseded files are deleted. File paths in the stream must be unique.
    """
    warehouse, identity_schema = (
        warehouse.as_sole_writer(),
        workspace.build_document_schema(()),
    )

    def plan_batch(batch_df: DataFrame, _run_id: str) -> list[list[Step]]:
        def parse_batch() -> DataFrame:
            repartitioned_df = ensure_min_parallelism(batch_df, "file_path")
            return workspace.parse_files(
                repartitioned_df, [workspace.JOB_ITEM], _PARSED_PARTS
            )

        def read_staged_files() -> DataFrame:
            return warehouse.read(
                BATCH_FILES, workspace.build_document_schema(_PARSED_PARTS)
            )

        def read_affected_partitions(table: Table) -> tuple[DataFrame, Partitions]:
            job_names_df = read_staged_files().select(F.col("name").alias(table.owner))
            partitions = warehouse.partitions_of(table.name, job_names_df)
            return (
                warehouse.read(table.name, table.schema, partitions=partitions),
                partitions,
            )

        def build_files_update() -> PartitionUpdate:
            parameter_count = F.aggregate(
                "nodes",
                F.lit(0).cast("long"),
                lambda acc, node: acc + F.size(node["parameters"]),
            )
            incoming_df = read_staged_files().select(
                F.col("name").alias("namejob"),
                "nameproject",
                "version",
                "file_path",
                F.lit(1).alias("files"),
                F.size("nodes").alias("active_nodes"),
                parameter_count.alias("parameters"),
            )
            file_struct = F.struct(
                "nameproject", "version", "file_path", "active_nodes", "parameters"
            )
            existing_df, partitions = read_affected_partitions(CURRENT_JOB_FILES)
            merged_df = (
                existing_df.unionByName(incoming_df)
                .groupBy("namejob", "version")
                .agg(
                    F.min_by(file_struct, "file_path").alias("held"),
                    F.sum("files").alias("files"),
                )
                .groupBy("namejob")
                .agg(
                    F.max_by("held", "version").alias("held"),
                    F.sum("files").alias("files"),
                )
                .select("namejob", "files", "held.*")
            )
            return PartitionUpdate(merged_df, CURRENT_JOB_FILES.owner, partitions)

        def build_parameters_update() -> PartitionUpdate:
            incoming_df = select_component_rows(
                unnest(
                    extract_active_nodes(read_staged_files()),
                    "node_parameters",
                    "parameter",
                ),
                aud_field="parameter_field",
                aud_nameelementnode="parameter_name",
                aud_show=flag("parameter_show"),
                aud_valueelementnode="parameter_value",
            ).select(*CURRENT_JOB_PARAMETERS.column_names)
            (existing_df, partitions), (current_files_df, _) = read_affected_partitions(
                CURRENT_JOB_PARAMETERS
            ), read_affected_partitions(CURRENT_JOB_FILES)
            job_names_df = read_staged_files().select(F.col("name").alias("namejob"))
            candidates_df = keep_matching(existing_df, job_names_df).unionByName(
                incoming_df
            )
            merged_df = delete_matching(existing_df, job_names_df).unionByName(
                keep_matching(candidates_df, current_files_df.select("file_path"))
            )
            return PartitionUpdate(merged_df, CURRENT_JOB_PARAMETERS.owner, partitions)

        return [
            [Step("parse", BATCH_FILES, parse_batch)],
            [
                Step("upsert", CURRENT_JOB_FILES.name, build_files_update),
                build_reject_step(
                    ARRIVED_FILES,
                    partial(warehouse.rejects, BATCH_FILES, identity_schema),
                ),
            ],
            [Step("upsert", CURRENT_JOB_PARAMETERS.name, build_parameters_update)],
        ]

    return start(files_df, warehouse, CURRENT_JOB_FILES.name, plan_batch, interval)
