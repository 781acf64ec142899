"""The lineage stage: jobs that write a full set of lineage tables.

Each table is updated atomically, so reruns never create duplicates. On an existing target, a run
recomputes only the partitions whose audit data has changed since the last run.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest import loads, upkeep
from joblens.lineage import plain, trees
from joblens.lineage.aggregates import AGGREGATION_TABLE
from joblens.lineage.mappers import (
    LineageTable,
    Mappers,
    count_rows_per_mapper,
    load_mappers,
)
from joblens.lineage.usage import compute_input_fanout
from joblens.operators.constraints import REJECT_REASON
from joblens.operators.merge import keep_matching, mark_matching, union_all
from joblens.operators.snapshots import snapshot
from joblens.plans import renewal
from joblens.plans.ingest import PARSED_FILES, Ingest
from joblens.plans.steps import Step, run_without_resume, run_steps
from joblens.sources import workspace
from joblens.sources.folders import list_folder_tree
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import PartitionUpdate, empty_frame
from joblens.tables import JOB, PLAIN_MAPPER, XML_MAPPER, Table

INPUT_REACH_TABLE = "aud_agg_tmapinputreach"
PRE_INGEST_LINEAGE_TABLE = "lineage_before_ingest"

# Tables included in the audit's change report. The others depend on the stored row order.
COMPARED_TABLES = (
    plain.INPUT_OUTPUT,
    plain.INPUT_JOIN,
    plain.INPUT_FILTER,
    plain.INPUT_VARIABLE,
    plain.VARIABLE_OUTPUT,
    plain.VARIABLE_FILTER,
    plain.INPUT_COUNTS,
    trees.INPUT_OUTPUT,
    trees.INPUT_JOIN,
    trees.INPUT_FILTER,
    trees.INPUT_VARIABLE,
    trees.INPUT_COUNTS,
)


def _run(
    store: AuditStore,
    mapper_type: str,
    tables_by_metric: dict[str, LineageTable],
    inputs: LineageTable,
    whole_word: bool,
) -> DataFrame:
    warehouse = store.warehouse
    lineage_tables = renewal.MAPPER_TABLES[mapper_type]
    run_steps(
        warehouse,
        renewal.build_mapper_steps(store, mapper_type, lineage_tables, whole_word),
    )
    dfs_by_metric = {
        metric: warehouse.read(table.name) for metric, table in tables_by_metric.items()
    }
    mappers = load_mappers(store, mapper_type)
    return count_rows_per_mapper(mappers, dfs_by_metric, warehouse.read(inputs.name))


def mapper_lineage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    whole_word: bool = False
) -> DataFrame:
    """Write the nine lineage tables for plain mappers and return row counts per mapper."""
    store = AuditStore(spark, data_dir, target)
    return _run(
        store, PLAIN_MAPPER, plain.COUNTED_TABLES, plain.INPUT_COUNTS, whole_word
    )


def xml_mapper_lineage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    whole_word: bool = False
) -> DataFrame:
    """Write the seven lineage tables for XML mappers and return row counts per mapper."""
    store = AuditStore(spark, data_dir, target)
    return _run(store, XML_MAPPER, trees.COUNTED_TABLES, trees.INPUT_COUNTS, whole_word)


def aggregate_lineage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return each aggregator's input-to-output column lineage and aggregate functions."""
    store = AuditStore(spark, data_dir, target)
    run_steps(store.warehouse, renewal.build_aggregation_steps(store))
    return store.warehouse.read(AGGREGATION_TABLE)


def renew_lineage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    whole_word: bool = False
) -> DataFrame:
    """Incrementally refresh all 17 lineage tables from the audit and return their row counts.

    Run this job after a sync, load or purge. It reads and rewrites only the changed partitions,
    and after an interruption it processes only the remaining tables.
    """
    store = AuditStore(spark, data_dir, target)
    renewal.refresh_lineage_tables(store, whole_word)
    return store.warehouse.row_counts(renewal.LINEAGE_TABLES)


def audit_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str | None = None
) -> DataFrame:
    """Ingest a new export, refresh all 17 lineage tables and report lineage changes per job.

    The export is the folder tree ``source``, or by default the input table of files. Lineage
    missing from the target is first derived from the stored audit. Returns the number of links
    ``kept``, ``added`` and ``removed`` per table and job. The previous links are saved under the
    run ID, so rerunning the same export, even after an interruption, completes the run and returns
    the same report. An export that reverts to an earlier state is loaded and reported as a new run.
    """
    store = AuditStore(spark, data_dir, target)
    warehouse = store.warehouse
    get_files = (
        store.export if source is None else partial(list_folder_tree, spark, source)
    )
    ingest = Ingest(store, get_files, loads.ALL_LOADS, job="audit_cycle")

    def read_link_digests() -> DataFrame:
        # Keys may contain entire expressions, so compare them by digest.
        link_dfs = []
        for table in COMPARED_TABLES:
            df = warehouse.read(table.name)
            digest = F.unhex(F.sha2(F.to_json(F.struct(*table.key or df.columns)), 256))
            table_name_col = F.lit(table.name).alias("table_name")
            link_dfs.append(df.select(table_name_col, *JOB, digest.alias("link")))
        return union_all(*link_dfs)

    renewal.refresh_lineage_tables(store, only_missing=True)
    save_links_step = Step("save", PRE_INGEST_LINEAGE_TABLE, read_link_digests)
    ingest.run([save_links_step], finish=False)
    ingest.run_with_upkeep()
    renewal.refresh_lineage_tables(store)

    previous_links_df = warehouse.read(
        PRE_INGEST_LINEAGE_TABLE, label=save_links_step.label(ingest.entry.id)
    )
    exists_before = F.col("before")
    exists_after = F.col("after")
    return (
        previous_links_df.withColumn("is_new", F.lit(False))
        .unionByName(read_link_digests().withColumn("is_new", F.lit(True)))
        .groupBy("table_name", *JOB, "link")
        .agg(
            F.bool_or(~F.col("is_new")).alias("before"),
            F.bool_or("is_new").alias("after"),
        )
        .groupBy("table_name", *JOB)
        .agg(
            F.count_if(exists_before & exists_after).alias("kept"),
            F.count_if(~exists_before).alias("added"),
            F.count_if(~exists_after).alias("removed"),
        )
    )


def first_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each mapper input column's fan-out and unused flag from the exported files alone.

    Overwrites the three plain-mapper tables, then derives the lineage from them. If ``target`` is
    given, other jobs may read it, so existing XML mappers are first copied to their own tables.
    """
    store = AuditStore(spark, data_dir, target, supplied=[tables.WORKSPACE_FILES])
    named_variables_load = replace(
        loads.MAPPER_VARIABLES, required=(*tables.MAPPER_VARIABLES.key, "aud_var")
    )
    mapper_loads = [
        replace(load, mode=loads.WriteMode.REPLACE, drop_inactive=False)
        for load in (loads.MAPPER_INPUTS, loads.MAPPER_OUTPUTS, named_variables_load)
    ]
    if target is not None:
        supplied_tables = [
            table for table in tables.PLAIN_TO_XML_TABLE if store.has_supplied(table)
        ]
        existing_store = AuditStore(spark, data_dir, target, supplied_tables)
        run_steps(
            store.warehouse,
            Ingest(existing_store, store.export, mapper_loads).twin_steps(),
        )
    run_without_resume(
        store.warehouse,
        "first_audit",
        *Ingest(store, store.export, mapper_loads).phases()
    )

    warehouse = store.warehouse
    mappers = load_mappers(store, PLAIN_MAPPER).measured()
    warehouse.write(plain.INPUT_OUTPUT.name, plain.input_output(mappers))
    fanout_df = compute_input_fanout(mappers, warehouse.read(plain.INPUT_OUTPUT.name))
    warehouse.write(INPUT_REACH_TABLE, fanout_df)
    return warehouse.read(INPUT_REACH_TABLE)


def refresh_changed_lineage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recompute input-to-output lineage for the changed jobs only, from their exported files.

    The table is first derived from the stored audit if it does not exist yet. Files of other jobs
    are only validated for quarantine; nothing is extracted from them. Only the changed jobs'
    partitions are rewritten. Returns the table, with a ``refreshed`` flag on those jobs' rows.
    """
    store = AuditStore(spark, data_dir, target)
    warehouse = store.warehouse
    lineage_table = plain.INPUT_OUTPUT
    changed_jobs_df = upkeep.changed_jobs(store.read(tables.CHANGE_LIST))
    loads_by_table = {
        load.table: load for load in (loads.MAPPER_INPUTS, loads.MAPPER_OUTPUTS)
    }

    def parse_changed_files() -> DataFrame:
        # The current version of a job is resolved across projects, so select files by name only.
        job_names_df = snapshot(changed_jobs_df.select("namejob").distinct()).lookup
        changed_files_df, other_files_df = workspace.split_by_job_names(
            store.files(), job_names_df
        )
        parts = {part for load in loads_by_table.values() for part in load.parts}
        documents_df = workspace.parse_files(
            changed_files_df, [workspace.JOB_ITEM], parts
        )
        validated_df = workspace.parse_files(
            other_files_df, [workspace.JOB_ITEM], parts=()
        )
        return workspace.drop_superseded(documents_df).unionByName(
            validated_df.filter(F.col(REJECT_REASON).isNotNull()),
            allowMissingColumns=True,
        )

    def read_exported_rows(table: Table) -> DataFrame:
        load = loads_by_table[table]
        current_df = warehouse.read(
            PARSED_FILES, workspace.build_document_schema(load.parts)
        )
        documents_df = keep_matching(
            current_df, changed_jobs_df.toDF("nameproject", "name")
        )
        merged_df = loads.merge_rows(
            table, empty_frame(spark, table.schema), load.shred(documents_df)
        )
        return merged_df.filter(F.col(REJECT_REASON).isNull())

    def derive_from_stored_audit() -> PartitionUpdate:
        return PartitionUpdate(
            lineage_table.derive(load_mappers(store, PLAIN_MAPPER)), "namejob"
        )

    def build_refresh_update() -> PartitionUpdate:
        refreshed_df = lineage_table.derive(
            Mappers(read_exported_rows, (PLAIN_MAPPER,))
        )
        # The table no longer matches the stored audit, so clear its recorded source versions.
        return replace(
            warehouse.replacing(
                lineage_table.name, "namejob", changed_jobs_df, refreshed_df
            ),
            note="",
        )

    setup_steps = [Step("parse", PARSED_FILES, parse_changed_files)]
    if not warehouse.has(lineage_table.name):
        setup_steps.append(Step("derive", lineage_table.name, derive_from_stored_audit))
    run_without_resume(
        warehouse,
        "refresh_lineage",
        setup_steps,
        [Step("refresh", lineage_table.name, build_refresh_update)],
    )
    links_df = warehouse.read(lineage_table.name).select(
        *lineage_table.key, "expression"
    )
    return mark_matching(links_df, changed_jobs_df, "refreshed")
