"""Jobs that remove outdated rows from the audit tables and rebuild their filtered copies.

Each job first finds the keys to delete, then rewrites only the partitions that contain them.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest import loads, upkeep
from joblens.operators.constraints import reject_where
from joblens.operators.merge import delete_matching, mark_matching, union_all
from joblens.operators.snapshots import snapshot
from joblens.plans.steps import Step, run_without_resume, run_steps
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import Partitions, PartitionUpdate
from joblens.tables import COMPONENT_KEY, JOB, Table

CHANGED_JOBS = "changed_jobs"


def build_changed_job_steps(store: AuditStore) -> list[Step]:
    """Build steps that save the change list and delete the changed jobs' table-parameter cells.

    Cells are keyed by record number, so an upsert alone would leave stale cells from older versions.
    """
    changes = store.read(tables.CHANGE_LIST)

    def build_cells_update() -> PartitionUpdate:
        jobs = upkeep.changed_jobs(changes)
        return store.rewriting(
            tables.PARAMETER_CELLS, jobs, partial(delete_matching, keys=jobs)
        )

    return [
        Step("list", CHANGED_JOBS, upkeep.filter_confirmed_changes(changes).distinct),
        Step("purge-changed", tables.PARAMETER_CELLS.name, build_cells_update),
    ]


def build_inactive_purge_step(store: AuditStore, table: Table) -> Step:
    """Build a step that deletes the components marked inactive in ``table``.

    ``table`` is either the parameters table or the child-job calls table.
    """
    is_inactive = upkeep.is_deactivation_parameter(*upkeep.ACTIVATE_COLUMNS[table])

    def build_update() -> PartitionUpdate:
        partitions = store.warehouse.partitions_of(
            table.name, store.read(table).filter(is_inactive)
        )
        active_df = upkeep.without_switched_off(
            store.read(table, partitions), is_inactive
        )
        return PartitionUpdate(active_df, table.owner, partitions)

    return Step("purge-switched-off", table.name, build_update)


def _build_copy_step(
    store: AuditStore,
    name: str,
    source: Table,
    dest: Table,
    transform: Callable[[DataFrame, Partitions], DataFrame],
) -> Step:
    """Build a step that refreshes the ``dest`` partitions whose source changed since last copied."""
    warehouse = store.warehouse

    def build_update() -> PartitionUpdate:
        copied_version = warehouse.note(dest.name) or ""
        stale_partitions = None
        num_partitions = warehouse.partition_count(source.name)
        if (
            copied_version.isdigit()
            and warehouse.partition_count(dest.name) == num_partitions > 1
        ):
            stale_partitions = warehouse.changed_since(source.name, int(copied_version))
        df = transform(store.read(source, stale_partitions), stale_partitions)
        return PartitionUpdate(
            df, dest.owner, stale_partitions, str(warehouse.version(source.name))
        )

    return Step(name, dest.name, build_update)


def build_cleaned_parameters_step(store: AuditStore) -> Step:
    """Build a step that rebuilds the cleaned copy of the parameters that reference datasets."""

    def clean(parameters: DataFrame, _partitions: Partitions) -> DataFrame:
        return upkeep.cleaned_parameters(parameters)

    return _build_copy_step(
        store, "rebuild", tables.PARAMETERS, tables.CLEANED_PARAMETERS, clean
    )


def build_business_columns_step(store: AuditStore) -> Step:
    """Build a step that upserts non-error schema columns into the business columns table."""
    dest = tables.BUSINESS_COLUMNS

    def merge(columns: DataFrame, partitions: Partitions) -> DataFrame:
        incoming = upkeep.filter_business_columns(columns)
        # A merged source is already deduplicated by key, so the initial copy needs no shuffle.
        is_merged = store.warehouse.note(tables.SCHEMA_COLUMNS.name) == loads.MERGED
        mode = (
            loads.WriteMode.APPEND
            if is_merged and not store.has(dest)
            else loads.WriteMode.UPSERT
        )
        return loads.merge_rows(dest, store.read(dest, partitions), incoming, mode)

    return _build_copy_step(store, "refresh", tables.SCHEMA_COLUMNS, dest, merge)


def _purge_outdated_rows(
    store: AuditStore,
    candidate_tables: Sequence[Table],
    reason: str,
    find_partitions: Callable[[Table], Partitions],
    mark: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
) -> DataFrame:
    """Move the rows that ``mark`` flags as ``outdated`` to the rejects output, and count them."""
    warehouse = store.warehouse
    existing = [
        t
        for t in candidate_tables
        if t in tables.STORED_TABLES or warehouse.has(t.name)
    ]

    def build_update(table: Table) -> PartitionUpdate:
        partitions = find_partitions(table)
        df = reject_where(
            mark(store.read(table, partitions)), F.col("outdated"), reason
        )
        return PartitionUpdate(df.drop("outdated"), table.owner, partitions)

    steps = {
        table: Step(reason, table.name, partial(build_update, table))
        for table in existing
    }
    run_id = run_without_resume(warehouse, "purge", list(steps.values()))
    deleted = (
        warehouse.rejects(table.name, table.schema, label=step.label(run_id)).select(
            F.lit(table.name).alias("table_name"), *group_cols
        )
        for table, step in steps.items()
    )
    return (
        union_all(*deleted)
        .groupBy("table_name", *group_cols)
        .agg(F.count("*").alias("deleted_rows"))
    )


def purge_stale_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete jobs no longer in the registry and return deleted row counts per table and job."""
    store = AuditStore(spark, data_dir, target)
    registered = upkeep.get_registered_names(store.read(tables.REGISTRY))

    def find_partitions(table: Table) -> Partitions:
        stale_df = delete_matching(store.read(table).select("namejob"), registered)
        return store.warehouse.partitions_of(table.name, stale_df)

    def mark_stale(df: DataFrame) -> DataFrame:
        marked_df = mark_matching(df, registered, "registered")
        return marked_df.select(*df.columns, (~F.col("registered")).alias("outdated"))

    # Skip context variables: they store their group in namejob, and groups are never registered.
    job_tables = [
        load.table for load in loads.ALL_LOADS if load.kind.startswith("job_")
    ]
    copies = [tables.CLEANED_PARAMETERS, tables.BUSINESS_COLUMNS]
    return _purge_outdated_rows(
        store, job_tables + copies, "stale_job", find_partitions, mark_stale, JOB
    )


def purge_inactive_components(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the components that are inactive in the latest run and return deleted row counts."""
    store = AuditStore(spark, data_dir, target)
    inactive_df = upkeep.find_inactive_components(
        store.read(tables.PARAMETERS), store.run_date
    )
    inactive_keys = snapshot(inactive_df.distinct()).rows
    mark = partial(mark_matching, keys=inactive_keys, mark="outdated")
    dependent_tables = [load.table for load in loads.ALL_LOADS if load.drop_inactive]
    find_partitions = partial(store.partitions_holding, keys=inactive_keys)
    report = _purge_outdated_rows(
        store,
        dependent_tables,
        "inactive_component",
        find_partitions,
        mark,
        COMPONENT_KEY,
    )
    return report.withColumnRenamed("aud_componentvalue", "component")


def purge_changed_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the table-parameter cells of changed jobs, and return the remaining cells."""
    store = AuditStore(spark, data_dir, target)
    run_without_resume(store.warehouse, "purge", build_changed_job_steps(store))
    return store.read(tables.PARAMETER_CELLS)


def delete_inactive_nodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete inactive components from the parameters table and, if loaded, the child-job calls.

    Returns the remaining parameters.
    """
    store = AuditStore(spark, data_dir, target)
    steps = [build_inactive_purge_step(store, tables.PARAMETERS)]
    if store.warehouse.has(tables.CHILD_JOB_CALLS.name):
        steps.append(build_inactive_purge_step(store, tables.CHILD_JOB_CALLS))
    run_without_resume(store.warehouse, "purge", steps)
    return store.read(tables.PARAMETERS)


def rebuild_parameter_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the cleaned copy of the database, table, file and query parameters."""
    store = AuditStore(spark, data_dir, target)
    run_steps(store.warehouse, [build_cleaned_parameters_step(store)])
    return store.read_keyed(tables.CLEANED_PARAMETERS)


def refresh_schema_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the copy of the schema columns that excludes technical error columns."""
    store = AuditStore(spark, data_dir, target)
    run_steps(store.warehouse, [build_business_columns_step(store)])
    return store.read_keyed(tables.BUSINESS_COLUMNS)
