"""Read-only reporting jobs over the current tables."""

from pyspark.sql import DataFrame, SparkSession

from joblens.analysis import (
    calls,
    changes,
    column_types,
    components,
    contexts,
    datasets,
    projects,
    queries,
    schemas,
)
from joblens.ingest import upkeep
from joblens.lineage import column_links, end_to_end, row_code, transitive, usage
from joblens.lineage.mappers import load_mappers
from joblens.operators.snapshots import snapshot
from joblens.sources.store import AuditStore
from joblens.sources.workspace import JOB_ITEM, parse_current_documents
from joblens.tables import (
    CHANGE_LIST,
    CONNECTIONS,
    EXECUTIONS,
    MAPPER_OUTPUTS,
    MAPPER_VARIABLES,
    PARAMETER_CELLS,
    PARAMETERS,
    PLAIN_MAPPER,
    REGISTRY,
    SCHEMA_COLUMNS,
    WORKSPACE_FILES,
    XML_MAPPER,
)


def column_usage_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile how each plain-mapper input column is used, to show which can safely be dropped."""
    store = AuditStore(spark, data_dir, target)
    return usage.profile_column_usage(load_mappers(store, PLAIN_MAPPER))


def dangling_references(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find plain-mapper output expressions that reference a nonexistent column or variable."""
    store = AuditStore(spark, data_dir, target)
    return usage.find_dangling_references(load_mappers(store, PLAIN_MAPPER))


def transitive_column_lineage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Trace each plain-mapper output column through variables and chained mappers."""
    store = AuditStore(spark, data_dir, target)
    return transitive.trace_column_origins(load_mappers(store, PLAIN_MAPPER))


def code_column_lineage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return input-to-output column lineage for components with custom Java code."""
    return row_code.build_code_column_lineage(
        AuditStore(spark, data_dir, target).read(PARAMETERS)
    )


def sql_column_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve each column selected by a reader's SQL to its table, through aliases and joins."""
    return queries.select_list_sources(
        AuditStore(spark, data_dir, target).read(PARAMETERS)
    )


def component_column_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return column-level lineage across each connection of every job."""
    store = AuditStore(spark, data_dir, target)
    return column_links.build_column_links(
        store.read(PARAMETERS),
        store.read(PARAMETER_CELLS),
        store.read(SCHEMA_COLUMNS),
        store.read(CONNECTIONS),
        store.read_with_twin(MAPPER_OUTPUTS),
        store.read_with_twin(MAPPER_VARIABLES),
    )


def source_to_target_lineage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    expanded: bool = False
) -> DataFrame:
    """Trace each written table or file column to its sources, across components and jobs.

    Rows with a job list the sources that the job reads. Rows without a job list the upstream lineage
    of each such source once. ``expanded`` repeats the upstream rows for every column that they feed.
    """
    store = AuditStore(spark, data_dir, target)
    return end_to_end.trace_written_column_sources(
        store.read(PARAMETERS),
        store.read(PARAMETER_CELLS),
        store.read(SCHEMA_COLUMNS),
        store.read(CONNECTIONS),
        load_mappers(store, PLAIN_MAPPER, XML_MAPPER),
        expanded=expanded,
    )


def call_hierarchy_levels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the registered jobs in the first four call levels below the scheduled jobs."""
    read = AuditStore(spark, data_dir, target).read
    return calls.compute_hierarchy_levels(
        read(PARAMETERS), read(EXECUTIONS), read(REGISTRY)
    )


def call_depth_from_schedule(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each registered job's call depth from the scheduled jobs; report unreachable jobs."""
    read = AuditStore(spark, data_dir, target).read
    return calls.compute_call_depth(read(PARAMETERS), read(EXECUTIONS), read(REGISTRY))


def call_cycles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find the jobs that call themselves directly or transitively, grouped by cycle."""
    read = AuditStore(spark, data_dir, target).read
    return calls.find_call_cycles(read(PARAMETERS))


def job_families(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group jobs into connected components of the call graph, to deploy or migrate together."""
    read = AuditStore(spark, data_dir, target).read
    return calls.find_connected_jobs(read(PARAMETERS))


def broken_job_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find calls to jobs missing from the caller's project, with the likely cause."""
    read = AuditStore(spark, data_dir, target).read
    return calls.find_broken_calls(read(PARAMETERS), read(REGISTRY))


def change_impact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find the jobs to retest: those affected directly or transitively by the change list."""
    read = AuditStore(spark, data_dir, target).read
    return calls.find_impacted_jobs(
        read(PARAMETERS), upkeep.changed_jobs(read(CHANGE_LIST))
    )


def dataset_access(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the database tables and files that each job reads and writes."""
    read = AuditStore(spark, data_dir, target).read
    return datasets.count_dataset_access(read(PARAMETERS))


def job_data_dependencies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find producer-consumer dependencies between jobs that share a table or file."""
    return datasets.find_job_dependencies(dataset_access(spark, data_dir, target))


def sql_source_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the tables referenced in components' SQL queries."""
    read = AuditStore(spark, data_dir, target).read
    return datasets.count_sql_source_tables(read(PARAMETERS))


def context_usage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find every stored parameter, expression and filter that uses a context variable."""
    read = AuditStore(spark, data_dir, target).read
    return contexts.find_context_usage(
        {table: read(table) for table in contexts.EXPRESSION_COLUMNS}
    )


def context_variable_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare the context variables that each exported job declares with those it uses."""
    store = AuditStore(spark, data_dir, target)
    parts = ("descendants", "own_variables")
    return contexts.audit_context_variables(
        parse_current_documents(store.files(), JOB_ITEM, parts)
    )


def resolve_context_settings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve each exported job's hosts, databases, files and queries per environment."""
    files = AuditStore(spark, data_dir, target).files()
    parts = ("parameters", "own_variables")
    return contexts.resolve_settings(
        snapshot(parse_current_documents(files, JOB_ITEM, parts)).rows
    )


def job_change_diff(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Diff the exported files against the stored audit for added, removed or changed parameters."""
    store = AuditStore(spark, data_dir, target)
    documents = snapshot(
        parse_current_documents(store.files(), JOB_ITEM, ["parameters"])
    ).rows
    return changes.diff_parameters(documents, store.read(PARAMETERS))


def latest_version_numeric(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each job's latest file by numeric version, noting where string ordering disagrees."""
    read = AuditStore(spark, data_dir, target).read
    return changes.get_latest_versions(read(WORKSPACE_FILES))


def flow_schema_mismatches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find row flows whose source and target schemas differ in columns or types."""
    read = AuditStore(spark, data_dir, target).read
    return schemas.find_flow_schema_mismatches(read(CONNECTIONS), read(SCHEMA_COLUMNS))


def suggest_column_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Suggest each schema column's most common type, to fill missing types and flag outliers."""
    read = AuditStore(spark, data_dir, target).read
    return column_types.suggest_types(read(SCHEMA_COLUMNS))


def project_audit_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one row per project with its size, stale and scheduled jobs, and data freshness."""
    store = AuditStore(spark, data_dir, target)
    return projects.summarize_projects(
        store.read(PARAMETERS),
        store.read(REGISTRY),
        store.read(EXECUTIONS),
        store.run_date,
    )


def stale_jobs_null_aware(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Preview the stale-job purge; a null job name in the registry makes staleness unknown."""
    read = AuditStore(spark, data_dir, target).read
    return projects.preview_stale_jobs(read(PARAMETERS), read(REGISTRY))


def approx_project_cardinalities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return approximate distinct counts of jobs, components and parameter values per project."""
    read = AuditStore(spark, data_dir, target).read
    return projects.estimate_cardinalities(read(PARAMETERS))


def approx_value_length_quantiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate parameter value length quantiles, to size database columns and spot oversized code."""
    read = AuditStore(spark, data_dir, target).read
    return projects.compute_value_length_quantiles(read(PARAMETERS))


def hardcoded_connection_settings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find hosts, users and passwords hardcoded in a component instead of read from a context."""
    read = AuditStore(spark, data_dir, target).read
    return contexts.find_hardcoded_settings(read(PARAMETERS))


def dataset_schema_drift(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find columns that differ between the writer and reader schemas of a table or file."""
    read = AuditStore(spark, data_dir, target).read
    return schemas.detect_schema_drift(read(PARAMETERS), read(SCHEMA_COLUMNS))


def component_inventory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report usage of each component type and version, for upgrade or migration planning."""
    store = AuditStore(spark, data_dir, target)
    return components.build_component_inventory(
        parse_current_documents(store.files(), JOB_ITEM, ["nodes"])
    )


def inactive_components(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the components that are inactive in the latest run, as a preview of their purge."""
    store = AuditStore(spark, data_dir, target)
    return upkeep.find_inactive_components(
        store.read(PARAMETERS), store.run_date
    ).distinct()
