"""Jobs that each load one audit table from the input files table and return it."""

from pyspark.sql import DataFrame, SparkSession

from joblens.ingest import loads
from joblens.ingest.loads import Load
from joblens.plans.ingest import Ingest
from joblens.sources.store import AuditStore


def _run_load(
    load: Load,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_name: str | None,
) -> DataFrame:
    store = AuditStore(spark, data_dir, target)
    Ingest(store, store.export, [load], run_name, job="load").run()
    return store.read_keyed(load.table)


def load_node_parameters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert all parameters of active components into the parameters table."""
    return _run_load(loads.PARAMETERS, spark, data_dir, target, run_name)


def load_nodes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load each active component's type, version and position on the canvas."""
    return _run_load(loads.NODES, spark, data_dir, target, run_name)


def load_table_parameter_values(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the cells of table-typed parameters as numbered records."""
    return _run_load(loads.PARAMETER_CELLS, spark, data_dir, target, run_name)


def load_schema_columns(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the schema columns of all active components."""
    return _run_load(loads.SCHEMA_COLUMNS, spark, data_dir, target, run_name)


def load_libraries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the libraries and imports declared by each job's code components."""
    return _run_load(loads.LIBRARIES, spark, data_dir, target, run_name)


def load_child_job_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the parameters of the components that run other jobs."""
    return _run_load(loads.CHILD_JOB_CALLS, spark, data_dir, target, run_name)


def load_joblets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the joblets (reusable job fragments) that each job uses."""
    return _run_load(loads.JOBLETS, spark, data_dir, target, run_name)


def load_mapper_inputs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the input columns, joins and filters of plain mappers."""
    return _run_load(loads.MAPPER_INPUTS, spark, data_dir, target, run_name).drop(
        "aud_xpath"
    )


def load_mapper_outputs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the output columns, expressions and filters of plain mappers."""
    return _run_load(loads.MAPPER_OUTPUTS, spark, data_dir, target, run_name).drop(
        "aud_xpath"
    )


def load_mapper_variables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the variables of plain mappers."""
    return _run_load(loads.MAPPER_VARIABLES, spark, data_dir, target, run_name)


def load_xml_mapper_inputs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert XML mappers' top-level input columns; existing columns keep their original date."""
    return _run_load(loads.XML_MAPPER_INPUTS, spark, data_dir, target, run_name)


def load_xml_mapper_outputs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the nodes of XML mappers' output trees, at any depth."""
    return _run_load(loads.XML_MAPPER_OUTPUTS, spark, data_dir, target, run_name)


def load_xml_mapper_variables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Append XML mappers' variables; a rerun replaces the rows previously written by that run."""
    return _run_load(loads.XML_MAPPER_VARIABLES, spark, data_dir, target, run_name)


def load_connections(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Upsert the connections between components, including their parameters."""
    return _run_load(loads.CONNECTIONS, spark, data_dir, target, run_name)


def load_job_parameters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the job-level parameters."""
    return _run_load(loads.JOB_PARAMETERS, spark, data_dir, target, run_name)


def load_job_parameter_values(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Insert the cells of table-typed job-level parameters, skipping those already stored."""
    return _run_load(loads.JOB_PARAMETER_CELLS, spark, data_dir, target, run_name)


def load_run_settings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load each job's JVM arguments and screen offsets."""
    return _run_load(loads.RUN_SETTINGS, spark, data_dir, target, run_name)


def load_routines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the shared code routines that each job declares."""
    return _run_load(loads.ROUTINES, spark, data_dir, target, run_name)


def load_subjobs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the names and titles of each job's subjobs."""
    return _run_load(loads.SUBJOBS, spark, data_dir, target, run_name)


def load_job_docs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load each job's purpose, description and status."""
    return _run_load(loads.JOB_DOCS, spark, data_dir, target, run_name)


def load_screenshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load each job's screenshots with their width and height."""
    return _run_load(loads.SCREENSHOTS, spark, data_dir, target, run_name)


def load_context_variables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load the variables of the shared context groups, per environment."""
    return _run_load(loads.CONTEXT_VARIABLES, spark, data_dir, target, run_name)


def load_context_group_details(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Load each context group's variable names with their comments."""
    return _run_load(loads.CONTEXT_GROUP_DETAILS, spark, data_dir, target, run_name)


def load_context_group_docs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_name: str | None = None
) -> DataFrame:
    """Overwrite the context group documentation."""
    return _run_load(loads.CONTEXT_GROUP_DOCS, spark, data_dir, target, run_name)
