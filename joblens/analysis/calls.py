"""Job call graph analysis. Calls are always scoped to a single project."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.analysis.datasets import extract_component_datasets
from joblens.functions.text import normalize_name
from joblens.ingest.upkeep import get_registered_jobs
from joblens.operators import graph
from joblens.operators.merge import (
    delete_matching,
    keep_matching,
    build_lookup_table,
    mark_matching,
    union_all,
)
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import latest_per_key
from joblens.tables import COMPONENT_KEY, JOB, JOB_CALLER


def _filter_job_calls(parameters: DataFrame) -> DataFrame:
    return parameters.filter(
        (F.col("aud_componentname") == JOB_CALLER)
        & (F.col("aud_nameelementnode") == "PROCESS")
    )


def _node_struct(name: str = "namejob", kind: Column | str = "job") -> Column:
    return F.struct("nameproject", F.lit(kind).alias("kind"), F.col(name).alias("name"))


def _select_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
    return df.select("nameproject", source, target).toDF("scope", "source", "target")


def _select_start_nodes(jobs: DataFrame) -> DataFrame:
    return jobs.select("nameproject", _node_struct()).toDF("scope", "node")


def build_call_edges(parameters: DataFrame) -> DataFrame:
    """Build a caller-to-callee edge per stored call, including superseded and deactivated calls."""
    calls = _filter_job_calls(parameters).filter(
        F.col("aud_valueelementnode").isNotNull()
    )
    return _select_edges(calls, _node_struct(), _node_struct("aud_valueelementnode"))


def get_scheduled_jobs(executions: DataFrame) -> DataFrame:
    """Return the jobs started by the scheduler, regardless of execution status."""
    return executions.select("generatedprojectname", "jobname").toDF(*JOB).dropna()


def _select_job_nodes(jobs: DataFrame) -> DataFrame:
    return jobs.select(_node_struct().alias("node"))


def compute_hierarchy_levels(
    parameters: DataFrame,
    executions: DataFrame,
    registry: DataFrame,
    max_levels: int = 4,
) -> DataFrame:
    """Return each registry row once for every ``call_level`` at which its job runs.

    Level 1 contains the scheduled jobs, and level N + 1 contains the jobs called from level N.
    """
    edges = snapshot(build_call_edges(parameters).distinct()).rows
    level_dfs = [_select_job_nodes(get_scheduled_jobs(executions)).distinct()]
    while len(level_dfs) < max_levels:
        outgoing_edges = keep_matching(edges, level_dfs[-1].toDF("source"))
        level_dfs.append(
            outgoing_edges.select(F.col("target").alias("node")).distinct()
        )
    job_levels = union_all(
        *(
            level_df.select(
                F.col("node.nameproject").alias("project_name"),
                F.col("node.name").alias("job_name"),
                F.lit(str(level)).alias("call_level"),
            )
            for level, level_df in enumerate(level_dfs, 1)
        )
    )
    return registry.join(job_levels, ["project_name", "job_name"])


def compute_call_depth(
    parameters: DataFrame, executions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute each registered job's minimum call depth, flagging unreachable jobs as ``is_dead``.

    Scheduled jobs have depth 1.
    """
    distances = graph.reachable(
        _select_start_nodes(get_scheduled_jobs(executions)),
        build_call_edges(parameters),
    )
    jobs = _select_job_nodes(get_registered_jobs(registry).dropna()).distinct()
    return jobs.join(distances, "node", "left").select(
        F.col("node.nameproject").alias("project_name"),
        F.col("node.name").alias("job_name"),
        (F.col("distance") + 1).alias("depth"),
        F.col("distance").isNull().alias("is_dead"),
    )


def _add_group_stats(members: DataFrame, name: str, size_column: str) -> DataFrame:
    """Add each group's minimum job name and size. Unlabelled jobs form singleton groups."""
    members = snapshot(
        members.withColumn("label", F.coalesce("label", F.to_json("node")))
    ).rows
    aggregations = F.min("node.name").alias(name), F.count("*").alias(size_column)
    group_stats = build_lookup_table(members, ["label"], *aggregations)
    extra_columns = members.drop("node", "label").columns
    return members.join(group_stats, "label").select(
        "node.nameproject",
        F.col("node.name").alias("namejob"),
        name,
        size_column,
        *extra_columns
    )


def find_call_cycles(parameters: DataFrame) -> DataFrame:
    """Find directly or indirectly recursive jobs, grouped by strongly connected component."""
    edges = build_call_edges(parameters)
    self_loops = edges.filter(F.col("source") == F.col("target")).select(
        F.col("source").alias("node"), F.lit(True).alias("calls_itself")
    )
    members = graph.strongly_connected_components(edges).join(
        self_loops.distinct(), "node", "full"
    )
    cycles = _add_group_stats(members.fillna(False), "cycle_name", "cycle_size")
    return cycles.filter((F.col("cycle_size") > 1) | F.col("calls_itself"))


def find_connected_jobs(parameters: DataFrame) -> DataFrame:
    """Assign each stored job to a ``family``, its weakly connected component in the call graph."""
    jobs = snapshot(_select_job_nodes(parameters.select(*JOB).distinct())).rows
    edges = keep_matching(build_call_edges(parameters), jobs.toDF("target"))
    members = jobs.join(graph.connected_components(edges), "node", "left")
    return _add_group_stats(members, "family", "family_size")


def find_impacted_jobs(parameters: DataFrame, changed_jobs: DataFrame) -> DataFrame:
    """Find the jobs to retest after a change, with their ``distance`` from a changed job.

    A job impacts its callers and the jobs that read its output. Datasets are modelled as graph
    nodes to avoid a many-to-many join between writers and readers.
    """
    job = _node_struct()
    dataset = _node_struct("dataset", F.col("dataset_kind"))
    data_edges = _select_edges(
        extract_component_datasets(parameters),
        F.when(F.col("reads"), dataset).otherwise(job),
        F.when(F.col("reads"), job).otherwise(dataset),
    )
    # Route calls through an intermediate node too, so every job-to-job dependency is two hops.
    calls = _filter_job_calls(parameters).filter(
        F.col("aud_valueelementnode").isNotNull()
    )
    callee = _node_struct("aud_valueelementnode")
    call = _node_struct("aud_valueelementnode", "call")
    edges = union_all(
        data_edges, _select_edges(calls, callee, call), _select_edges(calls, call, job)
    )
    return (
        graph.reachable(_select_start_nodes(changed_jobs), edges)
        .filter(F.col("node.kind") == "job")
        .select("node.nameproject", "node.name", (F.col("distance") / 2).cast("int"))
        .toDF(*JOB, "distance")
    )


def find_broken_calls(parameters: DataFrame, registry: DataFrame) -> DataFrame:
    """Find current calls to jobs not registered in the caller's project, with the likely reason."""
    calls = (
        latest_per_key(
            _filter_job_calls(parameters).filter(
                F.col("aud_componentvalue").isNotNull()
            ),
            COMPONENT_KEY,
        )
        .select(*COMPONENT_KEY, "aud_valueelementnode")
        .toDF(*JOB, "component", "child_job")
    )
    registered_jobs = get_registered_jobs(registry).toDF("nameproject", "child_job")
    normalized_name = normalize_name("child_job").alias("folded")

    broken_calls = delete_matching(calls, registered_jobs).select("*", normalized_name)
    broken_calls = mark_matching(
        broken_calls,
        registered_jobs.select("nameproject", normalized_name),
        "is_misspelt",
    )
    broken_calls = mark_matching(
        broken_calls, registered_jobs.select("child_job"), "is_elsewhere"
    )
    reason = (
        F.when(F.col("child_job").isNull() | (F.col("child_job") == ""), "no_name")
        .when(F.col("is_misspelt"), "misspelt")
        .when(F.col("is_elsewhere"), "other_project")
        .otherwise("unknown")
    )
    return broken_calls.select(*calls.columns, reason.alias("reason"))
