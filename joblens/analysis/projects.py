"""Summary statistics for the stored parameters, by project, job and parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.analysis.calls import get_scheduled_jobs
from joblens.ingest.upkeep import (
    is_deactivation_parameter,
    get_registered_jobs,
    get_registered_names,
)
from joblens.operators.merge import mark_matching
from joblens.tables import COMPONENT_KEY, JOB, PLAIN_MAPPER, XML_MAPPER

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarize_projects(
    parameters: DataFrame, registry: DataFrame, executions: DataFrame, run_date: Column
) -> DataFrame:
    """Return one summary row per project, aggregated by component, then job, then project."""
    components = parameters.groupBy(*COMPONENT_KEY).agg(
        F.bool_or(F.col("aud_componentname").isin(PLAIN_MAPPER, XML_MAPPER)).alias(
            "is_mapper"
        ),
        F.bool_or(is_deactivation_parameter()).alias("is_off"),
        F.bool_or(F.col("exec_date") == run_date).alias("is_fresh"),
        F.max("exec_date").alias("last_loaded"),
    )
    has_name = F.col("aud_componentvalue").isNotNull()
    jobs = components.groupBy(*JOB).agg(
        F.count_if(has_name).alias("components"),
        F.count_if(has_name & F.col("is_mapper")).alias("mappers"),
        F.count_if(has_name & F.col("is_off")).alias("switched_off"),
        F.bool_or("is_fresh").alias("is_fresh"),
        F.max("last_loaded").alias("last_loaded"),
    )
    jobs = mark_matching(jobs, get_scheduled_jobs(executions), "is_scheduled")
    jobs = mark_matching(jobs, get_registered_names(registry), "is_registered")
    return jobs.groupBy("nameproject").agg(
        F.count("*").alias("jobs"),
        F.sum("components").alias("components"),
        F.sum("mappers").alias("mappers"),
        F.sum("switched_off").alias("switched_off"),
        F.count_if(~F.col("is_registered")).alias("stale_jobs"),
        F.count_if("is_scheduled").alias("scheduled_jobs"),
        F.count_if("is_fresh").alias("fresh_jobs"),
        F.max("last_loaded").alias("last_loaded"),
    )


def preview_stale_jobs(parameters: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute ``is_stale`` for each stored job using SQL ``NOT IN`` null semantics.

    If any registry row has a null job name, ``is_stale`` is null for all unmatched jobs.
    """
    jobs = parameters.groupBy(*JOB).agg(F.count("*").alias("stored_rows"))
    jobs = mark_matching(jobs, get_registered_jobs(registry), "in_own_project")
    jobs = mark_matching(jobs, get_registered_names(registry), "is_registered")
    has_no_null_names = registry.select(
        F.count_if(F.col("job_name").isNull()) == 0
    ).scalar()
    is_stale = F.when(F.col("is_registered"), False).when(has_no_null_names, True)
    return jobs.select(
        *JOB, "stored_rows", is_stale.alias("is_stale"), "in_own_project"
    )


def estimate_cardinalities(parameters: DataFrame) -> DataFrame:
    """Estimate distinct jobs, components and values per project using HyperLogLog sketches."""

    def estimate_distinct(alias: str, *columns: str) -> Column:
        # Hash first so that the sketch can count empty strings and composite keys.
        key_hash = F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _SKETCH_BITS)).alias(
            alias
        )

    return parameters.groupBy("nameproject").agg(
        F.count("*").alias("parameter_rows"),
        estimate_distinct("jobs", "namejob"),
        estimate_distinct("components", "namejob", "aud_componentvalue"),
        estimate_distinct("parameter_values", "aud_valueelementnode"),
    )


def compute_value_length_quantiles(parameters: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 value length for each parameter."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        parameters.select("aud_nameelementnode", F.length("aud_valueelementnode"))
        .toDF("parameter_name", "size")
        .dropna()
        .groupBy("parameter_name")
        .agg(
            F.count("*").alias("value_count"),
            F.max("size").alias("max_length"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
        )
    )
