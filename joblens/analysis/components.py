"""Inventory of the component types used by exported jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.ingest.shredding import extract_active_nodes
from joblens.tables import JOB

_COMPONENT_TYPE_KEY = ("component_type", "component_version")


def build_component_inventory(documents: DataFrame) -> DataFrame:
    """Count active ``components``, and the jobs and projects using them, per type and version.

    Counts are aggregated by job and then by project to avoid skew on common component types.
    """
    nodes = extract_active_nodes(documents).select(
        *JOB, "node_componentName", "node_componentVersion"
    )
    total_components = F.sum("components").alias("components")
    return (
        nodes.toDF(*JOB, *_COMPONENT_TYPE_KEY)
        .groupBy(*_COMPONENT_TYPE_KEY, *JOB)
        .agg(F.count("*").alias("components"))
        .groupBy(*_COMPONENT_TYPE_KEY, "nameproject")
        .agg(total_components, F.count("*").alias("jobs"))
        .groupBy(*_COMPONENT_TYPE_KEY)
        .agg(
            total_components,
            F.sum("jobs").alias("jobs"),
            F.count("*").alias("projects"),
        )
    )
