"""Helpers for flattening the nested arrays of parsed files.

An *extractor* turns parsed files into the rows of one audit table. Each row keeps ``file_path`` and
``position`` (its array index at each nesting level), so that document order is explicit and does
not depend on Spark's partitioning or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.operators.windows import first_per_key, forward_fill
from joblens.tables import JOB

PROVENANCE_COLUMNS = ("file_path", "position")


def unnest(rows: DataFrame, array_col: str, prefix: str) -> DataFrame:
    """Explode ``array_col`` and flatten its struct fields into ``<prefix>_<field>`` columns."""
    parent_columns = [
        column for column in rows.columns if column not in (array_col, "position")
    ]
    fields = rows.schema[array_col].dataType.elementType.names
    return rows.select("*", F.posexplode(array_col).alias("index", "element")).select(
        *parent_columns,
        F.concat("position", F.array("index")).alias("position"),
        *(F.col("element")[field].alias(f"{prefix}_{field}") for field in fields),
    )


def explode_elements(
    documents: DataFrame, array_col: str, prefix: str, *file_columns: Column
) -> DataFrame:
    """Explode a top-level array, adding any ``file_columns``, which are computed once per file."""
    root_position = F.array().cast("array<int>").alias("position")
    files = documents.select(
        "file_path",
        "nameproject",
        F.col("name").alias("namejob"),
        array_col,
        root_position,
        *file_columns,
    )
    return unnest(files, array_col, prefix)


def extract_active_nodes(
    documents: DataFrame, node_type: str | None = None
) -> DataFrame:
    """Return one row per node, optionally filtered by type. ``component`` holds the node's name."""
    nodes = explode_elements(documents, "nodes", "node").withColumnRenamed(
        "node_component", "component"
    )
    return (
        nodes.filter(F.col("node_componentName") == node_type) if node_type else nodes
    )


def explode_node_parameters(
    nodes: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return one row per node parameter that matches ``condition``.

    ``component`` is forward-filled from the ``UNIQUE_NAME`` parameter, so parameters that precede
    their own node's ``UNIQUE_NAME`` get the previous node's name.
    """
    is_unique_name = (F.col("parameter_field") == "TEXT") & (
        F.col("parameter_name") == "UNIQUE_NAME"
    )
    return (
        unnest(nodes, "node_parameters", "parameter")
        .filter(is_unique_name | condition)
        .withColumn(
            "component",
            forward_fill("parameter_value", is_unique_name, *PROVENANCE_COLUMNS),
        )
        .filter(F.lit(condition))
    )


def select_job_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the provenance columns, the job key and ``columns`` (names or expressions)."""
    aliased = (
        (F.col(c) if isinstance(c, str) else c).alias(name)
        for name, c in columns.items()
    )
    return rows.select(*PROVENANCE_COLUMNS, *JOB, *aliased)


def select_component_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the same columns as ``select_job_rows``, plus the component's type and name."""
    return select_job_rows(
        rows,
        aud_componentname="node_componentName",
        aud_componentvalue="component",
        **columns,
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Keep the first occurrence of each row, so that a duplicate cannot revert a later update."""
    return first_per_key(
        rows,
        [c for c in rows.columns if c not in PROVENANCE_COLUMNS],
        *PROVENANCE_COLUMNS,
    )


def get_last_per_key_in_file(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the last row in document order for each job and ``key``."""
    return first_per_key(rows, [*JOB, *key], F.desc("position"))
