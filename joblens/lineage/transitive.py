"""Transitive column lineage through variables and directly connected mappers."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.lineage.mappers import MAPPER_KEY, OUTPUT_KEY, Mappers
from joblens.operators.graph import reachable
from joblens.operators.merge import build_lookup_table, disable_broadcast
from joblens.operators.partitioning import tiled_join
from joblens.operators.snapshots import snapshot
from joblens.tables import JOB

# Join key that matches one mapper's output column to another's input column within a job.
_FIELD_JOIN_KEY = (*JOB, "field_table", "field_column")


def _column_node(component: str, is_output: str, table: str, column: str) -> Column:
    return F.struct(
        *JOB,
        F.col(component).alias("component"),
        F.col(is_output).alias("is_output"),
        F.col(table).alias("table_name"),
        F.col(column).alias("column_name"),
    )


def build_dependency_edges(
    mappers: Mappers, outputs: DataFrame, variables: DataFrame
) -> DataFrame:
    """Link each field to the given outputs and variables that reference it as a whole word."""
    targets = outputs.select(*OUTPUT_KEY, F.lit(True), "expression").union(
        variables.select(
            *MAPPER_KEY, "variable_table", "variable_column", F.lit(False), "expression"
        )
    )
    targets = targets.toDF(
        *MAPPER_KEY, "target_table", "target_column", "is_output", "expression"
    )
    return replace(mappers, whole_word=True).fields_in(targets).drop("expression")


def trace_column_origins(mappers: Mappers) -> DataFrame:
    """Trace each output column to its origin input columns, with the minimum number of ``hops``.

    Each expression counts as one hop. An output column feeds the input column of the same name in
    any other mapper of the job. An origin is an input column with no such upstream output.
    """
    output_fields = mappers.outputs.select(
        *JOB,
        F.col("component").alias("sender"),
        F.col("output_table").alias("field_table"),
        F.col("output_column").alias("field_column"),
    )
    sender_lookup = build_lookup_table(
        output_fields,
        _FIELD_JOIN_KEY,
        F.min("sender").alias("first"),
        F.max("sender").alias("last"),
    )
    has_other_sender = (F.col("first") != F.col("component")) | (
        F.col("last") != F.col("component")
    )
    edges = snapshot(
        build_dependency_edges(mappers, mappers.outputs, mappers.variables)
        .distinct()
        .join(disable_broadcast(sender_lookup), list(_FIELD_JOIN_KEY), "left")
        .withColumn(
            "continues", (F.col("is_input") & has_other_sender).eqNullSafe(True)
        )
        .drop("first", "last")
    ).rows

    # Many mappers in a job may write and read the same field, so use a tiled join to handle skew.
    input_edges = tiled_join(
        edges.filter(F.col("continues")), output_fields.distinct(), _FIELD_JOIN_KEY
    )
    cross_mapper_edges = input_edges.filter(F.col("sender") != F.col("component"))
    variable_edges = edges.filter(~F.col("is_input")).withColumn(
        "sender", F.col("component")
    )

    scope = F.struct(*JOB).alias("scope")
    target = _column_node("component", "is_output", "target_table", "target_column")
    reachable_nodes = reachable(
        edges.filter(F.col("is_input") & ~F.col("continues")).select(
            scope,
            _column_node("component", "is_input", "field_table", "field_column").alias(
                "origin"
            ),
            target.alias("node"),
        ),
        cross_mapper_edges.unionByName(variable_edges).select(
            scope,
            _column_node("sender", "is_input", "field_table", "field_column").alias(
                "source"
            ),
            target.alias("target"),
        ),
    )
    return reachable_nodes.filter(F.col("node.is_output")).select(
        *(f"node.{column}" for column in MAPPER_KEY),
        F.col("node.table_name").alias("output_table"),
        F.col("node.column_name").alias("output_column"),
        F.col("origin.component").alias("origin_component"),
        F.col("origin.table_name").alias("origin_table"),
        F.col("origin.column_name").alias("origin_column"),
        (F.col("distance") + 1).alias("hops"),
    )
