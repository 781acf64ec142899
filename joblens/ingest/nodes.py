"""Extractors for metadata common to all components: position, parameters and schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions.flags import flag
from joblens.functions.text import remove_double_quotes
from joblens.ingest.shredding import (
    PROVENANCE_COLUMNS,
    extract_active_nodes,
    explode_node_parameters,
    select_component_rows,
    select_job_rows,
    unnest,
)
from joblens.operators.windows import forward_fill, running_count
from joblens.tables import JOB, JOB_CALLER


def _is_table_parameter() -> Column:
    # Exclude TRIM_COLUMN because it only duplicates the component's schema.
    is_trim_column = F.col("parameter_name").eqNullSafe("TRIM_COLUMN")
    return (F.col("parameter_field") == "TABLE") & ~is_trim_column


def _first_cell_reference() -> Column:
    """Return the first cell's ``elementRef``, which marks the start of each record.

    Table parameters are stored as a flat list of cells, with no explicit record boundaries.
    """
    return F.get("parameter_cells", 0)["elementRef"]


def extract_placements(documents: DataFrame) -> DataFrame:
    """Extract each component's type, version and position on the canvas."""
    return select_component_rows(
        extract_active_nodes(documents),
        aud_componentversion="node_componentVersion",
        aud_offsetlabelx="node_offsetLabelX",
        aud_offsetlabely="node_offsetLabelY",
        aud_posx="node_posX",
        aud_posy="node_posY",
    )


def parameters(documents: DataFrame, name: str | None = None) -> DataFrame:
    """Extract component parameters, optionally filtered by ``name``."""
    condition = True if name is None else F.col("parameter_name") == name
    return select_component_rows(
        explode_node_parameters(extract_active_nodes(documents), condition),
        aud_field="parameter_field",
        aud_nameelementnode="parameter_name",
        aud_show=flag("parameter_show"),
        aud_valueelementnode="parameter_value",
    )


def parameter_cells(documents: DataFrame) -> DataFrame:
    """Extract the cells of table-typed parameters, each with its record's number and first value.

    ``aud_id`` is a per-file counter that only increments between records of the same table, so a
    table's first record has the same number as the previous table's last record.
    """
    tables = explode_node_parameters(
        extract_active_nodes(documents), _is_table_parameter()
    ).withColumn("lead", _first_cell_reference())
    cells = unnest(tables, "parameter_cells", "cell").withColumn(
        "value", remove_double_quotes("cell_value")
    )
    is_record_start = F.col("cell_elementRef").eqNullSafe(F.col("lead"))
    is_next_record_start = is_record_start & (F.element_at("position", -1) > 0)
    return select_component_rows(
        cells,
        aud_posx="node_posX",
        aud_posy="node_posY",
        aud_typefield="parameter_name",
        aud_elementref="cell_elementRef",
        aud_valueelementref="value",
        aud_id=running_count(is_next_record_start, *PROVENANCE_COLUMNS) + 1,
        aud_columnname=forward_fill("value", is_record_start, *PROVENANCE_COLUMNS),
    )


def extract_parameter_records(documents: DataFrame) -> DataFrame:
    """Extract the records of table-typed parameters as arrays, numbered from 1 per table."""
    tables = (
        unnest(extract_active_nodes(documents), "node_parameters", "parameter")
        .filter(_is_table_parameter())
        .withColumn("table_number", running_count(F.lit(True), *PROVENANCE_COLUMNS))
        .withColumn("lead", _first_cell_reference())
    )
    is_record_start = F.col("cell_elementRef").eqNullSafe(F.col("lead"))
    record_number = running_count(
        is_record_start, ["file_path", "table_number"], "position"
    )
    record_key = [*JOB, "table_number", "record_number", "component", "parameter_name"]
    cell = F.struct(
        "position", "cell_elementRef", remove_double_quotes("cell_value").alias("value")
    )
    # A record never spans files, so collect_list is bounded by the size of one input row.
    return (
        unnest(tables, "parameter_cells", "cell")
        .withColumn("record_number", record_number)
        .groupBy("file_path", *record_key)
        .agg(F.sort_array(F.collect_list(cell)).alias("ordered"))
        .select(*record_key, "ordered.cell_elementRef", "ordered.value")
        .toDF(*record_key, "refs", "cells")
    )


def extract_schema_columns(documents: DataFrame) -> DataFrame:
    """Extract the columns of each component schema. Lengths and precisions remain strings."""
    schemas = unnest(extract_active_nodes(documents), "node_schemas", "schema")
    return select_component_rows(
        unnest(schemas, "schema_columns", "column"),
        aud_connector="schema_connector",
        aud_labelconnector="schema_label",
        aud_namecomponentview="schema_name",
        aud_columnname="column_name",
        aud_type="column_type",
        aud_sourcetype="column_sourceType",
        aud_length="column_length",
        aud_originallength="column_originalLength",
        aud_precision="column_precision",
        aud_pattern="column_pattern",
        aud_comment="column_comment",
        aud_defaultvalue="column_defaultValue",
        aud_key=flag("column_key"),
        aud_nullable=flag("column_nullable"),
        aud_usefulcolumn=flag("column_usefulColumn"),
    )


def extract_libraries(documents: DataFrame) -> DataFrame:
    """Extract imports and libraries of code components, skipping values with a ``//`` comment."""
    is_import = F.col("parameter_name").isin("IMPORT", "LIBRARY")
    condition = is_import & ~F.col("parameter_value").contains("//")
    component = F.col("component")
    imports = explode_node_parameters(extract_active_nodes(documents), condition)
    return select_job_rows(
        imports.filter(component.contains("Java") | component.contains("tLibraryLoad")),
        aud_componentname="component",
        aud_typeinput="parameter_name",
        aud_libraryimport="parameter_value",
    )


def extract_child_job_calls(documents: DataFrame) -> DataFrame:
    """Extract the parameters of components that run a child job."""
    return select_component_rows(
        explode_node_parameters(extract_active_nodes(documents, JOB_CALLER)),
        aud_field="parameter_field",
        aud_name="parameter_name",
        aud_show=flag("parameter_show"),
        aud_value="parameter_value",
    )


def extract_joblets(documents: DataFrame) -> DataFrame:
    """Extract joblets (reusable job fragments), identified by a parameter set to ``Joblets``."""
    all_parameters = unnest(
        extract_active_nodes(documents), "node_parameters", "parameter"
    )
    return select_component_rows(
        all_parameters.filter(F.col("parameter_value") == "Joblets"),
        aud_field="parameter_field",
        aud_name="parameter_name",
        aud_show="parameter_show",
        aud_value="parameter_value",
    )
