"""Extractors for mappers, the components that compute output columns from input columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.flags import flag
from joblens.ingest.shredding import (
    PROVENANCE_COLUMNS,
    extract_active_nodes,
    select_component_rows,
    select_job_rows,
    unnest,
)
from joblens.operators.windows import running_count
from joblens.tables import PLAIN_MAPPER, XML_MAPPER


def inputs(documents: DataFrame) -> DataFrame:
    """Extract the input columns of plain mappers, with their join expression and table filter."""
    tables = unnest(
        extract_active_nodes(documents, PLAIN_MAPPER), "node_input_tables", "table"
    )
    return select_component_rows(
        unnest(tables, "table_inputs", "entry"),
        aud_namerowinput="table_name",
        aud_lookupmode="table_lookupMode",
        aud_matchingmode="table_matchingMode",
        aud_sizestate="table_sizeState",
        aud_persistent="table_persistent",
        aud_expressionfilterinput="table_expressionFilter",
        aud_activateexpressionfilterinput=flag("table_activateExpressionFilter"),
        aud_activatecondensedtool=flag("table_activateCondensedTool"),
        aud_innerjoin=flag("table_innerJoin"),
        aud_namecolumninput="entry_name",
        aud_type="entry_type",
        aud_expressionjoin="entry_expression",
        aud_operator="entry_operator",
        aud_nullable=flag("entry_nullable"),
    )


def outputs(documents: DataFrame) -> DataFrame:
    """Extract the output columns of plain mappers, with their expression and table filter.

    Unnamed output tables are skipped.
    """
    tables = unnest(
        extract_active_nodes(documents, PLAIN_MAPPER), "node_output_tables", "table"
    )
    return select_component_rows(
        unnest(tables.filter(F.col("table_name") != ""), "table_outputs", "entry"),
        aud_outputname="table_name",
        aud_sizestate="table_sizeState",
        aud_expressionfilteroutput="table_expressionFilter",
        aud_activateexpressionfilter=flag("table_activateExpressionFilter"),
        aud_activatecondensedtool=flag("table_activateCondensedTool"),
        aud_reject=flag("table_reject"),
        aud_rejectinnerjoin=flag("table_rejectInnerJoin"),
        aud_namecolumnoutput="entry_name",
        aud_type="entry_type",
        aud_expressionoutput="entry_expression",
        aud_nullable=flag("entry_nullable"),
    )


def _extract_mapper_variables(documents: DataFrame, mapper_type: str) -> DataFrame:
    editors = unnest(
        extract_active_nodes(documents, mapper_type), "node_editors", "editor"
    )
    tables = unnest(editors, "editor_variable_tables", "table")
    return select_component_rows(
        unnest(tables, "table_variables", "entry"),
        aud_var="table_name",
        aud_sizestate="table_sizeState",
        aud_namevar="entry_name",
        aud_type="entry_type",
        aud_expressionvar="entry_expression",
        aud_shellmaximized=F.get("editor_windows", 0)["shellMaximized"],
    )


def variables(documents: DataFrame) -> DataFrame:
    """Extract the variables of plain mappers."""
    return _extract_mapper_variables(documents, PLAIN_MAPPER)


def extract_xml_variables(documents: DataFrame) -> DataFrame:
    """Extract the variables of XML mappers."""
    return _extract_mapper_variables(documents, XML_MAPPER).drop("aud_shellmaximized")


def extract_xml_inputs(documents: DataFrame) -> DataFrame:
    """Extract the top-level columns of XML mapper input trees."""
    trees = unnest(
        extract_active_nodes(documents, XML_MAPPER), "node_input_trees", "tree"
    )
    return select_component_rows(
        unnest(trees, "tree_input_roots", "entry"),
        aud_namerowinput="tree_name",
        aud_lookupmode="tree_lookupMode",
        aud_matchingmode="tree_matchingMode",
        aud_expressionfilterinput="tree_expressionFilter",
        aud_activateexpressionfilterinput=flag("tree_activateExpressionFilter"),
        aud_activatecondensedtool=flag("tree_activateCondensedTool"),
        lookup="tree_lookup",
        activateglobalmap="tree_activateGlobalMap",
        filterincomingconnections="tree_filterIncomingConnections",
        aud_xpath="entry_xpath",
        aud_namecolumninput="entry_name",
        aud_type="entry_type",
        aud_expressionjoin="entry_expression",
        filteroutgoingconnections="entry_filterOutGoingConnections",
        lookupincomingconnections="entry_lookupIncomingConnections",
        lookupoutgoingconnections="entry_lookupOutgoingConnections",
        outgoingconnections="entry_outgoingConnections",
    )


def extract_xml_outputs(documents: DataFrame) -> DataFrame:
    """Extract all nodes of XML mapper output trees, at any depth."""
    trees = unnest(
        extract_active_nodes(documents, XML_MAPPER), "node_output_trees", "tree"
    )
    return select_component_rows(
        unnest(trees, "tree_output_nodes", "entry"),
        aud_outputname="tree_name",
        aud_expressionfilteroutput="tree_expressionFilter",
        aud_activateexpressionfilter=flag(
            "tree_activateExpressionFilter", default=False
        ),
        aud_activatecondensedtool=flag("tree_activateCondensedTool", default=False),
        filterincomingconnections="tree_filterIncomingConnections",
        aud_xpath="entry_xpath",
        aud_namecolumnoutput="entry_name",
        aud_type="entry_type",
        aud_expressionoutput="entry_expression",
        incomingconnections="entry_incomingConnections",
        filteroutgoingconnections="entry_filterOutGoingConnections",
    )


def extract_links(documents: DataFrame) -> DataFrame:
    """Extract the links inside mappers, numbered from 1 within each file."""
    return select_job_rows(
        unnest(extract_active_nodes(documents), "node_links", "link"),
        link_number=running_count(F.lit(True), *PROVENANCE_COLUMNS),
        component="component",
        source="link_source",
        target="link_target",
        link_type="link_type",
    ).drop(*PROVENANCE_COLUMNS)
