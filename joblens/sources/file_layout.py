"""XML element and attribute definitions for job and context files."""

from joblens.sources.xml_reader import Elements, Layout

_PARAMETER_ATTRIBUTES = "field name value show"
_FILTER_ATTRIBUTES = "expressionFilter activateExpressionFilter activateCondensedTool"
_CONTEXT_VARIABLE_ATTRIBUTES = (
    "name type value prompt promptNeeded comment repositoryContextId"
)
_TREE_NODE_ATTRIBUTES = "name type xpath expression filterOutGoingConnections"

_CELL_ELEMENTS = Elements("elementValue", "elementRef value")
_MAPPER_ENTRY_ELEMENTS = Elements(
    "mapperTableEntries", "name expression type nullable operator"
)

_SCHEMA_ELEMENTS = Elements(
    "metadata",
    "connector label name",
    {
        "columns": Elements(
            "column",
            """name type sourceType length originalLength precision pattern comment defaultValue
            key nullable usefulColumn""",
        )
    },
)

_MAPPER_PARTS = {
    "input_tables": Elements(
        "nodeData/inputTables",
        f"name lookupMode matchingMode sizeState persistent innerJoin {_FILTER_ATTRIBUTES}",
        {"inputs": _MAPPER_ENTRY_ELEMENTS},
    ),
    "output_tables": Elements(
        "nodeData/outputTables",
        f"name sizeState reject rejectInnerJoin {_FILTER_ATTRIBUTES}",
        {"outputs": _MAPPER_ENTRY_ELEMENTS},
    ),
    "editors": Elements(
        "nodeData",
        parts={
            # The misspelling is part of the file format.
            "windows": Elements("uiPropefties", "shellMaximized"),
            "variable_tables": Elements(
                "varTables", "name sizeState", {"variables": _MAPPER_ENTRY_ELEMENTS}
            ),
        },
    ),
    "input_trees": Elements(
        "nodeData/inputTrees",
        f"""name lookupMode matchingMode lookup activateGlobalMap filterIncomingConnections
        {_FILTER_ATTRIBUTES}""",
        {
            "input_roots": Elements(
                "nodes",
                f"""{_TREE_NODE_ATTRIBUTES} outgoingConnections lookupIncomingConnections
                lookupOutgoingConnections""",
            )
        },
    ),
    "output_trees": Elements(
        "nodeData/outputTrees",
        f"name filterIncomingConnections {_FILTER_ATTRIBUTES}",
        {
            "output_nodes": Elements(
                "nodes",
                f"{_TREE_NODE_ATTRIBUTES} incomingConnections",
                nested="children",
            )
        },
    ),
    "links": Elements("nodeData/connections", "source target type"),
}

# Part names are unique so that a job can select only the parts it needs.
FILE_LAYOUT: Layout = {
    "nodes": Elements(
        "{*}ProcessType/node",
        "componentName componentVersion offsetLabelX offsetLabelY posX posY",
        {
            "parameters": Elements(
                "elementParameter", _PARAMETER_ATTRIBUTES, {"cells": _CELL_ELEMENTS}
            ),
            "schemas": _SCHEMA_ELEMENTS,
            **_MAPPER_PARTS,
            "descendants": Elements(".//*", "value expression expressionFilter"),
        },
    ),
    "connections": Elements(
        "{*}ProcessType/connection",
        """connectorName label lineStyle metaname offsetLabelX offsetLabelY outputId source
        target""",
        {"connection_parameters": Elements("elementParameter", _PARAMETER_ATTRIBUTES)},
    ),
    "subjob_parameters": Elements(
        "{*}ProcessType/subjob/elementParameter", "name value"
    ),
    "job_parameters": Elements(
        "{*}ProcessType/parameters/elementParameter",
        _PARAMETER_ATTRIBUTES,
        {"job_cells": _CELL_ELEMENTS},
    ),
    "routines": Elements("{*}ProcessType/parameters/routinesParameter", "id name"),
    "own_contexts": Elements(
        "{*}ProcessType/context",
        "name confirmationNeeded",
        {"own_variables": Elements("contextParameter", _CONTEXT_VARIABLE_ATTRIBUTES)},
    ),
    "shared_contexts": Elements(
        "{*}ContextType|{*}XMI/{*}ContextType",
        "name",
        {
            "shared_variables": Elements(
                "contextParameter", f"xmi:id {_CONTEXT_VARIABLE_ATTRIBUTES}"
            )
        },
    ),
    "properties": Elements(
        "{*}XMI/{*}Property",
        "xmi:id id label purpose description version statusCode item displayName",
        {"extras": Elements("additionalProperties", "key value")},
    ),
    "screenshots": Elements("{*}XMI/{*}ScreenshotsMap", "key value"),
}
