"""A brute-force, pure-Python reference implementation of ingestion, used to verify the Spark jobs."""

import base64
import re
from functools import cached_property
from xml.etree import ElementTree

from joblens import tables
from joblens.tables import COMPONENT_KEY, Table
from tests.support import read_rows

BOOLEAN_BY_STRING = {"true": True, "false": False}
ACTIVE_ONLY_TABLES = """aud_node aud_elementvaluenode aud_metadata aud_joblets aud_inputtable
    aud_outputtable aud_vartable aud_inputtable_xml aud_outputtable_xml aud_vartable_xml""".split()


def get_values(row: dict, columns) -> tuple:
    return tuple(row.get(column) for column in columns)


def take(
    element, attribute_names: str = "", prefix: str = "aud_", **aliases: str
) -> dict:
    """Extract XML attributes as columns, keyed by prefixed lowercase name or by an explicit alias."""
    attribute_by_column = {
        prefix + name.lower(): name for name in attribute_names.split()
    } | aliases
    return {column: element.get(name) for column, name in attribute_by_column.items()}


def strip_quotes(text: str | None) -> str | None:
    return text and text.replace('"', "")


def get_parameters(element) -> list:
    return element.findall("elementParameter")


def is_unique_name_parameter(parameter) -> bool:
    return get_values(parameter.attrib, ["field", "name"]) == ("TEXT", "UNIQUE_NAME")


def iter_active_nodes(root, node_type=None):
    """Yield each active node with its component type and unique name."""
    for node in root.findall("node"):
        parameters = [
            get_values(p.attrib, ["field", "name", "value"])
            for p in get_parameters(node)
        ]
        if ("CHECK", "ACTIVATE", "false") in parameters:
            continue
        if node_type in (None, node.get("componentName")):
            names = [None] + [
                p.get("value")
                for p in get_parameters(node)
                if is_unique_name_parameter(p)
            ]
            yield node, {**take(node, "componentName"), "aud_componentvalue": names[-1]}


def iter_parameters_with_owner(root, node_type=None):
    name = None
    for node, owner in iter_active_nodes(root, node_type):
        for parameter in get_parameters(node):
            name = (
                parameter.get("value") if is_unique_name_parameter(parameter) else name
            )
            yield node, parameter, {**owner, "aud_componentvalue": name}


def is_table_parameter(parameter) -> bool:
    return parameter.get("field") == "TABLE" and parameter.get("name") != "TRIM_COLUMN"


def split_into_records(parameter) -> list[list]:
    records = []
    for cell in parameter.findall("elementValue"):
        if not records or cell.get("elementRef") == records[0][0].get("elementRef"):
            records.append([])
        records[-1].append(cell)
    return records


def _extract_table_cells(root):
    record_id = 1
    for node, parameter, owner in iter_parameters_with_owner(root):
        for index, record in enumerate(
            split_into_records(parameter) if is_table_parameter(parameter) else []
        ):
            record_id += index > 0
            for cell in record:
                yield {
                    **owner,
                    **take(node, "posX posY"),
                    **take(cell, "elementRef"),
                    "aud_typefield": parameter.get("name"),
                    "aud_valueelementref": strip_quotes(cell.get("value")),
                    "aud_id": record_id,
                    "aud_columnname": strip_quotes(record[0].get("value")),
                }


def _iter_table_entries(root, node_type, table_path, entry_path="mapperTableEntries"):
    for node, owner in iter_active_nodes(root, node_type):
        for table in node.findall(table_path):
            for entry in table.findall(entry_path):
                yield owner, table, entry


def _extract_mapper_variables(root, node_type):
    for node, owner in iter_active_nodes(root, node_type):
        for node_data in node.findall("nodeData"):
            ui_properties = next(iter(node_data.findall("uiPropefties")), {})
            for entry in node_data.findall("varTables/mapperTableEntries"):
                yield {
                    **owner,
                    **take(ui_properties, "shellMaximized"),
                    **take(node_data.find("varTables"), "sizeState", aud_var="name"),
                    **take(
                        entry,
                        "type",
                        aud_namevar="name",
                        aud_expressionvar="expression",
                    ),
                }


def _build_input_row(owner, table, entry) -> dict:
    return {
        **owner,
        **take(table, "lookupMode matchingMode sizeState persistent innerJoin"),
        **take(table, "activateCondensedTool", aud_namerowinput="name"),
        **take(table, aud_expressionfilterinput="expressionFilter"),
        **take(table, aud_activateexpressionfilterinput="activateExpressionFilter"),
        **take(entry, "type operator nullable", aud_namecolumninput="name"),
        **take(entry, aud_expressionjoin="expression"),
    }


def _build_output_row(owner, table, entry) -> dict:
    return {
        **owner,
        **take(
            table, "sizeState activateExpressionFilter activateCondensedTool reject"
        ),
        **take(table, "rejectInnerJoin", aud_outputname="name"),
        **take(table, aud_expressionfilteroutput="expressionFilter"),
        **take(entry, "type nullable", aud_namecolumnoutput="name"),
        **take(entry, aud_expressionoutput="expression"),
    }


def _extract_xml_inputs(root):
    for owner, tree, entry in _iter_table_entries(
        root, "tXMLMap", "nodeData/inputTrees", "nodes"
    ):
        yield {
            **_build_input_row(owner, tree, entry),
            **take(tree, "lookup activateGlobalMap filterIncomingConnections", ""),
            **take(
                entry,
                "filterOutGoingConnections outgoingConnections",
                "",
                aud_xpath="xpath",
            ),
            **take(entry, "lookupIncomingConnections lookupOutgoingConnections", ""),
        }


def _flatten_tree(entry) -> list:
    return [entry] + [
        e for child in entry.findall("children") for e in _flatten_tree(child)
    ]


def _extract_xml_outputs(root):
    for owner, tree, root_entry in _iter_table_entries(
        root, "tXMLMap", "nodeData/outputTrees", "nodes"
    ):
        for entry in _flatten_tree(root_entry):
            yield {
                **_build_output_row(owner, tree, entry),
                **take(tree, "filterIncomingConnections", ""),
                **take(entry, "incomingConnections filterOutGoingConnections", ""),
                **take(entry, "xpath"),
            }


def _extract_libraries(root):
    for _, parameter, owner in iter_parameters_with_owner(root):
        name = owner["aud_componentvalue"]
        value = parameter.get("value", "//")
        if parameter.get("name") in ("IMPORT", "LIBRARY") and "//" not in value:
            if re.search("Java|tLibraryLoad", name or ""):
                row = take(parameter, aud_typeinput="name", aud_libraryimport="value")
                yield {**row, "aud_componentname": name}


def _extract_screenshots(root):
    for screenshot in root.findall("{*}ScreenshotsMap"):
        encoded = screenshot.get("value", "")
        if len(encoded) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]*=?=?", encoded):
            data = base64.b64decode(encoded)
            if len(data) >= 24 and data.startswith(b"\x89PNG\r\n\x1a\n"):
                size = {
                    "width": int.from_bytes(data[16:20]),
                    "height": int.from_bytes(data[20:24]),
                }
                yield {**take(screenshot, cle="key", screenshot_value="value"), **size}


def _extract_context_group_variables(root):
    for context in (
        [root] if root.tag.endswith("ContextType") else root.findall("{*}ContextType")
    ):
        for variable in context.findall("contextParameter"):
            yield {
                **take(variable, "prompt promptNeeded", aud_namecontext="name"),
                **take(variable, aud_typecontext="type", aud_valuecontext="value"),
                "aud_commentcontext": variable.get("comment"),
                "aud_environmentcontext": context.get("name"),
                "aud_repositorycontextid": _get_xmi_id(variable),
            }


def _get_xmi_id(element) -> str | None:
    return next(
        (value for name, value in element.items() if name.endswith("xmi}id")), None
    )


def _extract_doc_properties(root):
    for prop in root.findall("{*}Property"):
        yield {
            **take(prop, "purpose description version statusCode item displayName", ""),
            "namecontextgroup": prop.get("label"),
            "property_id": prop.get("id", _get_xmi_id(prop)),
        }


def _extract_parameter_attributes(root, path, names=None):
    parameters = root.findall(f"{path}/elementParameter")
    return [
        take(p, "field name show value")
        for p in parameters
        if not names or p.get("name") in names
    ]


_JOB_ITEM_EXTRACTORS = {
    "aud_elementnode": lambda root: [
        owner
        | take(
            p, "field show", aud_nameelementnode="name", aud_valueelementnode="value"
        )
        for _, p, owner in iter_parameters_with_owner(root)
    ],
    "aud_node": lambda root: [
        owner | take(node, "componentVersion offsetLabelX offsetLabelY posX posY")
        for node, owner in iter_active_nodes(root)
    ],
    "aud_elementvaluenode": _extract_table_cells,
    "aud_metadata": lambda root: [
        owner
        | take(
            schema,
            "connector",
            aud_labelconnector="label",
            aud_namecomponentview="name",
        )
        | take(
            column, "type sourceType length originalLength precision pattern comment"
        )
        | take(column, "defaultValue key nullable usefulColumn", aud_columnname="name")
        for owner, schema, column in _iter_table_entries(
            root, None, "metadata", "column"
        )
    ],
    "aud_library": _extract_libraries,
    "aud_job_fils": lambda root: [
        owner | take(p, "field name show value")
        for _, p, owner in iter_parameters_with_owner(root, "tRunJob")
    ],
    "aud_joblets": lambda root: [
        owner | take(p, "field name show value")
        for owner, _, p in _iter_table_entries(
            root, None, ".", "elementParameter[@value='Joblets']"
        )
    ],
    "aud_inputtable": lambda root: [
        _build_input_row(*table_entry)
        for table_entry in _iter_table_entries(root, "tMap", "nodeData/inputTables")
    ],
    "aud_outputtable": lambda root: [
        _build_output_row(owner, table, entry)
        for owner, table, entry in _iter_table_entries(
            root, "tMap", "nodeData/outputTables"
        )
        if table.get("name")
    ],
    "aud_vartable": lambda root: _extract_mapper_variables(root, "tMap"),
    "aud_inputtable_xml": _extract_xml_inputs,
    "aud_outputtable_xml": _extract_xml_outputs,
    "aud_vartable_xml": lambda root: _extract_mapper_variables(root, "tXMLMap"),
    "aud_connectioncomponent": lambda root: [
        parameter
        | take(
            connection,
            "connectorName lineStyle metaname offsetLabelX offsetLabelY outputId",
        )
        | take(connection, aud_sourcecomponent="source", aud_targetcomponent="target")
        | take(connection, aud_labelrow="label")
        for connection in root.findall("connection")
        for parameter in _extract_parameter_attributes(connection, ".")
    ],
    "aud_bigdata": lambda root: _extract_parameter_attributes(root, "parameters"),
    "aud_bigdata_elementvalue": lambda root: [
        take(parameter, "name") | take(cell, "elementRef value")
        for parameter in root.findall("parameters/elementParameter")
        for cell in parameter.findall("elementValue")
    ],
    "aud_elementparameter": lambda root: _extract_parameter_attributes(
        root,
        "parameters",
        "JOB_RUN_VM_ARGUMENTS JOB_RUN_VM_ARGUMENTS_OPTION SCREEN_OFFSET_X SCREEN_OFFSET_Y".split(),
    ),
    "aud_routines": lambda root: [
        take(routine, aud_idroutine="id", aud_nameroutine="name")
        for routine in root.findall("parameters/routinesParameter")
    ],
    "aud_subjobs": lambda root: _extract_parameter_attributes(
        root, "subjob", ["UNIQUE_NAME", "SUBJOB_TITLE"]
    ),
}
_TABLE_SOURCES = {
    **{
        name: ("job_item", extractor)
        for name, extractor in _JOB_ITEM_EXTRACTORS.items()
    },
    "aud_docjobs": ("job_properties", _extract_doc_properties),
    "aud_screenshot": ("job_screenshot", _extract_screenshots),
    "aud_contextjob": ("context_item", _extract_context_group_variables),
    "aud_contextgroupdetail": ("context_item", _extract_context_group_variables),
    "aud_doccontextgroup": ("context_properties", _extract_doc_properties),
}
_BOOLEAN_DEFAULTS = {
    "aud_outputtable_xml": False,
    "aud_connectioncomponent": False,
    "aud_contextjob": True,
}


def _parse_file(file: dict) -> dict:
    segments = file["file_path"].split("/")
    stem, _, extension = segments[-1].rpartition(".")
    kind = {"process": "job_", "context": "context_"}.get(segments[1], "?") + extension
    supported_kinds = (
        "job_item",
        "job_properties",
        "job_screenshot",
        "context_item",
        "context_properties",
    )
    metadata = {
        "file_path": file["file_path"],
        **dict.fromkeys(["nameproject", "name", "version"]),
    }
    if kind not in supported_kinds:
        return {**metadata, "kind": "other", "status": "ignored"}
    if kind.startswith("job_"):
        project, _, versioned_name = stem.partition(".")
        name, _, version = versioned_name.rpartition("_")
        if not (project and name and version):
            return {**metadata, "kind": kind, "status": "misnamed"}
    else:
        project = file["workspace"]
        name, version = stem.rsplit("_", 1) if "_" in stem else (stem, "unknown")
    metadata |= {"kind": kind, "nameproject": project, "name": name, "version": version}
    try:
        root = ElementTree.fromstring(file["file_text"] or "")
    except ElementTree.ParseError as error:
        return {**metadata, "status": "malformed", "error": str(error)}
    return {**metadata, "status": "superseded", "root": root}


class ReferenceModel:
    """In-memory audit tables, stored as lists of dicts that ``load`` updates in place."""

    def __init__(self, data_dir: str):
        self.rows = {t.name: read_rows(data_dir, t.name) for t in tables.INPUT_TABLES}
        dates = (row["lastexecutiondate"] for row in self.rows["executiondate"])
        self.run_date = max(filter(None, dates), default=None)
        for name in ("aud_inputtable", "aud_outputtable", "aud_vartable"):
            mapper_rows = self.rows[name]
            for table, component_type in ((name, "tMap"), (f"{name}_xml", "tXMLMap")):
                self.rows[table] = [
                    row
                    for row in mapper_rows
                    if row["aud_componentname"] == component_type
                ]

    @cached_property
    def files(self) -> list[dict]:
        files = sorted(
            map(_parse_file, self.rows["workspace_files"]), key=lambda f: f["file_path"]
        )
        versions_by_key = {}
        for file in files:
            if "root" in file:
                scope = file["kind"].startswith("context") and file["nameproject"]
                versions_by_key.setdefault(
                    (file["kind"], file["name"], scope), []
                ).append(file)
        for versions in versions_by_key.values():
            max(versions, key=lambda f: f["version"]).update(
                status="current", files=len(versions)
            )
        return files

    def current(self, kind: str = "job_item"):
        """Yield the job key and XML root element of each current file of the given kind."""
        for file in self.files:
            if (file["kind"], file["status"]) == (kind, "current"):
                yield {
                    "nameproject": file["nameproject"],
                    "namejob": file["name"],
                }, file["root"]

    def new_rows(self, table: Table) -> list[dict]:
        kind, extract_rows = _TABLE_SOURCES[table.name]
        bool_columns = [
            f.name for f in table.schema if f.dataType.simpleString() == "boolean"
        ]
        columns, rows = table.column_names, []
        for job, root in self.current(kind):
            file_metadata = {
                **job,
                "namecontextgroup": job["namejob"],
                "exec_date": self.run_date,
            }
            for extracted_row in extract_rows(root):
                row = file_metadata | extracted_row
                row |= {
                    name: BOOLEAN_BY_STRING.get(
                        row[name], _BOOLEAN_DEFAULTS.get(table.name)
                    )
                    for name in bool_columns
                }
                rows.append({column: row.get(column) for column in columns})
        if table in (tables.CONNECTIONS, tables.RUN_SETTINGS):
            return list({tuple(row.values()): row for row in rows}.values())
        return rows

    def switched_off(self, table="aud_elementnode", on_run_date=False) -> set[tuple]:
        columns = ["aud_nameelementnode", "aud_valueelementnode"]
        if table == "aud_job_fils":
            columns = ["aud_name", "aud_value"]
        return {
            get_values(row, COMPONENT_KEY)
            for row in self.rows[table]
            if get_values(row, columns) == ("ACTIVATE", "false")
            and row["aud_componentvalue"] is not None
            if not on_run_date or row["exec_date"] == self.run_date
        }

    def changed_jobs(self) -> set[tuple]:
        delta_rows = (
            row
            for row in self.rows["audit_jobs_delta"]
            if row["studio_version"] is not None
        )
        return {get_values(row, ["project_name", "job_name"]) for row in delta_rows}

    def delete(self, table: str, columns, keys: set[tuple]):
        self.rows[table] = [
            row for row in self.rows[table] if get_values(row, columns) not in keys
        ]

    def load(self, table: Table):
        registered_jobs = {row["job_name"] for row in self.rows["audit_jobs"]}
        existing_rows = [
            row
            for row in self.rows.get(table.name, [])
            if row["namejob"] in registered_jobs
        ]
        existing_rows.sort(key=lambda row: row["row_id"])
        rows = existing_rows + self.new_rows(table)
        if table.key:
            allows_nulls = table in (tables.SUBJOBS, tables.JOB_PARAMETER_CELLS)
            rows = deduplicate_by_key(rows, table.key, allows_nulls)
        if table is tables.XML_MAPPER_INPUTS:
            dates = {
                get_values(row, table.key): row["exec_date"] for row in existing_rows
            }
            rows = [
                r | {"exec_date": dates.get(get_values(r, table.key), r["exec_date"])}
                for r in rows
            ]
        self.rows[table.name] = rows
        if table.name in ACTIVE_ONLY_TABLES:
            self.delete(table.name, COMPONENT_KEY, self.switched_off(on_run_date=True))

    def cleaned_parameters(self) -> list[dict]:
        parameter_names = "DBNAME TYPE QUERY TABLE FILENAME TEMPDIR sql query".split()
        return [
            row
            | {
                "aud_valueelementnode": value
                and re.sub('["`]', "", value).replace("+", " ")
            }
            for row in self.rows["aud_elementnode"]
            if row["aud_nameelementnode"] in parameter_names
            for value in [row["aud_valueelementnode"]]
        ]

    def ingest(self, target_tables: list[Table]):
        self.delete("aud_elementvaluenode", tables.JOB, self.changed_jobs())
        for table in sorted(
            target_tables, key=lambda table: table is not tables.PARAMETERS
        ):
            self.load(table)
        for name in ("aud_job_fils", "aud_elementnode"):
            self.delete(name, COMPONENT_KEY, self.switched_off(name))
        self.rows["aud_elementnode_filter"] = self.cleaned_parameters()
        self.rows["aud_metadata_filter"] = self.rows["aud_metadata"]
        self.delete(
            "aud_metadata_filter",
            ["aud_columnname"],
            {("errorCode",), ("errorMessage",)},
        )

    def table(self, name: str, columns) -> list[dict]:
        return [
            {column: row.get(column) for column in columns} for row in self.rows[name]
        ]


def deduplicate_by_key(rows, key, allows_nulls: bool = False) -> list[dict]:
    latest_by_key = {get_values(row, key): row for row in rows}
    return [
        row
        for key_values, row in latest_by_key.items()
        if allows_nulls or None not in key_values
    ]


def group_by_key(rows, key) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(get_values(row, key), []).append(row)
    return groups
