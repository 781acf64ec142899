"""Generate test tables and files that exercise the edge cases of each format.

Values are drawn from small pools to produce duplicate keys, name collisions and nulls in any
column. All content, including the corrupted files, is synthetic.
"""

import random
from datetime import timedelta
from pathlib import Path

from joblens import tables
from tests.support import (
    EARLIER_RUN_DATE,
    document,
    make_file_row,
    parameter,
    read_rows,
    write_tables,
    build_xml,
)

PROJECTS = ["P", "Q"]
JOBS = ["load", "Load", "load ", "été_2", "a.b", "gone", "z", "𠮷", "ｚ"]
COMPONENTS = [
    "tMap_1",
    "tMap_1",
    "tMap_2",
    "tMap_2",
    "tJava_1",
    "tAggregateRow_1",
    None,
]
TYPES = ["tRunJob", "tDBInput", "tDBOutput", "tInputOutput", "tMap", "tXMLMap", None]
TABLE_NAMES = ["row1", "row1", "ow1", "out", "out", "Var", "a.b", "x-y", "", None]
COLUMN_NAMES = [
    "id",
    "id",
    "id_2",
    "ID",
    "é",
    "b.c",
    "@k",
    "c+(",
    "𠮷",
    "",
    "errorCode",
    None,
]
EXPRESSION_SEPARATORS = [
    "",
    "",
    " ",
    " + ",
    ".",
    "\n",
    "\r\n",
    "x",
    "_",
    "𠮷",
    "٣",
    "²",
    '"',
    "\\",
    "context.id ",
]
FLAGS = ["true", "false", "TRUE", "1", None]
EDGE_CASE_STRINGS = [
    "a",
    "b",
    "",
    " a ",
    "NA",
    "null",
    '"q"',
    "1\n2",
    "1\r\n2",
    "\r",
    "a,b\\",
    "#",
    None,
]
PARAMETER_VALUES = {
    "UNIQUE_NAME": COMPONENTS,
    "ACTIVATE": ["false", "False", "true", "true", "true", "true", None],
    "PROCESS": [*JOBS, " LOAD", "nowhere", "", None],
    "TABLE": ['"t1"', " `T1` ", "t2", '"É"', "é", '""', 'context.id+"x"', None],
    "FILENAME": ["t1", '"t3"', None],
    "QUERY": [
        '"select 1 FROM\n`a.b` join"+"É"',
        "from from join x,y",
        "xfrom a from(b)",
        None,
    ],
    "sql": ["from a.b", "from a", "x" * 4001, "𠮷" * 4000],
    "IMPORT": ["import a;", "//import b;", "", None],
    "LIBRARY": ["context.ID.x mycontext.id context.é"],
    "FAMILY": ["Joblets", "joblets"],
    "SCREEN_OFFSET_X": ["1", "2", None],
    "SUBJOB_TITLE": EDGE_CASE_STRINGS,
    None: EDGE_CASE_STRINGS,
}
CONNECTORS = ["FLOW", "FLOW", "FLOW", "REJECT", None]
REFERENCES = ["INPUT_COLUMN", "OUTPUT_COLUMN", "FUNCTION", None]
PNG_HEADER_BASE64 = "iVBORw0KGgoAAAANSUhEUv////4AAAIS"
SCREENSHOT_PAYLOADS = [
    PNG_HEADER_BASE64,
    PNG_HEADER_BASE64 + "AQ==",
    PNG_HEADER_BASE64 + "AQ",
    PNG_HEADER_BASE64 + "A===",
    PNG_HEADER_BASE64 + "\n",
    PNG_HEADER_BASE64[:-1] + "=",
    "A" * 32,
    "",
]

SETTINGS_CSV_TEXTS = [
    'setting,host\r\n"a,""b""\r\nc", x \r\n\r\nNA,\r\nonly\r\n"",D:\\\r\n,,\r\n',
    'remark\n""\n \nmid"quote\n"closed"tail\n"open\nto the end',
    "\n\nhost,setting,setting_value,remark\n,,,\n1,2,3,4\n1,2,3,4",
    "host,host\n1,2\n",
    "host,Setting\n1,2\n",
    "host,unknown\n",
    "",
    None,
]


class _TestDataGenerator(random.Random):
    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def picks(self, pool: list, names: str) -> dict:
        return {name: self.choice(pool) for name in names.split()}

    def expression(self) -> str | None:
        if self.random() < 0.4:
            return self.choice([None, None, " \t\r\n", "\u00a0", *EDGE_CASE_STRINGS])
        fields = self.some(
            lambda: f"{self.choice(TABLE_NAMES)}.{self.choice(COLUMN_NAMES)}", 3
        )
        return "".join(
            self.choice(EXPRESSION_SEPARATORS) + field for field in fields
        ) + self.choice(EXPRESSION_SEPARATORS)

    def stored_row(self, table: tables.Table, run_date) -> dict:
        pools_by_type = {
            "string": EDGE_CASE_STRINGS,
            "boolean": [True, False, None],
            "int": [1, 1, 2, None],
        }
        row = {
            field.name: self.choice(
                pools_by_type.get(field.dataType.simpleString(), [None])
            )
            for field in table.schema
        }
        parameter_name = self.choice(list(PARAMETER_VALUES))
        is_parameter = table is tables.PARAMETERS
        return {
            **row,
            **{
                column: self.expression()
                for column in row
                if "aud_expression" in column
            },
            **self.picks(TABLE_NAMES, "aud_namerowinput aud_outputname aud_var"),
            **self.picks(
                COLUMN_NAMES, "aud_namecolumninput aud_namecolumnoutput aud_namevar"
            ),
            **self.picks(
                COMPONENTS, "aud_componentvalue aud_sourcecomponent aud_targetcomponent"
            ),
            **self.picks(COMPONENTS, "aud_metaname aud_namecomponentview"),
            **self.picks(CONNECTORS, "aud_connector aud_connectorname"),
            "nameproject": self.choice(PROJECTS),
            "namejob": self.choice(JOBS if is_parameter else JOBS[:6]),
            "aud_componentname": self.choice(
                TYPES
                if is_parameter
                else ["tMap", "tMap", "tXMLMap", "tAggregateRow", None]
            ),
            "aud_nameelementnode": parameter_name,
            "aud_valueelementnode": self.choice(PARAMETER_VALUES[parameter_name]),
            "aud_columnname": self.choice(COLUMN_NAMES),
            "aud_typefield": self.choice(["GROUPBYS", "OPERATIONS", None]),
            "aud_elementref": self.choice(REFERENCES),
            "aud_xpath": self.choice(["row1.id:/a", "out.id:/a", self.expression()]),
            "exec_date": self.choice([EARLIER_RUN_DATE, EARLIER_RUN_DATE, run_date]),
        }

    def listed_job(self) -> dict:
        return {
            "project_name": self.choice([*PROJECTS, None]),
            "job_name": self.choice([job for job in JOBS if job != "gone"] + [None]),
            "studio_version": self.choice(["7", None]),
        }

    def execution(self) -> dict:
        return {
            "execution_id": self.randint(1, 4),
            "generatedprojectname": self.choice([*PROJECTS, None]),
            "jobname": self.choice(["load", "nowhere", None]),
            "started_at": self.choice(
                [None, EARLIER_RUN_DATE + timedelta(hours=self.randint(0, 30))]
            ),
            "run_status": self.choice(["OK", "ERROR", "KILLED", "error", None]),
        }

    def parameter(self) -> str:
        name = self.choice(["UNIQUE_NAME", "TRIM_COLUMN", *PARAMETER_VALUES])
        cells = self.some(
            lambda: build_xml(
                "elementValue",
                elementRef=self.choice(REFERENCES),
                value=self.choice(EDGE_CASE_STRINGS),
            ),
            5,
        )
        return build_xml(
            "elementParameter",
            *cells,
            field=self.choice(["TEXT", "TEXT", "CHECK", "TABLE", None]),
            name=name,
            value=self.choice(PARAMETER_VALUES.get(name, EDGE_CASE_STRINGS)),
            show=self.choice(FLAGS),
        )

    def entry(self, tag: str, depth: int = 0) -> str:
        return build_xml(
            tag,
            *self.some(lambda: self.entry("children", depth - 1), 2 if depth else 0),
            name=self.choice(COLUMN_NAMES),
            expression=self.expression(),
            xpath=self.choice(["row1.id:/a", "out.id:/a", *EDGE_CASE_STRINGS]),
            nullable=self.choice(FLAGS),
            **self.picks(
                EDGE_CASE_STRINGS,
                """type operator incomingConnections outgoingConnections filterOutGoingConnections
                lookupIncomingConnections lookupOutgoingConnections""",
            ),
        )

    def mapper_table(self, tag: str) -> str:
        entry_args = (
            ("nodes", 3) if tag.endswith("Trees") else ("mapperTableEntries", 0)
        )
        return build_xml(
            tag,
            *self.some(lambda: self.entry(*entry_args), 5),
            name=self.choice(TABLE_NAMES),
            expressionFilter=self.expression(),
            **self.picks(
                EDGE_CASE_STRINGS,
                "lookupMode matchingMode sizeState filterIncomingConnections",
            ),
            **self.picks(
                FLAGS,
                """persistent innerJoin reject rejectInnerJoin lookup activateGlobalMap
                activateExpressionFilter activateCondensedTool""",
            ),
        )

    def node_data(self) -> str:
        tags = [
            "varTables",
            *["inputTables", "outputTables", "inputTrees", "outputTrees"] * 2,
        ]
        return build_xml(
            "nodeData",
            *self.some(
                lambda: build_xml("uiPropefties", shellMaximized=self.choice(FLAGS)), 1
            ),
            *map(self.mapper_table, tags),
            *self.some(
                lambda: build_xml(
                    "connections", **self.picks(EDGE_CASE_STRINGS, "source target type")
                ),
                2,
            ),
        )

    def schema(self) -> str:
        string_attrs = "type sourceType length originalLength precision pattern comment defaultValue"
        columns = self.some(
            lambda: build_xml(
                "column",
                name=self.choice(COLUMN_NAMES),
                **self.picks(EDGE_CASE_STRINGS, string_attrs),
                **self.picks(FLAGS, "key nullable usefulColumn"),
            ),
            4,
        )
        name_attrs = self.picks(COMPONENTS, "name label")
        return build_xml(
            "metadata",
            *columns,
            connector=self.choice(["FLOW", "FLOW", None]),
            **name_attrs,
        )

    def node(self) -> str:
        name_param = parameter("UNIQUE_NAME", self.choice(COMPONENTS))
        activate_param = parameter("ACTIVATE", "false", self.choice(["CHECK", "TEXT"]))
        children = [
            *self.choice(
                [
                    [name_param],
                    [name_param],
                    [name_param],
                    [name_param],
                    [name_param],
                    [name_param, activate_param],
                    [],
                ]
            ),
            *self.some(self.parameter, 7),
            *self.some(self.schema, 2),
            *self.some(self.node_data, 2),
            build_xml("unlisted", self.parameter()),
        ]
        self.shuffle(children)
        return build_xml(
            "node",
            *children,
            componentName=self.choice(["tMap", "tMap", "tXMLMap", "tRunJob", None]),
            **self.picks(
                EDGE_CASE_STRINGS,
                "componentVersion offsetLabelX offsetLabelY posX posY",
            ),
        )

    def variables(self) -> list[str]:
        string_attrs = "xmi:id type value prompt comment repositoryContextId"
        return self.some(
            lambda: build_xml(
                "contextParameter",
                name=self.choice(["id", "ID", "é", "spare", None]),
                promptNeeded=self.choice(FLAGS),
                **self.picks(EDGE_CASE_STRINGS, string_attrs),
            ),
            5,
        )

    def repeating_parameters(self) -> list[str]:
        return self.choices([self.parameter() for _ in range(8)], k=self.randint(0, 14))

    def connection(self) -> str:
        string_attrs = (
            "connectorName label lineStyle metaname offsetLabelX offsetLabelY outputId"
        )
        endpoints = self.picks(COMPONENTS, "source target")
        return build_xml(
            "connection",
            *self.repeating_parameters(),
            **endpoints,
            **self.picks(EDGE_CASE_STRINGS, string_attrs),
        )

    def job_item(self) -> str:
        routines = self.some(
            lambda: build_xml(
                "routinesParameter", **self.picks(EDGE_CASE_STRINGS, "id name")
            ),
            6,
        )
        children = [
            *self.some(self.node, 14),
            *self.some(self.connection, 4),
            *self.some(
                lambda: build_xml(
                    "context", *self.variables(), name=self.choice(EDGE_CASE_STRINGS)
                ),
                3,
            ),
            *self.some(
                lambda: build_xml(
                    "parameters", *self.repeating_parameters(), *routines
                ),
                3,
            ),
            *self.some(lambda: build_xml("subjob", *self.repeating_parameters()), 2),
        ]
        self.shuffle(children)
        return document("jobfile:ProcessType", *children)

    def properties(self) -> str:
        def make_additional_property() -> str:
            return build_xml(
                "additionalProperties", **self.picks(EDGE_CASE_STRINGS, "key value")
            )

        def make_property() -> str:
            string_attrs = (
                "xmi:id purpose description version statusCode item displayName"
            )
            name_attrs = self.picks(["a", "b", None], "id label")
            return build_xml(
                "props:Property",
                *self.some(make_additional_property, 6),
                **self.picks(EDGE_CASE_STRINGS, string_attrs),
                **name_attrs,
            )

        return document("xmi:XMI", *self.some(make_property, 3))

    def screenshot(self) -> str:
        screenshots = (
            build_xml(
                "jobfile:ScreenshotsMap",
                key=self.choice(["a", "b", "c", None]),
                value=payload,
            )
            for payload in self.sample([*SCREENSHOT_PAYLOADS, None], 7)
        )
        return document("xmi:XMI", *screenshots)

    def context_item(self) -> str:
        def make_environment(xml_builder) -> str:
            name = self.choice(["dev", "prod", None])
            return xml_builder("jobfile:ContextType", *self.variables(), name=name)

        if self.random() < 0.4:
            return make_environment(document)
        return document(
            "xmi:XMI",
            *self.some(lambda: make_environment(build_xml), 4),
            *self.variables(),
        )

    def spoil(self, text: str) -> str | None:
        corrupted_variants = [
            None,
            "",
            text[:-5],
            text + "junk",
            text + text,
            f"<<<<<<< ours\n{text}",
            "<a/>",
        ]
        return self.choice(corrupted_variants) if self.random() < 0.25 else text

    def files(self) -> list[dict]:
        versions = ["0.9", "0.10", "1", "1.0", "01.0", "x", "1.", "9" * 19]
        job_stems = [
            f"{p}.{j}_{v}" for p in PROJECTS for j in JOBS[:7] for v in versions
        ]
        job_stems = self.sample(job_stems, 30)
        job_stems += ["P.load_x", "draft", ".j_1", "P._1", "P.j_", "_P.j_1"]
        group_stems = ["db_0.9", "db_0.10", "db", "a_b_1", "_1", "mail_"]
        factories = {
            ("process", ".item"): self.job_item,
            ("process", ".properties"): self.properties,
            ("process", ".screenshot"): self.screenshot,
            ("context", ".item"): self.context_item,
            ("context", ".properties"): self.properties,
        }
        text_by_path = {
            f"{folder.replace('*', area, 1)}/{stem}{extension}": self.spoil(factory())
            for (area, extension), factory in factories.items()
            for stem in (job_stems if area == "process" else group_stems)
            for folder in self.sample(
                ["P/*", "Q/*/old jobs/v1.2", "P/*/_é/[a]%20:b"], 2
            )
        }
        for unrecognised_path in (
            "P/process/P.z_1.ITEM",
            "P/other/P.z_1.item",
            "P/conf/x.csv",
        ):
            text_by_path[unrecognised_path] = "<a/>"
        for index, text in enumerate(SETTINGS_CSV_TEXTS):
            text_by_path[
                f"P/conf/{self.choice(['jobserver', 'scheduler'])}_{index}.csv"
            ] = text
        return [make_file_row(path, text) for path, text in text_by_path.items()]


def write(output_dir: Path, sample_dir: Path, seed: int) -> str:
    """Write the sample tables to ``output_dir`` with generated edge-case rows appended."""
    generator = _TestDataGenerator(seed)
    rows_by_table = {
        table.name: read_rows(sample_dir, table.name) for table in tables.INPUT_TABLES
    }
    run_date = max(
        filter(
            None, (row["lastexecutiondate"] for row in rows_by_table["executiondate"])
        )
    )
    for table in tables.STORED_TABLES:
        next_row_id = max(row["row_id"] for row in rows_by_table[table.name]) + 1
        n_rows = 4000 if table is tables.PARAMETER_CELLS else 1500
        for row_id in generator.sample(
            range(next_row_id, next_row_id + n_rows), n_rows
        ):
            rows_by_table[table.name].append(
                {**generator.stored_row(table, run_date), "row_id": row_id}
            )
    rows_by_table["workspace_files"] += generator.files()
    rows_by_table["audit_jobs"] += [generator.listed_job() for _ in range(30)]
    rows_by_table["audit_jobs_delta"] += [generator.listed_job() for _ in range(20)]
    rows_by_table["aud_taskexecution"] += [generator.execution() for _ in range(200)]
    return write_tables(output_dir, **rows_by_table)
