"""Test source-to-target column lineage against hand-written and brute-force expected results."""

from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from joblens import tables
from joblens.lineage.end_to_end import trace_written_column_sources
from joblens.lineage.mappers import load_mappers
from joblens.plans import reports
from joblens.sources.store import AuditStore
from joblens.tables import COMPONENT_KEY, JOB, PARAMETERS
from tests.model import group_by_key, deduplicate_by_key, get_values
from tests.support import (
    SQL_STATEMENTS,
    contains_whole_word,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

MAPPER_TYPES = ("tMap", "tXMLMap")
INPUT_NAME_COLUMNS = ("aud_namerowinput", "aud_namecolumninput")
OUTPUT_NAME_COLUMNS = ("aud_outputname", "aud_namecolumnoutput")
VARIABLE_NAME_COLUMNS = ("aud_var", "aud_namevar")


class JobRowsBuilder:
    """Builds audit table rows for test jobs, one component at a time."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.job = None

    def add(self, table: str, component: str, **columns):
        component_fields = {
            "aud_componentvalue": component,
            "aud_componentname": component.split("_")[0],
        }
        values = {f"aud_{name}": value for name, value in columns.items()}
        self.rows[f"aud_{table}"].append(
            {"namejob": self.job, **component_fields, **values}
        )

    def component(self, name: str, columns: str, **parameters: str):
        for column in columns.split():
            self.add(
                "metadata",
                name,
                connector="FLOW",
                namecomponentview=name,
                columnname=column,
            )
        for parameter, value in parameters.items():
            self.add(
                "elementnode", name, nameelementnode=parameter, valueelementnode=value
            )

    def flow(
        self,
        source: str,
        label: str,
        target: str,
        columns: str = "",
        kind: str = "FLOW",
    ):
        endpoints = {"sourcecomponent": source, "targetcomponent": target}
        self.add(
            "connectioncomponent",
            source,
            **endpoints,
            labelrow=label,
            connectorname=kind,
        )
        for column in columns.split():
            self.add("inputtable", target, namerowinput=label, namecolumninput=column)

    def output(self, mapper: str, field: str, expression: str, **extra_columns: str):
        names = dict(
            zip(("outputname", "namecolumnoutput"), field.split("."), strict=True)
        )
        self.add(
            "outputtable", mapper, **names, expressionoutput=expression, **extra_columns
        )


def build_example_jobs() -> JobRowsBuilder:
    builder = JobRowsBuilder()
    builder.job = "stage"
    builder.component("tFileInput_1", "id id_shop price qty", FILENAME='"sales.csv"')
    builder.component(
        "tDBInput_1", "id rate", TABLE='""', QUERY='"SELECT * FROM `rates`"'
    )
    builder.flow("tFileInput_1", "row1", "tMap_1", "id id_shop price qty")
    builder.flow("tDBInput_1", "row2", "tMap_1", "id rate")
    net_expression = "row1.price * row2.rate"
    builder.add(
        "vartable", "tMap_1", var="Var", namevar="net", expressionvar=net_expression
    )
    builder.output("tMap_1", "out.shop", "row1.id")
    builder.output(
        "tMap_1", "out.shop", "row1.id_shop", expressionfilteroutput="row1.qty > 0"
    )
    builder.output("tMap_1", "out.amount", "Var.net")
    builder.output("tMap_1", "out.note", '"fixed"')
    builder.output("tMap_1", "other.amount", "row1.qty")
    builder.flow("tMap_1", "out", "tSortRow_1")
    builder.component("tSortRow_1", "shop amount note")
    builder.flow("tSortRow_1", "row3", "tDBOutput_1")
    builder.component("tDBOutput_1", "shop amount note", TABLE='"Staged"')
    builder.flow("tMap_1", "other", "tDBOutput_2")
    builder.component("tDBOutput_2", "amount", TABLE='"never"', ACTIVATE="false")

    builder.job = "total"
    builder.component("tDBInput_1", "shop amount note", TABLE="`staged`")
    builder.flow("tDBInput_1", "row1", "tAggregateRow_1")
    builder.component("tAggregateRow_1", "shop")
    operation = {"OUTPUT_COLUMN": "sum", "FUNCTION": "sum", "INPUT_COLUMN": "amount"}
    for field, value in operation.items():
        record = {
            "typefield": "OPERATIONS",
            "id": 1,
            "elementref": field,
            "valueelementref": value,
        }
        builder.add("elementvaluenode", "tAggregateRow_1", **record)
    builder.flow("tAggregateRow_1", "row2", "tXMLMap_1", "sum")
    builder.output(
        "tXMLMap_1", "out.value", "[row2.sum]", xpath="out.body:/report/value"
    )
    builder.flow("tXMLMap_1", "out", "tFileOutput_1")
    builder.flow("tDBInput_1", "then", "tFileOutput_1", kind="SUBJOB_OK")
    builder.component("tFileOutput_1", "body shop", FILENAME='"report.xml"')

    builder.job = "loop"
    builder.component("tDBInput_1", "n", TABLE="counter")
    builder.flow("tDBInput_1", "row1", "tDBOutput_1")
    builder.component("tDBOutput_1", "n", TABLE="counter")
    return builder


def build_jobs_with_queries_and_code() -> JobRowsBuilder:
    builder = build_example_jobs()

    def add_query_job(job: str, columns: str, query: str):
        builder.job = job
        builder.component("tDBInput_1", columns, TABLE='"orders"', QUERY=f'"{query}"')
        builder.flow("tDBInput_1", "row1", "tDBOutput_1")
        builder.component("tDBOutput_1", columns, TABLE=job)

    from_clause = "FROM orders o JOIN customers AS c ON c.id = o.customer"
    add_query_job("joined", "id cname", f"SELECT o.id, c.name AS cname {from_clause}")
    computed_columns = "round(o.net + f(c.fee, 1), 2) Total, 'a, b' AS tag"
    add_query_job(
        "mixed",
        "Total tag vague absent",
        f"SELECT {computed_columns}, vague {from_clause} WHERE o.n > 1",
    )
    add_query_job("nested", "id", "SELECT id FROM (SELECT code AS id FROM orders) o")
    add_query_job(
        "united",
        "id",
        "SELECT id FROM a UNION ALL (SELECT id FROM b) UNION SELECT no FROM c",
    )
    add_query_job("learnt", "no", "SELECT no FROM a JOIN c ON a.id = c.id")
    add_query_job("except", "id", "SELECT id FROM a EXCEPT SELECT id FROM b")
    nested_query = "SELECT z FROM (SELECT * FROM (SELECT x + y AS z FROM t) i) j"
    cte_query = f"WITH t AS ({nested_query}) SELECT z, (SELECT max(v) FROM u) AS m FROM t JOIN w ON w.k = z"
    add_query_job("named", "z m", cte_query)
    add_query_job(
        "spliced", "a", 'SELECT " + "a FROM t_" + context.suffix + " WHERE b = 1'
    )
    add_query_job(
        "starred",
        "id n",
        f"SELECT c.*, n {from_clause} LEFT JOIN counter k ON k.n = o.n",
    )

    builder.job = "java"
    builder.component("tDBInput_1", "a b", TABLE="src")
    builder.flow("tDBInput_1", "row1", "tJavaRow_1")
    code = """output_row.a = input_row.b; output_row.total = input_row.a + input_row.b;
        // output_row.b = input_row.b;
        output_row.text = "input_row.a;" + context.suffix; output_row.part = output_row.a * rate;
        String t = (String) input_row.a; output_row.local = t.trim();"""
    builder.component("tJavaRow_1", "a b total text part local", CODE=code)
    builder.flow("tJavaRow_1", "row2", "tDBOutput_1")
    builder.component("tDBOutput_1", "a b total text part local", TABLE="java")
    return builder


@pytest.mark.parametrize("small_scope_edges", [50_000, 1], ids=["in_tasks", "by_joins"])
def test_columns_are_traced_through_components_and_jobs(
    spark, tmp_path, monkeypatch, small_scope_edges
):
    monkeypatch.setattr("joblens.operators.graph.SMALL_SCOPE_EDGES", small_scope_edges)
    rows_by_table = {
        table: rows * 2
        for table, rows in build_jobs_with_queries_and_code().rows.items()
    }
    status_label = F.concat_ws(" in ", "status", "lost_in")
    data_dir = write_tables(tmp_path, **rows_by_table)
    lineage_df = reports.source_to_target_lineage(
        spark, data_dir, expanded=True
    ).select(
        F.concat_ws(":", "target_dataset", "target_column"),
        F.coalesce(
            F.concat("source_dataset", F.lit(":"), "source_column"), status_label
        ),
        "jobs_crossed",
        "is_original",
    )
    assert collect_sorted_tuples(lineage_df) == [
        ("counter:n", "counter:n", 1, False),
        ("except:id", "a:id", 1, True),
        ("java:a", "src:b", 1, True),
        ("java:b", "unresolved in flow", None, None),
        ("java:local", "src:a", 1, True),
        ("java:part", "src:b", 1, True),
        ("java:part", "unresolved in java", None, None),
        ("java:text", "constant", None, None),
        ("java:total", "src:a", 1, True),
        ("java:total", "src:b", 1, True),
        ("joined:cname", "customers:name", 1, True),
        ("joined:id", "orders:id", 1, True),
        ("learnt:no", "c:no", 1, True),
        ("mixed:Total", "customers:fee", 1, True),
        ("mixed:Total", "orders:net", 1, True),
        ("mixed:absent", "unresolved in query", None, None),
        ("mixed:tag", "constant", None, None),
        ("mixed:vague", "unresolved in query", None, None),
        ("named:m", "u:v", 1, True),
        ("named:z", "t:x", 1, True),
        ("named:z", "t:y", 1, True),
        ("nested:id", "orders:code", 1, True),
        ("report.xml:body", "rates:rate", 2, True),
        ("report.xml:body", "sales.csv:price", 2, True),
        ("report.xml:body", "staged:amount", 1, False),
        ("report.xml:shop", "unresolved in mapper", None, None),
        ("spliced:a", "unresolved in query", None, None),
        ("staged:amount", "rates:rate", 1, True),
        ("staged:amount", "sales.csv:price", 1, True),
        ("staged:note", "constant", None, None),
        ("staged:shop", "sales.csv:id_shop", 1, True),
        ("starred:id", "customers:id", 1, True),
        ("starred:n", "counter:n", 1, False),
        ("united:id", "a:id", 1, True),
        ("united:id", "b:id", 1, True),
        ("united:id", "c:no", 1, True),
    ]


def compute_shortest_distances(start_nodes, get_neighbors) -> dict:
    """Return the shortest distance to each node reachable from ``start_nodes``, using BFS."""
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for neighbor in set(get_neighbors(node)) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


class ReferenceLineageTracer:
    """Traces lineage through the audit tables one column at a time, ignoring SQL and Java code."""

    def __init__(self, data_dir, database):
        def read_sorted_rows(name):
            return sorted(read_rows(data_dir, name), key=lambda row: row["row_id"])

        def group_mapper_rows(name, *name_columns, extra_key_columns=()):
            key = [*COMPONENT_KEY, *name_columns]
            rows = (
                row
                for row in read_sorted_rows(name)
                if row["aud_componentname"] in MAPPER_TYPES
            )
            valid_rows = (row for row in rows if None not in get_values(row, key))
            return group_by_key(
                deduplicate_by_key(
                    valid_rows, [*key, *extra_key_columns], allows_nulls=True
                ),
                COMPONENT_KEY,
            )

        self.inputs = group_mapper_rows("aud_inputtable", *INPUT_NAME_COLUMNS)
        self.outputs = group_mapper_rows(
            "aud_outputtable", *OUTPUT_NAME_COLUMNS, extra_key_columns=["aud_xpath"]
        )
        self.variables = group_mapper_rows("aud_vartable", *VARIABLE_NAME_COLUMNS)
        self.parameters = deduplicate_by_key(
            read_sorted_rows("aud_elementnode"), PARAMETERS.key
        )
        rows_by_setting = group_by_key(
            self.parameters, ["aud_nameelementnode", "aud_valueelementnode"]
        )
        self.off = set(
            group_by_key(rows_by_setting.get(("ACTIVATE", "false"), []), COMPONENT_KEY)
        )
        flows = (
            r
            for r in read_sorted_rows("aud_connectioncomponent")
            if r["aud_connectorname"] == "FLOW"
        )
        self.flows = group_by_key(flows, [*JOB, "aud_targetcomponent"])
        columns = (
            row
            for row in read_sorted_rows("aud_metadata")
            if row["aud_connector"] == "FLOW"
        )
        self.columns = group_by_key(
            (r for r in columns if r["aud_columnname"] is not None), COMPONENT_KEY
        )
        records = run_sql(database, SQL_STATEMENTS["aggregate_lineage"])
        self.aggregations = group_by_key(records, [*JOB, "component", "output_column"])

    def ends(self):
        """Yield ``(is_reader, node, dataset_column)`` for each column of an active reader or writer."""
        for component_key, rows in group_by_key(self.parameters, COMPONENT_KEY).items():
            datasets = []
            for row in rows:
                kind = row["aud_nameelementnode"]
                value = regex.sub(
                    '["`]', "", row["aud_valueelementnode"] or ""
                ).replace("+", " ")
                value = value.strip(" ").encode().lower().decode()
                roles = regex.findall("Input|Output", row["aud_componentname"] or "")
                if kind in ("TABLE", "FILENAME") and value and roles:
                    datasets.append(("Input" in roles, kind, value))
            for is_reader, kind, dataset in (
                [] if component_key in self.off else datasets
            ):
                for name in {
                    column["aud_columnname"]
                    for column in self.columns.get(component_key, [])
                }:
                    normalized_name = (
                        name.encode().lower().decode() if kind == "TABLE" else name
                    )
                    yield is_reader, (component_key, None, name), (
                        component_key[0],
                        kind,
                        dataset,
                        normalized_name,
                    )

    def received(self, component_key, column, label=None):
        for flow in (
            [] if component_key in self.off else self.flows.get(component_key, [])
        ):
            source_key = (*component_key[:2], flow["aud_sourcecomponent"])
            if source_key[2] is not None and label in (None, flow["aud_labelrow"]):
                port = (
                    ("out", flow["aud_labelrow"])
                    if source_key in self.outputs
                    else None
                )
                yield source_key, port, column

    def expressions(self, component_key, port, column):
        for row in self.outputs.get(component_key, []):
            document_match = regex.match(r"[^/:.]+\.([^/:]+):", row["aud_xpath"] or "")
            name = document_match[1] if document_match else row["aud_namecolumnoutput"]
            if (port, column) == (("out", row["aud_outputname"]), name):
                yield row["aud_expressionoutput"]
        for row in self.variables.get(component_key, []):
            if (port, column) == (("var", row["aud_var"]), row["aud_namevar"]):
                yield row["aud_expressionvar"]

    def before(self, node):
        component_key, port, column = node
        for expression in filter(None, self.expressions(*node)):
            for table, name in (
                get_values(row, INPUT_NAME_COLUMNS)
                for row in self.inputs.get(component_key, [])
            ):
                if contains_whole_word(expression, f"{table}.{name}"):
                    yield from self.received(component_key, name, table)
            for table, name in (
                get_values(row, VARIABLE_NAME_COLUMNS)
                for row in self.variables.get(component_key, [])
            ):
                if contains_whole_word(expression, f"{table}.{name}"):
                    yield component_key, ("var", table), name
        if port is None:
            for record in self.aggregations.get((*component_key, column), []):
                if None not in (column, record["input_column"]):
                    yield from self.received(component_key, record["input_column"])
            for row in self.columns.get(component_key, []):
                component_type = row["aud_componentname"] or ""
                derives_columns = (
                    component_type in MAPPER_TYPES
                    or component_type.startswith("tAggregate")
                )
                if row["aud_columnname"] == column and not derives_columns:
                    yield from self.received(component_key, column)

    def direct_sources(self):
        """Return each written column's sources within its job, and their union per dataset column."""
        sources_by_node = defaultdict(set)
        written_columns = []
        for is_reader, node, dataset_column in sorted(
            self.ends(), key=lambda endpoint: not endpoint[0]
        ):
            if is_reader:
                sources_by_node[node].add(dataset_column)
            else:
                sources = {
                    source
                    for ancestor in compute_shortest_distances([node], self.before)
                    for source in sources_by_node[ancestor]
                }
                written_columns.append((node, dataset_column, sources))
        sources_by_column = defaultdict(set)
        for _, dataset_column, sources in written_columns:
            sources_by_column[dataset_column] |= sources
        return written_columns, dict(sources_by_column)

    def lineage(self, expanded):
        written_columns, sources_by_column = self.direct_sources()

        def iter_upstream(columns):
            for source, distance in compute_shortest_distances(
                columns, lambda column: sources_by_column.get(column, ())
            ).items():
                yield source[1:], distance, source not in sources_by_column

        for (component_key, _, name), dataset_column, sources in written_columns:
            for source, distance, is_original in iter_upstream(sources):
                if expanded or not distance:
                    yield (
                        *component_key,
                        *dataset_column[1:3],
                        name,
                        *source,
                        distance + 1,
                        is_original,
                    )
        for dataset_column in (
            () if expanded else set().union(*sources_by_column.values())
        ):
            for source, distance, is_original in iter_upstream([dataset_column]):
                if distance:
                    yield (
                        dataset_column[0],
                        None,
                        None,
                        *dataset_column[1:],
                        *source,
                        distance,
                        is_original,
                    )


@pytest.mark.parametrize("expanded", [False, True], ids=["compact", "expanded"])
def test_lineage_matches_reference_implementation(spark, data_dir, database, expanded):
    store = AuditStore(spark, data_dir)
    lineage_df = trace_written_column_sources(
        store.read(PARAMETERS).filter(
            ~F.col("aud_nameelementnode").isin("QUERY", "CODE")
        ),
        store.read(tables.PARAMETER_CELLS),
        store.read(tables.SCHEMA_COLUMNS),
        store.read(tables.CONNECTIONS),
        load_mappers(store, *MAPPER_TYPES),
        expanded=expanded,
    )
    traced_df = lineage_df.filter(F.col("status") == "traced").drop("status", "lost_in")
    assert Counter(collect_sorted_tuples(traced_df)) == Counter(
        ReferenceLineageTracer(data_dir, database).lineage(expanded)
    )


def test_shared_table_upstream_lineage_is_not_duplicated_per_reader(spark, tmp_path):
    builder = JobRowsBuilder()
    copy_jobs = [(f"in{n}", "hub") for n in range(30)] + [
        ("hub", f"out{n}") for n in range(30)
    ]
    for source, target in [("raw", "in0"), *copy_jobs]:
        builder.job = f"{source}_to_{target}"
        builder.component("tDBInput_1", "id", TABLE=source)
        builder.flow("tDBInput_1", "row1", "tDBOutput_1")
        builder.component("tDBOutput_1", "id", TABLE=target)
    lineage_df = reports.source_to_target_lineage(
        spark, write_tables(tmp_path, **builder.rows)
    )
    actual = collect_sorted_tuples(
        lineage_df, "namejob", "source_dataset", "target_dataset", "jobs_crossed"
    )
    assert Counter(actual) == Counter(
        [(f"{source}_to_{target}", source, target, 1) for source, target in copy_jobs]
        + [(None, f"in{n}", "hub", 1) for n in range(30)]
        + [
            ("raw_to_in0", "raw", "in0", 1),
            (None, "raw", "in0", 1),
            (None, "raw", "hub", 2),
        ]
    )
