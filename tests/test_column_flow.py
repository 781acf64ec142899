"""Tests for column-level lineage through SQL select lists and across component connections."""

from collections import defaultdict

from joblens.plans import lineage_runs, reports
from joblens.tables import COMPONENT_KEY, JOB
from tests.support import (
    contains_whole_word,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

QUERIES = {
    "alias": '"SELECT o.Id, c.name AS cname, x.y FROM orders o JOIN customers c ON o.c = c.id"',
    "one": "select distinct `date`, `end`, sum(a * b) total, 'x, y' as s, 1, *, f(z) from orders",
    "list": "select a, name, lost from orders o, customers as c where id > 1",
    "named": "select name from customers",
    "nested": "select cast(year(day) as int) as y, coalesce(p, q) r from t",
    "two_froms": "select extract(year from born) as y, t.q from t",
    "none": None,
}


def test_resolves_select_list_sources_and_leaves_ambiguous_tables_null(spark, tmp_path):
    base_row = {"aud_componentname": "tDBInput", "aud_nameelementnode": "QUERY"}
    queries = [
        ("none", "select old from t"),
        *QUERIES.items(),
        (None, "select a from t"),
    ]
    rows = [
        base_row | {"aud_componentvalue": c, "aud_valueelementnode": sql}
        for c, sql in queries
    ]
    sources_df = reports.sql_column_sources(
        spark, write_tables(tmp_path, aud_elementnode=rows)
    )
    assert set(collect_sorted_tuples(sources_df.drop(*JOB))) == {
        ("alias", "id", "orders", "id"),
        ("alias", "cname", "customers", "name"),
        ("alias", "y", None, "y"),
        ("one", "date", "orders", "date"),
        ("one", "end", "orders", "end"),
        ("one", "total", "orders", "a"),
        ("one", "total", "orders", "b"),
        ("list", "a", "orders", "a"),
        ("list", "name", "customers", "name"),
        ("list", "lost", None, "lost"),
        ("named", "name", "customers", "name"),
        ("nested", "y", "t", "day"),
        ("nested", "r", "t", "p"),
        ("nested", "r", "t", "q"),
        ("two_froms", "y", None, "born"),
        ("two_froms", "q", "t", "q"),
    }


SQL_SYNTAX_CASES = {
    "select top 10 a from t": "a=a",
    """select sum(x) over (order by d rows between unbounded preceding and current row) as s
        from t""": "s=x s=d",
    "select trim(leading '0' from a) as b, c div 2 as e, f mod (g) h, i div j from t": (
        "b=a e=c h=f h=g"
    ),
    "select distinct top (5) leading, binary as b, a + range c from t": (
        "leading=leading b=binary c=a c=range"
    ),
    "select case when a is not null and b not in (1, c) then d else -e end f from t": (
        "f=a f=b f=c f=d f=e"
    ),
    "select cast(a as double precision) x, b::text y, dateadd(day, n, c) z from t": (
        "x=a y=b z=n z=c"
    ),
    "select rank() over (partition by a order by b desc nulls last) r, 'it''s' q from t": "r=a r=b",
    "select (select max(v) from t where k = 1) m, count(t.*) n from t -- a, b": "m=v",
}


def test_distinguishes_sql_keywords_from_columns_by_position(spark, tmp_path):
    base_row = {"aud_componentname": "tDBInput", "aud_nameelementnode": "QUERY"}
    rows = [
        base_row | {"aud_componentvalue": sql, "aud_valueelementnode": sql}
        for sql in SQL_SYNTAX_CASES
    ]
    data_dir = write_tables(tmp_path, aud_elementnode=rows)
    actual = defaultdict(set)
    for row in reports.sql_column_sources(spark, data_dir).collect():
        actual[row.component].add(f"{row.output_column}={row.source_column}")
    assert actual == {
        sql: set(links.split()) for sql, links in SQL_SYNTAX_CASES.items()
    }


def read_rows_by_component(data_dir, table):
    grouped = defaultdict(list)
    for row in sorted(read_rows(data_dir, table), key=lambda row: row["row_id"]):
        if row["aud_componentvalue"] is not None:
            grouped[tuple(row[name] for name in COMPONENT_KEY)].append(row)
    return grouped


def collect_upstream_expressions(schema, column, outputs, variables):
    expressions = set()
    for row in outputs:
        xpath = row["aud_xpath"] or ""
        name = row["aud_namecolumnoutput"]
        if xpath.startswith(f"{schema}.") and ":" in xpath:
            name = xpath[len(schema) + 1 :].partition(":")[0]
        if (row["aud_outputname"], name) == (schema, column):
            expressions.add(row["aud_expressionoutput"] or "")
    while (
        new_expressions := {
            row["aud_expressionvar"] or ""
            for row in variables
            if None not in (row["aud_var"], row["aud_namevar"])
            and any(
                contains_whole_word(expr, f"{row['aud_var']}.{row['aud_namevar']}")
                for expr in expressions
            )
        }
        - expressions
    ):
        expressions |= new_expressions
    return expressions


def test_column_links_match_brute_force_search(spark, data_dir):
    outputs, variables = (
        read_rows_by_component(data_dir, t) for t in ("aud_outputtable", "aud_vartable")
    )
    link_key = (*JOB, "component", "input_column", "output_column")
    code_links = set(
        collect_sorted_tuples(reports.code_column_lineage(spark, data_dir), *link_key)
    )
    aggregate_links = set(
        collect_sorted_tuples(
            lineage_runs.aggregate_lineage(spark, data_dir), *link_key
        )
    )
    columns = defaultdict(dict)
    for component, rows in read_rows_by_component(data_dir, "aud_metadata").items():
        for row in rows:
            column = row["aud_namecomponentview"], row["aud_columnname"]
            if row["aud_connector"] == "FLOW" and None not in column:
                columns[component][column] = row["aud_componentname"]

    expected = set()
    connection_key = (
        "aud_sourcecomponent",
        "aud_targetcomponent",
        "aud_metaname",
        "aud_labelrow",
    )
    for *job, source, target, source_schema, label in {
        tuple(row[name] for name in (*JOB, *connection_key))
        for row in read_rows(data_dir, "aud_connectioncomponent")
        if row["aud_connectorname"] == "FLOW"
    }:
        target_key = (*job, target)
        source_columns = [
            name for schema, name in columns[*job, source] if schema == source_schema
        ]
        for (schema, column), component_type in columns[target_key].items():
            expressions = collect_upstream_expressions(
                schema, column, outputs[target_key], variables[target_key]
            )
            for name in source_columns:
                if component_type in ("tMap", "tXMLMap"):
                    field = f"{label}.{name}"
                    is_linked = label is not None and any(
                        contains_whole_word(expr, field) for expr in expressions
                    )
                elif component_type == "tJavaRow":
                    is_linked = (*target_key, name, column) in code_links
                elif component_type and component_type.startswith("tAggregate"):
                    is_linked = (*target_key, name, column) in aggregate_links
                else:
                    is_linked = component_type is not None and name == column
                if is_linked:
                    expected.add(
                        (*job, source, source_schema, name, target, schema, column)
                    )
    assert expected
    assert collect_sorted_tuples(
        reports.component_column_links(spark, data_dir)
    ) == sorted(expected, key=repr)
