"""Tests that mapper graph traversal starts only from references to variables."""

from joblens.lineage import column_links
from joblens.lineage.mappers import MAPPER_KEY
from joblens.tables import COMPONENT_KEY
from tests.support import collect_sorted_tuples


def test_direct_input_references_skip_graph_traversal(spark, monkeypatch):
    def create_mapper_df(key, columns, rows):
        schema = ", ".join(f"{name} string" for name in (*key, *columns.split()))
        return spark.createDataFrame([("p", "j", "m", *row) for row in rows], schema)

    start_nodes = []
    original_reachable = column_links.reachable

    def spy_reachable(start, edges):
        start_nodes.extend(
            collect_sorted_tuples(start, "origin.to_column", "node.field")
        )
        return original_reachable(start, edges)

    monkeypatch.setattr(column_links, "reachable", spy_reachable)
    # Var.w is both a variable and an input column.
    inputs_df = create_mapper_df(
        MAPPER_KEY, "field", [("row.a",), ("row.b",), ("Var.w",)]
    )
    outputs_df = create_mapper_df(
        COMPONENT_KEY,
        "aud_outputname aud_xpath aud_namecolumnoutput aud_expressionoutput",
        [("out", None, "x", "row.a"), ("out", None, "y", "row.a + Var.v")],
    )
    variables_df = create_mapper_df(
        COMPONENT_KEY,
        "aud_var aud_namevar aud_expressionvar",
        [("Var", "v", "Var.w"), ("Var", "w", "row.b + Var.v")],
    )
    resolved_df = column_links._resolve_output_fields(
        inputs_df, outputs_df, variables_df
    )
    assert set(collect_sorted_tuples(resolved_df, "to_column", "field")) == {
        ("x", "row.a"),
        ("y", "row.a"),
        ("y", "Var.v"),
        ("y", "Var.w"),
        ("y", "row.b"),
    }
    assert start_nodes == [("y", "Var.v")]
