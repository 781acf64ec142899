from joblens.plans import reports
from tests.support import collect_sorted_tuples, write_tables

CODE = """
    int early = later; int later = input_row.a; later += input_row.b;
    if (input_row.c >= 1 && later == 2) { output_row.sum = later; } // output_row.no = input_row.c;
    output_row.sum = f(input_row.d); later = input_row.e;
    output_row.text = "input_row.a;" + early + other.later /* input_row.b */;
    output_row.copy = output_row.chain = output_row.sum"""


def test_lineage_traces_inputs_through_earlier_assignments(spark, tmp_path):
    base_row = {"aud_componentname": "tJavaRow", "aud_nameelementnode": "CODE"}
    component_scripts = [
        ("j", "output_row.old = 1;"),
        ("j", CODE),
        ("k", None),
        (None, CODE),
    ]
    rows = [
        base_row | {"aud_componentvalue": component, "aud_valueelementnode": code}
        for component, code in component_scripts
    ]
    lineage_df = reports.code_column_lineage(
        spark, write_tables(tmp_path, aud_elementnode=rows)
    )
    assert collect_sorted_tuples(lineage_df, "output_column", "input_column") == [
        *(
            (output_col, input_col)
            for output_col in ("chain", "copy", "sum")
            for input_col in "abd"
        ),
        ("text", None),
    ]
