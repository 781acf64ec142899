"""End-to-end tests for the initial ingest from area folders and the recurring audit."""

from joblens.plans import ingest, lineage_runs
from tests.support import (
    document,
    make_file_row,
    make_job_file,
    write_file_tree,
    node,
    collect_sorted_tuples,
    write_tables,
    build_xml,
)

MAPPER_COMPONENT = {"aud_componentname": "tMap", "aud_componentvalue": "tMap_1"}
REGISTRY_ROWS = [{"project_name": "P", "job_name": "job"}]


def make_mapper_job_file(expression: str) -> dict:
    inputs = (build_xml("mapperTableEntries", name=column) for column in "abc")
    output = build_xml("mapperTableEntries", name="x", expression=expression)
    tables = build_xml("inputTables", *inputs, name="row1"), build_xml(
        "outputTables", output, name="out"
    )
    return make_job_file("P.job_0.1", node("tMap_1", build_xml("nodeData", *tables)))


def test_audit_reports_link_changes_across_rerun_edit_and_rollback(spark, tmp_path):
    output = {"aud_outputname": "out", "aud_namecolumnoutput": "x"}
    data_dir = write_tables(
        tmp_path / "tables",
        audit_jobs=REGISTRY_ROWS,
        workspace_files=[
            make_mapper_job_file("row1.b + row1.c"),
            make_file_row("P/process/P.cut_1.item", "<a"),
        ],
        aud_inputtable=[
            MAPPER_COMPONENT | {"aud_namerowinput": "row1", "aud_namecolumninput": name}
            for name in "ab"
        ],
        aud_outputtable=[
            MAPPER_COMPONENT | output | {"aud_expressionoutput": "row1.a + row1.b"}
        ],
    )
    edited_dir = write_tables(
        tmp_path / "edited",
        audit_jobs=REGISTRY_ROWS,
        workspace_files=[make_mapper_job_file("row1.a")],
    )
    # Audit the same export twice, then an edited export, then a rollback to the original.
    runs = [(data_dir, (1, 1, 1))] * 2 + [
        (edited_dir, (0, 1, 2)),
        (data_dir, (0, 2, 1)),
    ]
    for export_dir, expected_counts in runs:
        assert collect_sorted_tuples(
            lineage_runs.audit_cycle(spark, export_dir, str(tmp_path / "audit"))
        ) == [
            ("aud_agg_tmapinput", "P", "job", 1, 0, 0),
            ("aud_agg_tmapinputinoutput", "P", "job", *expected_counts),
        ]


def test_ingests_area_folders_without_parent_workspace(spark, tmp_path, caplog):
    def build_context_group_xml(*variables: str) -> str:
        parameter_elements = (
            build_xml("contextParameter", name=name) for name in variables
        )
        return document("jobfile:ContextType", *parameter_elements, name="Default")

    job_files = [
        make_file_row("P.job_0.1.item", make_mapper_job_file("row1.a")["file_text"])
    ]
    context_files = [
        make_file_row("A/db_0.1.item", build_context_group_xml("old")),
        make_file_row("B/x/db_0.2.item", build_context_group_xml(*"uv")),
    ]
    row_counts_df = ingest.ingest_area_folders(
        spark,
        write_tables(tmp_path / "tables", audit_jobs=REGISTRY_ROWS),
        jobs=write_file_tree(tmp_path / "one", job_files),
        screenshots=write_file_tree(tmp_path / "two", [make_file_row("notes.txt", "")]),
        contexts=write_file_tree(tmp_path / "three", context_files),
        project="SHARED",
    )
    assert {("aud_inputtable", "P", 3), ("aud_contextjob", "SHARED", 2)} <= set(
        collect_sorted_tuples(row_counts_df)
    )
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert len(warnings) == 1 and str(tmp_path / "two") in warnings[0]
