"""Tests for behavior across multiple runs against the same target warehouse."""

from datetime import timedelta

import pytest

from joblens import cli, tables
from joblens.ingest import upkeep
from joblens.ingest.loads import PARAMETER_CELLS, ROUTINES
from joblens.lineage import plain
from joblens.plans import ingest, lineage_runs, lineage_tables, loads, purges, reports
from joblens.plans.steps import RunFailedError
from joblens.sources.store import AuditStore
from tests.support import (
    RUN_DATE,
    make_file_row,
    make_job_file,
    node,
    parameter,
    collect_sorted_tuples,
    write_tables,
    build_xml,
)

NEXT_RUN_DATE = RUN_DATE + timedelta(days=7)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


def make_registry_rows(*job_names: str) -> list[dict]:
    return [
        {"project_name": "P", "job_name": name, "studio_version": "7"}
        for name in job_names
    ]


def build_mapper_xml(component: str, expression: str) -> str:
    tag_suffix, entry_tag = (
        ("Tables", "mapperTableEntries")
        if "XML" not in component
        else ("Trees", "nodes")
    )
    inputs = (
        build_xml(entry_tag, name=name, xpath=name) for name in ("id", "id_parent")
    )
    output = build_xml(entry_tag, name="result", xpath="result", expression=expression)
    io_elements = build_xml(f"input{tag_suffix}", *inputs, name="row1"), build_xml(
        f"output{tag_suffix}", output, name="out"
    )
    return node(component, build_xml("nodeData", *io_elements))


def write_next_run_tables(folder, **rows_by_table) -> str:
    audit_runs = [{"lastexecutiondate": NEXT_RUN_DATE}]
    return write_tables(folder / "next", executiondate=audit_runs, **rows_by_table)


def test_incremental_run_updates_changed_jobs_keeps_others_and_drops_deleted(
    spark, tmp_path, target
):
    def make_java_job(name, code):
        return make_job_file(f"P.{name}_1", node("tJava_1", parameter("CODE", code)))

    first_dir = write_tables(
        tmp_path, workspace_files=[make_java_job(name, "old") for name in "abc"]
    )
    loads.load_node_parameters(spark, first_dir, target)
    second_dir = write_next_run_tables(
        tmp_path,
        workspace_files=[make_java_job("a", "new")],
        audit_jobs=make_registry_rows("a", "b"),
    )
    code_df = loads.load_node_parameters(spark, second_dir, target).filter(
        "aud_nameelementnode = 'CODE'"
    )
    assert collect_sorted_tuples(
        code_df, "namejob", "aud_valueelementnode", "exec_date"
    ) == [
        ("a", "new", NEXT_RUN_DATE),
        ("b", "old", RUN_DATE),
    ]
    sorted_df = (
        AuditStore(spark, second_dir, target).read(tables.PARAMETERS).sort("row_id")
    )
    assert [row.namejob for row in sorted_df.collect()] == ["b", "b", "a", "a"]


def test_existing_rows_keep_their_exec_date(spark, tmp_path, target):
    def make_files(*values):
        cells = (build_xml("elementValue", value=value) for value in values)
        return [
            make_job_file(
                "P.a_1",
                build_xml("parameters", parameter("LIST", None, "TABLE", *cells)),
            )
        ]

    first_dir = write_tables(tmp_path, workspace_files=make_files(None))
    loads.load_job_parameter_values(spark, first_dir, target)
    second_dir = write_next_run_tables(
        tmp_path,
        workspace_files=make_files(None, "x"),
        audit_jobs=make_registry_rows("a"),
    )
    loaded_df = loads.load_job_parameter_values(spark, second_dir, target)
    assert collect_sorted_tuples(loaded_df, "aud_value", "exec_date") == [
        ("x", NEXT_RUN_DATE),
        (None, RUN_DATE),
    ]


def test_changed_export_with_same_run_date_is_reloaded_and_stale_lineage_removed(
    spark, tmp_path, target
):
    for folder, expression, expected_column in (
        ("one", "row1.id", "id"),
        ("two", "row1.other", None),
    ):
        files = [make_job_file("P.a_1", build_mapper_xml("tMap_1", expression))]
        data_dir = write_tables(
            tmp_path / folder, workspace_files=files, audit_jobs=make_registry_rows("a")
        )
        loads.load_mapper_inputs(spark, data_dir, target)
        outputs_df = loads.load_mapper_outputs(spark, data_dir, target)
        assert collect_sorted_tuples(outputs_df, "aud_expressionoutput") == [
            (expression,)
        ]
        lineage_df = lineage_tables.input_output(spark, data_dir, target)
        assert collect_sorted_tuples(lineage_df, "input_column") == (
            [(expected_column,)] if expected_column else []
        )


def test_export_reverted_to_earlier_state_is_reloaded(spark, tmp_path, target):
    def write_export(expression):
        entry = build_xml("mapperTableEntries", name="v", expression=expression)
        variables = node(
            "tXMLMap_1",
            build_xml("nodeData", build_xml("varTables", entry, name="Var")),
        )
        files = [
            make_job_file("P.a_1", build_mapper_xml("tMap_1", expression), variables)
        ]
        return write_tables(
            tmp_path / expression,
            workspace_files=files,
            audit_jobs=make_registry_rows("a"),
        )

    export_dirs = {expression: write_export(expression) for expression in "AB"}
    for load, column in (
        (loads.load_mapper_outputs, "aud_expressionoutput"),
        (loads.load_xml_mapper_variables, "aud_expressionvar"),
    ):
        for state in "ABAA":
            assert collect_sorted_tuples(
                load(spark, export_dirs[state], target), column
            ) == [(state,)]
    assert len(AuditStore(spark, export_dirs["A"], target).warehouse.ledger.runs()) == 6


def test_first_audit_preserves_existing_xml_mappers(spark, tmp_path, target):
    mapper_fields = {"aud_componentname": "tXMLMap", "aud_componentvalue": "tXMLMap_1"}
    existing_rows = [
        mapper_fields | {"aud_namerowinput": "row1", "aud_namecolumninput": "id"}
    ]
    files = [make_job_file("P.a_1", build_mapper_xml("tMap_1", "row1.id"))]
    data_dir = write_tables(
        tmp_path, workspace_files=files, aud_inputtable=existing_rows
    )
    assert lineage_runs.first_audit(spark, data_dir, target).count() == 2
    assert lineage_tables.xml_unused_columns(spark, data_dir, target).count() == 1


def test_only_java_literals_are_reported_as_hardcoded_settings(spark, tmp_path):
    # These connection settings are synthetic test data.
    literals = ['"db" + 1', '"svc-context.reader"', "5432"]
    unreported_values = [
        'globalMap.get("host")',
        'System.getenv("DB_PASS")',
        '"a" + context.host',
        '""',
    ]
    rows = [
        {
            "aud_componentvalue": str(n),
            "aud_nameelementnode": "USER",
            "aud_valueelementnode": value,
        }
        for n, value in enumerate(literals + unreported_values)
    ]
    data_dir = write_tables(tmp_path, aud_elementnode=rows)
    hardcoded_df = reports.hardcoded_connection_settings(spark, data_dir)
    assert sorted(row.literal for row in hardcoded_df.collect()) == literals


def test_invalid_files_and_rows_are_quarantined_with_reject_reason(
    spark, tmp_path, target
):
    unnamed_parameter = parameter(None, "x")
    files = [
        make_job_file("P.a_1", node("tJava_1", unnamed_parameter, unnamed_parameter)),
        make_job_file("draft"),
    ]
    files.append(make_file_row("P/process/P.a_2.item", "<cut on purpose"))
    data_dir = write_tables(tmp_path, workspace_files=files)
    assert loads.load_node_parameters(spark, data_dir, target).count() == 1

    warehouse = AuditStore(spark, data_dir, target).warehouse
    reasons_by_path = dict(
        collect_sorted_tuples(
            warehouse.rejects(ingest.PARSED_FILES), "file_path", "reject_reason"
        )
    )
    assert reasons_by_path.pop("P/process/P.a_2.item").startswith("malformed: ")
    assert reasons_by_path == {"P/process/draft.item": "misnamed"}
    rejects_df = warehouse.rejects(tables.PARAMETERS.name)
    assert (
        collect_sorted_tuples(rejects_df, "aud_valueelementnode", "reject_reason")
        == [("x", "null_key")] * 2
    )


def test_ingest_resumes_after_failure_during_write(
    spark, tmp_path, target, monkeypatch
):
    nodes = node("on_1", parameter("TABLE", '"t"')), node(
        "off_1", parameter("ACTIVATE", "false")
    )
    data_dir = write_tables(tmp_path, workspace_files=[make_job_file("P.a_1", *nodes)])
    with monkeypatch.context() as patched:
        failing_predicate = "assert_true(aud_componentvalue = 'on_1') IS NULL"
        patched.setattr(
            upkeep, "without_switched_off", lambda df, _: df.filter(failing_predicate)
        )
        with pytest.raises(RunFailedError):
            ingest.ingest_parameters(AuditStore(spark, data_dir, target))

    store = AuditStore(spark, data_dir, target)
    assert store.read(tables.PARAMETERS).count() == 4
    ingest.ingest_parameters(store)
    assert store.read(tables.PARAMETERS).count() == 2
    assert collect_sorted_tuples(
        store.read(tables.CLEANED_PARAMETERS), "aud_valueelementnode"
    ) == [("t",)]
    assert store.warehouse.obsolete_folders(ingest.PARSED_FILES) == []


def test_lineage_reads_loaded_tables_and_rerun_overwrites_output(
    spark, tmp_path, target
):
    mappers = build_mapper_xml("tMap_1", "row1.id_parent"), build_mapper_xml(
        "tXMLMap_1", "row1.id"
    )
    data_dir = write_tables(
        tmp_path, workspace_files=[make_job_file("P.a_1", *mappers)]
    )
    loads.load_mapper_inputs(spark, data_dir, target)
    loads.load_mapper_outputs(spark, data_dir, target)
    loads.load_xml_mapper_inputs(spark, data_dir, target)
    loads.load_xml_mapper_outputs(spark, data_dir, target)
    assert collect_sorted_tuples(
        lineage_tables.xml_unused_columns(spark, data_dir, target), "input_column"
    ) == [("id_parent",)]

    for _ in range(2):
        assert lineage_tables.input_output(spark, data_dir, target).count() == 2
    report_df = lineage_runs.mapper_lineage(spark, data_dir, target, whole_word=True)
    assert collect_sorted_tuples(
        report_df, "component", "input_output", "unused_columns"
    ) == [("tMap_1", 1, 1)]
    written_df = AuditStore(spark, data_dir, target).warehouse.read(
        plain.INPUT_OUTPUT.name
    )
    assert collect_sorted_tuples(written_df, "input_column") == [("id_parent",)]


def test_refresh_updates_only_changed_jobs_and_is_idempotent(spark, tmp_path, target):
    def make_files(expression):
        return [
            make_job_file(f"P.{name}_1", build_mapper_xml("tMap_1", expression))
            for name in "ab"
        ]

    first_dir = write_tables(
        tmp_path,
        workspace_files=make_files("row1.id"),
        audit_jobs_delta=make_registry_rows("a", "b"),
    )
    lineage_runs.refresh_changed_lineage(spark, first_dir, target)
    second_dir = write_next_run_tables(
        tmp_path,
        workspace_files=make_files("-row1.id"),
        audit_jobs_delta=make_registry_rows("a"),
    )
    for _ in range(2):
        lineage_df = lineage_runs.refresh_changed_lineage(spark, second_dir, target)
        assert collect_sorted_tuples(
            lineage_df, "namejob", "expression", "refreshed"
        ) == [
            ("a", "-row1.id", True),
            ("b", "row1.id", False),
        ]


def test_refresh_extracts_only_changed_jobs_and_still_quarantines_invalid_files(
    spark, tmp_path, target
):
    # Both invalid files are synthetic test data.
    invalid_files = [
        make_file_row("P/process/P.c_1.item", "<open>"),
        make_file_row("P/process/c.item", "<a/>"),
    ]
    files = [
        make_job_file(f"P.{name}_1", build_mapper_xml("tMap_1", "row1.id"))
        for name in "ab"
    ]
    data_dir = write_tables(
        tmp_path,
        workspace_files=files + invalid_files,
        audit_jobs_delta=make_registry_rows("a"),
    )
    lineage_df = lineage_runs.refresh_changed_lineage(spark, data_dir, target)
    warehouse = AuditStore(spark, data_dir, target).warehouse
    assert collect_sorted_tuples(lineage_df, "namejob", "input_column") == [("a", "id")]
    assert collect_sorted_tuples(warehouse.read(ingest.PARSED_FILES), "name") == [
        ("a",)
    ]
    quarantined = collect_sorted_tuples(
        warehouse.rejects(ingest.PARSED_FILES), "file_path"
    )
    assert quarantined == [(file["file_path"],) for file in invalid_files]


def test_ingest_purges_and_loads_parameter_cells_in_one_write(spark, tmp_path, target):
    cells_table = tables.PARAMETER_CELLS
    base_row = dict.fromkeys(cells_table.key, "x") | {"nameproject": "P", "aud_id": 1}
    data_dir = write_tables(
        tmp_path,
        aud_elementvaluenode=[base_row | {"namejob": job} for job in "ab"],
        audit_jobs=make_registry_rows("a", "b"),
        audit_jobs_delta=make_registry_rows("a"),
    )
    store = AuditStore(spark, data_dir, target)
    ingest.Ingest(store, store.files, [PARAMETER_CELLS]).run_with_upkeep()
    assert collect_sorted_tuples(store.read(cells_table), "namejob") == [("b",)]
    assert store.warehouse.obsolete_folders(cells_table.name) == []


def test_purge_is_idempotent(spark, tmp_path, target):
    rows = [{"namejob": "kept"}, {"namejob": "gone"}, {"namejob": "gone"}]
    data_dir = write_tables(
        tmp_path, aud_metadata=rows, audit_jobs=make_registry_rows("kept", None)
    )
    assert collect_sorted_tuples(purges.purge_stale_jobs(spark, data_dir, target)) == [
        ("aud_metadata", "P", "gone", 2)
    ]
    assert purges.purge_stale_jobs(spark, data_dir, target).count() == 0
    remaining_df = AuditStore(spark, data_dir, target).read(tables.SCHEMA_COLUMNS)
    assert collect_sorted_tuples(remaining_df, "namejob") == [("kept",)]


def test_purged_xml_mappers_stay_purged_after_split_into_separate_table(
    spark, tmp_path, target
):
    rows = [
        {"namejob": name, "aud_componentname": "tXMLMap"} for name in ("kept", "gone")
    ]
    rows.append({"namejob": "kept", "aud_componentname": None})
    data_dir = write_tables(
        tmp_path, aud_vartable=rows, audit_jobs=make_registry_rows("kept")
    )
    store = AuditStore(spark, data_dir, target)
    purges.purge_stale_jobs(spark, data_dir, target)
    assert collect_sorted_tuples(
        store.read(tables.XML_MAPPER_VARIABLES), "namejob"
    ) == [("kept",)]
    loads.load_mapper_variables(spark, data_dir, target)
    assert collect_sorted_tuples(
        store.read_with_twin(tables.MAPPER_VARIABLES), "namejob"
    ) == [("kept",)]
    assert collect_sorted_tuples(
        store.warehouse.rejects("aud_vartable"), "reject_reason"
    ) == [("not_a_mapper",)]


def test_standalone_load_does_not_count_as_completed_step_of_larger_run(
    spark, tmp_path, target
):
    table_parameter = parameter(
        "LIST", None, "TABLE", build_xml("elementValue", elementRef="A", value="x")
    )
    data_dir = write_tables(
        tmp_path,
        workspace_files=[make_job_file("P.a_1", node("tSortRow_1", table_parameter))],
        audit_jobs_delta=make_registry_rows("a"),
    )
    loads.load_table_parameter_values(spark, data_dir, target)
    store = AuditStore(spark, data_dir, target)
    multi_load_ingest = ingest.Ingest(store, store.files, [PARAMETER_CELLS, ROUTINES])
    multi_load_ingest.run(
        *multi_load_ingest.phases(*purges.build_changed_job_steps(store))
    )
    assert store.read(tables.PARAMETER_CELLS).count() == 1


def test_cli_runs_job_and_writes_result(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path, workspace_files=[make_job_file("P.a_1", node("tJava_1"))]
    )
    output_dir = str(tmp_path / "result")
    cli.main(
        ["load_nodes", "--tables", data_dir, "--target", target, "--output", output_dir]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "aud_componentvalue"
    ) == [("tJava_1",)]
