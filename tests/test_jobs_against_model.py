"""Check every job that reads exported files against a brute-force reference model."""

import csv
import io
from collections import Counter

import pytest
import regex

from joblens import tables
from joblens.ingest.loads import ALL_LOADS
from joblens.lineage.mappers import INPUT_KEY
from joblens.plans import ingest, loads
from joblens.sources.store import AuditStore
from joblens.sources.workspace import IDENTITY_COLUMNS
from joblens.tables import COMPONENT_KEY, JOB
from tests.model import (
    iter_active_nodes,
    group_by_key,
    is_table_parameter,
    deduplicate_by_key,
    get_parameters,
    get_values,
    split_into_records,
    take,
    strip_quotes,
)
from tests.support import SQL_STATEMENTS, assert_same_rows, write_file_tree, run_sql

CONTEXT_REFERENCE_PATTERN = regex.compile(r"(?<![\pL\p{Nd}_])context\.([\pL\p{Nd}_]+)")
SETTINGS_PATH_PATTERN = regex.compile(
    r"[^/]+/conf/(?:.*/)?(jobserver|scheduler)_[^/]*\.csv"
)

TABLE_BY_LOADER = {
    loads.load_node_parameters: tables.PARAMETERS,
    loads.load_nodes: tables.NODES,
    loads.load_table_parameter_values: tables.PARAMETER_CELLS,
    loads.load_schema_columns: tables.SCHEMA_COLUMNS,
    loads.load_libraries: tables.LIBRARIES,
    loads.load_child_job_calls: tables.CHILD_JOB_CALLS,
    loads.load_joblets: tables.JOBLETS,
    loads.load_mapper_inputs: tables.MAPPER_INPUTS,
    loads.load_mapper_outputs: tables.MAPPER_OUTPUTS,
    loads.load_mapper_variables: tables.MAPPER_VARIABLES,
    loads.load_xml_mapper_inputs: tables.XML_MAPPER_INPUTS,
    loads.load_xml_mapper_outputs: tables.XML_MAPPER_OUTPUTS,
    loads.load_xml_mapper_variables: tables.XML_MAPPER_VARIABLES,
    loads.load_connections: tables.CONNECTIONS,
    loads.load_job_parameters: tables.JOB_PARAMETERS,
    loads.load_job_parameter_values: tables.JOB_PARAMETER_CELLS,
    loads.load_run_settings: tables.RUN_SETTINGS,
    loads.load_routines: tables.ROUTINES,
    loads.load_subjobs: tables.SUBJOBS,
    loads.load_job_docs: tables.JOB_DOCS,
    loads.load_screenshots: tables.SCREENSHOTS,
    loads.load_context_variables: tables.CONTEXT_VARIABLES,
    loads.load_context_group_details: tables.CONTEXT_GROUP_DETAILS,
    loads.load_context_group_docs: tables.CONTEXT_GROUP_DOCS,
}


def expected_mapper_links(model, _):
    for job, root in model.current():
        links = [
            {"component": component["aud_componentvalue"]}
            | take(link, "source target", "", link_type="type")
            for node, component in iter_active_nodes(root)
            for link in node.findall("nodeData/connections")
        ]
        yield from (job | link | {"link_number": n} for n, link in enumerate(links, 1))


def expected_property_extras(model, _):
    extras = [
        job | take(extra, extra_key="key", extra_value="value")
        for job, root in model.current("job_properties")
        for extra in root.findall("{*}Property/additionalProperties")
    ]
    return deduplicate_by_key(extras, [*JOB, "extra_key"])


def expected_job_contexts(model, _):
    column_mapping = {
        f"variable_{name}": name for name in ("name", "type", "value", "comment")
    }
    for job, root in model.current():
        for context_number, context in enumerate(root.findall("context"), 1):
            for variable_number, variable in enumerate(
                context.findall("contextParameter"), 1
            ):
                yield {
                    **job,
                    **take(
                        context,
                        environment="name",
                        confirmation_needed="confirmationNeeded",
                    ),
                    **take(
                        variable,
                        "prompt",
                        "",
                        prompt_needed="promptNeeded",
                        **column_mapping,
                    ),
                    "repository_context_id": variable.get("repositoryContextId"),
                    "context_number": context_number,
                    "variable_number": variable_number,
                }


def expected_parameter_records(model, _):
    for job, root in model.current():
        nodes = iter_active_nodes(root)
        table_params = [
            (component, p)
            for node, component in nodes
            for p in get_parameters(node)
            if is_table_parameter(p)
        ]
        for table_number, (component, parameter) in enumerate(table_params, 1):
            for record_number, record in enumerate(split_into_records(parameter), 1):
                yield {
                    **job,
                    "table_number": table_number,
                    "record_number": record_number,
                    "component": component["aud_componentvalue"],
                    "parameter_name": parameter.get("name"),
                    "refs": [cell.get("elementRef") for cell in record],
                    "cells": [strip_quotes(cell.get("value")) for cell in record],
                }


def expected_variable_audit(model, _):
    for job, root in model.current():
        usage_counts = Counter(
            name
            for node, _ in iter_active_nodes(root)
            for element in list(node.iter())[1:]
            for attribute in ("value", "expression", "expressionFilter")
            for name in CONTEXT_REFERENCE_PATTERN.findall(
                element.get(attribute, ""), overlapped=True
            )
        )
        declared_per_env = [
            {variable.get("name") for variable in context.findall("contextParameter")}
            - {None}
            for context in root.findall("context")
        ]
        for name in set(usage_counts).union(*declared_per_env):
            env_count = sum(name in names for names in declared_per_env)
            status_checks = {
                "unused": not usage_counts[name],
                "undeclared": not env_count,
            }
            status_checks |= {
                "incomplete": env_count < len(declared_per_env),
                "ok": True,
            }
            status = next(
                candidate for candidate, applies in status_checks.items() if applies
            )
            yield job | dict(
                variable_name=name,
                uses=usage_counts[name],
                environments=env_count,
                status=status,
            )


def expected_parameter_changes(model, _):
    job_keys = {get_values(job, JOB) for job, _ in model.current()}
    old_values = {
        get_values(row, tables.PARAMETERS.key): row["aud_valueelementnode"]
        for row in sorted(model.rows["aud_elementnode"], key=lambda row: row["row_id"])
        if get_values(row, JOB) in job_keys
    }
    new_values = {
        (*get_values(job, JOB), component["aud_componentvalue"], p.get("name")): p.get(
            "value"
        )
        for job, root in model.current()
        for node, component in iter_active_nodes(root)
        for p in get_parameters(node)
    }
    for key in {
        key for key, _ in old_values.items() ^ new_values.items() if None not in key
    }:
        change_kind = (
            "added"
            if key not in old_values
            else "removed" if key not in new_values else "changed"
        )
        row = dict(zip([*JOB, "component", "parameter_name"], key, strict=True))
        yield row | {
            "change_kind": change_kind,
            "old_value": old_values.get(key),
            "new_value": new_values.get(key),
        }


def expected_settings(model, _):
    columns = dict.fromkeys(["host", "setting", "setting_value", "remark"])
    for file in model.rows["workspace_files"]:
        path_match = SETTINGS_PATH_PATTERN.fullmatch(file["file_path"])
        if path_match and file["file_text"]:
            header, *records = filter(
                None, csv.reader(io.StringIO(file["file_text"], newline=""))
            )
            if len(columns.keys() & header) == len(header):
                base_row = {
                    "target": path_match[1],
                    "file_path": path_match[0],
                    **columns,
                }
                valid_records = (
                    record for record in records if len(record) == len(header)
                )
                yield from (
                    base_row | dict(zip(header, record, strict=True))
                    for record in valid_records
                )


def expected_restarted_job_sizes(model, _):
    model.load(tables.PARAMETERS)
    model.delete("aud_elementnode", COMPONENT_KEY, model.switched_off())
    cleaned_counts = Counter(get_values(row, JOB) for row in model.cleaned_parameters())
    for job_key, rows in group_by_key(model.rows["aud_elementnode"], JOB).items():
        yield dict(zip(JOB, job_key, strict=True)) | {
            "components": len({row["aud_componentvalue"] for row in rows}),
            "parameters": len(rows),
            "refreshed": sum(row["exec_date"] == model.run_date for row in rows),
            "filtered": cleaned_counts[job_key],
        }


def iter_exported_inputs(model):
    """Yield (key, row, qualified name, mapper outputs, mapper variables) per exported input column."""

    def get_deduplicated_rows(table):
        rows = (
            row for row in model.new_rows(table) if row.get("aud_var", "") is not None
        )
        return deduplicate_by_key(rows, table.key)

    outputs = group_by_key(get_deduplicated_rows(tables.MAPPER_OUTPUTS), COMPONENT_KEY)
    variables = group_by_key(
        get_deduplicated_rows(tables.MAPPER_VARIABLES), COMPONENT_KEY
    )
    for row in get_deduplicated_rows(tables.MAPPER_INPUTS):
        key = get_values(row, tables.MAPPER_INPUTS.key)
        input_key = dict(zip(INPUT_KEY, key, strict=True))
        yield input_key, row, ".".join(key[3:]), outputs.get(
            key[:3], []
        ), variables.get(key[:3], [])


def expected_input_reach(model, _):
    for input_key, row, name, outputs, variables in iter_exported_inputs(model):
        output_count = sum(
            name in (output["aud_expressionoutput"] or "") for output in outputs
        )
        expressions = [
            row["aud_expressionfilterinput"],
            *(output["aud_expressionfilteroutput"] for output in outputs),
            *(variable["aud_expressionvar"] for variable in variables),
        ]
        join_expr = (row["aud_expressionjoin"] or "").strip(" \t\r\n")
        is_used = (
            output_count
            or join_expr
            or any(name in expr for expr in filter(None, expressions))
        )
        yield input_key | {"outputs_fed": output_count, "is_unused": not is_used}


def expected_refreshed_lineage(model, database):
    changed_jobs = model.changed_jobs()
    stored_lineage_sql = f"SELECT * EXCLUDE (reject, reject_inner_join) FROM ({SQL_STATEMENTS['input_output']})"
    for row in run_sql(database, stored_lineage_sql):
        if get_values(row, JOB) not in changed_jobs:
            yield row | {"refreshed": False}
    for input_key, _, name, outputs, _ in iter_exported_inputs(model):
        for output in outputs if get_values(input_key, JOB) in changed_jobs else []:
            if name in (output["aud_expressionoutput"] or ""):
                yield input_key | {
                    "output_table": output["aud_outputname"],
                    "output_column": output["aud_namecolumnoutput"],
                    "expression": output["aud_expressionoutput"].replace("\n", " "),
                    "refreshed": True,
                }


def expected_component_inventory(model, _):
    nodes = [
        job
        | take(
            node, component_type="componentName", component_version="componentVersion"
        )
        for job, root in model.current()
        for node, _ in iter_active_nodes(root)
    ]
    for (name, version), group in group_by_key(
        nodes, ["component_type", "component_version"]
    ).items():
        yield {
            "component_type": name,
            "component_version": version,
            "components": len(group),
            "jobs": len(group_by_key(group, JOB)),
            "projects": len(group_by_key(group, ["nameproject"])),
        }


def expected_quarantine(model, _):
    for file in model.files:
        if file["status"] in ("misnamed", "malformed"):
            reason = ": ".join(filter(None, get_values(file, ["status", "error"])))
            yield {column: file[column] for column in IDENTITY_COLUMNS} | {
                "reject_reason": reason
            }


def test_scan_folder_reports_every_file(spark, data_dir, model, tmp_path):
    source = write_file_tree(tmp_path, model.rows["workspace_files"])
    scanned_df = ingest.scan_folder(spark, data_dir, source=source)
    expected = [
        {column: file[column] for column in scanned_df.columns} for file in model.files
    ]
    assert_same_rows(scanned_df, expected)


def test_full_ingest_writes_every_table(spark, data_dir, model, tmp_path):
    source = write_file_tree(tmp_path / "in", model.rows["workspace_files"])
    target = str(tmp_path / "out")
    row_counts = dict(
        ingest.ingest_folder(spark, data_dir, target, source=source).collect()
    )

    model.ingest([load.table for load in ALL_LOADS])
    assert len(row_counts) == 26
    assert row_counts == {name: len(model.rows[name]) for name in row_counts}
    store = AuditStore(spark, data_dir, target)
    for table in ingest.AUDIT_TABLES:
        actual_df = store.read_keyed(table)
        assert_same_rows(actual_df, model.table(table.name, actual_df.columns))
    rejected_df = store.warehouse.rejects(ingest.PARSED_FILES).select(
        *IDENTITY_COLUMNS, "reject_reason"
    )
    assert_same_rows(rejected_df, expected_quarantine(model, None))
