"""Tests for incremental file reads and for syncing export folder changes to the audit tables."""

import re
from collections import Counter
from pathlib import Path

import pytest

from joblens import tables
from joblens.ingest import loads
from joblens.plans import ingest, retention, sync
from joblens.plans.steps import RunFailedError
from joblens.sources import exports, folders, workspace
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import Warehouse
from tests.model import ReferenceModel
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_file_row,
    make_job_file,
    write_file_tree,
    node,
    parameter,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_query_plans import get_query_plan


def job(stem: str, code: str) -> dict:
    return make_job_file(f"P.{stem}", node("tJava_1", parameter("CODE", code)))


def make_truncated_job_file(stem: str) -> dict:
    # Intentionally malformed XML.
    return make_file_row(f"P/process/P.{stem}.item", "<cut")


@pytest.fixture
def opened(tmp_path, monkeypatch):
    """Return a function that lists the files opened by Spark tasks since its previous call."""
    log_path = tmp_path / "opened.txt"
    original_read_text = folders._read_text

    def read_text_with_logging(filesystem, path):
        with open(log_path, "a") as log_file:
            log_file.write(f"{Path(path).stem}\n")
        return original_read_text(filesystem, path)

    def pop_opened_files() -> list[str]:
        names = sorted(log_path.read_text().split())
        log_path.write_text("")
        return names

    log_path.touch()
    monkeypatch.setattr(folders, "_read_text", read_text_with_logging)
    return pop_opened_files


@pytest.fixture
def store(spark, tmp_path):
    return AuditStore(spark, write_tables(tmp_path / "tables"), str(tmp_path / "audit"))


def make_export_lister(store, tmp_path):
    return lambda: folders.list_folder_tree(store.spark, str(tmp_path / "export"))


def get_code_by_job(store) -> dict:
    code_df = store.read(tables.PARAMETERS).filter("aud_nameelementnode = 'CODE'")
    return dict(collect_sorted_tuples(code_df, "namejob", "aud_valueelementnode"))


def test_ingest_reads_each_file_once_then_only_changed_files(store, tmp_path, opened):
    def run_ingest():
        ingest.Ingest(
            store, make_export_lister(store, tmp_path), [loads.PARAMETERS]
        ).run()
        return get_code_by_job(store)

    files = [
        job("a_1", "old"),
        job("a_2", "a"),
        make_truncated_job_file("a_3"),
        job("b_1", "b"),
        job("c_1", "c"),
    ]
    write_file_tree(tmp_path / "export", [*files, make_job_file("misnamed")])
    assert run_ingest() == {"a": "a", "b": "b", "c": "c"}
    assert opened() == ["P.a_1", "P.a_2", "P.a_3", "P.b_1", "P.c_1"]

    write_file_tree(tmp_path / "export", [job("b_1", "B"), job("c_2", "C")])
    assert run_ingest() == {"a": "a", "b": "B", "c": "C"}
    assert opened() == ["P.b_1", "P.c_2"]
    assert run_ingest() == {"a": "a", "b": "B", "c": "C"} and opened() == []
    rejected_paths = collect_sorted_tuples(
        store.warehouse.rejects(exports.PARSED_FILES), "file_path"
    )
    assert rejected_paths == [("P/process/P.a_3.item",), ("P/process/misnamed.item",)]


@pytest.mark.parametrize("is_folder", [True, False])
def test_ingest_selects_latest_valid_version_of_skewed_job(spark, tmp_path, is_folder):
    files = [job(f"hot_{n:03d}", str(n)) for n in range(90)] + [job("a_1", "a")]
    files += [make_truncated_job_file(f"hot_{n:03d}") for n in range(90, 170)]
    write_file_tree(tmp_path / "export", files)
    store = AuditStore(spark, write_tables(tmp_path, workspace_files=files))
    list_files = make_export_lister(store, tmp_path) if is_folder else store.files
    ingest.Ingest(store, list_files, [loads.PARAMETERS]).run()
    assert get_code_by_job(store) == {"hot": "89", "a": "a"}
    manifest = exports.read_manifest(store.warehouse).collect()
    assert Counter((row.is_current, row.reject_reason is None) for row in manifest) == {
        (True, True): 2,
        (False, True): 89,
        (False, False): 80,
    }


def test_parse_export_shuffles_paths_but_not_file_contents(store, tmp_path):
    write_file_tree(tmp_path / "export", [job("a_1", "a")])
    listing = make_export_lister(store, tmp_path)()
    update = exports.parse_export(
        store.warehouse, listing, [workspace.JOB_ITEM], ["parameters"]
    )
    (exchange_input,) = re.findall(
        r"\(\d+\) Exchange\n(.*)", get_query_plan(update.rows)
    )
    assert update.is_arranged and "file_path" in exchange_input
    assert not re.search("nodes|file_text", exchange_input)


def test_sync_recovers_from_failed_run_after_source_is_reverted(
    store, tmp_path, opened, monkeypatch
):
    def run_sync():
        table_loads = [loads.PARAMETERS, loads.NODES]
        report_df = sync.IncrementalSync(
            store, make_export_lister(store, tmp_path), table_loads
        ).synchronise()
        return {row.table_name: row[3:] for row in report_df.collect()}

    other_jobs = [job(f"other{n}_1", "x") for n in range(30)]
    export_dir = Path(
        write_file_tree(
            tmp_path / "export", [job("a_1", "one"), job("a_2", "two"), *other_jobs]
        )
    )
    assert run_sync() == {"aud_elementnode": (62, 62, 0), "aud_node": (31, 31, 0)}
    initial_data_files = store.read(tables.PARAMETERS).inputFiles()
    _ = opened()

    write_file_tree(export_dir, [job("new_1", "new")])
    original_write = Warehouse.write

    def failing_write(warehouse, table, *args, **kwargs):
        if table == tables.NODES.name:
            raise OSError("made to fail")
        original_write(warehouse, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RunFailedError):
        patch.setattr(Warehouse, "write", failing_write)
        run_sync()
    assert "new" in get_code_by_job(store)

    (export_dir / "P/process/P.new_1.item").unlink()
    (export_dir / "P/process/P.a_2.item").unlink()
    assert run_sync() == {"aud_elementnode": (62, 1, 1), "aud_node": (31, 0, 0)}
    assert opened() == ["P.a_1", "P.new_1"]
    assert get_code_by_job(store)["a"] == "one" and "new" not in get_code_by_job(store)
    data_files = store.read(tables.PARAMETERS).inputFiles()
    assert len(set(initial_data_files) - set(data_files)) <= 2 < len(data_files)
    assert len(
        list(Path(store.warehouse.root, "aud_elementnode").rglob("*.parquet"))
    ) == len(data_files)

    write_file_tree(export_dir, other_jobs[:1])
    assert run_sync() == {"aud_elementnode": (62, 0, 0), "aud_node": (31, 0, 0)}
    assert store.read(tables.PARAMETERS).inputFiles() == data_files

    store_args = store.spark, store.data_dir, store.warehouse.root
    runs = collect_sorted_tuples(
        retention.list_runs(*store_args), "run_number", "is_finished"
    )
    assert runs == [(1, True), (2, False), (3, True), (4, True)]
    for run_number, expected in (
        (1, {"1": "superseded", "2": "current"}),
        (4, {"1": "current"}),
    ):
        synced_files = (
            sync.synchronised_files(*store_args, run_number=run_number)
            .filter("name = 'a'")
            .collect()
        )
        assert {row.file_path[-6]: row.status for row in synced_files} == expected


def build_initial_ingest_model(data_dir, files) -> ReferenceModel:
    model = ReferenceModel(data_dir)
    model.rows["workspace_files"] = files
    for table in ingest.AUDIT_TABLES:
        model.rows[table.name] = []
    model.ingest([load.table for load in loads.ALL_LOADS])
    return model


def test_each_incremental_sync_matches_full_ingest(spark, data_dir, model, tmp_path):
    files = model.rows["workspace_files"]
    export_dir = tmp_path / "export"
    store = AuditStore(spark, data_dir, str(tmp_path / "audit"))
    previous_rows = {table: Counter() for table in ingest.AUDIT_TABLES}
    # The second snapshot removes one third of the full file set and adds a different third.
    for snapshot in (files[0::3] + files[1::3], files[1::3] + files[2::3]):
        for file in files[0::3]:
            (export_dir / file["file_path"]).unlink(missing_ok=True)
        source = write_file_tree(
            export_dir,
            [f for f in snapshot if not (export_dir / f["file_path"]).exists()],
        )
        report = sync.sync_folder(
            spark, data_dir, store.warehouse.root, source=source
        ).collect()
        expected = build_initial_ingest_model(data_dir, snapshot)
        for table in ingest.AUDIT_TABLES:
            actual = store.read_keyed(table).toArrow()
            assert_same_rows(actual, expected.table(table.name, actual.column_names))
            rows = to_multiset(actual)
            reported_counts = [
                row[3:] for row in report if row.table_name == table.name
            ]
            expected_counts = (
                rows.total(),
                (rows - previous_rows[table]).total(),
                (previous_rows[table] - rows).total(),
            )
            assert tuple(map(sum, zip((0, 0, 0), *reported_counts))) == expected_counts
            previous_rows[table] = rows
