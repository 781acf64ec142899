"""Single-job changes read and rewrite one partition, and superseded data is cleaned up."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest.loads import PARAMETERS, SCHEMA_COLUMNS
from joblens.lineage import plain
from joblens.plans import ingest, lineage_runs, loads, purges, retention
from joblens.sources import versions
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import PartitionUpdate, Warehouse
from joblens.streaming import parameters
from tests.model import group_by_key
from tests.support import (
    assert_same_rows,
    make_job_file,
    node,
    parameter,
    read_rows,
    collect_sorted_tuples,
    write_table,
    write_tables,
    build_xml,
)
from tests.test_runs import build_mapper_xml, write_next_run_tables, make_registry_rows

JOB_NAMES = [f"job{n}" for n in range(40)]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target, partitions=4)


def create_jobs_df(spark, job_names, value=0):
    return spark.createDataFrame(
        [(name, value) for name in job_names], "namejob string, value int"
    )


def list_parquet_files(folder) -> list[Path]:
    return list(Path(folder).rglob("*.parquet"))


def get_partitions(files) -> set[str]:
    return {re.search(r"part=\d+", str(file))[0] for file in files}


def assert_one_partition_differs(files_before, files_after):
    assert len(get_partitions(files_before)) > 8
    assert len(get_partitions(set(files_before) ^ set(files_after))) == 1


def replace_job(warehouse, name, value, label="write"):
    job_df = create_jobs_df(warehouse.spark, [name], value)
    warehouse.write(
        "t",
        warehouse.replacing("t", "namejob", job_df.select("namejob"), job_df),
        label,
    )


def test_updates_overwrite_or_clear_partitions_and_failed_writes_are_ignored(
    spark, warehouse
):
    warehouse.write("t", PartitionUpdate(create_jobs_df(spark, JOB_NAMES), "namejob"))
    replace_job(warehouse, "job1", 1)
    cleared_partitions = warehouse.partitions_of("t", create_jobs_df(spark, ["job2"]))
    deleted_jobs = {
        row.namejob
        for row in warehouse.read("t", partitions=cleared_partitions).collect()
    }
    warehouse.write(
        "t", PartitionUpdate(create_jobs_df(spark, []), "namejob", cleared_partitions)
    )
    expected = {
        name: int(name == "job1") for name in JOB_NAMES if name not in deleted_jobs
    }
    assert dict(Warehouse(spark, warehouse.root).read("t").collect()) == expected

    with pytest.raises(Exception, match="outside the partitions"):
        warehouse.write(
            "t",
            PartitionUpdate(
                create_jobs_df(spark, JOB_NAMES, 2), "namejob", cleared_partitions
            ),
        )
    assert dict(warehouse.read("t").collect()) == expected
    assert dict(warehouse.row_counts(["t"]).collect()) == {"t": len(expected)}
    assert all(warehouse.free("t").values())
    assert dict(warehouse.read("t").collect()) == expected
    assert len(
        list_parquet_files(warehouse.root)
    ) == 3 and not warehouse.obsolete_folders("t")


def test_vacuum_retains_versions_needed_by_unfinished_runs_or_written_by_other_processes(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.write("t", PartitionUpdate(create_jobs_df(spark, JOB_NAMES), "namejob"))
    monkeypatch.setattr(versions, "_OWN_FOLDERS", set())
    replace_job(warehouse, "job1", 1)
    replace_job(warehouse, "job1", 2)
    unfinished_run = warehouse.ledger.begin("ingest")
    replace_job(warehouse, "job1", 3, f"{unfinished_run.id}.load")

    vacuum_report = retention.free_storage(
        spark, str(tmp_path), warehouse.root
    ).collect()
    assert {row.folder.split("/t/")[1][:8]: row.is_freed for row in vacuum_report} == {
        "00000001": False,
        "00000002": True,
    }
    assert all(Path(row.folder).exists() != row.is_freed for row in vacuum_report)
    assert dict(warehouse.before([unfinished_run.id]).read("t").collect())["job1"] == 2
    assert dict(warehouse.read("t").collect()) == dict.fromkeys(JOB_NAMES, 0) | {
        "job1": 3
    }


def test_single_job_ingest_rewrites_one_partition_per_table(spark, tmp_path, target):
    def run_ingest(folder, job_names, value):
        schema = build_xml(
            "metadata",
            build_xml("column", name="c", type=value),
            connector="FLOW",
            name="m",
        )
        component = node("t_1", parameter("TABLE", value), schema)
        files = [make_job_file(f"P.{name}_1", component) for name in job_names]
        jobs = make_registry_rows(*JOB_NAMES)
        data_dir = write_tables(
            tmp_path / folder, workspace_files=files, audit_jobs=jobs
        )
        store = AuditStore(spark, data_dir, target)
        ingest.Ingest(
            store, store.files, [PARAMETERS, SCHEMA_COLUMNS]
        ).run_with_upkeep()
        return store, {
            table: store.read(table).inputFiles() for table in written_tables
        }

    derived_tables = tables.CLEANED_PARAMETERS, tables.BUSINESS_COLUMNS
    written_tables = tables.PARAMETERS, tables.SCHEMA_COLUMNS, *derived_tables
    (_, files_before), (store, files_after) = run_ingest(
        "all", JOB_NAMES, "old"
    ), run_ingest("one", ["job7"], "new")
    for table in written_tables:
        assert_one_partition_differs(files_before[table], files_after[table])
    expected = dict.fromkeys(JOB_NAMES, "old") | {"job7": "new"}
    assert (
        dict(
            collect_sorted_tuples(
                store.read(derived_tables[0]), "namejob", "aud_valueelementnode"
            )
        )
        == expected
    )
    assert (
        dict(
            collect_sorted_tuples(store.read(derived_tables[1]), "namejob", "aud_type")
        )
        == expected
    )
    row_ids = collect_sorted_tuples(store.read(tables.PARAMETERS), "row_id", "namejob")
    assert len(dict(row_ids)) == 2 * len(JOB_NAMES) and max(row_ids)[1] == "job7"


def test_load_purges_stale_jobs_from_partitions_without_incoming_files(
    spark, tmp_path, target
):
    files = [make_job_file(f"P.{name}_1", node("tJava_1")) for name in JOB_NAMES]
    loads.load_nodes(spark, write_tables(tmp_path, workspace_files=files), target)
    second_dir = write_next_run_tables(
        tmp_path,
        workspace_files=files[:1],
        audit_jobs=make_registry_rows(*JOB_NAMES[:30]),
    )
    loaded_df = loads.load_nodes(spark, second_dir, target)
    assert {row.namejob for row in loaded_df.collect()} == set(JOB_NAMES[:30])


def test_purging_one_job_reads_one_partition(spark, tmp_path, target):
    cells_table = tables.PARAMETER_CELLS
    rows = [{"namejob": name} for name in JOB_NAMES]
    first_dir = write_tables(tmp_path, aud_elementvaluenode=rows)
    files_before = purges.purge_changed_jobs(spark, first_dir, target).inputFiles()

    second_dir = write_next_run_tables(
        tmp_path,
        audit_jobs_delta=make_registry_rows("job7"),
        audit_jobs=make_registry_rows(*JOB_NAMES[1:]),
    )
    store = AuditStore(spark, second_dir, target)
    update = purges.build_changed_job_steps(store)[1].rows()
    scanned_files = [
        file for file in update.rows.inputFiles() if cells_table.name in file
    ]
    assert len(update.partitions) == len(get_partitions(scanned_files)) == 1

    files_after = purges.purge_changed_jobs(spark, second_dir, target).inputFiles()
    assert_one_partition_differs(files_before, files_after)
    assert collect_sorted_tuples(
        purges.purge_stale_jobs(spark, second_dir, target)
    ) == [(cells_table.name, "P", "job0", 1)]
    assert_one_partition_differs(files_after, store.read(cells_table).inputFiles())
    assert {row.namejob for row in store.read(cells_table).collect()} == {
        *JOB_NAMES
    } - {"job0", "job7"}


def test_single_job_lineage_refresh_rewrites_one_partition(spark, tmp_path, target):
    def refresh_lineage(folder, job_names, expression):
        files = [
            make_job_file(f"P.{name}_1", build_mapper_xml("tMap_1", expression))
            for name in job_names
        ]
        changed_jobs = make_registry_rows(*job_names)
        data_dir = write_tables(
            tmp_path / folder, workspace_files=files, audit_jobs_delta=changed_jobs
        )
        lineage_runs.refresh_changed_lineage(spark, data_dir, target)
        return Warehouse(spark, target).read(plain.INPUT_OUTPUT.name)

    before_df = refresh_lineage("all", JOB_NAMES, "row1.id")
    after_df = refresh_lineage("one", ["job7"], "-row1.id")
    assert_one_partition_differs(before_df.inputFiles(), after_df.inputFiles())
    assert collect_sorted_tuples(
        after_df.filter(F.col("expression") != "row1.id"), "namejob"
    ) == [("job7",)]


def test_stream_disk_usage_stays_bounded_across_restarts(spark, warehouse, tmp_path):
    def run_stream(batch_ids):
        for batch_id in batch_ids:
            row = {
                "namejob": JOB_NAMES[batch_id % 7],
                "aud_componentvalue": "c",
                "row_id": batch_id,
            }
            rows = [row | {"aud_nameelementnode": "p"}]
            write_table(
                tmp_path / "inbox" / f"{batch_id:02d}.parquet", tables.PARAMETERS, rows
            )
        reader = spark.readStream.schema(tables.PARAMETERS.schema).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.parquet(f"{tmp_path}/inbox")
        parameters.follow_parameters(stream_df, warehouse).awaitTermination()
        table_dir = Path(warehouse.root, parameters.LIVE_PARAMETERS.name)
        return max(len(list_parquet_files(table_dir)), len(list(table_dir.iterdir())))

    # One file per partition, plus the file superseded by the latest micro-batch.
    assert run_stream(range(10)) <= 5 and run_stream(range(10, 50)) <= 5
    live_df = warehouse.read(parameters.LIVE_PARAMETERS.name)
    assert dict(collect_sorted_tuples(live_df, "namejob", "rows_seen")) == {
        JOB_NAMES[n]: 7 + (n == 0) for n in range(7)
    }


def test_compaction_keeps_latest_row_per_key_and_is_idempotent(
    spark, data_dir, model, target
):
    expected = []
    for table in (*tables.STORED_TABLES, *tables.PLAIN_TO_XML_TABLE.values()):
        stored_rows = model.rows[table.name]
        if table in tables.PLAIN_TO_XML_TABLE:
            all_mapper_rows = read_rows(data_dir, table.name)
            stored_rows = [
                row
                for row in all_mapper_rows
                if row["aud_componentname"] != tables.XML_MAPPER
            ]
        for (project, job), rows in group_by_key(stored_rows, tables.JOB).items():
            retained_ids = [
                row["row_id"]
                for key, key_rows in group_by_key(rows, table.key).items()
                for row in key_rows
                if not key
                or None in key
                or row["row_id"] == max(r["row_id"] for r in key_rows)
            ]
            row_counts = {
                "kept_rows": len(retained_ids),
                "freed_rows": len(rows) - len(retained_ids),
            }
            report_key = {
                "table_name": table.name,
                "nameproject": project,
                "namejob": job,
            }
            expected.append(
                report_key | row_counts | {"first_row_id": min(retained_ids)}
            )
    assert any(row["freed_rows"] for row in expected)
    assert_same_rows(retention.free_replaced_rows(spark, data_dir, target), expected)
    files = list_parquet_files(target)
    rerun_df = retention.free_replaced_rows(spark, data_dir, target)
    assert_same_rows(rerun_df, [row | {"freed_rows": 0} for row in expected])
    assert list_parquet_files(target) == files
