"""Check that lineage refreshes recompute only changed partitions and match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from joblens import tables
from joblens.lineage import plain
from joblens.lineage.aggregates import AGGREGATION_TABLE
from joblens.lineage.mappers import load_mappers
from joblens.operators.snapshots import run_concurrently
from joblens.plans import lineage_runs, lineage_tables, renewal, sync
from joblens.plans.derived import IncrementalRefresh
from joblens.plans.steps import run_steps
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import PartitionUpdate, Warehouse
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    make_job_file,
    write_file_tree,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_partial_updates import JOB_NAMES, create_jobs_df, get_partitions
from tests.test_runs import build_mapper_xml, make_registry_rows

SOURCE_TABLE = tables.Table("source", "namejob value:int")
MAPPER_TABLES = list(tables.PLAIN_TO_XML_TABLE)


@pytest.fixture
def store(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path), str(tmp_path / "warehouse"))
    store.warehouse = Warehouse(spark, store.warehouse.root, partitions=4)
    return store


def update_source_job(store, name, value):
    job_df = create_jobs_df(store.spark, [name], value)
    update = store.warehouse.replacing(
        SOURCE_TABLE.name, "namejob", job_df.select("namejob"), job_df
    )
    store.warehouse.write(SOURCE_TABLE.name, update)
    return update.partitions


def build_copy_steps(store, names=("copy",), **options):
    return IncrementalRefresh(store, [SOURCE_TABLE], options).steps(
        names, lambda read: lambda _: read(SOURCE_TABLE)
    )


def test_derived_table_applies_all_changes_since_its_last_refresh(spark, store):
    warehouse = store.warehouse
    table_names = ("copy", "other")
    warehouse.write(
        SOURCE_TABLE.name,
        PartitionUpdate(create_jobs_df(spark, JOB_NAMES), "namejob", count=8),
    )
    run_steps(warehouse, build_copy_steps(store, table_names))
    assert (
        warehouse.partition_count("copy") == 8
        and build_copy_steps(store, table_names) == []
    )

    job1_partitions = update_source_job(store, "job1", 1)
    # Simulate a run that is interrupted after writing its first table.
    run_steps(warehouse, build_copy_steps(store, table_names)[:1])
    assert [step.table for step in build_copy_steps(store, table_names)] == ["other"]
    job2_partitions = update_source_job(store, "job2", 2)
    assert job1_partitions != job2_partitions
    get_stale_partitions = IncrementalRefresh(store, [SOURCE_TABLE]).outdated
    assert (get_stale_partitions("copy"), get_stale_partitions("other")) == (
        job2_partitions,
        job1_partitions | job2_partitions,
    )

    steps = build_copy_steps(store, table_names)
    assert len(get_partitions(steps[0].rows().rows.inputFiles())) == 2
    run_steps(warehouse, steps)
    for name in table_names:
        assert collect_sorted_tuples(warehouse.read(name)) == collect_sorted_tuples(
            store.read(SOURCE_TABLE)
        )


def test_incremental_refresh_falls_back_to_full_rebuild(spark, store):
    warehouse = store.warehouse

    def runs_full_rebuild(**options):
        (step,) = build_copy_steps(store, **options)
        partitions = step.rows().partitions
        run_steps(warehouse, [step])
        return partitions is None

    assert runs_full_rebuild() and runs_full_rebuild(), "a source without versions"
    warehouse.write(
        SOURCE_TABLE.name, PartitionUpdate(create_jobs_df(spark, JOB_NAMES), "namejob")
    )
    assert runs_full_rebuild(), "the source's first version"
    warehouse.write(
        SOURCE_TABLE.name,
        PartitionUpdate(create_jobs_df(spark, JOB_NAMES[:5]), "namejob", count=2),
    )
    assert runs_full_rebuild(), "a source that was replaced"
    warehouse.write("copy", create_jobs_df(spark, ["stray"]))
    assert runs_full_rebuild(), "another writer"
    assert runs_full_rebuild(whole_word=True), "other options"
    update_source_job(store, "job1", 1)
    assert not runs_full_rebuild(whole_word=True)
    assert collect_sorted_tuples(warehouse.read("copy")) == collect_sorted_tuples(
        store.read(SOURCE_TABLE)
    )


def test_deleting_job_refreshes_one_partition_per_table(
    spark, data_dir, database, store
):
    store.data_dir, warehouse = data_dir, store.warehouse
    source_tables = [
        *tables.PLAIN_TO_XML_TABLE.values(),
        *MAPPER_TABLES,
        tables.PARAMETER_CELLS,
    ]
    source_dfs = {table: store.read(table) for table in source_tables}

    def parallel_map(func, items):
        return run_concurrently(
            spark, *(lambda item=item: func(item) for item in items)
        )

    parallel_map(
        lambda t: warehouse.write(t.name, PartitionUpdate(source_dfs[t], "namejob")),
        source_tables,
    )
    row_counts = dict(
        lineage_runs.renew_lineage(spark, data_dir, warehouse.root).collect()
    )
    assert len(row_counts) == 17
    lineage_df = warehouse.read(plain.INPUT_OUTPUT.name)
    before = dict(
        zip(
            row_counts,
            parallel_map(lambda name: warehouse.read(name).toArrow(), row_counts),
        )
    )
    versions = {name: warehouse.version(name) for name in row_counts}

    deleted_job = (
        lineage_df.groupBy("namejob")
        .count()
        .orderBy(F.desc("count"), "namejob")
        .first()
        .namejob
    )
    keys_df = create_jobs_df(spark, [deleted_job]).select("namejob")
    is_other_job = F.col("namejob") != deleted_job
    affected_partitions = warehouse.partitions_of(plain.INPUT_OUTPUT.name, keys_df)
    parallel_map(
        lambda t: warehouse.write(
            t.name,
            PartitionUpdate(
                store.read(t, affected_partitions).filter(is_other_job),
                "namejob",
                affected_partitions,
            ),
        ),
        source_tables,
    )
    lineage_runs.renew_lineage(spark, data_dir, warehouse.root)

    after = dict(
        zip(
            row_counts,
            parallel_map(lambda name: warehouse.read(name).toArrow(), row_counts),
        )
    )
    for name in row_counts:
        assert (
            warehouse.changed_since(name, versions[name]) == affected_partitions
        ), name
        assert_same_rows(
            after[name],
            [r for r in before[name].to_pylist() if r["namejob"] != deleted_job],
        )
    query_name_by_table = {
        plain.INPUT_OUTPUT.name: "input_output",
        AGGREGATION_TABLE: "aggregate_lineage",
    }
    for name, query_name in query_name_by_table.items():
        rows = run_sql(database, SQL_STATEMENTS[query_name])
        assert_same_rows(
            after[name], [row for row in rows if row["namejob"] != deleted_job]
        )
    assert renewal.build_aggregation_steps(store) == []
    for mapper_type, target_tables in renewal.MAPPER_TABLES.items():
        assert renewal.build_mapper_steps(store, mapper_type, target_tables) == []


def test_table_refreshed_from_files_is_rebuilt_from_audit_tables(spark, tmp_path):
    component = {"aud_componentname": "tMap", "aud_componentvalue": "tMap_1"}
    output = {"aud_outputname": "out", "aud_namecolumnoutput": "x"}
    data_dir = write_tables(
        tmp_path / "tables",
        workspace_files=[
            make_job_file("P.job_1", build_mapper_xml("tMap_1", "-row1.id"))
        ],
        audit_jobs_delta=make_registry_rows("job"),
        aud_inputtable=[
            component | {"aud_namerowinput": "row1", "aud_namecolumninput": "id"}
        ],
        aud_outputtable=[component | output | {"aud_expressionoutput": "row1.id"}],
    )
    store = AuditStore(spark, data_dir, target := str(tmp_path / "warehouse"))
    for table in MAPPER_TABLES:
        store.warehouse.write(table.name, PartitionUpdate(store.read(table), "namejob"))
    expected = collect_sorted_tuples(
        plain.input_output(load_mappers(store, tables.PLAIN_MAPPER))
    )

    assert (
        collect_sorted_tuples(lineage_tables.input_output(spark, data_dir, target))
        == expected
    )
    refreshed_df = lineage_runs.refresh_changed_lineage(spark, data_dir, target)
    assert collect_sorted_tuples(refreshed_df, "expression") == [("-row1.id",)]
    assert (
        collect_sorted_tuples(lineage_tables.input_output(spark, data_dir, target))
        == expected
    )


def test_synced_edit_refreshes_one_lineage_partition(spark, tmp_path, monkeypatch):
    # Treat every mapper as large, so the refresh of non-bucketed mappers is covered too.
    monkeypatch.setattr("joblens.operators.mentions.SMALL_SCOPE_ROWS", 2)
    data_dir = write_tables(tmp_path / "tables")
    target = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, target)
    name = plain.INPUT_OUTPUT.name

    def edit_and_refresh(jobs, expression):
        files = [
            make_job_file(f"P.{job}_1", build_mapper_xml("tMap_1", expression))
            for job in jobs
        ]
        sync.sync_folder(
            spark, data_dir, target, source=write_file_tree(tmp_path / "export", files)
        )
        lineage_runs.renew_lineage(spark, data_dir, target)
        return warehouse.version(name)

    initial_version = edit_and_refresh(JOB_NAMES[:8], "row1.id")
    edit_and_refresh(["job7"], "-row1.id")
    assert len(warehouse.changed_since(name, initial_version)) == 1
    expected = dict.fromkeys(JOB_NAMES[:8], "row1.id") | {"job7": "-row1.id"}
    assert collect_sorted_tuples(
        warehouse.read(name), "namejob", "expression"
    ) == sorted(expected.items())
