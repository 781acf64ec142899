"""Test that streaming results are independent of row order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from joblens import tables
from joblens.plans import streams
from joblens.sources.warehouse import Warehouse
from joblens.streaming import executions, files, parameters
from tests.model import iter_active_nodes, group_by_key, get_parameters, get_values
from tests.support import assert_same_rows, collect_sorted_tuples, write_table


def write_shuffled_batches(rows, table, source_dir, num_batches=3):
    """Write shuffled rows in batches, yielding the directory and the rows so far after each."""
    rows = random.Random(num_batches).sample(rows, len(rows))
    written_rows = []
    for batch in range(num_batches):
        write_table(source_dir / f"{batch}.parquet", table, rows[batch::num_batches])
        written_rows += rows[batch::num_batches]
        yield str(source_dir), written_rows


def get_latest_parameters(rows):
    for key, group in group_by_key(rows, tables.PARAMETERS.key).items():
        if None not in key:
            latest_row = max(group, key=lambda row: (row["exec_date"], row["row_id"]))
            first_seen = min(row["exec_date"] for row in group)
            yield latest_row | {"first_seen": first_seen, "rows_seen": len(group)}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def fail_first_write(monkeypatch, table: str):
    """Make the first write to ``table`` fail so that Spark replays the micro-batch."""
    original_write = Warehouse.write
    failures = [OSError("made to fail")]

    def flaky_write(self, name, *args, **kwargs):
        if name == table and failures:
            raise failures.pop()
        original_write(self, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", flaky_write)


def test_keeps_latest_parameter_per_key_after_batch_replay(
    spark, data_dir, model, warehouse, tmp_path, monkeypatch
):
    rows = model.rows["aud_elementnode"]
    fail_first_write(monkeypatch, parameters.REJECTED_PARAMETERS)
    for batch, (source_dir, written_rows) in enumerate(
        write_shuffled_batches(rows, tables.PARAMETERS, tmp_path / "inbox")
    ):
        if batch == 0:
            with pytest.raises(StreamingQueryException):
                streams.follow_parameters(
                    spark, data_dir, warehouse.root, source=source_dir
                )
            assert warehouse.has(parameters.LIVE_PARAMETERS.name)
        result_df = streams.follow_parameters(
            spark, data_dir, warehouse.root, source=source_dir
        )
        live_df = warehouse.read(parameters.LIVE_PARAMETERS.name)
        assert_same_rows(live_df, get_latest_parameters(written_rows))
    assert_same_rows(result_df, get_latest_parameters(rows))
    expected_rejects = [
        row for row in rows if None in get_values(row, tables.PARAMETERS.key)
    ]
    rejected_df = warehouse.rejects(parameters.REJECTED_PARAMETERS)
    assert_same_rows(rejected_df.drop("reject_reason"), expected_rejects)


def test_daily_run_counts_deduplicate_executions(
    spark, data_dir, model, warehouse, tmp_path, monkeypatch
):
    rows = model.rows["aud_taskexecution"]
    fail_first_write(monkeypatch, executions.DAILY_RUNS.name)
    for batch, (source_dir, _) in enumerate(
        write_shuffled_batches(rows, tables.EXECUTIONS, tmp_path / "inbox")
    ):
        if batch == 0:
            with pytest.raises(StreamingQueryException):
                streams.follow_executions(
                    spark, data_dir, warehouse.root, source=source_dir
                )
        result_df = streams.follow_executions(
            spark, data_dir, warehouse.root, source=source_dir
        )
        for table in (executions.DAILY_RUNS, executions.SEEN_EXECUTIONS):
            keys = collect_sorted_tuples(warehouse.read(table.name), *table.key)
            assert len(keys) == len(set(keys))

    job_key_columns = ["generatedprojectname", "jobname"]
    valid_rows = [
        row
        for row in rows
        if None not in get_values(row, [*job_key_columns, "started_at"])
    ]
    dated_rows = [row | {"day": row["started_at"].date()} for row in valid_rows]
    registered_jobs = {
        get_values(row, ["project_name", "job_name"])
        for row in model.rows["audit_jobs"]
    }
    expected = [
        (
            *key,
            len({row["execution_id"] for row in day_rows}),
            len(
                {
                    row["execution_id"]
                    for row in day_rows
                    if row["run_status"] in ("ERROR", "KILLED")
                }
            ),
            max(row["started_at"] for row in day_rows),
            key[:2] in registered_jobs,
        )
        for key, day_rows in group_by_key(dated_rows, [*job_key_columns, "day"]).items()
    ]
    assert sorted(collect_sorted_tuples(result_df)) == sorted(expected)
    assert warehouse.rejects(executions.REJECTED_EXECUTIONS).count() == len(rows) - len(
        valid_rows
    )


def test_keeps_current_file_per_job(
    spark, data_dir, model, warehouse, tmp_path, monkeypatch
):
    rows = model.rows["workspace_files"]
    fail_first_write(monkeypatch, files.CURRENT_JOB_PARAMETERS.name)
    for batch, (source_dir, _) in enumerate(
        write_shuffled_batches(rows, tables.WORKSPACE_FILES, tmp_path / "inbox")
    ):
        if batch == 0:
            with pytest.raises(StreamingQueryException):
                streams.follow_job_files(
                    spark, data_dir, warehouse.root, source=source_dir
                )
        result_df = streams.follow_job_files(
            spark, data_dir, warehouse.root, source=source_dir
        )
        current_files = collect_sorted_tuples(
            warehouse.read(files.CURRENT_JOB_FILES.name),
            "namejob",
            "file_path",
            "parameters",
        )
        assert len(current_files) == len({name for name, _, _ in current_files})
        parameter_counts_df = (
            warehouse.read(files.CURRENT_JOB_PARAMETERS.name)
            .groupBy("file_path")
            .count()
        )
        assert dict(collect_sorted_tuples(parameter_counts_df)) == {
            path: count for _, path, count in current_files if count
        }

    job_items = [file for file in model.files if file["kind"] == "job_item"]
    expected = [
        (
            *get_values(file, ["name", "nameproject", "version", "file_path", "files"]),
            len(list(iter_active_nodes(file["root"]))),
            sum(
                len(get_parameters(node)) for node, _ in iter_active_nodes(file["root"])
            ),
        )
        for file in job_items
        if file["status"] == "current"
    ]
    assert sorted(collect_sorted_tuples(result_df)) == sorted(expected)
    quarantined_paths = {
        (file["file_path"],) for file in job_items if "root" not in file
    }
    assert (
        set(collect_sorted_tuples(warehouse.rejects(files.ARRIVED_FILES), "file_path"))
        == quarantined_paths
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, model, warehouse, tmp_path
):
    rows = model.rows["aud_elementnode"]
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(tables.PARAMETERS.schema).parquet(
        str(source_dir)
    )
    query = parameters.follow_parameters(
        stream_df, warehouse, interval="200 milliseconds"
    )
    try:
        for batch in range(2):
            # Write to a staging path and rename so that the stream never reads a partial file.
            write_table(tmp_path / "part.parquet", tables.PARAMETERS, rows[batch::2])
            (tmp_path / "part.parquet").rename(source_dir / f"{batch}.parquet")
            # The first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(parameters.LIVE_PARAMETERS.name), get_latest_parameters(rows)
    )
