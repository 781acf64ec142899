from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from joblens.plans.steps import RunFailedError, Step, run_steps
from joblens.scratch import new_scratch_path, get_shared_folder
from joblens.sources.warehouse import Warehouse
from tests.support import collect_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def create_failing_df(spark):
    return spark.range(10, numPartitions=2).filter("assert_true(id < 9) IS NULL")


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    warehouse.write("t", spark.range(4))
    warehouse.write("t", warehouse.read("t").filter("id > 1"))
    assert ids(Warehouse(spark, warehouse.root).read("t")) == [2, 3]


def test_appends_are_visible_until_next_overwrite(spark, warehouse):
    warehouse.write("t", spark.range(1), append=True)
    warehouse.write("t", spark.range(2), "second", append=True)
    assert ids(warehouse.read("t")) == [0, 0, 1]
    warehouse.write("t", spark.range(0))
    assert ids(warehouse.read("t")) == []
    assert ids(warehouse.read("t", label="second")) == [0, 1]


def test_uncommitted_version_is_ignored_and_listed_as_obsolete(spark, warehouse):
    warehouse.write("t", spark.range(2))
    warehouse.write("t", spark.range(5), "stopped")
    (uncommitted_folder,) = warehouse.current_folders("t")
    (Path(uncommitted_folder) / "_SUCCESS").unlink()
    assert ids(warehouse.read("t")) == [0, 1]
    assert not warehouse.has("t", "stopped")
    assert warehouse.obsolete_folders("t") == [uncommitted_folder]


def test_sole_writer_lists_table_versions_once(spark, warehouse):
    warehouse.write("t", spark.range(1))
    writer = Warehouse(spark, warehouse.root, sole_writer=True)
    writer._files = Mock(wraps=writer._files)
    for batch in range(3):
        add_row_step = Step("grow", "t", lambda: writer.read("t").union(spark.range(1)))
        for _ in range(2):
            run_steps(writer, [add_row_step], run_id=f"batch{batch}")
    assert writer._files.names.call_count == 1
    assert ids(warehouse.read("t")) == [0, 0, 0, 0]


@pytest.mark.parametrize("kept", [0, 2, 4])
def test_rejected_rows_are_written_to_side_output(spark, warehouse, kept):
    df = spark.range(4).selectExpr(
        "id", f"if(id < {kept}, NULL, 'bad') AS reject_reason"
    )
    warehouse.write("t", df)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert collect_sorted_tuples(reopened_warehouse.read("t")) == [
        (n,) for n in range(kept)
    ]
    assert collect_sorted_tuples(reopened_warehouse.rejects("t")) == [
        (n, "bad") for n in range(kept, 4)
    ]


def test_missing_table_reads_as_empty_only_with_schema(spark, warehouse):
    assert warehouse.read("t", spark.range(1).schema).count() == 0
    with pytest.raises(LookupError):
        warehouse.read("t")


def test_missing_version_raises_even_with_schema(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read("t", spark.range(1).schema, label="removed")


def test_rejects_root_path_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "audit[1]"))


def test_rejects_label_with_path_traversal(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.write("t", spark.range(1), "../elsewhere")


def test_failed_step_leaves_table_unchanged_and_restart_skips_completed_steps(
    spark, warehouse
):
    warehouse.write("b", spark.range(1))

    def run_pipeline(build_table_b):
        first_phase = [
            Step("add", "a", lambda: spark.range(2), append=True),
            Step("set", "b", build_table_b),
        ]
        run_steps(
            warehouse,
            first_phase,
            [Step("copy", "c", lambda: warehouse.read("b"))],
            run_id="r1",
        )

    with pytest.raises(RunFailedError) as exc_info:
        run_pipeline(lambda: create_failing_df(spark))
    assert list(exc_info.value.errors) == ["b"]
    assert ids(warehouse.read("b")) == [0]
    assert not warehouse.has("c")

    run_pipeline(lambda: spark.range(3))
    assert ids(warehouse.read("a")) == [0, 1]
    assert ids(warehouse.read("c")) == [0, 1, 2]


def test_completed_run_is_not_repeated_after_obsolete_versions_are_removed(
    spark, warehouse
):
    truncate_step = Step("clear", "t", lambda: spark.range(0))
    phases = [truncate_step], [Step("fill", "t", lambda: spark.range(2))]
    run_steps(warehouse, *phases, run_id="r1")
    (obsolete_folder,) = warehouse.obsolete_folders("t")
    (Path(obsolete_folder) / "_SUCCESS").unlink()
    run_steps(warehouse, *phases, run_id="r1")
    assert ids(warehouse.read("t")) == [0, 1]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_rejects_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
