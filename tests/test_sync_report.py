"""Test that the sync report compares only rows that may have changed."""

import pytest
from pyspark.sql import functions as F

from joblens.plans import sync
from joblens.sources.warehouse import Warehouse
from joblens.tables import SUBJOBS
from tests.support import collect_sorted_tuples

COUNT_COLUMNS = ("row_count", "added", "removed")


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch):
    """Return an empty warehouse, with ``F.sha2`` patched to fail on rows of the ``steady`` job."""
    original_sha2 = F.sha2

    def guarded_sha2(column, num_bits):
        error_expr = F.raise_error(F.lit("a row was compared needlessly"))
        return F.when(column.contains("steady"), error_expr).otherwise(
            original_sha2(column, num_bits)
        )

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    monkeypatch.setattr(sync, "AUDIT_TABLES", [SUBJOBS])
    return Warehouse(spark, str(tmp_path))


def write(warehouse, run_id, *job_values):
    rows = [("P", job, "TITLE", value, None) for job, value in job_values]
    df = warehouse.spark.createDataFrame(rows, SUBJOBS.schema)
    warehouse.write(SUBJOBS.name, df, f"{run_id}.load")


def test_new_table_rows_are_counted_without_hashing(warehouse):
    write(warehouse, "first", ("steady", "a"), ("steady", "a"), ("edited", None))
    report_df = sync._summarize_table_changes(warehouse.before(["first"]), warehouse)
    assert list(collect_sorted_tuples(report_df, *COUNT_COLUMNS)) == [(3, 3, 0)]


def test_compares_only_rows_of_replaced_jobs(spark, warehouse):
    unchanged_rows = [("steady", "a"), ("edited", None)]
    write(warehouse, "first", *unchanged_rows, ("edited", "old"), ("gone", "a"))
    write(warehouse, "second", *unchanged_rows, *[("edited", "new")] * 3)
    replaced_jobs_df = F.broadcast(
        spark.createDataFrame([("edited",), ("gone",)], "name string")
    )
    report_df = sync._summarize_table_changes(
        warehouse.before(["second"]), warehouse, {SUBJOBS: replaced_jobs_df}
    )
    assert list(collect_sorted_tuples(report_df, *COUNT_COLUMNS)) == [(5, 3, 2)]
