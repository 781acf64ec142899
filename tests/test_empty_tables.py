"""Tests that every job handles empty input tables, including a missing run date."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from joblens import cli
from tests.support import write_tables

# Exclude the two single-table copy jobs, which require the named table to exist.
JOBS = {name: job for name, job in cli.jobs().items() if not name.endswith("_table")}
# Jobs that return per-table row counts, mapped to the expected number of tables.
SIZED_TABLES = {"ingest_folder": 26, "renew_lineage": 17}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), executiondate=[])
    source_dir = str(tmp_path_factory.mktemp("source"))
    all_options = dict.fromkeys(
        ["source", "jobs", "screenshots", "contexts"], source_dir
    ) | {"project": "P"}

    def run_job(job):
        options = {
            name: all_options[name]
            for name in inspect.signature(job).parameters
            if name in all_options
        }
        return job(spark, data_dir, **options).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(name, results):
    rows = results[name].result()
    if name in SIZED_TABLES:
        assert [row.row_count for row in rows] == [0] * SIZED_TABLES[name]
    else:
        assert rows == []
