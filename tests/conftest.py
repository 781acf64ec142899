import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from joblens.session import build_session
from tests import awkward
from tests.model import ReferenceModel
from tests.support import connect_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare on this folder of TEST_DATA_DIR, instead of the awkward tables",
    )
    parser.addoption("--seed", type=int, default=1, help="varies the awkward tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, sample_root, tmp_path_factory):
    """Return the test data directory: by default, the smallest sample plus edge-case rows."""
    if dataset_name := request.config.getoption("--tables", None):
        return str(sample_root / dataset_name)
    seed = request.config.getoption("--seed", 1)
    return awkward.write(
        tmp_path_factory.mktemp("tables"), sample_root / "sf0.001", seed
    )


@pytest.fixture(scope="session")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def model(data_dir):
    return ReferenceModel(data_dir)


@pytest.fixture(scope="session")
def start_jobs(spark, data_dir):
    """Run jobs concurrently, since each spends most of its time waiting on small stages."""

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda jobs: {job: pool.submit(run_job, job) for job in jobs}
