"""Command line: ``python -m joblens JOB --tables FOLDER [--target FOLDER] [--output FOLDER]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from joblens.plans import (
    extracts,
    ingest,
    lineage_runs,
    lineage_tables,
    loads,
    purges,
    reports,
    retention,
    streams,
    sync,
    transfers,
)
from joblens.session import build_session
from joblens.sources.database import Database

_JOB_MODULES = (
    ingest,
    sync,
    loads,
    purges,
    retention,
    lineage_runs,
    lineage_tables,
    reports,
    extracts,
    transfers,
    streams,
)
_JOB_PARAMETERS = ["spark", "data_dir", "target"]


def _load_database_config(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text(encoding="utf-8")))


# argparse settings for job parameters beyond the three standard ones in _JOB_PARAMETERS.
_OPTIONS = {
    "source": {"help": "folder to read"},
    "jobs": {"help": "folder of the jobs' item and property files"},
    "screenshots": {"help": "folder of the jobs' screenshot files"},
    "contexts": {"help": "folder of the context groups' files"},
    "project": {
        "help": "project of the context files, if the source is one area's folder"
    },
    "run_name": {
        "help": "a run of the same name replaces the rows that this one appends"
    },
    "whole_word": {
        "action": "store_true",
        "help": "do not find row1.id in row1.id_parent",
    },
    "expanded": {
        "action": "store_true",
        "help": "list all upstream sources per written column",
    },
    "numeric_versions": {
        "action": "store_true",
        "help": "let version 0.10 supersede 0.9",
    },
    "table": {"help": "name of the table"},
    "run_number": {"type": int, "help": "number of the run, as list_runs shows it"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "database": {
        "type": _load_database_config,
        "help": "JSON file with the JDBC 'url' and 'properties'",
    },
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all runnable jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "joblens", description="Audit ETL job definitions."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", dest="data_dir", required=True, help="supplied tables"
        )
        subparser.add_argument(
            "--target", help="warehouse folder (default: scratch space)"
        )
        subparser.add_argument(
            "--output", help="new folder for the result (default: show it)"
        )
        for option in list(inspect.signature(job).parameters.values())[3:]:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=option.default is option.empty,
                **_OPTIONS[option.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or show its first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("joblens").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output is None:
        result.show(30, truncate=60)
    else:
        result.write.parquet(output)
