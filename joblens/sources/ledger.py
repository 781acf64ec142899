"""Ordered log of the runs that have modified a warehouse.

Before writing any data, a run creates an empty marker file named ``NUMBER-JOB-INPUTS``. On
completion it creates a second marker ending in ``.done``. Only the latest run can be resumed: once
another run follows, the tables no longer reflect its output, so the same inputs start a new run.
"""

import hashlib
import re
import uuid
from dataclasses import dataclass, replace
from itertools import takewhile

from joblens.sources.filesystem import FileSystem

_ENTRY_NAME_PATTERN = re.compile(r"(\d+)-(\w+)-([0-9a-f]+)")


@dataclass(frozen=True)
class Run:
    """A ledger entry. ``inputs`` is a digest of everything that determines the run's output."""

    number: int
    job: str
    inputs: str
    is_finished: bool = False

    @property
    def id(self) -> str:
        """The label prefix of the table versions written by this run."""
        return f"run{self.number:08d}"


class Ledger:
    """A run log stored as marker files in a single folder."""

    def __init__(self, files: FileSystem, folder: str):
        self._files, self._folder = files, folder

    def runs(self) -> list[Run]:
        """Return all runs, oldest first."""
        file_names = set(self._files.names(self._folder))
        matches = filter(None, map(_ENTRY_NAME_PATTERN.fullmatch, sorted(file_names)))
        return [
            Run(int(match[1]), match[2], match[3], f"{match[0]}.done" in file_names)
            for match in matches
        ]

    def unfinished(self) -> list[Run]:
        """Return the runs after the last finished run, oldest first."""
        return list(takewhile(lambda run: not run.is_finished, reversed(self.runs())))[
            ::-1
        ]

    def begin(
        self, job: str, inputs: str | None = None, *, repeat: bool = False
    ) -> Run:
        """Return the latest run if its job and inputs match; otherwise start a new run.

        A new run is always started if ``inputs`` is omitted, or if ``repeat`` is set and the
        matching run has finished.
        """
        digest = hashlib.sha256((inputs or uuid.uuid4().hex).encode()).hexdigest()[:24]
        latest_run = (self.runs() or [Run(0, "", "")])[-1]
        if (latest_run.job, latest_run.inputs) == (job, digest) and not (
            repeat and latest_run.is_finished
        ):
            return latest_run
        run = Run(latest_run.number + 1, job, digest)
        self._files.create(self._entry(run))
        return run

    def finish(self, run: Run) -> Run:
        """Mark the run as finished."""
        if not self._files.exists(marker := f"{self._entry(run)}.done"):
            self._files.create(marker)
        return replace(run, is_finished=True)

    def _entry(self, run: Run) -> str:
        return f"{self._folder}/{run.number:08d}-{run.job}-{run.inputs}"
