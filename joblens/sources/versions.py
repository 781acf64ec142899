"""Resolve a table's live version folders and identify obsolete ones.

Each write goes to a new folder, ``TABLE/NUMBER-MODE-LABEL``, and is committed once Spark writes
its ``_SUCCESS`` marker. A ``full`` version overwrites the table, an ``append`` adds rows, and a
``patch`` overwrites the partitions listed in its layout. A version folder contains Spark partition
folders: ``rejected=true`` and ``rejected=false``, with ``part=NUMBER`` nested inside them.
"""

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field
from functools import cached_property

from joblens.sources.filesystem import FileSystem

FULL, APPEND, PATCH = "full", "append", "patch"
VERSION_NAME_PATTERN = rf"(\d{{8}})-({FULL}|{APPEND}|{PATCH})-([^/]+)"
PARTITION_COLUMN = "part"

# Version folders created by this process. Cleanup never deletes any others.
_OWN_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning metadata for a version: the hash of column ``by``, modulo ``partitions``.

    Attributes:
        replaces: The partitions that a patch overwrites, including those it leaves empty.
        note: Free-form table metadata for the next writer.
        schema: The schema as JSON, since an empty version has no data file to infer it from.
    """

    by: str
    partitions: int
    replaces: list[int]
    note: str
    schema: str


@dataclass(frozen=True)
class Version:
    """A single write to a table, committed or not."""

    number: int
    mode: str
    label: str
    folder: str
    files: FileSystem = field(compare=False, repr=False)

    @property
    def is_complete(self) -> bool:
        return self.files.exists(f"{self.folder}/_SUCCESS")

    @cached_property
    def layout(self) -> PartitionLayout | None:
        """The partition layout of a committed version, or None if it has none."""
        path = f"{self.folder}/_layout.json"
        return (
            PartitionLayout(**json.loads(self.files.read_text(path)))
            if self.files.exists(path)
            else None
        )

    def is_of(self, run_ids: Collection[str]) -> bool:
        return any(self.label.startswith(f"{run_id}.") for run_id in run_ids)

    def data_folders(
        self,
        rejected: bool,
        skipped: Collection[int] = (),
        wanted: Collection[int] | None = None,
    ) -> list[str]:
        """Return the folders of accepted or rejected rows, excluding ``skipped`` partitions."""
        data_dir = f"{self.folder}/rejected={str(rejected).lower()}"
        if not self.files.exists(data_dir):
            if rejected or self.files.exists(f"{self.folder}/rejected=true"):
                return []
            data_dir = self.folder
        if not skipped and wanted is None:
            return [data_dir]
        matches = (
            re.fullmatch(rf"{PARTITION_COLUMN}=(\d+)", name)
            for name in self.files.names(data_dir)
        )
        return [
            f"{data_dir}/{match[0]}"
            for match in filter(None, matches)
            if int(match[1]) not in skipped
            and (wanted is None or int(match[1]) in wanted)
        ]


def list_versions(files: FileSystem, table_dir: str) -> list[Version]:
    """List all versions in a table's folder, oldest first."""
    matches = filter(
        None,
        (re.fullmatch(VERSION_NAME_PATTERN, name) for name in files.names(table_dir)),
    )
    return [
        Version(int(match[1]), match[2], match[3], f"{table_dir}/{match[0]}", files)
        for match in matches
    ]


def start_version(
    files: FileSystem,
    table_dir: str,
    number: int,
    mode: str,
    label: str,
    layout: PartitionLayout | None,
) -> Version:
    """Reserve the folder for a new version and write its layout file, if any."""
    version = Version(
        number, mode, label, f"{table_dir}/{number:08d}-{mode}-{label}", files
    )
    if files.exists(version.folder):
        raise FileExistsError(f"another writer has begun {version.folder}")
    _OWN_FOLDERS.add(version.folder)
    if layout is not None:
        files.create(f"{version.folder}/_layout.json", json.dumps(asdict(layout)))
    return version


def iter_live_versions(
    history: list[Version],
) -> Iterator[tuple[Version, frozenset[int]]]:
    """Yield each live version, newest first, with the partitions that later patches overwrote."""
    overwritten = frozenset()
    for version in reversed(history):
        if not version.is_complete:
            continue
        if version.mode != PATCH:
            yield version, overwritten
            if version.mode == FULL:
                return
        elif not overwritten.issuperset(version.layout.replaces):
            yield version, overwritten
            overwritten = overwritten.union(version.layout.replaces)
            if len(overwritten) == version.layout.partitions:
                return


def obsolete_folders(
    history: list[Version], open_runs: Collection[str]
) -> dict[str, Version]:
    """Map the folders of aborted writes and overwritten versions or partitions to their version.

    Versions committed by ``open_runs`` are retained, as is the table state before those runs.
    """
    base_history = [version for version in history if not version.is_of(open_runs)]
    live_versions = dict(iter_live_versions(base_history))
    obsolete = {}
    for version in history:
        if version in live_versions:
            for rejected in (False, True) if live_versions[version] else ():
                overwritten_folders = version.data_folders(
                    rejected, wanted=live_versions[version]
                )
                obsolete |= dict.fromkeys(overwritten_folders, version)
        elif not (version.is_of(open_runs) and version.is_complete):
            obsolete[version.folder] = version
    return obsolete


def remove_if_owned(folder: str, version: Version) -> bool:
    """Delete a version or one of its subfolders, but only if this process wrote it."""
    if version.folder not in _OWN_FOLDERS:
        return False
    if folder == version.folder:
        # Delete the marker first so a crash cannot leave a committed version with missing files.
        version.files.remove(f"{folder}/_SUCCESS")
        _OWN_FOLDERS.discard(folder)
    version.files.remove(folder)
    return True
