"""List an exported folder tree and read it into a DataFrame with one row per file.

Spark's ``binaryFile`` source silently skips empty files and names that start with a dot or an
underscore, all of which an audit must account for. It also holds the entire listing on the
driver. This module distributes both listing and reading across tasks.
"""

import codecs
import logging
import os
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import cache, partial
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from joblens.operators.merge import union_all
from joblens.operators.snapshots import snapshot
from joblens.tables import Table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

AREAS = ("process", "context", "conf")
READ_EXTENSIONS = (".item", ".properties", ".screenshot", ".csv")
# ``inner_path`` is relative to the ``root`` URI. ``modified`` is in nanoseconds since the Unix epoch.
LISTING_SCHEMA = Table(
    "listing", "file_path workspace root inner_path size:long modified:long"
).schema

_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024
_XML_ENCODING_PATTERN = re.compile(rb"""<\?xml[^>]*encoding=["']([\w-]+)""")
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)

Batches = Iterator[pa.RecordBatch]


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder path as Spark would and return it as an Arrow-compatible URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    resolved = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    return quote(re.sub(r"\As3a:", "s3:", resolved), safe="/:@")


def _iter_folder_entries(files: fs.FileSystem, folder: str) -> Iterator[tuple]:
    """Yield ``(name, is_folder, size, modified)`` for each direct child of a folder."""
    if isinstance(files, fs.LocalFileSystem):
        # Unlike Arrow, os.scandir streams entries instead of loading them all into memory.
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir() or entry.is_file():
                    # Use ctime because copy tools can backdate mtime, but not ctime.
                    stat = entry.stat()
                    yield entry.name, entry.is_dir(), stat.st_size, stat.st_ctime_ns
    else:
        for entry in files.get_file_info(fs.FileSelector(folder)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.base_name, not entry.is_file, entry.size, entry.mtime_ns


def _list_folders(uri: str, batches: Batches) -> Batches:
    """Yield the direct children of each input folder in batches of bounded size."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    entries = (
        (f"{path}/{name}".lstrip("/"), *metadata)
        for batch in batches
        for path in batch["file_path"].to_pylist()
        for name, *metadata in _iter_folder_entries(
            filesystem, f"{root}/{path}".rstrip("/")
        )
    )
    while chunk := list(islice(entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
        )


def _decode(content: bytes) -> str | None:
    encodings = ["utf-8"]
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encodings.append("utf-16")
    elif encoding_match := _XML_ENCODING_PATTERN.match(content):
        encodings.append(encoding_match[1].decode())
    for encoding in encodings:
        with suppress(UnicodeError, LookupError):
            return content.decode(encoding)
    return None


def _read_text(files: fs.FileSystem, path: str) -> str | None:
    if not path.endswith(READ_EXTENSIONS):
        return None
    try:
        with files.open_input_stream(path) as stream:
            return _decode(stream.read())
    except (FileNotFoundError, PermissionError):
        # Other errors may be transient, so let them fail the task and trigger a Spark retry.
        return None


def make_text_reader() -> Callable[[dict], str | None]:
    """Create a function that reads the file text for a listing row. Use one reader per task."""
    get_filesystem = cache(fs.FileSystem.from_uri)

    def read_file(row: dict) -> str | None:
        filesystem, root = get_filesystem(row["root"])
        return _read_text(filesystem, f"{root}/{row['inner_path']}")

    return read_file


def _read_files(batches: Batches) -> Batches:
    read_file = make_text_reader()
    for batch in batches:
        start, buffered_size, texts = 0, 0, []
        for end, row in enumerate(batch.to_pylist(), 1):
            texts.append(read_file(row))
            buffered_size += len(texts[-1] or "")
            if buffered_size >= _BATCH_BYTES or end == len(batch):
                path_batch = batch[start:end].select(["file_path", "workspace"])
                yield path_batch.append_column(
                    "file_text", pa.array(texts, pa.string())
                )
                start, buffered_size, texts = end, 0, []


def list_folder_tree(
    spark: SparkSession,
    folder: str,
    project: str | None = None,
    area: str | None = None,
    extensions: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively list files as ``LISTING_SCHEMA`` rows without opening them.

    Paths have the form ``WORKSPACE/AREA/.../NAME``. ``folder`` either contains workspaces or is
    itself one of the ``AREAS``, as determined by ``area`` or else by the folder name. For an area
    folder, the workspace is ``project``, which defaults to the parent folder's name. If
    ``extensions`` is given, only files with those extensions are listed.
    """
    uri = resolve_folder_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    *_, parent_name, folder_name = unquote(uri).split("/")
    if project and "/" in project:
        raise ValueError(f"a project's name holds no slash: {project!r}")
    area = area or folder_name
    prefix = f"{project or parent_name}/{area}/" if area in AREAS else ""
    is_folder = F.col("is_folder")
    full_path = F.concat(F.lit(prefix), "file_path")

    # Traverse breadth-first, repartitioning at each level so no task walks an entire subtree.
    folders_df = spark.range(0, 1, numPartitions=1).select(F.lit("").alias("file_path"))
    level_dfs = []
    while True:
        entries_df = folders_df.mapInArrow(
            partial(_list_folders, uri), from_arrow_schema(_ENTRY_SCHEMA)
        )
        level = snapshot(entries_df, total_of=is_folder.cast("int"))
        level_dfs.append(level.rows.where(~is_folder))
        if not level.total:
            break
        num_tasks = min(level.total, parallelism)
        folders_df = (
            level.rows.where(is_folder)
            .select("file_path")
            .repartition(num_tasks, "file_path")
        )

    files_df = union_all(*level_dfs)
    expected_extensions = extensions or READ_EXTENSIONS
    has_expected_extension = F.regexp_extract("file_path", r"\.[^./]*\z", 0).isin(
        *expected_extensions
    )
    if extensions:
        files_df = files_df.where(has_expected_extension)
    is_in_area = F.split_part(full_path, F.lit("/"), F.lit(2)).isin(*AREAS)
    if files_df.where(is_in_area & has_expected_extension).isEmpty():
        log.warning(
            "%s has no %s file in WORKSPACE/AREA, with AREA in %s",
            folder,
            expected_extensions,
            AREAS,
        )
    workspace = F.substring_index(full_path, "/", 1)
    listing_df = files_df.select(
        full_path, workspace, F.lit(uri), "file_path", "size", "modified"
    )
    return listing_df.toDF(*LISTING_SCHEMA.names)


def estimate_read_tasks(listing_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files."""
    cost_bytes = listing_df.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    return max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _TASK_BYTES,
    )


def read_folder_tree(
    spark: SparkSession, folder: str, project: str | None = None
) -> DataFrame:
    """Return ``file_path``, ``workspace`` and ``file_text`` for each file from ``list_folder_tree``.

    Files are decoded as UTF-8, falling back to their declared encoding. The text is null if a file
    is unreadable or its extension is not in ``READ_EXTENSIONS``.
    """
    listing_df = list_folder_tree(spark, folder, project)
    partitioned_df = listing_df.repartition(
        estimate_read_tasks(listing_df), "file_path"
    )
    return partitioned_df.mapInArrow(
        _read_files, "file_path string, workspace string, file_text string"
    )
