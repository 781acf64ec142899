"""Versioned Parquet tables with atomic full-table and partition-level writes.

Writes never modify existing files (see ``versions``). A job can therefore read the table it is
updating, an aborted write leaves the table unchanged, and a version's label is a durable record
that a step completed. Each table supports one writer at a time.

A table written with a ``PartitionUpdate`` is hash-partitioned on one column (the job name for audit
tables). The keys of an upsert or delete then determine which partitions to read and rewrite,
leaving all other partitions untouched.
"""

import copy
import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joblens.operators.constraints import REJECT_REASON
from joblens.operators.merge import delete_matching
from joblens.sources import versions
from joblens.sources.filesystem import FileSystem
from joblens.sources.ledger import Ledger
from joblens.sources.versions import (
    APPEND,
    FULL,
    PARTITION_COLUMN,
    PATCH,
    PartitionLayout,
    Version,
)

# Some clusters disable the _SUCCESS marker, but a version is never committed without it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
PARTITIONS_SETTING = "spark.joblens.tablePartitions"
MIN_PARTITIONS = 16

_TABLE_FILE_PATTERN = rf"([^/]+)/{versions.VERSION_NAME_PATTERN}(?:/\w+=\w+)*/[^/]+\z"

# A set of partition IDs; None means the whole table, partitioned or not.
Partitions = frozenset[int] | None


@dataclass(frozen=True)
class PartitionUpdate:
    """Replacement ``rows`` for the given ``partitions`` of a table partitioned on column ``by``.

    Attributes:
        note: Metadata stored for the table's next writer. Defaults to the existing note.
        is_arranged: Whether each task already holds few partitions, so no shuffle is needed.
        count: The partition count for a full overwrite. Defaults to the warehouse's setting.
    """

    rows: DataFrame
    by: str
    partitions: Partitions = None
    note: str | None = None
    is_arranged: bool = False
    count: int | None = None


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(f"a label holds only letters, digits and '_.-': {label!r}")
    return label


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognise as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def hash_partition_id(column: str, partitions: int) -> Column:
    """Compute each row's partition ID from the hash of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(partitions)).cast("int")


class Warehouse:
    """The tables and run ledger under a root folder on any file system that Spark supports.

    ``partitions`` is the partition count for full overwrites. It defaults to
    ``spark.joblens.tablePartitions`` if set, otherwise to a tenth of
    ``spark.sql.shuffle.partitions`` with a lower bound of ``MIN_PARTITIONS``.

    A ``sole_writer``, such as a streaming query, caches each table's version listing and then
    tracks its own writes. It does not see later writes to those tables by other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        partitions: int | None = None,
        sole_writer: bool = False,
    ):
        if re.search(r"[*?\[{\\]", root):
            raise ValueError(
                f"Spark would read this folder name as a pattern: {root!r}"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        default_partitions = max(
            MIN_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")) // 10
        )
        self.partitions = partitions or int(
            spark.conf.get(PARTITIONS_SETTING, str(default_partitions))
        )
        self._files = FileSystem(spark, root)
        self.ledger = Ledger(self._files, f"{self.root}/_runs")
        self._written_schemas: dict[str, StructType] = {}
        self._sole_writer = sole_writer
        self._histories: dict[str, list[Version]] = {}
        self._hidden_runs: Collection[str] = ()

    def write(
        self,
        table: str,
        rows: DataFrame | PartitionUpdate,
        label: str = "write",
        *,
        append: bool = False,
    ) -> None:
        """Overwrite the table or some of its partitions with ``rows``, or append them.

        Rows with a reject reason go to the table's side output in the same atomic write.
        """
        update, rows = (
            (rows, rows.rows) if isinstance(rows, PartitionUpdate) else (None, rows)
        )
        schema = rows.schema
        mode = APPEND if append else FULL
        layout = None
        partition_columns = []
        if REJECT_REASON in schema.names:
            rows = rows.withColumn("rejected", F.col(REJECT_REASON).isNotNull())
            partition_columns.append("rejected")
        if update is not None:
            if update.partitions == frozenset():
                return
            mode = FULL if update.partitions is None else PATCH
            layout = self._layout_of(table, update)
            if layout.partitions > 1:
                rows = _with_partition(rows, layout, update.is_arranged)
                partition_columns.append(PARTITION_COLUMN)
        folder = self._start_version(table, mode, label, layout).folder
        writer = (
            rows.write.partitionBy(*partition_columns)
            if partition_columns
            else rows.write
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(folder, mode="append")
        self._written_schemas[table] = schema

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        *,
        label: str | None = None,
        partitions: Partitions = None,
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or the version with ``label``.

        If ``schema`` is given, a table that was never written reads as empty.
        """
        if label is not None and not self.has(table, label):
            raise LookupError(f"table {table} has no complete version labelled {label}")
        folders = self._data_folders(table, False, label, partitions)
        return self._scan(table, folders, schema).drop(REJECT_REASON)

    def rejects(
        self,
        table: str,
        schema: StructType | None = None,
        *,
        label: str | None = None,
        partitions: Partitions = None,
    ) -> DataFrame:
        """Read the rejected rows of the table's live versions, with their reject reason.

        Pass ``label`` to read a specific version instead, even a superseded one.
        """
        if schema is not None and REJECT_REASON not in schema.names:
            schema = StructType(list(schema)).add(REJECT_REASON, "string")
        return self._scan(
            table, self._data_folders(table, True, label, partitions), schema
        )

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` per table, in one scan that reads no columns."""
        counts_df = self.spark.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(list(tables))).alias("table_name"),
            F.lit(0).cast("long").alias("row_count"),
        )
        if folders := [
            folder for table in tables for folder in self._data_folders(table, False)
        ]:
            scan_df = self.spark.read.schema(StructType()).parquet(
                *folders, recursiveFileLookup=True
            )
            file_counts_df = scan_df.groupBy("_metadata.file_path").count()
            table = F.url_decode(F.regexp_extract("file_path", _TABLE_FILE_PATTERN, 1))
            counts_df = counts_df.union(file_counts_df.select(table, "count"))
        return counts_df.groupBy("table_name").agg(
            F.sum("row_count").alias("row_count")
        )

    def tables(self) -> list[str]:
        """List the tables that have at least one version, committed or not."""
        return [name for name in self._files.names(self.root) if self._history(name)]

    def has(self, table: str, label: str | None = None) -> bool:
        """Return whether the table has a committed version, matching ``label`` if given."""
        return self._newest(table, label) is not None

    def version(self, table: str) -> int:
        """Return the table's latest committed version number, or 0 if there is none."""
        latest = self._newest(table)
        return latest.number if latest else 0

    def note(self, table: str) -> str | None:
        """Return the latest write's note, or None if it was not a ``PartitionUpdate``."""
        layout = self._layout(table)
        return layout and layout.note

    def partition_count(self, table: str) -> int:
        """Return the number of partitions in the table."""
        layout = self._layout(table)
        return layout.partitions if layout else 1

    def partitions_of(self, table: str, keys: DataFrame) -> Partitions:
        """Return the partitions that ``keys`` hash to, without scanning the table.

        Returns None (the whole table) unless the table is partitioned on one of the key columns.
        At most one ID per partition is collected to the driver.
        """
        layout = self._layout(table)
        if layout is None or layout.partitions == 1 or layout.by not in keys.columns:
            return None
        partition_ids_df = keys.agg(
            F.collect_set(hash_partition_id(layout.by, layout.partitions))
        )
        return frozenset(partition_ids_df.first()[0])

    def changed_since(self, table: str, version: int) -> Partitions:
        """Return the partitions written after the given version number."""
        changed = frozenset()
        for live_version, _ in versions.iter_live_versions(self._history(table)):
            if live_version.number <= version:
                return changed
            if live_version.mode != PATCH:
                return None
            changed = changed.union(live_version.layout.replaces)
        return None if changed else changed

    def replacing(
        self, table: str, by: str, keys: DataFrame, rows: DataFrame
    ) -> PartitionUpdate:
        """Build an update replacing all rows that match ``keys``, rejected or not, with ``rows``.

        Every row in ``rows`` must match one of the keys on the partition key ``by``.
        """
        affected_partitions = self.partitions_of(table, keys)
        existing_df = self.read(table, rows.schema, partitions=affected_partitions)
        if REJECT_REASON in rows.columns:
            rejected_df = self.rejects(
                table, rows.schema, partitions=affected_partitions
            )
            existing_df = rejected_df.unionByName(existing_df, allowMissingColumns=True)
        return PartitionUpdate(
            rows.unionByName(delete_matching(existing_df, keys)),
            by,
            affected_partitions,
        )

    def as_sole_writer(self) -> "Warehouse":
        """Return a warehouse on the same root that assumes there are no other writers."""
        return Warehouse(
            self.spark, self.root, partitions=self.partitions, sole_writer=True
        )

    def before(self, run_ids: Collection[str]) -> "Warehouse":
        """Return a view, for reading only, that excludes versions written by the given runs."""
        view = copy.copy(self)
        view._hidden_runs = run_ids
        return view

    def next_folder(self, table: str, label: str) -> str:
        """Reserve the table's next version folder for output in a format other than Parquet."""
        return self._start_version(table, FULL, label, None).folder

    def current_folders(self, table: str) -> list[str]:
        """List the folders of the table's live versions, newest first."""
        return [
            version.folder
            for version, _ in versions.iter_live_versions(self._history(table))
        ]

    def obsolete_folders(
        self, table: str, open_runs: Collection[str] = ()
    ) -> list[str]:
        """List the folders of aborted writes and of data overwritten outside ``open_runs``."""
        return sorted(versions.obsolete_folders(self._history(table), open_runs))

    def free(self, table: str, open_runs: Collection[str] = ()) -> dict[str, bool]:
        """Delete the obsolete folders that this process wrote.

        Returns a mapping from each obsolete folder to whether it was deleted. Must not run during
        a write to the table, and invalidates DataFrames that read its superseded versions.
        """
        history, deleted = self._history(table), {}
        for folder, version in versions.obsolete_folders(history, open_runs).items():
            deleted[folder] = versions.remove_if_owned(folder, version)
            if deleted[folder] and folder == version.folder:
                history.remove(version)
        return deleted

    def _history(self, table: str) -> list[Version]:
        history = self._histories.get(table)
        if history is None:
            history = versions.list_versions(self._files, f"{self.root}/{table}")
            if self._sole_writer:
                self._histories[table] = history
        if self._hidden_runs:
            return [
                version for version in history if not version.is_of(self._hidden_runs)
            ]
        return history

    def _newest(self, table: str, label: str | None = None) -> Version | None:
        candidates = (
            v for v in reversed(self._history(table)) if label in (None, v.label)
        )
        return next((version for version in candidates if version.is_complete), None)

    def _layout(self, table: str) -> PartitionLayout | None:
        latest = self._newest(table)
        return latest and latest.layout

    def _layout_of(self, table: str, update: PartitionUpdate) -> PartitionLayout:
        current_layout = self._layout(table)
        is_full_overwrite = update.partitions is None
        num_partitions = (
            (update.count or self.partitions)
            if is_full_overwrite
            else current_layout.partitions
        )
        note = (
            (current_layout.note if current_layout else "")
            if update.note is None
            else update.note
        )
        overwritten = sorted(update.partitions or ())
        return PartitionLayout(
            update.by, num_partitions, overwritten, note, update.rows.schema.json()
        )

    def _start_version(
        self, table: str, mode: str, label: str, layout: PartitionLayout | None
    ) -> Version:
        history = self._history(table)
        table_dir = f"{self.root}/{table}"
        number = history[-1].number + 1 if history else 1
        version = versions.start_version(
            self._files, table_dir, number, mode, _validate_label(label), layout
        )
        history.append(version)
        return version

    def _data_folders(
        self,
        table: str,
        rejected: bool,
        label: str | None = None,
        partitions: Partitions = None,
    ) -> list[str]:
        if label is None:
            selected_versions = versions.iter_live_versions(self._history(table))
        else:
            selected_versions = [
                (version, ()) for version in [self._newest(table, label)] if version
            ]
        return [
            folder
            for version, overwritten in selected_versions
            for folder in version.data_folders(rejected, overwritten, partitions)
        ]

    def _scan(
        self, table: str, folders: list[str], schema: StructType | None
    ) -> DataFrame:
        schema = (
            schema or self._written_schemas.get(table) or self._stored_schema(table)
        )
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _stored_schema(self, table: str) -> StructType:
        if layout := self._layout(table):
            return StructType.fromJson(json.loads(layout.schema))
        folders = self.current_folders(table)
        if not folders:
            raise LookupError(f"table {table} has not been written to {self.root}")
        return self.spark.read.parquet(*folders, recursiveFileLookup=True).schema


def _with_partition(
    rows: DataFrame, layout: PartitionLayout, skip_rebalance: bool
) -> DataFrame:
    partition_id = hash_partition_id(layout.by, layout.partitions)
    if layout.replaces:
        partition_error = F.raise_error(
            F.lit("a row lies outside the partitions that its update replaces")
        )
        partition_id = F.when(
            partition_id.isin(layout.replaces), partition_id
        ).otherwise(partition_error)
    rows = rows.withColumn(PARTITION_COLUMN, partition_id)
    # Rebalance to write one file per partition, splitting large ones across tasks and files.
    return rows if skip_rebalance else rows.hint("rebalance", PARTITION_COLUMN)
