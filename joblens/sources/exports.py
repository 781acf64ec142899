"""Parse an export, reading each file once and never shuffling parsed documents.

All versions of a job are co-located by path before any file is read. A task then reads them in
descending version order, extracts the first well-formed one and only validates the rest. If the
latest file is malformed, it is quarantined and the next version is used instead.

The output is the ``PARSED_FILES`` table, with one row per file. Its metadata columns form a
manifest of path, size, timestamp and digest. Comparing the next folder listing with the manifest
identifies new, changed and deleted files, and only their jobs are reparsed.
"""

import math
import zlib
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joblens.operators.constraints import REJECT_REASON
from joblens.operators.merge import delete_matching, keep_matching, union_all
from joblens.operators.partitioning import find_hot_keys
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import first_per_key
from joblens.sources import folders, workspace
from joblens.sources.warehouse import (
    Partitions,
    PartitionUpdate,
    Warehouse,
    hash_partition_id,
)

# This table's side output holds the quarantined files.
PARSED_FILES = "parsed_files"
# Maximum unread versions of a job for one task. Larger groups are first validated across all tasks.
MAX_VERSION_CANDIDATES = 64

# A listed file is considered unchanged if all of these columns match the manifest.
_FILE_STAT_COLUMNS = ("file_path", "root", "size", "modified")


def build_parsed_schema(parts: Collection[str]) -> StructType:
    """Build the ``PARSED_FILES`` schema. Listing columns are null if the export is a table."""
    listing_fields = (
        field
        for field in folders.LISTING_SCHEMA
        if field.name in _FILE_STAT_COLUMNS[1:]
    )
    schema = StructType([*workspace.build_document_schema(parts), *listing_fields])
    return schema.add("digest", "string").add("is_current", "boolean")


def _stored(
    warehouse: Warehouse, schema: StructType, partitions: Partitions = None
) -> DataFrame:
    valid_df = warehouse.read(PARSED_FILES, schema, partitions=partitions)
    return union_all(
        valid_df, warehouse.rejects(PARSED_FILES, schema, partitions=partitions)
    )


def read_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the metadata, digest and validation result of every file in the last parsed export."""
    return _stored(warehouse, build_parsed_schema(()))


def _version_group_id() -> Column:
    """Build a key shared by all versions of a file. A misnamed file forms its own group."""
    fallback_path = F.when(F.col("name").isNull(), F.col("file_path"))
    return F.to_json(F.struct(*workspace.version_group_key(), fallback_path))


@dataclass(frozen=True)
class _ExportParser:
    """Parser for identified files, given either their text or their listing columns."""

    parts: Collection[str]
    numeric: bool
    tasks: int
    partitions: int = 1

    def _parse(self, files_df: DataFrame, parts: Collection[str]) -> DataFrame:
        # Each task's rows belong to a single table partition, so the write needs no extra shuffle.
        tasks_per_partition = math.ceil(self.tasks / self.partitions)
        task_id = hash_partition_id("name", self.partitions) + self.partitions * F.pmod(
            F.hash("rivals"), F.lit(tasks_per_partition)
        )
        partitioned_df = files_df.repartitionById(
            self.partitions * tasks_per_partition, task_id
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "rivals", *workspace.version_priority_order(self.numeric)
        )
        reader_factory = (
            None if "file_text" in files_df.columns else folders.make_text_reader
        )
        return workspace.parse_version_candidates(
            sorted_df, parts, reader_factory
        ).drop("rivals", "inner_path")

    def parse(
        self, files_df: DataFrame, validated_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per file. Files in ``validated_df`` are reread only if they may be current."""
        unread_df = (
            files_df
            if validated_df is None
            else delete_matching(files_df, validated_df.select("file_path"))
        )
        unread_df = unread_df.withColumn("digest", F.lit(None).cast("string"))
        hot_keys = find_hot_keys([unread_df], ["rivals"], MAX_VERSION_CANDIDATES)
        if hot_keys.count:
            hot_keys_df = hot_keys.lookup.select("rivals")
            rekeyed_df = keep_matching(unread_df, hot_keys_df).withColumn(
                "rivals", F.col("file_path")
            )
            newly_validated_df = snapshot(
                _ExportParser((), False, self.tasks)._parse(rekeyed_df, ())
            ).rows
            validated_df = (
                newly_validated_df
                if validated_df is None
                else union_all(validated_df, newly_validated_df)
            )
            unread_df = delete_matching(unread_df, hot_keys_df)
        if validated_df is None:
            return self._parse(unread_df, self.parts)

        valid_df = validated_df.filter(F.col(REJECT_REASON).isNull())
        latest_df = first_per_key(
            valid_df,
            workspace.version_group_key(),
            *workspace.version_priority_order(self.numeric),
        )
        latest_df = snapshot(latest_df.select("file_path", "digest")).lookup
        non_current_df = delete_matching(validated_df, latest_df.select("file_path"))
        non_current_df = non_current_df.withColumn("is_current", F.lit(False))
        candidates_df = unread_df.unionByName(files_df.join(latest_df, "file_path"))
        return union_all(self._parse(candidates_df, self.parts), non_current_df)


def parse_export(
    warehouse: Warehouse,
    export_df: DataFrame,
    kinds: Collection[str],
    parts: Collection[str],
    *,
    numeric: bool = False,
) -> DataFrame | PartitionUpdate:
    """Compute the next version of ``PARSED_FILES`` from a table of files or a folder listing.

    For a listing, only new and changed files are opened, plus those that become or remain current
    in an affected version group. A file is considered unchanged if its folder, size and change
    time are the same.
    """
    files_df = workspace.identify_files(export_df).filter(
        F.col("kind").isin(sorted(kinds))
    )
    files_df = files_df.withColumn("rivals", _version_group_id())
    if "file_text" in export_df.columns:
        parallelism = warehouse.spark.sparkContext.defaultParallelism
        return _ExportParser(
            parts, numeric, max(parallelism, export_df.rdd.getNumPartitions())
        ).parse(files_df)

    schema = build_parsed_schema(parts)
    config_hash = (
        f"{zlib.crc32(repr((sorted(kinds), numeric, schema.json())).encode()):08x}"
    )
    if warehouse.note(PARSED_FILES) != config_hash:
        parser = _ExportParser(
            parts, numeric, folders.estimate_read_tasks(files_df), warehouse.partitions
        )
        return PartitionUpdate(
            parser.parse(files_df), "name", note=config_hash, is_arranged=True
        )

    manifest_df = read_manifest(warehouse).withColumn("rivals", _version_group_id())
    file_stats_df = files_df.select("rivals", "name", *_FILE_STAT_COLUMNS).union(
        manifest_df.select("rivals", "name", *_FILE_STAT_COLUMNS)
    )
    changed_df = (
        file_stats_df.groupBy(*file_stats_df.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    affected_groups = snapshot(changed_df.select("rivals", "name").distinct())
    if not affected_groups.count:
        return PartitionUpdate(files_df, "name", frozenset())
    affected_partitions = warehouse.partitions_of(PARSED_FILES, affected_groups.rows)
    group_keys_df = affected_groups.lookup.select("rivals")
    files_df = snapshot(keep_matching(files_df, group_keys_df)).rows
    validated_df = snapshot(
        keep_matching(manifest_df, files_df.select(*_FILE_STAT_COLUMNS)).drop("rivals")
    ).rows
    num_partitions = (
        warehouse.partitions
        if affected_partitions is None
        else warehouse.partition_count(PARSED_FILES)
    )
    reparsed_df = _ExportParser(
        parts, numeric, folders.estimate_read_tasks(files_df), num_partitions
    ).parse(files_df, validated_df)
    existing_df = _stored(warehouse, schema, affected_partitions).withColumn(
        "rivals", _version_group_id()
    )
    unaffected_df = existing_df.join(group_keys_df, "rivals", "left_anti").drop(
        "rivals"
    )
    return PartitionUpdate(
        union_all(reparsed_df, unaffected_df),
        "name",
        affected_partitions,
        is_arranged=True,
    )
