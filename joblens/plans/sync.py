"""Synchronize the audit tables with the current contents of a source folder.

An ingest only inserts and updates. A sync also deletes: rows from a deleted file are removed, and
a superseded version can become current again. Each audit row derives from the current files of a
single name, so only names whose current file changed are re-extracted and replaced.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest import loads, upkeep
from joblens.ingest.loads import MERGED, Load, WriteMode
from joblens.operators.constraints import REJECT_REASON
from joblens.operators.merge import keep_matching, union_all
from joblens.operators.snapshots import Snapshot, snapshot
from joblens.operators.windows import first_per_key
from joblens.plans.ingest import AUDIT_TABLES, DISABLED_COMPONENTS, Ingest
from joblens.plans.steps import Step, run_steps
from joblens.sources import exports, workspace
from joblens.sources.exports import PARSED_FILES
from joblens.sources.folders import list_folder_tree
from joblens.sources.ledger import Run
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import (
    Partitions,
    PartitionUpdate,
    Warehouse,
    empty_frame,
)
from joblens.tables import Table

SYNC = "sync"
CURRENT, REMOVED = "current", "removed"

# Change log: one row per run and file whose content or status changed. The first run logs all files.
FILE_CHANGES = Table(
    "file_changes",
    "run_number:int file_path kind name size:long digest status changes_audit:flag",
)


def _get_files_after_changes(changes_df: DataFrame) -> DataFrame:
    latest_df = first_per_key(changes_df, ["file_path"], F.desc("run_number"))
    return latest_df.filter(F.col("status") != REMOVED).drop("changes_audit")


@dataclass(frozen=True)
class IncrementalSync(Ingest):
    """Produce the result of an ingest into empty tables, computing and writing only the delta."""

    job: str = SYNC

    @cached_property
    def entry(self) -> Run:
        return self.store.warehouse.ledger.begin(self.job, self.inputs, repeat=True)

    @cached_property
    def _open_runs(self) -> list[Run]:
        """This run and the interrupted syncs immediately before it, whose work it completes."""
        run_number = self.entry.number
        ledger = self.store.warehouse.ledger
        previous_runs = [
            run for run in reversed(ledger.runs()) if run.number < run_number
        ]
        interrupted_runs = takewhile(
            lambda run: run.job == SYNC and not run.is_finished, previous_runs
        )
        return [self.entry, *interrupted_runs]

    @cached_property
    def _changed(self) -> dict[str, Snapshot] | None:
        """The ``name`` values to replace for each file kind, or None if a full refresh is needed.

        A full refresh is needed on the first run and after any other job has modified the tables.
        """
        first_open_number = self._open_runs[-1].number
        runs = self.store.warehouse.ledger.runs()
        if [run.job for run in runs if run.number == first_open_number - 1] != [SYNC]:
            return None
        is_pending = (F.col("run_number") >= first_open_number) & F.col("changes_audit")
        changes_df = self.store.read(FILE_CHANGES).filter(is_pending)
        changed_names = snapshot(changes_df.select("kind", "name").distinct())
        return {
            kind: replace(
                changed_names,
                rows=changed_names.rows.filter(F.col("kind") == kind).select("name"),
            )
            for kind in workspace.KINDS
        }

    @cached_property
    def _parsed_partitions(self) -> dict[str, Partitions]:
        warehouse = self.store.warehouse
        return {
            kind: warehouse.partitions_of(PARSED_FILES, names.rows)
            for kind, names in self._changed.items()
        }

    def _is_whole(self, load: Load) -> bool:
        # Context group documentation is keyed by a label inside the files, not by file name.
        return self._changed is None or load.mode is WriteMode.REPLACE

    def documents(self, load: Load, partitions: Partitions = None) -> DataFrame:
        if self._is_whole(load):
            return super().documents(load)
        pruned_df = super().documents(load, self._parsed_partitions[load.kind])
        return pruned_df.join(self._changed[load.kind].lookup, "name", "left_semi")

    def _stored(self, load: Load, partitions: Partitions = None) -> DataFrame:
        return empty_frame(self.store.spark, load.table.schema)

    def _needs(self, load: Load) -> dict:
        return {
            name: dependency
            for name, dependency in super()._needs(load).items()
            if name != "registry"
        }

    def _file_changes(self) -> DataFrame:
        status = (
            F.when(F.col("is_current"), CURRENT)
            .when(F.col(REJECT_REASON).isNull(), "superseded")
            .otherwise(F.substring_index(REJECT_REASON, ":", 1))
        )
        current_df = exports.read_manifest(self.store.warehouse).withColumn(
            "status", status
        )
        previous_df = _get_files_after_changes(self.store.read(FILE_CHANGES)).select(
            "file_path", F.struct("kind", "name", "digest", "status").alias("then")
        )
        is_unchanged = F.struct("kind", "name", "digest", "status") == F.col("then")
        is_or_was_current = F.lit(CURRENT).isin(F.col("status"), F.col("then.status"))
        return (
            current_df.join(previous_df, "file_path", "full")
            .filter(~is_unchanged.eqNullSafe(True))
            .select(
                F.lit(self.entry.number).alias("run_number"),
                "file_path",
                F.coalesce("kind", "then.kind").alias("kind"),
                F.coalesce("name", "then.name").alias("name"),
                "size",
                "digest",
                F.coalesce("status", F.lit(REMOVED)).alias("status"),
                is_or_was_current.eqNullSafe(True).alias("changes_audit"),
            )
        )

    def _is_unchanged(self, kind: str) -> bool:
        return (
            self._changed is not None and self._parsed_partitions[kind] == frozenset()
        )

    def _replacing(self, table: Table, kind: str, rows: DataFrame) -> PartitionUpdate:
        changed_keys_df = self._changed[kind].lookup.toDF(table.owner)
        return self.store.warehouse.replacing(
            table.name, table.owner, changed_keys_df, rows
        )

    def _synchronised(self, load: Load) -> PartitionUpdate | None:
        if self._is_unchanged(load.kind):
            return None
        table = load.table
        is_full_refresh = self._is_whole(load)
        loaded_df = loads.apply_load(
            load,
            self.documents(load),
            self._stored(load),
            inactive=self._inactive(load, with_upkeep=True),
            whole_table=None if is_full_refresh else self.store.read(table),
            **self._needs(load),
        )
        if is_full_refresh:
            return PartitionUpdate(loaded_df, table.owner, note=MERGED)
        return self._replacing(table, load.kind, loaded_df)

    def _copied(
        self,
        source: Table,
        derived_table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> PartitionUpdate | None:
        if self._is_unchanged(workspace.JOB_ITEM):
            return None
        if self._changed is None:
            return PartitionUpdate(
                transform(self.store.read(source)), derived_table.owner, note=""
            )
        changed_keys_df = self._changed[workspace.JOB_ITEM].lookup.toDF(source.owner)
        pruned_df = self.store.read(
            source, self.store.warehouse.partitions_of(source.name, changed_keys_df)
        )
        return self._replacing(
            derived_table,
            workspace.JOB_ITEM,
            transform(keep_matching(pruned_df, changed_keys_df)),
        )

    def _replaced_names(self) -> dict[Table, DataFrame]:
        """Map each incrementally updated table to the names whose rows may have changed."""
        if self._changed is None:
            return {}
        kind_by_table = {
            load.table: load.kind for load in self.recipes if not self._is_whole(load)
        }
        for derived_table in (tables.CLEANED_PARAMETERS, tables.BUSINESS_COLUMNS):
            kind_by_table[derived_table] = workspace.JOB_ITEM
        return {
            table: self._changed[kind].lookup for table, kind in kind_by_table.items()
        }

    def synchronise(self) -> DataFrame:
        """Run or resume the sync, clean up superseded data, and return a change summary."""
        warehouse = self.store.warehouse
        copy_specs = (
            (tables.PARAMETERS, tables.CLEANED_PARAMETERS, upkeep.cleaned_parameters),
            (
                tables.SCHEMA_COLUMNS,
                tables.BUSINESS_COLUMNS,
                upkeep.filter_business_columns,
            ),
        )
        run_steps(
            warehouse,
            [self.parse_step],
            [Step("record", FILE_CHANGES.name, self._file_changes, append=True)],
            [Step("find", DISABLED_COMPONENTS.name, self._switched_off)],
            [
                Step("load", load.table.name, partial(self._synchronised, load))
                for load in self.recipes
            ],
            [
                Step("copy", spec[1].name, partial(self._copied, *spec))
                for spec in copy_specs
            ],
            run_id=self.entry.id,
        )
        before = warehouse.before([run.id for run in self._open_runs])
        report_df = snapshot(
            _summarize_table_changes(before, warehouse, self._replaced_names())
        ).rows
        warehouse.ledger.finish(self.entry)
        for table in (
            PARSED_FILES,
            DISABLED_COMPONENTS.name,
            *(table.name for table in AUDIT_TABLES),
        ):
            warehouse.free(table)
        return report_df.select(F.lit(self.entry.number).alias("run_number"), "*")


def _summarize_table_changes(
    before: Warehouse,
    after: Warehouse,
    replaced_names: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Count total rows, and rows added and removed in rewritten partitions, per table and project.

    For tables in ``replaced_names``, only rows with those names are compared, since the rest of
    each partition was copied unchanged. All rows of a new table count as added, without comparison.
    """
    count_dfs, delta_dfs = [], []
    for table in AUDIT_TABLES:
        table_name = F.lit(table.name).alias("table_name")
        is_new = not before.has(table.name)
        added = F.lit(int(is_new)).alias("net")
        count_dfs.append(
            after.read(table.name, table.schema).select(
                table_name, "nameproject", added
            )
        )
        if is_new:
            continue
        changed_partitions = after.changed_since(table.name, before.version(table.name))
        data_columns = (
            column
            for column in table.column_names
            if column not in tables.BOOKKEEPING_COLUMNS
        )
        row_json = F.to_json(
            F.struct(*data_columns), {"timestampNTZFormat": "yyyyMMddHHmmssSSSSSS"}
        )
        row_hash = F.unhex(F.sha2(row_json, 256)).alias("row")
        for warehouse, sign in ((before, -1), (after, 1)):
            if warehouse.has(table.name) and changed_partitions != frozenset():
                df = warehouse.read(
                    table.name, table.schema, partitions=changed_partitions
                )
                if replaced_names and table in replaced_names:
                    df = df.join(
                        replaced_names[table].toDF(table.owner),
                        table.owner,
                        "left_semi",
                    )
                delta_dfs.append(
                    df.select(
                        table_name, "nameproject", row_hash, F.lit(sign).alias("net")
                    )
                )

    counts_df = union_all(*count_dfs).select("*", F.lit(1).alias("rows"))
    if delta_dfs:
        deltas_by_hash = union_all(*delta_dfs).groupBy(
            "table_name", "nameproject", "row"
        )
        counts_df = union_all(
            counts_df, deltas_by_hash.agg(F.sum("net").alias("net")).drop("row")
        )
    return counts_df.groupBy("table_name", "nameproject").agg(
        F.count("rows").alias("row_count"),
        F.sum(F.greatest("net", F.lit(0))).alias("added"),
        F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("removed"),
    )


def sync_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str,
    project: str | None = None,
    numeric_versions: bool = False,
) -> DataFrame:
    """Update the audit tables to match an initial ingest of the folder tree ``source``.

    Only new and changed files are opened, and only their jobs' partitions are rewritten; rows of
    other jobs keep their date. Existing audit tables in ``data_dir`` are not read. If a run is
    interrupted, the next call completes it, even if the folder has changed again in the meantime.

    Returns the resulting ``row_count`` and the number of rows ``added`` and ``removed`` per
    ``run_number``, table and project. An updated row counts as both added and removed.
    """
    store = AuditStore(spark, data_dir, target, supplied=tables.EXTERNAL_TABLES)
    list_files = partial(list_folder_tree, spark, source, project)
    return IncrementalSync(
        store, list_files, loads.ALL_LOADS, numeric_versions=numeric_versions
    ).synchronise()


def synchronised_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_number: int | None = None,
) -> DataFrame:
    """Return each file with its digest and status as of a sync run (the latest by default).

    The ``run_number`` column identifies the run that first recorded the file in that state.
    """
    changes_df = AuditStore(spark, data_dir, target).read(FILE_CHANGES)
    if run_number is not None:
        changes_df = changes_df.filter(F.col("run_number") <= run_number)
    return _get_files_after_changes(changes_df)
