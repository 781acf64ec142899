"""The ingest stage: load exported files into the audit tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest import loads, upkeep
from joblens.ingest.loads import MERGED, Load, WriteMode
from joblens.operators.merge import delete_matching, keep_matching, union_all
from joblens.plans import purges
from joblens.plans.steps import Step, run_steps
from joblens.sources import exports, workspace
from joblens.sources.exports import PARSED_FILES
from joblens.sources.folders import list_folder_tree, read_folder_tree
from joblens.sources.ledger import Run
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import Partitions, PartitionUpdate
from joblens.tables import COMPONENT_KEY, JOB, Table

# All files in a scanned export. Quarantined files go to this table's side output.
SCANNED_FILES = "scanned_files"
DISABLED_COMPONENTS = Table(
    "switched_off_components", f"{' '.join(COMPONENT_KEY)} exec_date:time"
)

AUDIT_TABLES = (
    *(load.table for load in loads.ALL_LOADS),
    tables.CLEANED_PARAMETERS,
    tables.BUSINESS_COLUMNS,
)


@dataclass(frozen=True)
class Ingest:
    """Pipeline that loads audit tables from the file contents or listing returned by ``files``.

    Files are parsed once into a staging table, from which each load reads only the nested columns
    it needs. A load rewrites only the partitions in which it adds or purges rows.

    Restarting with the same inputs resumes the run if it is the target's latest; otherwise a new
    run starts. In tables without a key, a new run replaces previously appended rows: all rows with
    the same ``run_name`` or, by default, the rows of the exported jobs that have the same run
    date.
    """

    store: AuditStore
    files: Callable[[], DataFrame]
    recipes: Sequence[Load]
    run_name: str | None = None
    numeric_versions: bool = False
    job: str = "ingest"

    @cached_property
    def _export(self) -> DataFrame:
        return self.files()

    @property
    def inputs(self) -> str:
        """Fingerprint of everything that determines the output. Listed files are not opened."""
        store = self.store
        control_dfs = [
            store.read(table)
            for table in (tables.REGISTRY, tables.CHANGE_LIST)
            if store.has_supplied(table) or store.warehouse.has(table.name)
        ]
        run_date = (
            store.run_date_text if any(load.is_dated for load in self.recipes) else None
        )
        table_modes = sorted((load.table.name, load.mode.name) for load in self.recipes)
        fingerprint = workspace.compute_fingerprint(
            self._export.drop("modified_at"), *control_dfs
        )
        return repr(
            (fingerprint, run_date, table_modes, self.run_name, self.numeric_versions)
        )

    @cached_property
    def entry(self) -> Run:
        """This run's entry in the target's run ledger."""
        return self.store.warehouse.ledger.begin(self.job, self.inputs)

    @property
    def parse_step(self) -> Step:
        def parse() -> DataFrame | PartitionUpdate:
            kinds = {load.kind for load in self.recipes}
            parts = {part for load in self.recipes for part in load.parts}
            return exports.parse_export(
                self.store.warehouse,
                self._export,
                kinds,
                parts,
                numeric=self.numeric_versions,
            )

        return Step("parse", PARSED_FILES, parse)

    def documents(self, load: Load, partitions: Partitions = None) -> DataFrame:
        """Read the current version of each parsed document that ``load`` uses."""
        schema = workspace.build_document_schema(load.parts).add(
            "is_current", "boolean"
        )
        parsed_df = self.store.warehouse.read(
            PARSED_FILES, schema, partitions=partitions
        )
        return parsed_df.filter(F.col("is_current") & (F.col("kind") == load.kind))

    def phases(
        self, *extra_setup_steps: Step, changed: DataFrame | None = None
    ) -> list[list[Step]]:
        """Build the phases: parsing alongside any ``extra_setup_steps``, followed by the loads.

        If ``changed`` jobs are given, each load does its cleanup in the same write: it purges those
        jobs' stored parameter cells, or disabled components if its table has activation flags.
        """
        setup_steps = [self.parse_step, *self.twin_steps(), *extra_setup_steps]
        load_steps = [
            Step("load", load.table.name, partial(self._loaded, load, changed))
            for load in self.recipes
        ]
        if changed is None and not any(load.drop_inactive for load in self.recipes):
            return [setup_steps, load_steps]
        find_step = Step("find", DISABLED_COMPONENTS.name, self._switched_off)
        return (
            [setup_steps, [find_step], load_steps]
            if loads.PARAMETERS in self.recipes
            else [[*setup_steps, find_step], load_steps]
        )

    def run(self, *phases: Sequence[Step], finish: bool = True) -> None:
        """Run the given phases (default: ``self.phases()``) unless the run has already finished."""
        warehouse = self.store.warehouse
        if not self.entry.is_finished:
            run_steps(warehouse, *(phases or self.phases()), run_id=self.entry.id)
            if finish:
                warehouse.ledger.finish(self.entry)

    def run_with_upkeep(self) -> None:
        """Purge changed jobs, load, delete disabled components and refresh both derived tables."""
        store = self.store
        loaded_tables = [load.table for load in self.recipes]
        changes_df = store.read(tables.CHANGE_LIST)
        record_changes_step = Step(
            "list",
            purges.CHANGED_JOBS,
            upkeep.filter_confirmed_changes(changes_df).distinct,
        )
        self.run(
            *self.phases(record_changes_step, changed=upkeep.changed_jobs(changes_df)),
            [
                purges.build_inactive_purge_step(store, t)
                for t in upkeep.ACTIVATE_COLUMNS
                if t not in loaded_tables
            ],
            [
                purges.build_cleaned_parameters_step(store),
                purges.build_business_columns_step(store),
            ],
        )

    def twin_steps(self) -> list[Step]:
        """Build steps that copy XML mappers out of the shared tables before a load drops them."""
        shared_tables = (
            load.table
            for load in self.recipes
            if load.table in tables.PLAIN_TO_XML_TABLE
        )
        xml_tables = (
            tables.PLAIN_TO_XML_TABLE[table]
            for table in shared_tables
            if self.store.has(table)
        )
        return [
            Step("split", xml_table.name, partial(self.store.read, xml_table))
            for xml_table in xml_tables
            if not self.store.warehouse.has(xml_table.name)
        ]

    def _stored(self, load: Load, partitions: Partitions = None) -> DataFrame:
        """Read the existing rows of the load's target table."""
        return self.store.read(load.table, partitions)

    def _needs(self, load: Load) -> dict:
        load_kwargs = {}
        if load.is_dated:
            load_kwargs["run_date"] = self.store.run_date
            load_kwargs["run_name"] = (
                self.run_name or self.store.run_date_text or "undated"
            )
        if load.has_jobs and self.store.has(load.table):
            load_kwargs["registry"] = self.store.read(tables.REGISTRY)
        return load_kwargs

    def _switched_off(self, load: Load = loads.PARAMETERS) -> DataFrame:
        existing_df = self._stored(load)
        if load in self.recipes:
            return loads.switched_off(
                load, self.documents(load), existing_df, **self._needs(load)
            )
        return (
            existing_df.filter(upkeep.is_deactivation_parameter())
            .select(*DISABLED_COMPONENTS.column_names)
            .distinct()
        )

    def _inactive(self, load: Load, with_upkeep: bool) -> DataFrame | None:
        """Return the keys of the disabled components to exclude from the loaded table, if any."""
        if load.drop_inactive:
            disabled_df = self.store.read(DISABLED_COMPONENTS).filter(
                F.col("exec_date") == self.store.run_date
            )
        elif with_upkeep and load is loads.PARAMETERS:
            disabled_df = self.store.read(DISABLED_COMPONENTS)
        elif with_upkeep and load is loads.CHILD_JOB_CALLS:
            disabled_df = self._switched_off(load)
        else:
            return None
        return disabled_df.select(*COMPONENT_KEY)

    def _loaded(self, load: Load, changed: DataFrame | None) -> PartitionUpdate:
        store = self.store
        table = load.table
        load_kwargs = self._needs(load)
        documents_df = self.documents(load)
        inactive_df = self._inactive(load, changed is not None)
        exported_names_df = documents_df.select(F.col("name").alias(table.owner))

        # Keys of the existing rows to delete before the merge.
        delete_key_dfs = []
        if changed is not None and load is loads.PARAMETER_CELLS:
            delete_key_dfs.append(changed)
        if load.mode is WriteMode.APPEND:
            run_scope_df = store.spark.range(1) if self.run_name else exported_names_df
            delete_key_dfs.append(
                run_scope_df.withColumn(
                    "run_name", F.lit(load_kwargs["run_name"])
                ).drop("id")
            )

        affected_partitions = None
        full_table_df = self._stored(load)
        if (
            load.mode is not WriteMode.REPLACE
            and store.warehouse.note(table.name) == MERGED
        ):
            purge_key_dfs = (
                delete_key_dfs
                if inactive_df is None
                else [*delete_key_dfs, inactive_df]
            )
            purged_dfs = [
                keep_matching(full_table_df, keys_df) for keys_df in purge_key_dfs
            ]
            if "registry" in load_kwargs:
                registered_names_df = upkeep.get_registered_names(
                    load_kwargs["registry"]
                )
                purged_dfs.append(delete_matching(full_table_df, registered_names_df))
            affected_names_df = union_all(
                exported_names_df, *(df.select(table.owner) for df in purged_dfs)
            )
            affected_partitions = store.warehouse.partitions_of(
                table.name, affected_names_df
            )

        existing_df = (
            full_table_df
            if affected_partitions is None
            else self._stored(load, affected_partitions)
        )
        for keys_df in delete_key_dfs:
            existing_df = delete_matching(existing_df, keys_df)
        merged_df = loads.apply_load(
            load,
            documents_df,
            existing_df,
            inactive=inactive_df,
            whole_table=full_table_df,
            **load_kwargs,
        )
        return PartitionUpdate(merged_df, table.owner, affected_partitions, MERGED)


def ingest_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    source: str,
    project: str | None = None,
    run_name: str | None = None,
    numeric_versions: bool = False,
) -> DataFrame:
    """Ingest the folder tree ``source`` into all audit tables and return their row counts.

    Each file is opened once, or skipped if it is unchanged since the target's last ingest.
    """
    store = AuditStore(spark, data_dir, target)
    list_files = partial(list_folder_tree, spark, source, project)
    Ingest(
        store, list_files, loads.ALL_LOADS, run_name, numeric_versions
    ).run_with_upkeep()
    return store.warehouse.row_counts([table.name for table in AUDIT_TABLES])


def ingest_area_folders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    jobs: str,
    screenshots: str,
    contexts: str,
    project: str,
) -> DataFrame:
    """Run an initial load from one folder per area and return row counts per table and project.

    Files are discovered recursively by extension; folder names are ignored. All context files are
    assigned to ``project``, so only one of several groups with the same name is treated as current.
    Existing audit tables in ``data_dir`` are not read.
    """
    store = AuditStore(spark, data_dir, target, supplied=tables.EXTERNAL_TABLES)
    definition_extensions = (".item", ".properties")

    def list_files() -> DataFrame:
        return (
            list_folder_tree(spark, jobs, project, "process", definition_extensions)
            .union(
                list_folder_tree(
                    spark, screenshots, project, "process", [".screenshot"]
                )
            )
            .union(
                list_folder_tree(
                    spark, contexts, project, "context", definition_extensions
                )
            )
        )

    Ingest(store, list_files, loads.ALL_LOADS).run_with_upkeep()
    table_dfs = (
        store.read(table).select(F.lit(table.name).alias("table_name"), "nameproject")
        for table in AUDIT_TABLES
    )
    counts_df = union_all(*table_dfs).groupBy("table_name", "nameproject").count()
    return counts_df.withColumnRenamed("count", "row_count")


def scan_folder(
    spark: SparkSession, data_dir: str, target: str | None = None, *, source: str
) -> DataFrame:
    """List each file in the folder tree ``source`` and how an ingest would handle it."""
    warehouse = AuditStore(spark, data_dir, target).warehouse
    kinds = [*workspace.KINDS, workspace.OTHER]
    validated_df = workspace.parse_files(
        read_folder_tree(spark, source), kinds, parts=()
    )
    warehouse.write(SCANNED_FILES, validated_df)
    return workspace.build_file_inventory(
        warehouse.read(SCANNED_FILES), warehouse.rejects(SCANNED_FILES)
    )


def ingest_parameters(store: AuditStore, *, stop_after_load: bool = False) -> None:
    """Load node parameters, delete disabled components and rebuild the cleaned parameters table."""
    ingest = Ingest(store, store.export, [loads.PARAMETERS], job="ingest_parameters")
    cleanup_phases = [
        [purges.build_inactive_purge_step(store, tables.PARAMETERS)],
        [purges.build_cleaned_parameters_step(store)],
    ]
    ingest.run(
        *ingest.phases(),
        *([] if stop_after_load else cleanup_phases),
        finish=not stop_after_load,
    )


def rehearse_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt a parameter ingest, restart it on the same target and return counts per job.

    The restart relies only on persisted state, which verifies that the target supports resuming.
    """
    interrupted_store = AuditStore(spark, data_dir, target)
    ingest_parameters(interrupted_store, stop_after_load=True)
    store = AuditStore(spark, data_dir, interrupted_store.warehouse.root)
    ingest_parameters(store)

    parameters_df = union_all(
        store.read(tables.PARAMETERS).select(*tables.COMPONENT_KEY, "exec_date"),
        store.read(tables.CLEANED_PARAMETERS).select(
            *JOB, F.lit(True).alias("is_cleaned")
        ),
    )
    return parameters_df.groupBy(*JOB).agg(
        F.count_distinct("aud_componentvalue").alias("components"),
        F.count_if(F.col("is_cleaned").isNull()).alias("parameters"),
        F.count_if(F.col("exec_date") == store.run_date).alias("refreshed"),
        F.count("is_cleaned").alias("filtered"),
    )
