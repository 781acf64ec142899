"""Load definitions for the audit tables: source files, extractor and write mode."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest import contexts, documentation, jobs, mappers, nodes
from joblens.ingest.shredding import PROVENANCE_COLUMNS
from joblens.ingest.upkeep import (
    ACTIVATE_PARAMETER,
    ACTIVATE_COLUMNS,
    is_deactivation_parameter,
    get_registered_names,
)
from joblens.operators.constraints import REJECT_REASON, reject_null_keys, reject_where
from joblens.operators.merge import (
    delete_matching,
    insert_missing,
    keep_matching,
    union_all,
    upsert,
)
from joblens.sources import workspace
from joblens.tables import Table

# Marks a table whose rows have all been processed by ``merge_rows``, so that later loads can skip
# partitions with no incoming rows.
MERGED = "merged"


class WriteMode(Enum):
    """How incoming rows are combined with existing rows."""

    UPSERT = auto()
    INSERT_MISSING = auto()
    APPEND = auto()
    REPLACE = auto()


@dataclass(frozen=True)
class Load:
    """Load configuration for one audit table.

    Attributes:
        parts: The parts of the file layout that the ``shred`` extractor reads.
        required: Columns in which a null rejects the row. Defaults to the table's key.
        preserve: Columns that keep their existing value on upsert.
        drop_inactive: Whether to delete the rows of components that this run finds inactive.
    """

    table: Table
    shred: Callable[[DataFrame], DataFrame]
    parts: tuple[str, ...]
    kind: str = workspace.JOB_ITEM
    mode: WriteMode = WriteMode.UPSERT
    required: tuple[str, ...] | None = None
    preserve: tuple[str, ...] = ()
    drop_inactive: bool = False

    @property
    def has_jobs(self) -> bool:
        """Whether the table's rows belong to jobs and can therefore become stale."""
        return "namejob" in self.table.column_names

    @property
    def is_dated(self) -> bool:
        """Whether each row records the date of the run that wrote it."""
        return "exec_date" in self.table.column_names


PARAMETERS = Load(tables.PARAMETERS, nodes.parameters, ("parameters",))
NODES = Load(tables.NODES, nodes.extract_placements, ("nodes",), drop_inactive=True)
PARAMETER_CELLS = Load(
    tables.PARAMETER_CELLS, nodes.parameter_cells, ("cells",), drop_inactive=True
)
SCHEMA_COLUMNS = Load(
    tables.SCHEMA_COLUMNS,
    nodes.extract_schema_columns,
    ("columns",),
    drop_inactive=True,
)
LIBRARIES = Load(tables.LIBRARIES, nodes.extract_libraries, ("parameters",))
CHILD_JOB_CALLS = Load(
    tables.CHILD_JOB_CALLS, nodes.extract_child_job_calls, ("parameters",)
)
JOBLETS = Load(
    tables.JOBLETS, nodes.extract_joblets, ("parameters",), drop_inactive=True
)

MAPPER_INPUTS = Load(
    tables.MAPPER_INPUTS, mappers.inputs, ("inputs",), drop_inactive=True
)
MAPPER_OUTPUTS = Load(
    tables.MAPPER_OUTPUTS, mappers.outputs, ("outputs",), drop_inactive=True
)
MAPPER_VARIABLES = Load(
    tables.MAPPER_VARIABLES,
    mappers.variables,
    ("windows", "variables"),
    drop_inactive=True,
)
XML_MAPPER_INPUTS = Load(
    tables.XML_MAPPER_INPUTS,
    mappers.extract_xml_inputs,
    ("input_roots",),
    preserve=("exec_date",),
    drop_inactive=True,
)
XML_MAPPER_OUTPUTS = Load(
    tables.XML_MAPPER_OUTPUTS,
    mappers.extract_xml_outputs,
    ("output_nodes",),
    drop_inactive=True,
)
XML_MAPPER_VARIABLES = Load(
    tables.XML_MAPPER_VARIABLES,
    mappers.extract_xml_variables,
    ("windows", "variables"),
    mode=WriteMode.APPEND,
    drop_inactive=True,
)

CONNECTIONS = Load(
    tables.CONNECTIONS, jobs.extract_connections, ("connection_parameters",)
)
JOB_PARAMETERS = Load(tables.JOB_PARAMETERS, jobs.parameters, ("job_parameters",))
JOB_PARAMETER_CELLS = Load(
    tables.JOB_PARAMETER_CELLS,
    jobs.extract_parameter_cells,
    ("job_cells",),
    mode=WriteMode.INSERT_MISSING,
    required=(),
)
RUN_SETTINGS = Load(tables.RUN_SETTINGS, jobs.extract_run_settings, ("job_parameters",))
ROUTINES = Load(tables.ROUTINES, jobs.extract_routines, ("routines",))
SUBJOBS = Load(
    tables.SUBJOBS, jobs.extract_subjobs, ("subjob_parameters",), required=()
)

JOB_DOCS = Load(
    tables.JOB_DOCS,
    documentation.extract_job_docs,
    ("properties",),
    workspace.JOB_PROPERTIES,
)
SCREENSHOTS = Load(
    tables.SCREENSHOTS,
    documentation.extract_screenshots,
    ("screenshots",),
    workspace.JOB_SCREENSHOT,
)
CONTEXT_VARIABLES = Load(
    tables.CONTEXT_VARIABLES,
    contexts.extract_group_variables,
    ("shared_variables",),
    workspace.CONTEXT_ITEM,
)
CONTEXT_GROUP_DETAILS = Load(
    tables.CONTEXT_GROUP_DETAILS,
    contexts.extract_group_details,
    ("shared_variables",),
    workspace.CONTEXT_ITEM,
)
CONTEXT_GROUP_DOCS = Load(
    tables.CONTEXT_GROUP_DOCS,
    documentation.extract_context_group_docs,
    ("properties",),
    workspace.CONTEXT_PROPERTIES,
    WriteMode.REPLACE,
)

ALL_LOADS = (
    PARAMETERS,
    SCHEMA_COLUMNS,
    PARAMETER_CELLS,
    MAPPER_INPUTS,
    MAPPER_OUTPUTS,
    MAPPER_VARIABLES,
    XML_MAPPER_INPUTS,
    XML_MAPPER_OUTPUTS,
    XML_MAPPER_VARIABLES,
    CONNECTIONS,
    NODES,
    LIBRARIES,
    CHILD_JOB_CALLS,
    JOBLETS,
    JOB_PARAMETERS,
    JOB_PARAMETER_CELLS,
    RUN_SETTINGS,
    ROUTINES,
    SUBJOBS,
    JOB_DOCS,
    SCREENSHOTS,
    CONTEXT_VARIABLES,
    CONTEXT_GROUP_DETAILS,
    CONTEXT_GROUP_DOCS,
)


def merge_rows(
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    mode: WriteMode = WriteMode.UPSERT,
    required: Sequence[str] | None = None,
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming rows into existing rows and return the result, including rejected rows."""

    def get_order_columns(*dfs: DataFrame) -> list[str]:
        return [
            c
            for c in (*PROVENANCE_COLUMNS, "row_id")
            if any(c in df.columns for df in dfs)
        ]

    def validate_rows(df: DataFrame) -> DataFrame:
        # Give each rejected row a unique merge key, so that rejected rows can share the merge's
        # shuffle without being deduplicated.
        row_key = F.struct(*get_order_columns(df)).cast("string")
        return reject_null_keys(
            df, table.key if required is None else required
        ).withColumn("_rejected_row", F.when(F.col(REJECT_REASON).isNotNull(), row_key))

    merge_key = [*table.key, "_rejected_row"]
    order_columns = get_order_columns(existing, incoming)
    existing = validate_rows(
        existing.limit(0) if mode is WriteMode.REPLACE else existing
    )
    incoming = validate_rows(incoming)
    if mode is WriteMode.APPEND:
        merged = union_all(existing, incoming)
    elif mode is WriteMode.INSERT_MISSING:
        merged = insert_missing(existing, incoming, merge_key, order_columns)
    else:
        merged = upsert(existing, incoming, merge_key, order_columns, preserve)
    return merged.select(*table.column_names, REJECT_REASON)


def apply_load(
    load: Load,
    documents: DataFrame,
    existing: DataFrame,
    *,
    run_date: Column | None = None,
    registry: DataFrame | None = None,
    inactive: DataFrame | None = None,
    run_name: str | None = None,
    whole_table: DataFrame | None = None,
) -> DataFrame:
    """Purge stale jobs, merge in the extracted rows, then purge inactive components.

    Each purge is skipped if its input (``registry`` or ``inactive``) is omitted. If ``existing`` is
    a subset of the table, pass ``whole_table`` so that new row IDs start after its maximum.
    """
    incoming = load.shred(documents)
    if "run_name" in load.table.column_names:
        incoming = incoming.withColumn("run_name", F.lit(run_name).cast("string"))
    if run_date is not None:
        incoming = incoming.withColumn("exec_date", run_date)
    if "row_id" in load.table.column_names:
        all_existing = existing if whole_table is None else whole_table
        next_row_id = all_existing.agg(
            F.coalesce(F.max("row_id") + 1, F.lit(0))
        ).scalar()
        incoming = incoming.withColumn(
            "row_id", next_row_id + F.monotonically_increasing_id()
        )
    if load.table in tables.PLAIN_TO_XML_TABLE:
        is_component_type = F.col("aud_componentname").eqNullSafe
        existing = existing.filter(~is_component_type(tables.XML_MAPPER))
        existing = reject_where(
            existing, ~is_component_type(tables.PLAIN_MAPPER), "not_a_mapper"
        )
    if registry is not None:
        existing = keep_matching(existing, get_registered_names(registry))
    merged = merge_rows(
        load.table, existing, incoming, load.mode, load.required, load.preserve
    )
    if inactive is None:
        return merged
    merged = merged.withColumn("_accepted", F.col(REJECT_REASON).isNull())
    return delete_matching(merged, inactive.withColumn("_accepted", F.lit(True))).drop(
        "_accepted"
    )


def switched_off(
    load: Load, documents: DataFrame, existing: DataFrame, **load_kwargs
) -> DataFrame:
    """Return the key and ``exec_date`` of components the table will mark inactive once loaded.

    Only ``ACTIVATE`` parameters are merged here, so that the full load can exclude these
    components as it writes.
    """
    name_col, value_col = ACTIVATE_COLUMNS[load.table]

    def extract_activate_parameters(documents: DataFrame) -> DataFrame:
        extractor = (
            partial(load.shred, name=ACTIVATE_PARAMETER)
            if load is PARAMETERS
            else load.shred
        )
        return extractor(documents).filter(F.col(name_col) == ACTIVATE_PARAMETER)

    existing = existing.filter(F.col(name_col) == ACTIVATE_PARAMETER)
    merged = apply_load(
        replace(load, shred=extract_activate_parameters),
        documents,
        existing,
        **load_kwargs,
    )
    is_inactive = F.col(REJECT_REASON).isNull() & is_deactivation_parameter(
        name_col, value_col
    )
    return merged.filter(is_inactive).select(*tables.COMPONENT_KEY, "exec_date")
