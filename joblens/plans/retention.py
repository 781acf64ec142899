"""Jobs that compact and vacuum a target and list its run history."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.ingest.loads import MERGED
from joblens.operators.merge import union_all
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import latest_per_key
from joblens.plans.steps import Step, run_steps
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import PartitionUpdate
from joblens.tables import JOB, Table

_COMPACTED_TABLES = (*tables.STORED_TABLES, *tables.PLAIN_TO_XML_TABLE.values())


def _exclude_xml_mapper_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Filter out XML mapper rows if ``table`` has a separate XML mapper table."""
    if table not in tables.PLAIN_TO_XML_TABLE:
        return rows
    return rows.filter(~F.col("aud_componentname").eqNullSafe(tables.XML_MAPPER))


def _build_compaction_update(store: AuditStore, table: Table) -> PartitionUpdate | None:
    warehouse, df = store.warehouse, store.read(table)
    if warehouse.note(table.name) == MERGED or (
        warehouse.has(table.name) and not table.key
    ):
        return None
    # Rows with a null key column, or from a table without a key, are never deduplicated.
    is_unkeyed = reduce(or_, map(F.isnull, table.key), F.lit(not table.key))
    dedup_key = [*table.key, F.when(is_unkeyed, F.col("row_id"))]
    affected_df = df.groupBy(*dedup_key).count().filter(F.col("count") > 1)
    if table in tables.PLAIN_TO_XML_TABLE:
        xml_mapper_df = df.filter(F.col("aud_componentname") == tables.XML_MAPPER)
        affected_df = affected_df.select(table.owner).union(
            xml_mapper_df.select(table.owner)
        )
    partitions = warehouse.partitions_of(table.name, affected_df)
    latest_df = latest_per_key(
        _exclude_xml_mapper_rows(table, store.read(table, partitions)), dedup_key
    )
    return PartitionUpdate(latest_df, table.owner, partitions)


def free_replaced_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the stored tables, keeping the latest row per key, and reclaim the storage.

    The row with the highest ``row_id`` is kept, regardless of date. Rows with a null key column are
    retained, as are stale jobs and inactive components. XML mapper rows are first moved to their own
    tables. Only partitions with rows to remove are rewritten; then ``free_storage`` runs.

    Returns ``kept_rows``, ``freed_rows`` and the minimum retained ``row_id`` per table and job.
    """
    store = AuditStore(spark, data_dir, target)

    def count_rows(count_col: str) -> DataFrame:
        table_dfs = (
            _exclude_xml_mapper_rows(table, store.read(table)).select(
                F.lit(table.name).alias("table_name"), *JOB, "row_id"
            )
            for table in _COMPACTED_TABLES
        )
        aggregations = F.count("*").alias(count_col), F.min("row_id").alias(
            "first_row_id"
        )
        return union_all(*table_dfs).groupBy("table_name", *JOB).agg(*aggregations)

    counts_before = snapshot(count_rows("all_rows").drop("first_row_id")).rows
    # Write the XML mapper tables before their source rows are removed from the shared tables.
    phases = (
        [
            table
            for table in _COMPACTED_TABLES
            if table not in tables.PLAIN_TO_XML_TABLE
        ],
        list(tables.PLAIN_TO_XML_TABLE),
    )
    run_steps(
        store.warehouse,
        *(
            [
                Step("sweep", t.name, partial(_build_compaction_update, store, t))
                for t in phase
            ]
            for phase in phases
        ),
    )
    free_storage(spark, data_dir, store.warehouse.root)
    return (
        union_all(counts_before, count_rows("kept_rows"))
        .groupBy("table_name", *JOB)
        .agg(
            F.sum("kept_rows").alias("kept_rows"),
            (F.sum("all_rows") - F.sum("kept_rows")).alias("freed_rows"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )


def free_storage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Vacuum superseded versions and aborted writes from all tables, including streaming tables.

    Current data is retained, as is everything needed to resume an unfinished run. No job may be
    writing at the same time. The library deletes only what the calling process wrote; the other
    obsolete folders are safe to delete with file system tools.

    Returns each obsolete ``folder`` with its table name and an ``is_freed`` flag.
    """
    warehouse = AuditStore(spark, data_dir, target).warehouse
    unfinished_run_ids = [run.id for run in warehouse.ledger.unfinished()]
    folders = [
        (table, *folder_status)
        for table in warehouse.tables()
        for folder_status in warehouse.free(table, unfinished_run_ids).items()
    ]
    return spark.createDataFrame(
        folders, "table_name string, folder string, is_freed boolean"
    )


def list_runs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the runs that have modified the target, in order, each with a digest of its inputs."""
    runs = AuditStore(spark, data_dir, target).warehouse.ledger.runs()
    return spark.createDataFrame(
        [(run.number, run.job, run.inputs, run.is_finished) for run in runs],
        "run_number int, job string, inputs string, is_finished boolean",
    )
