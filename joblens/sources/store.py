"""Single access point for the current state of every table."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import tables
from joblens.operators.merge import keep_matching, union_all
from joblens.operators.partitioning import ensure_min_parallelism
from joblens.scratch import new_scratch_path
from joblens.sources.filesystem import FileSystem
from joblens.sources.warehouse import Partitions, PartitionUpdate, Warehouse
from joblens.tables import Table

_XML_TO_PLAIN_TABLE = {xml: plain for plain, xml in tables.PLAIN_TO_XML_TABLE.items()}


class AuditStore:
    """Input tables in ``data_dir``, overlaid with the tables that jobs have written to ``target``.

    ``data_dir`` is read-only and holds one ``NAME.parquet`` file or folder per input table.
    Without a ``target``, writes go to a new folder in the shared scratch space, unpartitioned
    since no later run will update them. Tables not listed in ``supplied`` start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        supplied: Collection[Table] = tables.INPUT_TABLES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.supplied = supplied
        root, num_partitions = (
            (target, None) if target else (new_scratch_path(spark, "warehouse"), 1)
        )
        self.warehouse = Warehouse(spark, root, partitions=num_partitions)

    def has(self, table: Table) -> bool:
        """Return whether the table was supplied as input or has been written."""
        backing_table = self.home(table)
        return backing_table in self.supplied or self.warehouse.has(backing_table.name)

    def has_supplied(self, table: Table) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return FileSystem(self.spark, self.data_dir).exists(
            f"{self.data_dir}/{table.name}.parquet"
        )

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the latest written version, falling back to the input table, then an empty one."""
        backing_table = self.home(table)
        if backing_table in self.supplied and not self.warehouse.has(
            backing_table.name
        ):
            path = f"{self.data_dir}/{backing_table.name}.parquet"
            df = self.spark.read.schema(table.schema).parquet(path)
        else:
            df = self.warehouse.read(
                backing_table.name, table.schema, partitions=partitions
            )
        if backing_table is table:
            return df
        return df.filter(F.col("aud_componentname") == tables.XML_MAPPER)

    def partitions_holding(self, table: Table, keys: DataFrame) -> Partitions:
        """Return the partitions with rows matching ``keys``, scanning only those the keys map to."""
        candidate_partitions = self.warehouse.partitions_of(table.name, keys)
        if not candidate_partitions:
            return candidate_partitions
        matched_df = keep_matching(self.read(table, candidate_partitions), keys)
        return self.warehouse.partitions_of(table.name, matched_df)

    def rewriting(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> PartitionUpdate:
        """Build an update that applies ``transform`` to partitions with rows matching ``keys``."""
        affected_partitions = self.partitions_holding(table, keys)
        return PartitionUpdate(
            transform(self.read(table, affected_partitions)),
            table.owner,
            affected_partitions,
        )

    def read_with_twin(self, table: Table) -> DataFrame:
        """Read both plain and XML mapper rows, whether they are stored together or separately."""
        xml_table = tables.PLAIN_TO_XML_TABLE[table]
        if self.home(xml_table) is table:
            return self.read(table)
        non_xml_df = self.read(table).filter(
            ~F.col("aud_componentname").eqNullSafe(tables.XML_MAPPER)
        )
        return union_all(non_xml_df, self.read(xml_table)).select(*table.column_names)

    def export(self) -> DataFrame:
        """Read the exported files."""
        return self.read(tables.WORKSPACE_FILES)

    def files(self) -> DataFrame:
        """Read the exported files, spread across all cores as parsing costs far more than reading."""
        return ensure_min_parallelism(self.export(), "file_path")

    def read_keyed(self, table: Table) -> DataFrame:
        """Read the user-facing view of a table: key columns first, without bookkeeping columns."""
        excluded_columns = (*table.key, *tables.BOOKKEEPING_COLUMNS)
        value_columns = (
            name for name in table.column_names if name not in excluded_columns
        )
        return self.read(table).select(*table.key, *value_columns)

    @cached_property
    def run_date_text(self) -> str | None:
        """The date of the latest audit run, or ``None`` if there are no runs."""
        latest_run_df = (
            self.read(tables.AUDIT_RUNS).orderBy(F.desc("lastexecutiondate")).limit(1)
        )
        row = latest_run_df.select(F.col("lastexecutiondate").cast("string")).first()
        return row[0] if row else None

    @property
    def run_date(self) -> Column:
        """The run date as a literal, which allows predicate pushdown."""
        return F.lit(self.run_date_text).cast("timestamp_ntz")

    def home(self, table: Table) -> Table:
        """Return the backing table. XML mapper tables use their plain table until first written."""
        if table in _XML_TO_PLAIN_TABLE and not self.warehouse.has(table.name):
            return _XML_TO_PLAIN_TABLE[table]
        return table
