"""Incremental refresh of lineage tables, limited to partitions whose audit rows have changed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from joblens import tables
from joblens.lineage import plain, trees
from joblens.lineage.aggregates import AGGREGATION_TABLE, build_aggregation_lineage
from joblens.lineage.mappers import LineageTable, Mappers
from joblens.operators.merge import union_all
from joblens.operators.snapshots import run_concurrently
from joblens.plans.derived import IncrementalRefresh, TableReader
from joblens.plans.steps import Step, run_steps
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import empty_frame
from joblens.tables import PLAIN_MAPPER, XML_MAPPER, Table

# The tables that a full run writes for each mapper type.
MAPPER_TABLES = {
    PLAIN_MAPPER: (*plain.COUNTED_TABLES.values(), plain.INPUT_COUNTS),
    XML_MAPPER: (*trees.COUNTED_TABLES.values(), trees.INPUT_COUNTS),
}
LINEAGE_TABLES = (
    *(t.name for group in MAPPER_TABLES.values() for t in group),
    AGGREGATION_TABLE,
)


def build_mapper_steps(
    store: AuditStore,
    mapper_type: str,
    wanted: Sequence[LineageTable],
    whole_word: bool = False,
) -> list[Step]:
    """Build the steps that refresh the requested lineage tables for one mapper type.

    Bucketing costs an extra write, so mappers are bucketed only when refreshing more than two tables.
    """
    is_xml = mapper_type == XML_MAPPER
    sources = {
        table: xml_table if is_xml else table
        for table, xml_table in tables.PLAIN_TO_XML_TABLE.items()
    }
    tables_by_name = {table.name: table for table in wanted}

    def prepare(read: TableReader) -> Callable[[str], DataFrame]:
        def read_source(table: Table) -> DataFrame:
            # XML mapper tables lack the plain-mapper-only columns; the union adds them.
            return union_all(
                empty_frame(store.spark, table.schema), read(sources[table])
            )

        mappers = Mappers(read_source, (mapper_type,), whole_word)
        mapper_groups = mappers.colocated() if len(wanted) > 2 else [mappers]
        return lambda name: union_all(*map(tables_by_name[name].derive, mapper_groups))

    refresh = IncrementalRefresh(
        store, list(sources.values()), {"whole_word": whole_word}
    )
    return refresh.steps(list(tables_by_name), prepare)


def build_aggregation_steps(store: AuditStore) -> list[Step]:
    """Build the steps that refresh the aggregation lineage table."""

    def prepare(read: TableReader) -> Callable[[str], DataFrame]:
        return lambda _name: build_aggregation_lineage(read(tables.PARAMETER_CELLS))

    return IncrementalRefresh(store, [tables.PARAMETER_CELLS]).steps(
        [AGGREGATION_TABLE], prepare
    )


def refresh_lineage_tables(
    store: AuditStore, whole_word: bool = False, *, only_missing: bool = False
) -> None:
    """Refresh all ``LINEAGE_TABLES`` concurrently; ``only_missing`` skips those that exist."""

    def should_refresh(name: str) -> bool:
        return not (only_missing and store.warehouse.has(name))

    step_builders = [
        partial(
            build_mapper_steps,
            store,
            mapper_type,
            [t for t in group if should_refresh(t.name)],
            whole_word,
        )
        for mapper_type, group in MAPPER_TABLES.items()
    ]
    if should_refresh(AGGREGATION_TABLE):
        step_builders.append(partial(build_aggregation_steps, store))
    step_lists = run_concurrently(store.spark, *step_builders)
    run_steps(store.warehouse, [step for steps in step_lists for step in steps])
