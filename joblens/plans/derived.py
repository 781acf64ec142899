"""Incremental refresh of tables derived per job from the audit tables.

A derived table is co-partitioned with its sources, so each partition depends only on the matching
source partitions. The table records the source versions it was built from. Later runs read,
recompute and write only the partitions that have been rewritten since those versions.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame

from joblens.plans.steps import Step
from joblens.sources.store import AuditStore
from joblens.sources.warehouse import Partitions, PartitionUpdate
from joblens.tables import Table

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class IncrementalRefresh:
    """Plans the refresh of derived tables against one cached set of ``sources`` versions.

    A table gets a full refresh if it is new, if another job has written it, if the ``options`` that
    affect its rows have changed, or if a source was fully overwritten. The same applies while a
    source exists only as an input table, because input tables are not versioned.
    """

    store: AuditStore
    sources: Sequence[Table]
    options: Mapping[str, bool] = field(default_factory=dict)

    @cached_property
    def _versions(self) -> dict[str, int]:
        table_names = (self.store.home(table).name for table in self.sources)
        return {name: self.store.warehouse.version(name) for name in table_names}

    @cached_property
    def _partition_count(self) -> int:
        counts = set(map(self.store.warehouse.partition_count, self._versions))
        return counts.pop() if len(counts) == 1 else 1

    def outdated(self, table_name: str) -> Partitions:
        """Return the stale partitions of a derived table, or ``None`` for a full refresh."""
        warehouse = self.store.warehouse
        metadata = json.loads(warehouse.note(table_name) or "{}")
        previous_versions = metadata.get("sources", {})
        if (
            metadata.get("options") != self.options
            or previous_versions.keys() != self._versions.keys()
        ):
            return None
        if 0 in previous_versions.values():
            return None
        changed_partitions = _union_partitions(
            [warehouse.changed_since(*source) for source in previous_versions.items()]
        )
        is_copartitioned = (
            warehouse.partition_count(table_name) == self._partition_count > 1
        )
        return (
            changed_partitions if is_copartitioned or not changed_partitions else None
        )

    def steps(
        self,
        table_names: Sequence[str],
        prepare: Callable[[TableReader], Callable[[str], DataFrame]],
    ) -> list[Step]:
        """Build a refresh step for each stale table in ``table_names``.

        ``prepare`` takes a reader limited to the stale partitions and returns a function that
        derives a table by name. It is called once, or not at all if every table is up to date.
        """
        stale_by_table = {
            table_name: self.outdated(table_name) for table_name in table_names
        }
        partitions = _union_partitions(list(stale_by_table.values()))
        if partitions == frozenset():
            return []
        metadata_json = json.dumps({"sources": self._versions, "options": self.options})
        derive = prepare(partial(self.store.read, partitions=partitions))

        def build_update(table_name: str) -> PartitionUpdate:
            return PartitionUpdate(
                derive(table_name),
                "namejob",
                partitions,
                metadata_json,
                count=self._partition_count,
            )

        return [
            Step("derive", table_name, partial(build_update, table_name))
            for table_name, stale_partitions in stale_by_table.items()
            if stale_partitions != frozenset()
        ]


def _union_partitions(partition_sets: Sequence[Partitions]) -> Partitions:
    return None if None in partition_sets else frozenset().union(*partition_sets)
