"""Lineage-oriented views of the stored mappers of a given type.

A mapper reads *input tables*, optionally computes *variables*, and populates *output tables*. Its
expressions and filters are Java code that references fields as ``table.column``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import qualify_column_name
from joblens.operators.mentions import (
    join_colocated_mentions,
    join_mentions,
    find_large_scopes,
    mentions,
)
from joblens.operators.merge import union_all
from joblens.operators.snapshots import Snapshot, bucketed_snapshot, run_concurrently
from joblens.sources.store import AuditStore
from joblens.tables import (
    COMPONENT_KEY,
    JOB,
    MAPPER_INPUTS,
    MAPPER_OUTPUTS,
    MAPPER_VARIABLES,
    Table,
)

MAPPER_KEY = (*JOB, "component")
INPUT_KEY = (*MAPPER_KEY, "input_table", "input_column")
OUTPUT_KEY = (*MAPPER_KEY, "output_table", "output_column")
VARIABLE_KEY = (*MAPPER_KEY, "variable_name")

# Audit columns needed for lineage, in addition to those identifying the mapper and ``row_id``.
_USED_COLUMNS = {
    MAPPER_INPUTS: """aud_namerowinput aud_namecolumninput aud_expressionjoin
        aud_expressionfilterinput aud_innerjoin aud_xpath""",
    MAPPER_OUTPUTS: """aud_outputname aud_namecolumnoutput aud_expressionoutput
        aud_expressionfilteroutput aud_reject aud_rejectinnerjoin aud_xpath""",
    MAPPER_VARIABLES: "aud_var aud_namevar aud_expressionvar",
}


@dataclass(frozen=True)
class Mappers:
    """Views of the three mapper audit tables, loaded lazily through ``read``.

    Field references are matched by substring by default, so ``row1.id`` also matches
    ``row1.id_parent``. Set ``whole_word`` to avoid these false positives.
    """

    read: Callable[[Table], DataFrame]
    types: tuple[str, ...]
    whole_word: bool = False
    large: Snapshot | None = None
    is_colocated: bool = False

    def measured(self) -> "Mappers":
        """Return a copy with the set of large mappers precomputed, for reuse across joins."""
        return replace(self, large=find_large_scopes([self.names], MAPPER_KEY))

    def colocated(self) -> list["Mappers"]:
        """Split the mappers into a bucketed group and, if needed, a group of large mappers.

        Use this when deriving many tables. The first group's three tables are shuffled once and
        co-bucketed by mapper, so its joins, windows and aggregations need no further shuffle. Large
        mappers would skew their buckets, so they form a second group whose joins are distributed
        across all tasks.
        """
        measured = self.measured()
        spark = self.inputs.sparkSession
        large_keys = measured.large.lookup.select(*MAPPER_KEY).toDF(*COMPONENT_KEY)
        audit_dfs = {
            table: self.read(table)
            .filter(F.col("aud_componentname").isin(*self.types))
            .select(*COMPONENT_KEY, "aud_componentname", "row_id", *columns.split())
            .dropna(subset=COMPONENT_KEY)
            for table, columns in _USED_COLUMNS.items()
        }
        # Spark partitions a scan by input size and core count, which also suits the bucket count.
        num_buckets = max(2, *(df.rdd.getNumPartitions() for df in audit_dfs.values()))

        def write_buckets(df: DataFrame) -> DataFrame:
            if measured.large.count:
                df = df.join(large_keys, list(COMPONENT_KEY), "left_anti")
            return bucketed_snapshot(df, COMPONENT_KEY, num_buckets, in_order=True)

        bucketed_dfs = run_concurrently(
            spark, *(partial(write_buckets, df) for df in audit_dfs.values())
        )
        bucketed_mappers = replace(
            self, read=dict(zip(audit_dfs, bucketed_dfs)).get, is_colocated=True
        )
        if not measured.large.count:
            return [bucketed_mappers]
        large_dfs = {
            t: df.join(large_keys, list(COMPONENT_KEY), "left_semi")
            for t, df in audit_dfs.items()
        }
        return [bucketed_mappers, replace(measured, read=large_dfs.get)]

    def _view(self, table: Table, *columns: Column | str) -> DataFrame:
        return (
            self.read(table)
            .filter(F.col("aud_componentname").isin(*self.types))
            .filter(F.col("aud_componentvalue").isNotNull())
            .select(*JOB, F.col("aud_componentvalue").alias("component"), *columns)
        )

    @cached_property
    def inputs(self) -> DataFrame:
        return self._view(
            MAPPER_INPUTS,
            F.col("aud_namerowinput").alias("input_table"),
            F.col("aud_namecolumninput").alias("input_column"),
            F.col("aud_expressionjoin").alias("join_expression"),
            F.col("aud_expressionfilterinput").alias("filter_expression"),
            F.col("aud_innerjoin").alias("inner_join"),
            F.col("aud_xpath").alias("xpath"),
            "row_id",
        ).filter(F.col("input_table").isNotNull() & F.col("input_column").isNotNull())

    @cached_property
    def outputs(self) -> DataFrame:
        return self._view(
            MAPPER_OUTPUTS,
            F.col("aud_outputname").alias("output_table"),
            F.col("aud_namecolumnoutput").alias("output_column"),
            F.col("aud_expressionoutput").alias("expression"),
            F.col("aud_expressionfilteroutput").alias("filter_expression"),
            F.col("aud_reject").alias("reject"),
            F.col("aud_rejectinnerjoin").alias("reject_inner_join"),
            F.col("aud_xpath").alias("xpath"),
            "row_id",
        ).filter(F.col("output_table").isNotNull() & F.col("output_column").isNotNull())

    @property
    def output_filters(self) -> DataFrame:
        """The output rows with their table's filter as ``expression``."""
        return self.outputs.select(
            *MAPPER_KEY,
            "output_table",
            F.col("filter_expression").alias("expression"),
            "reject",
            "reject_inner_join",
            "row_id",
        )

    @cached_property
    def variables(self) -> DataFrame:
        return self._view(
            MAPPER_VARIABLES,
            F.col("aud_var").alias("variable_table"),
            F.col("aud_namevar").alias("variable_column"),
            qualify_column_name("aud_var", "aud_namevar").alias("variable_name"),
            F.col("aud_expressionvar").alias("expression"),
            "row_id",
        ).filter(
            F.col("variable_table").isNotNull() & F.col("variable_column").isNotNull()
        )

    @property
    def fields(self) -> DataFrame:
        """All input columns and variables, as ``is_input``, ``field_table``, ``field_column``."""
        columns = (*MAPPER_KEY, "is_input", "field_table", "field_column")
        inputs = self.inputs.select(
            *MAPPER_KEY, F.lit(True), "input_table", "input_column"
        )
        variables = self.variables.select(
            *MAPPER_KEY, F.lit(False), "variable_table", "variable_column"
        )
        return inputs.union(variables).toDF(*columns)

    @property
    def names(self) -> DataFrame:
        """The mapper key of every row in the three audit tables, not deduplicated."""
        return union_all(
            *map(self._view, (MAPPER_INPUTS, MAPPER_OUTPUTS, MAPPER_VARIABLES))
        )

    @property
    def in_own_filter(self) -> Column:
        """Whether a column in ``inputs`` is referenced by its own table's filter."""
        name = qualify_column_name("input_table", "input_column")
        return mentions("filter_expression", name, whole_word=self.whole_word)

    def inputs_in(
        self, expressions: DataFrame, text_column: str = "expression"
    ) -> DataFrame:
        """Join each input column to the ``expressions`` in the same mapper that reference it."""
        name = qualify_column_name("input_table", "input_column")
        return self.join(self.inputs.select(*INPUT_KEY), name, expressions, text_column)

    def variables_in(self, expressions: DataFrame) -> DataFrame:
        """Join each variable to the ``expressions`` that reference it."""
        return self.join(
            self.variables.select(*VARIABLE_KEY), F.col("variable_name"), expressions
        )

    def fields_in(self, expressions: DataFrame) -> DataFrame:
        """Join each field to the ``expressions`` that reference it."""
        return self.join(
            self.fields, qualify_column_name("field_table", "field_column"), expressions
        )

    def join(
        self,
        fields: DataFrame,
        name: Column,
        expressions: DataFrame,
        text_column: str = "expression",
    ) -> DataFrame:
        """Join ``fields`` to the ``expressions`` in the same mapper that contain their ``name``."""
        if self.is_colocated:
            return join_colocated_mentions(
                fields,
                expressions,
                MAPPER_KEY,
                name,
                text_column,
                whole_word=self.whole_word,
            )
        return join_mentions(
            fields,
            expressions,
            MAPPER_KEY,
            name,
            text_column,
            whole_word=self.whole_word,
            large=self.large,
        )

    def inputs_unused(
        self, expression_dfs: list[DataFrame], uses_itself: Column
    ) -> DataFrame:
        """Return input columns with no ``expression`` reference and no ``uses_itself`` match."""
        expressions = [df.select(*MAPPER_KEY, "expression") for df in expression_dfs]
        usages = self.inputs.select(*INPUT_KEY, uses_itself.alias("used"))
        if not self.is_colocated:
            referenced = self.inputs_in(union_all(*expressions))
            usages = union_all(
                usages, referenced.select(*INPUT_KEY, F.lit(True).alias("used"))
            )
        usage_by_column = usages.groupBy(*INPUT_KEY).agg(
            F.bool_or("used").alias("used")
        )
        unused = usage_by_column.filter(~F.col("used").eqNullSafe(True)).drop("used")
        if self.is_colocated:
            # A union would discard the bucketing, so anti-join each DataFrame separately.
            name = qualify_column_name("input_table", "input_column")
            whole_word = self.whole_word
            for df in expressions:
                unused = join_colocated_mentions(
                    unused,
                    df,
                    MAPPER_KEY,
                    name,
                    "expression",
                    whole_word=whole_word,
                    how="left_anti",
                )
        return unused

    def input_counts(self) -> DataFrame:
        """Count the distinct named input tables of each mapper with inputs, as ``nb_input``."""
        tables = self._view(MAPPER_INPUTS, "aud_namerowinput")
        return tables.groupBy(*MAPPER_KEY).agg(
            F.count_distinct("aud_namerowinput").alias("nb_input")
        )


def load_mappers(store: AuditStore, *types: str, whole_word: bool = False) -> Mappers:
    """Load the mappers of the given types from the current audit tables."""
    return Mappers(store.read_with_twin, types, whole_word)


@dataclass(frozen=True)
class LineageTable:
    """Definition of a derived lineage table. If ``key`` is set, rows are unique on it."""

    name: str
    derive: Callable[[Mappers], DataFrame]
    key: tuple[str, ...] = ()


def count_rows_per_mapper(
    mappers: Mappers, tables: dict[str, DataFrame], input_counts: DataFrame
) -> DataFrame:
    """Return one row per mapper with its row count in each of ``tables``, plus ``nb_input``."""
    metrics = union_all(
        mappers.names,
        input_counts.select(
            *MAPPER_KEY,
            F.lit("nb_input").alias("measure"),
            F.col("nb_input").alias("amount"),
        ),
        *(
            df.select(
                *MAPPER_KEY, F.lit(measure).alias("measure"), F.lit(1).alias("amount")
            )
            for measure, df in tables.items()
        ),
    )
    totals = (
        F.sum(F.when(F.col("measure") == measure, F.col("amount")).otherwise(0)).alias(
            measure
        )
        for measure in (*tables, "nb_input")
    )
    return metrics.groupBy(*MAPPER_KEY).agg(*totals)
