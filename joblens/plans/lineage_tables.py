"""Jobs that derive, write and return a single lineage table.

Each job recomputes the partitions whose stored mappers have changed and replaces them atomically.
As a result, new links are inserted, changed links are updated and obsolete links are deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens.lineage import plain, trees
from joblens.lineage.mappers import MAPPER_KEY, VARIABLE_KEY, LineageTable
from joblens.plans.renewal import build_mapper_steps
from joblens.plans.steps import run_steps
from joblens.sources.store import AuditStore
from joblens.tables import PLAIN_MAPPER, XML_MAPPER


def _publish_lineage_tables(
    store: AuditStore, mapper_types: dict[LineageTable, str]
) -> list[DataFrame]:
    steps_per_table = (
        build_mapper_steps(store, mapper_type, [table])
        for table, mapper_type in mapper_types.items()
    )
    run_steps(store.warehouse, [step for steps in steps_per_table for step in steps])
    return [store.warehouse.read(table.name) for table in mapper_types]


def _publish_plain_table(table: LineageTable, store: AuditStore) -> DataFrame:
    return _publish_lineage_tables(store, {table: PLAIN_MAPPER})[0]


def _xml(table: LineageTable, store: AuditStore) -> DataFrame:
    return _publish_lineage_tables(store, {table: XML_MAPPER})[0]


def input_output(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from input columns to output columns in plain mappers."""
    return _publish_plain_table(plain.INPUT_OUTPUT, AuditStore(spark, data_dir, target))


def input_output_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the input columns referenced by each output table's filter in plain mappers."""
    return _publish_plain_table(
        plain.INPUT_OUTPUT_FILTER, AuditStore(spark, data_dir, target)
    )


def input_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each plain mapper's join key pairs, flagged if one's expression uses the other."""
    return _publish_plain_table(plain.INPUT_JOIN, AuditStore(spark, data_dir, target))


def input_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the input columns referenced by their own table's filter in plain mappers."""
    return _publish_plain_table(plain.INPUT_FILTER, AuditStore(spark, data_dir, target))


def input_variable(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from input columns to variables in plain mappers."""
    return _publish_plain_table(
        plain.INPUT_VARIABLE, AuditStore(spark, data_dir, target)
    )


def variable_output(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from variables to output columns in plain mappers."""
    return _publish_plain_table(
        plain.VARIABLE_OUTPUT, AuditStore(spark, data_dir, target)
    )


def variable_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the variables referenced by each output table's filter in plain mappers."""
    return _publish_plain_table(
        plain.VARIABLE_FILTER, AuditStore(spark, data_dir, target)
    )


def unused_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the unused input columns of plain mappers."""
    return _publish_plain_table(
        plain.UNUSED_COLUMNS, AuditStore(spark, data_dir, target)
    )


def xml_input_output(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from input columns to output nodes in XML mappers."""
    return _xml(trees.INPUT_OUTPUT, AuditStore(spark, data_dir, target))


def xml_input_output_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the input columns referenced by each XML mapper's first output filter."""
    return _xml(trees.INPUT_OUTPUT_FILTER, AuditStore(spark, data_dir, target))


def xml_input_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each XML mapper input column with the input nodes whose path includes it."""
    return _xml(trees.INPUT_JOIN, AuditStore(spark, data_dir, target))


def xml_input_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the input columns referenced by their own tree's filter in XML mappers."""
    return _xml(trees.INPUT_FILTER, AuditStore(spark, data_dir, target))


def xml_input_variable(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from input columns to variables in XML mappers."""
    return _xml(trees.INPUT_VARIABLE, AuditStore(spark, data_dir, target))


def xml_unused_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the unused input columns of XML mappers."""
    return _xml(trees.UNUSED_COLUMNS, AuditStore(spark, data_dir, target))


def xml_variable_uses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the lineage from variables to output nodes and output filters in XML mappers."""
    output_usage_df, filter_usage_df = _publish_lineage_tables(
        AuditStore(spark, data_dir, target),
        {trees.VARIABLE_OUTPUT: XML_MAPPER, trees.VARIABLE_FILTER: XML_MAPPER},
    )
    return (
        output_usage_df.withColumn("used_in", F.lit("output"))
        .unionByName(
            filter_usage_df.withColumn("used_in", F.lit("filter")),
            allowMissingColumns=True,
        )
        .select(*VARIABLE_KEY, "used_in", "output_table", "output_column", "expression")
    )


def input_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the number of distinct input tables for each plain and XML mapper."""
    mapper_types = {plain.INPUT_COUNTS: PLAIN_MAPPER, trees.INPUT_COUNTS: XML_MAPPER}
    published_dfs = _publish_lineage_tables(
        AuditStore(spark, data_dir, target), mapper_types
    )
    plain_counts_df, xml_counts_df = (
        counts_df.select(
            *MAPPER_KEY, F.lit(mapper_type).alias("mapper_type"), "nb_input"
        )
        for counts_df, mapper_type in zip(
            published_dfs, mapper_types.values(), strict=True
        )
    )
    return plain_counts_df.union(xml_counts_df)
