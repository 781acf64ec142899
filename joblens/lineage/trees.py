"""Column lineage within XML mappers, whose tables are trees.

Nodes at any depth are treated as columns and identified by name. Nodes with the same name may have
different expressions, so these tables contain every distinct link rather than one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import replace_newlines, qualify_column_name
from joblens.lineage.mappers import (
    INPUT_KEY,
    MAPPER_KEY,
    VARIABLE_KEY,
    LineageTable,
    Mappers,
)
from joblens.operators.windows import first_per_key


def _select_input_links(
    pairs: DataFrame, *target: str, text: str = "expression"
) -> DataFrame:
    return pairs.select(
        *INPUT_KEY, *target, replace_newlines(text).alias("expression")
    ).distinct()


def _get_first_output_filter(mappers: Mappers) -> DataFrame:
    filters = mappers.output_filters.filter(F.col("expression").isNotNull())
    return first_per_key(filters, MAPPER_KEY, "row_id")


def input_output(mappers: Mappers) -> DataFrame:
    """Link input columns to the output nodes that reference them."""
    return _select_input_links(
        mappers.inputs_in(mappers.outputs), "output_table", "output_column"
    )


def input_output_filter(mappers: Mappers) -> DataFrame:
    """Return the input columns referenced by the mapper's first stored output filter."""
    return _select_input_links(
        mappers.inputs_in(_get_first_output_filter(mappers)), "output_table"
    )


def input_join(mappers: Mappers) -> DataFrame:
    """Link input columns to the input nodes whose XPath contains them."""
    columns = mappers.inputs.select(*INPUT_KEY, "join_expression")
    xpaths = mappers.inputs.select(
        *MAPPER_KEY,
        F.col("input_table").alias("join_table"),
        F.col("input_column").alias("join_column"),
        "xpath",
    )
    name = qualify_column_name("input_table", "input_column")
    pairs = mappers.join(columns, name, xpaths.distinct(), "xpath")
    links = _select_input_links(
        pairs, "join_table", "join_column", text="join_expression"
    )
    return links.withColumn("is_column_joined", F.lit(True))


def input_filter(mappers: Mappers) -> DataFrame:
    """Return the input columns referenced by their own tree's filter."""
    return _select_input_links(
        mappers.inputs.filter(mappers.in_own_filter), text="filter_expression"
    )


def input_variable(mappers: Mappers) -> DataFrame:
    """Link input columns to the variables that reference them."""
    return _select_input_links(mappers.inputs_in(mappers.variables), "variable_name")


def variable_output(mappers: Mappers) -> DataFrame:
    """Link variables to the output nodes that reference them."""
    pairs = mappers.variables_in(mappers.outputs)
    return pairs.select(
        *VARIABLE_KEY, "output_table", "output_column", "expression"
    ).distinct()


def variable_filter(mappers: Mappers) -> DataFrame:
    """Link variables to the output trees whose filter references them."""
    pairs = mappers.variables_in(mappers.output_filters)
    return pairs.select(*VARIABLE_KEY, "output_table", "expression").distinct()


def unused_columns(mappers: Mappers) -> DataFrame:
    """Return the input columns that appear in none of the five ``input_`` tables."""
    xpaths = mappers.inputs.withColumnRenamed("xpath", "expression")
    return mappers.inputs_unused(
        [mappers.outputs, _get_first_output_filter(mappers), xpaths, mappers.variables],
        uses_itself=mappers.in_own_filter,
    )


INPUT_OUTPUT = LineageTable("aud_agg_txmlmapinputinoutput", input_output)
INPUT_OUTPUT_FILTER = LineageTable(
    "aud_agg_txmlmapinputinfilteroutput", input_output_filter
)
INPUT_JOIN = LineageTable("aud_agg_txmlmapinputinjoininput", input_join)
INPUT_FILTER = LineageTable("aud_agg_txmlmapinputinfilterinput", input_filter)
INPUT_VARIABLE = LineageTable("aud_agg_txmlmapinputinvar", input_variable)
VARIABLE_OUTPUT = LineageTable("aud_agg_txmlmapvarinoutput", variable_output)
VARIABLE_FILTER = LineageTable("aud_agg_txmlmapvarinfilter", variable_filter)
UNUSED_COLUMNS = LineageTable("aud_agg_txmlmapcolumunused", unused_columns)
INPUT_COUNTS = LineageTable("aud_agg_txmlmapinput", Mappers.input_counts, MAPPER_KEY)

# Tables built by a full run, keyed by the name of their row count in the run report.
COUNTED_TABLES = {
    "input_output": INPUT_OUTPUT,
    "input_output_filter": INPUT_OUTPUT_FILTER,
    "input_join": INPUT_JOIN,
    "input_filter": INPUT_FILTER,
    "input_variable": INPUT_VARIABLE,
    "unused_columns": UNUSED_COLUMNS,
}
