"""Column lineage within plain mappers.

Duplicate links are deduplicated by keeping the attributes of the latest stored row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import is_not_blank, replace_newlines, qualify_column_name
from joblens.lineage.mappers import (
    INPUT_KEY,
    MAPPER_KEY,
    VARIABLE_KEY,
    LineageTable,
    Mappers,
)
from joblens.operators.mentions import mentions
from joblens.operators.merge import disable_broadcast
from joblens.operators.partitioning import tiled_join
from joblens.operators.snapshots import snapshot
from joblens.operators.windows import first_per_key, latest_per_key

_REJECT_FLAGS = ("reject", "reject_inner_join")


def _links(pairs: DataFrame, table: LineageTable, *extra_columns: str) -> DataFrame:
    return latest_per_key(pairs, table.key).select(
        *table.key, "expression", *extra_columns
    )


def _replace_expression_newlines(links: DataFrame) -> DataFrame:
    return links.withColumn("expression", replace_newlines("expression"))


def _get_first_output_filters(mappers: Mappers) -> DataFrame:
    return first_per_key(
        mappers.output_filters, [*MAPPER_KEY, "output_table"], "row_id"
    )


def input_output(mappers: Mappers) -> DataFrame:
    """Link input columns to the output columns that reference them."""
    pairs = mappers.inputs_in(mappers.outputs)
    return _replace_expression_newlines(_links(pairs, INPUT_OUTPUT, *_REJECT_FLAGS))


def input_output_filter(mappers: Mappers) -> DataFrame:
    """Link input columns to the output tables whose first stored filter references them."""
    pairs = mappers.inputs_in(_get_first_output_filters(mappers))
    return _replace_expression_newlines(
        _links(pairs, INPUT_OUTPUT_FILTER, *_REJECT_FLAGS)
    )


def input_join(mappers: Mappers) -> DataFrame:
    """Pair each mapper's join keys and flag whether the right key's expression uses the left key.

    A mapper with n join keys always produces n squared rows, so large mappers use a tiled join.
    """
    join_inputs = mappers.inputs.filter(is_not_blank("join_expression"))
    join_keys = latest_per_key(join_inputs, INPUT_KEY).drop(
        "filter_expression", "xpath"
    )
    if not mappers.is_colocated:
        join_keys = snapshot(join_keys).rows
    left = join_keys.select(
        *INPUT_KEY,
        replace_newlines("join_expression").alias("expression"),
        "inner_join",
    )
    right = join_keys.select(
        *MAPPER_KEY,
        F.col("input_table").alias("join_table"),
        F.col("input_column").alias("join_column"),
        "join_expression",
    )
    name = qualify_column_name("input_table", "input_column")
    is_joined = mentions("join_expression", name, whole_word=mappers.whole_word)
    if mappers.is_colocated:
        pairs = disable_broadcast(left).join(right, list(MAPPER_KEY))
    else:
        pairs = tiled_join(left, right, MAPPER_KEY)
    return pairs.select(
        *INPUT_JOIN.key, "expression", "inner_join", is_joined.alias("is_column_joined")
    )


def input_filter(mappers: Mappers) -> DataFrame:
    """Return the input columns referenced by their own table's filter."""
    filter_inputs = mappers.inputs.filter(mappers.in_own_filter)
    pairs = filter_inputs.withColumnRenamed("filter_expression", "expression")
    return _replace_expression_newlines(_links(pairs, INPUT_FILTER))


def input_variable(mappers: Mappers) -> DataFrame:
    """Link input columns to the variables that reference them."""
    return _replace_expression_newlines(
        _links(mappers.inputs_in(mappers.variables), INPUT_VARIABLE)
    )


def variable_output(mappers: Mappers) -> DataFrame:
    """Link variables to the output columns that reference them."""
    return _links(
        mappers.variables_in(mappers.outputs), VARIABLE_OUTPUT, *_REJECT_FLAGS
    )


def variable_filter(mappers: Mappers) -> DataFrame:
    """Link variables to the output tables that reference them in any stored filter."""
    return _links(
        mappers.variables_in(mappers.output_filters), VARIABLE_FILTER, *_REJECT_FLAGS
    )


def unused_columns(mappers: Mappers) -> DataFrame:
    """Return the input columns that appear in none of the five ``input_`` tables."""
    return mappers.inputs_unused(
        [mappers.outputs, _get_first_output_filters(mappers), mappers.variables],
        uses_itself=is_not_blank("join_expression") | mappers.in_own_filter,
    )


INPUT_OUTPUT = LineageTable(
    "aud_agg_tmapinputinoutput",
    input_output,
    (*INPUT_KEY, "output_table", "output_column"),
)
INPUT_OUTPUT_FILTER = LineageTable(
    "aud_agg_tmapinputinfilteroutput", input_output_filter, (*INPUT_KEY, "output_table")
)
INPUT_JOIN = LineageTable(
    "aud_agg_tmapinputinjoininput",
    input_join,
    (*INPUT_KEY, "join_table", "join_column"),
)
INPUT_FILTER = LineageTable("aud_agg_tmapinputinfilterinput", input_filter, INPUT_KEY)
INPUT_VARIABLE = LineageTable(
    "aud_agg_tmapinputinvar", input_variable, (*INPUT_KEY, "variable_name")
)
VARIABLE_OUTPUT = LineageTable(
    "aud_agg_tmapvarinoutput",
    variable_output,
    (*VARIABLE_KEY, "output_table", "output_column"),
)
VARIABLE_FILTER = LineageTable(
    "aud_agg_tmapvarinfilter", variable_filter, (*VARIABLE_KEY, "output_table")
)
UNUSED_COLUMNS = LineageTable("aud_agg_tmapcolumunused", unused_columns)
INPUT_COUNTS = LineageTable("aud_agg_tmapinput", Mappers.input_counts, MAPPER_KEY)

# Tables built by a full run, keyed by the name of their row count in the run report.
COUNTED_TABLES = {
    "input_output": INPUT_OUTPUT,
    "input_output_filter": INPUT_OUTPUT_FILTER,
    "input_join": INPUT_JOIN,
    "input_filter": INPUT_FILTER,
    "input_variable": INPUT_VARIABLE,
    "variable_output": VARIABLE_OUTPUT,
    "variable_filter": VARIABLE_FILTER,
    "unused_columns": UNUSED_COLUMNS,
}
