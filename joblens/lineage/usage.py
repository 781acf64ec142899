"""Usage checks for mapper fields."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import WORD_PATTERN, is_not_blank, extract_matches
from joblens.lineage.mappers import INPUT_KEY, MAPPER_KEY, OUTPUT_KEY, Mappers
from joblens.operators.merge import (
    delete_matching,
    keep_matching,
    disable_broadcast,
    union_all,
)

_USAGE_FLAGS = (
    "in_output",
    "in_output_filter",
    "in_join",
    "in_input_filter",
    "in_variable",
    "is_join_key",
)


def _unpivot_expressions(df: DataFrame, **columns_by_flag: str) -> DataFrame:
    value_columns = [
        F.col(column).alias(flag) for flag, column in columns_by_flag.items()
    ]
    return df.unpivot(list(MAPPER_KEY), value_columns, "use", "expression")


def profile_column_usage(mappers: Mappers) -> DataFrame:
    """Return one flag per usage type and ``is_unused`` for each input column, matching whole words.

    Unlike the unused-column table, this also counts references in other columns' joins and other
    tables' filters, so a column reported as unused can be dropped without breaking the mapper.
    """
    expressions = union_all(
        _unpivot_expressions(
            mappers.outputs,
            in_output="expression",
            in_output_filter="filter_expression",
        ),
        _unpivot_expressions(
            mappers.inputs,
            in_join="join_expression",
            in_input_filter="filter_expression",
        ),
        _unpivot_expressions(mappers.variables, in_variable="expression"),
    )
    join_key_usage = F.when(is_not_blank("join_expression"), "is_join_key").alias("use")
    usages = union_all(
        mappers.inputs.select(*INPUT_KEY, join_key_usage),
        replace(mappers, whole_word=True)
        .inputs_in(expressions)
        .select(*INPUT_KEY, "use"),
    )
    flags = (
        F.bool_or(F.col("use").eqNullSafe(flag)).alias(flag) for flag in _USAGE_FLAGS
    )
    return usages.groupBy(*INPUT_KEY).agg(
        *flags, (F.count("use") == 0).alias("is_unused")
    )


def find_dangling_references(mappers: Mappers) -> DataFrame:
    """Find output expressions that reference a nonexistent column of one of their mapper's tables.

    Any other ``a.b`` is assumed to be Java, such as a static method, as is ``b.c`` in ``a.b.c``.
    """
    matches = extract_matches(
        "expression",
        rf"({WORD_PATTERN}\.{WORD_PATTERN})",
        skipped=rf"\.?{WORD_PATTERN}",
    )
    references = mappers.outputs.select(
        *OUTPUT_KEY, F.explode(F.array_distinct(matches)).alias("name")
    )
    references = references.select(
        *OUTPUT_KEY,
        F.substring_index("name", ".", 1).alias("missing_table"),
        F.substring_index("name", ".", -1).alias("missing_column"),
    )
    fields = mappers.fields.drop("is_input").toDF(
        *MAPPER_KEY, "missing_table", "missing_column"
    )
    unmatched = delete_matching(references.distinct(), disable_broadcast(fields))
    return keep_matching(unmatched, fields.drop("missing_column"))


def compute_input_fanout(mappers: Mappers, input_output: DataFrame) -> DataFrame:
    """Return ``outputs_fed`` (row count in ``input_output``) and ``is_unused`` per input column.

    A column also counts as used if it is a join key or is referenced by its table's filter, a
    variable or an output filter.
    """
    expressions = union_all(mappers.output_filters, mappers.variables).select(
        *MAPPER_KEY, "expression"
    )
    is_used_by_own_table = is_not_blank("join_expression") | mappers.in_own_filter
    usages = union_all(
        mappers.inputs.select(*INPUT_KEY, is_used_by_own_table.alias("used")),
        mappers.inputs_in(expressions).select(*INPUT_KEY, F.lit(True).alias("used")),
        input_output.select(
            *INPUT_KEY, F.lit(True).alias("used"), F.lit(True).alias("feeds")
        ),
    )
    return usages.groupBy(*INPUT_KEY).agg(
        F.count_if("feeds").alias("outputs_fed"),
        (F.count_if("used") == 0).alias("is_unused"),
    )
